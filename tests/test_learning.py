"""Test models against held-out outcomes, known synthetic effects and brute-force baselines."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from meristem.learning import (
    forecast,
    nowcast,
    predictions,
    queries,
    regression,
    segments,
    uplift,
)
from meristem.models.warehouse import Warehouse
from tests.building import staged
from tests.comparing import rows, select, sorted_rows
from tests.running import run_cases_concurrently

AS_OF = date(2025, 9, 30)
OUTCOME_QUERIES = {
    "conversion_propensity": """
        SELECT customer_id, coalesce(min(order_date) <= signup_date + 60, false) AS outcome
        FROM cohort_members LEFT JOIN purchase_rows USING (customer_id)
        WHERE signup_date BETWEEN '2025-07-01' AND '2025-10-31'
        GROUP BY customer_id, signup_date
        HAVING coalesce(min(order_date) > signup_date + 6, true)
    """,
    "churn_prediction": """
        SELECT customer_id, NOT bool_or(order_date BETWEEN '2025-10-01' AND '2025-11-29') AS outcome
        FROM dim_customer JOIN dated_purchase_rows USING (customer_id)
        GROUP BY customer_id
        HAVING bool_or(order_month = '2025-09')
    """,
    "customer_value_prediction": """
        SELECT customer_id,
               sum(if(order_date BETWEEN '2025-10-01' AND '2025-12-29', paid, 0)) AS outcome
        FROM cohort_members LEFT JOIN purchase_rows USING (customer_id)
        WHERE signup_date <= '2025-09-30'
        GROUP BY customer_id
    """,
}


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


@pytest.fixture(scope="module")
def prediction(request, spark, data_dirs):
    def fit(session, name, tables):
        return getattr(queries, name)(session, data_dirs[tables])

    return run_cases_concurrently(request, spark, fit)


@pytest.fixture(scope="module")
def blind_prediction(request, spark, sample_dir):
    """Run each model with post-cutoff feature data removed, as a baseline for leakage tests."""

    def fit(session, name):
        data = Warehouse(session, sample_dir)
        if name == "conversion_propensity":
            signups = data.dimension.select("customer_id", "signup_date")
            events = data.events.join(signups, "customer_id").where(
                "event_date <= signup_date + 6"
            )
            periods = date(2025, 4, 30), (date(2025, 7, 1), date(2025, 10, 31))
            return predictions.predict_conversion(
                data.dimension, data.orders, events, *periods
            )
        orders = data.orders.where(F.col("order_date") <= AS_OF)
        events = data.events.where(F.col("event_date") <= AS_OF)
        if name == "churn_prediction":
            return predictions.predict_churn(data.dimension, orders, events, AS_OF)
        return predictions.predict_customer_revenue(
            data.dimension, orders, events, AS_OF
        )

    return run_cases_concurrently(request, spark, fit)


@pytest.mark.parametrize("name", OUTCOME_QUERIES)
@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_scored_customers_and_outcomes_match_reference_sql(
    prediction, data_dirs, tables, name
):
    predicted = rows(prediction(name, tables))
    expected = [
        tuple(row.values()) for row in select(OUTCOME_QUERIES[name], data_dirs[tables])
    ]
    assert sorted((row[0], row[-1]) for row in predicted) == sorted(expected)
    upper_bound = 1e9 if name == "customer_value_prediction" else 1
    assert all(0 <= row[-2] <= upper_bound for row in predicted)


@pytest.mark.parametrize(("name", "tables"), [("conversion_propensity", "sample")])
def test_conversion_holdout_auc_exceeds_threshold(prediction, name, tables):
    scored = to_pandas(prediction(name, tables))
    assert compute_roc_auc(scored.score, scored.converted) > 0.72


@pytest.mark.parametrize(("name", "tables"), [("churn_prediction", "sample")])
def test_churn_holdout_auc_exceeds_threshold(prediction, name, tables):
    scored = to_pandas(prediction(name, tables))
    assert compute_roc_auc(scored.score, scored.churned) > 0.62


@pytest.mark.parametrize(("name", "tables"), [("customer_value_prediction", "sample")])
def test_revenue_predictions_are_calibrated_and_rank_top_customers(
    prediction, name, tables
):
    scored = to_pandas(prediction(name, tables))
    actual = scored.sort_values(
        "predicted_revenue", ascending=False
    ).actual_revenue.astype(float)
    assert scored.predicted_revenue.sum() == pytest.approx(actual.sum(), rel=0.15)
    assert actual.iloc[: len(actual) // 5].sum() > 0.8 * actual.sum()


@pytest.mark.parametrize("name", OUTCOME_QUERIES)
@pytest.mark.parametrize("tables", ["sample"])
def test_predictions_have_no_data_leakage(prediction, blind_prediction, name, tables):
    full_data_scores = [row[-2] for row in sorted_rows(prediction(name, tables))]
    point_in_time_scores = [row[-2] for row in sorted_rows(blind_prediction(name))]
    assert full_data_scores == pytest.approx(point_in_time_scores, rel=1e-9)


def test_regressions_recover_known_means_with_null_and_constant_features(spark):
    customers = spark.range(4_000, numPartitions=2).selectExpr(
        "IF(id % 2 = 0, 'pro', NULL) AS plan",
        "id % 20 < IF(id % 2 = 0, 16, 4) AS bought",
        "IF(id % 2 = 0, 90, IF(id % 4 = 1, 20, -5)) AS spent",
    )
    constant_features = {"same_for_all": F.lit(1.0)}
    probability = regression.fit_chance(
        customers, F.col("bought"), constant_features, ["plan"]
    )
    amount = regression.fit_amount(
        customers, F.col("spent"), constant_features, ["plan"]
    )
    assert sorted_rows(customers.select("plan", probability, amount).distinct()) == [
        (None, pytest.approx(0.2, abs=0.01), pytest.approx(10, abs=0.5)),
        ("pro", pytest.approx(0.8, abs=0.01), pytest.approx(90, abs=0.5)),
    ]


def test_regression_preserves_rare_category_effect(spark):
    customers = spark.range(100_000, numPartitions=2).selectExpr(
        "IF(id % 200 = 0, 'IS', 'US') AS country",
        "id DIV 200 % 10 < IF(id % 200 = 0, 8, 2) AS bought",
    )
    probability = regression.fit_chance(customers, F.col("bought"), {}, ["country"])
    assert sorted_rows(customers.select("country", probability).distinct()) == [
        ("IS", pytest.approx(0.8, abs=0.04)),
        ("US", pytest.approx(0.2, abs=0.01)),
    ]


def test_order_arriving_ninety_days_late_lowers_completeness(spark):
    on_time_and_late = [
        ("o", "c", day, "completed", "1") for day in ("2025-06-01", "2025-03-03")
    ]
    daily = nowcast.nowcast_revenue(
        staged(spark, orders=on_time_and_late).orders, AS_OF
    )
    assert set(rows(daily, "completeness")) == {(0.5,)}


def test_forecast_trains_on_full_sales_history(spark):
    def forecast_first_day(*order_dates: str) -> float:
        orders = [("o", "c", day, "completed", "9") for day in order_dates]
        data = staged(spark, [("c", None, "organic")], orders)
        result = forecast.forecast_revenue(
            *data[:2], date(2025, 1, 1), 1, channels=["organic"]
        )
        return result.first().forecast_revenue

    assert (
        0
        < forecast_first_day("2023-12-31", "2024-12-31")
        < forecast_first_day("2024-12-31")
        == pytest.approx(9)
    )


def test_nowcast_corrects_for_late_arriving_orders_without_leakage(spark, large_dir):
    orders = Warehouse(spark, large_dir).orders
    daily = (
        to_pandas(nowcast.nowcast_revenue(orders, AS_OF))
        .set_index("date")
        .astype(float)
    )
    known, estimated, final = daily[
        ["known_revenue", "estimated_revenue", "final_revenue"]
    ].sum()
    assert abs(estimated - final) < (final - known) / 2

    received_orders = orders.where(F.col("received_at").cast("date") <= AS_OF)
    point_in_time = to_pandas(
        nowcast.nowcast_revenue(received_orders, AS_OF)
    ).set_index("date")
    assert (
        point_in_time.estimated_revenue.to_dict() == daily.estimated_revenue.to_dict()
    )


def test_forecast_is_accurate_without_leakage(spark, large_dir):
    daily = to_pandas(queries.daily_revenue_forecast(spark, large_dir))
    actual = daily.actual_revenue.astype(float)
    assert len(daily) == 112
    assert (daily.forecast_revenue - actual).abs().sum() < 0.25 * actual.sum()

    data = Warehouse(spark, large_dir)
    start = date(2025, 11, 1)
    training_orders = data.orders.where(F.col("order_date") < start)
    point_in_time = to_pandas(
        forecast.forecast_revenue(data.dimension, training_orders, start)
    )
    assert sorted(point_in_time.forecast_revenue) == pytest.approx(
        sorted(daily.forecast_revenue)
    )


def test_forecast_extrapolates_trend_and_is_zero_without_sales(spark):
    start = date(2024, 3, 1)
    sales = {start + timedelta(days=t): 100 + t for t in range(-40, 1)}
    orders = [
        ("o", "c", f"{day}", "completed", f"{amount}") for day, amount in sales.items()
    ]
    data = staged(spark, [("c", None, "organic")], orders)
    result = forecast.forecast_revenue(
        *data[:2], start, days=2, channels=["organic", "referral"]
    )
    assert [row[2:] for row in sorted_rows(result)] == [
        (pytest.approx(100), 100),
        (pytest.approx(101), 0),
        (0, 0),
        (0, 0),
    ]


def test_segments_are_converged_compact_and_deterministic(spark, large_dir):
    buyers = to_pandas(queries.customer_segments(spark, large_dir)).sort_values(
        "customer_id"
    )
    points = np.log1p(
        buyers[["recency_days", "frequency", "revenue"]].astype(float).clip(lower=0)
    )
    points = ((points - points.mean()) / points.std(ddof=0)).to_numpy()
    centroids = np.array(
        [points[buyers.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == buyers.segment).mean() > 0.99
    assert squared_distances.min(axis=1).sum() < 0.32 * (points**2).sum()

    rerun = to_pandas(
        segments.segment_buyers(Warehouse(spark, large_dir).orders.repartition(5))
    )
    assert rerun.sort_values("customer_id").segment.tolist() == buyers.segment.tolist()


@pytest.mark.parametrize(
    "amounts", [["7"], ["7", "9"], ["100.00", "100.01", "100.02", "100.03", "90000"]]
)
def test_few_distinct_feature_vectors_get_one_segment_each(spark, amounts):
    orders = [
        ("o", f"{prefix}{a}", "2024-01-01", "completed", a)
        for a in amounts
        for prefix in "xyz"
    ]
    segmented = segments.segment_buyers(staged(spark, orders=orders).orders).orderBy(
        "revenue"
    )
    assert [row.segment for row in segmented.collect()] == sorted(
        3 * list(range(len(amounts)))
    )


def log_beta(a: float, b: float) -> float:
    return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)


def log_likelihood(lifetime_counts: Counter, alpha: float, beta: float) -> float:
    return sum(
        buyers
        * (log_beta(alpha + churned, beta + duration - 1) - log_beta(alpha, beta))
        for (duration, churned), buyers in lifetime_counts.items()
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_retention_fit_likelihood_matches_or_exceeds_grid_search(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    sql = """
        SELECT acquisition_channel, list(month) AS months, last_month
        FROM (SELECT *, 12 * year(order_date) + month(order_date) AS month,
                     max(month) OVER () AS last_month
              FROM dated_purchase_rows)
        JOIN dim_customer USING (customer_id)
        GROUP BY customer_id, acquisition_channel, last_month
    """
    lifetimes = defaultdict(Counter)
    for buyer in select(sql, data_dir):
        end = start = min(buyer["months"])
        while end + 1 in buyer["months"]:
            end += 1
        lifetimes[buyer["acquisition_channel"]][
            end - start + 1, end < buyer["last_month"]
        ] += 1

    fits = rows(queries.retention_curve_fit(spark, data_dir))
    assert {fit[0] for fit in fits} == lifetimes.keys()
    grid = np.geomspace(0.01, 1000, 90)
    for channel, buyers, churned, alpha, beta, likelihood, retention in fits:
        counts = lifetimes[channel]
        assert (buyers, churned) == (
            counts.total(),
            sum(n for key, n in counts.items() if key[1]),
        )
        assert 0.01 <= alpha <= 1000 and 0.01 <= beta <= 1000
        assert likelihood == pytest.approx(log_likelihood(counts, alpha, beta))
        assert (
            likelihood
            >= max(log_likelihood(counts, a, b) for a in grid for b in grid) - 1e-6
        )
        expected_12m_retention = math.exp(
            log_beta(alpha, beta + 12) - log_beta(alpha, beta)
        )
        assert retention == pytest.approx(expected_12m_retention)


def test_uplift_recovers_known_treatment_effect_under_confounding(spark):
    rng = random.Random(11)
    customers, events = [], []
    orders = [("last", "someone", "2025-01-01", "completed", "1")]
    for n in range(6_000):
        customer_id = f"c{n}"
        high_intent = rng.random() < 0.5
        referred = rng.random() < 0.5
        activated = rng.random() < 0.15 + 0.45 * high_intent + 0.25 * referred
        customers.append(
            (customer_id, "2024-02-01", "referral" if referred else "organic")
        )
        events += [("e", customer_id, "2024-01-20", "pricing_view")] * high_intent
        events += [
            (
                "e",
                customer_id,
                "2024-02-07" if activated else "2024-02-08",
                "activation",
            )
        ]
        if rng.random() < 0.1 + 0.4 * high_intent + 0.2 * referred + 0.1 * activated:
            orders.append(("o", customer_id, "2024-03-01", "completed", "50"))

    effects = uplift.estimate_activation_effects(
        *staged(spark, customers, orders, events)
    )
    overall = {
        row.outcome: row for row in effects.where("group_by = 'overall'").collect()
    }
    assert overall["conversion"].customers == 6_000
    assert overall["conversion"].raw_difference > 0.3
    assert (
        overall["conversion"].uplift_low
        < 0.1
        < overall["conversion"].uplift_high
        < 0.16
    )
    assert overall["revenue"].uplift_low < 5 < overall["revenue"].uplift_high < 8


def test_uplift_is_null_without_comparison_group(spark):
    data = staged(
        spark, [("c", "2024-01-01")], [("o", "c", "2025-01-01", "completed", "1")]
    )
    assert set(
        rows(uplift.estimate_activation_effects(*data), "customers", "uplift")
    ) == {(1, None)}


def test_history_aggregation_scales_partitions_with_input_size(spark, configure):
    configure(
        {"spark.sql.shuffle.partitions": "1", "spark.sql.adaptive.enabled": "false"}
    )
    ids = sorted(map(str, range(100)))
    data = staged(
        spark, customers=[(customer_id, "2024-01-01", "organic") for customer_id in ids]
    )
    events = spark.range(600_000).select(
        F.col("id").cast("string").alias("customer_id"),
        F.lit(AS_OF).alias("event_date"),
        F.lit("activation").alias("event_type"),
    )
    predicted = predictions.predict_customer_revenue(
        data.dimension, data.orders, events, AS_OF
    )
    assert sorted_rows(predicted) == [(customer_id, 0, 0) for customer_id in ids]
    assert len(predicted.inputFiles()) == 4
    assert spark.conf.get("spark.sql.shuffle.partitions") == "1"
