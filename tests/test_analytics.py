"""Tests for analytics with no SQL equivalent and edge cases that random data rarely covers."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from meristem.analytics import (
    attribution,
    billing,
    markov,
    plan_changes,
    queries,
    retention,
    trends,
)
from tests.building import staged
from tests.comparing import (
    assert_matches_sql,
    assert_same_table,
    rows,
    select,
    sorted_rows,
)


def iterative_conversion_probability(
    paths: list[list], removed_channel: str | None
) -> float:
    transitions = Counter(step for path in paths for step in zip(path, path[1:]))
    outgoing_counts = Counter(state for path in paths for state in path[:-1])
    probs = defaultdict(float)
    for _ in range(3_000):
        prev_probs = probs | {True: 1.0, removed_channel: 0.0}
        probs = defaultdict(float)
        for (state, target), count in transitions.items():
            probs[state] += count / outgoing_counts[state] * prev_probs[target]
    return probs[()]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_removal_effects_match_iterative_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = """
        SELECT list(channel ORDER BY event_date, channel) AS channels, bought IS NOT NULL AS won
        FROM distinct_touches
        LEFT JOIN (SELECT customer_id, min(order_date) AS bought FROM purchase_rows GROUP BY 1)
            USING (customer_id)
        WHERE bought IS NULL OR event_date <= bought
        GROUP BY customer_id, bought
    """
    paths = [[(), *row["channels"], row["won"]] for row in select(sql, data_dir)]
    touches = Counter(channel for path in paths for channel in path[1:-1])
    base_prob = iterative_conversion_probability(paths, None)

    result = {
        row[0]: row[1:]
        for row in rows(queries.markov_channel_attribution(spark, data_dir))
    }
    assert result.keys() == touches.keys()
    for channel, metrics in result.items():
        removal_prob = iterative_conversion_probability(paths, channel)
        assert metrics == pytest.approx(
            (touches[channel], base_prob, removal_prob, 1 - removal_prob / base_prob)
        )


def test_removal_effect_is_null_without_conversions(spark):
    data = staged(spark, events=[("e", "c", "2024-01-01", "ad_view", "start")])
    assert rows(markov.removal_effects(data.orders, data.events)) == [
        ("start", 1, 0, 0, None)
    ]


def test_removal_effects_are_independent_of_tile_size(spark, monkeypatch, awkward_dir):
    expected = queries.markov_channel_attribution(spark, awkward_dir).toArrow()
    monkeypatch.setattr(markov, "_CHANNELS_PER_TILE", 2)
    assert_same_table(
        queries.markov_channel_attribution(spark, awkward_dir).toArrow(), expected
    )


def test_removal_effects_scale_to_thousands_of_channels(spark):
    # The paths form a cycle. A channel is reached from the start state or via upstream channels.
    # The probability halves with each extra hop, so the total is twice the direct probability.
    count = 2_100
    events = [
        ("e", f"c{n}", f"2024-01-0{step + 1}", "ad_view", f"{(n + step) % count}")
        for n in range(count)
        for step in range(2)
    ]
    orders = [("o", f"c{n}", "2024-01-03", "completed") for n in range(count)]
    effects = markov.removal_effects(*staged(spark, orders=orders, events=events)[1:])
    assert (
        rows(effects, "touches", "removal_effect")
        == [(2, pytest.approx(2 / count))] * count
    )


@pytest.mark.parametrize("slices", ["3", "40", "150"])
def test_plan_history_is_merged_across_partitions(
    spark, configure, awkward_dir, slices
):
    configure(
        {"spark.sql.shuffle.partitions": slices, "spark.sql.adaptive.enabled": "false"}
    )
    history = queries.customer_plan_history(spark, awkward_dir)
    assert_matches_sql(history, "customer_plan_history", awkward_dir)


def test_plan_version_can_span_multiple_partitions(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    plans = ["pro"] * 60 + [None] * 30 + ["pro"]
    start = datetime(2024, 1, 1)
    records = [
        ("c", None, None, None, p, start + timedelta(days=n))
        for n, p in enumerate(plans)
    ]
    changes = [start + timedelta(days=n) for n in (0, 60, 90)]
    assert sorted_rows(
        plan_changes.build_plan_history(staged(spark, records).customers)
    ) == [
        ("c", 1, "pro", changes[0], changes[1], False),
        ("c", 2, None, changes[1], changes[2], False),
        ("c", 3, "pro", changes[2], None, True),
    ]


def test_subscription_period_splits_when_gap_exceeds_45_days(spark):
    days = [date(2024, 1, 1) + timedelta(days=n) for n in (0, 45, 91)]
    orders = staged(
        spark, orders=[("o", "c", f"{day}", "completed", "2") for day in days]
    ).orders
    assert sorted_rows(retention.build_subscription_periods(orders)) == [
        ("c", 1, days[0], days[1], 2, 4),
        ("c", 2, days[2], days[2], 1, 2),
    ]


def test_attribution_uses_30_day_lookback_and_breaks_ties_by_latest_arrival(spark):
    early = datetime(2024, 1, 1, 9)
    late = datetime(2024, 1, 1, 9, 0, 0, 1)
    arrival_times = {"a": early, "c": late, "b": late}
    data = staged(
        spark,
        orders=[
            ("o", "c", day, "completed", "3") for day in ("2024-01-31", "2024-02-01")
        ],
        events=[
            ("e", "c", "2024-01-01", None, channel, ts)
            for channel, ts in arrival_times.items()
        ],
    )
    last_touch_df = attribution.attribute_last_touch(data.orders, data.events)
    assert sorted_rows(last_touch_df, "row_no", "touch_channel") == [
        (1, "b"),
        (2, None),
    ]
    assert sorted_rows(attribution.attribute_multi_touch(data.orders, data.events)) == [
        *(("2024-01", channel, 1 / 3, 1.0) for channel in "abc"),
        ("2024-02", None, 1.0, 3.0),
    ]


def test_conversion_path_ends_at_first_purchase_and_collapses_consecutive_duplicates(
    spark,
):
    touches = {
        "01-01": "old",
        "02-01": "ad",
        "02-02": "ad",
        "02-03": "mail",
        "02-04": "ad",
    }
    touches |= {"02-05": "late"}
    purchases = [("c", "2024-02-04"), ("c", "2024-02-09"), ("untouched", "2024-02-04")]
    data = staged(
        spark,
        orders=[
            ("o", customer_id, day, "completed", "3") for customer_id, day in purchases
        ],
        events=[
            ("e", "c", f"2024-{day}", None, channel) for day, channel in touches.items()
        ],
    )
    assert sorted_rows(
        attribution.compute_conversion_paths(data.orders, data.events)
    ) == [
        ("", 1, 0, 3),
        ("ad > mail > ad", 1, 4, 3),
    ]


def test_revenue_is_recognized_daily_until_deferred_balance_is_zero(spark):
    data = staged(spark, orders=[("o", "c", "2024-01-22", "completed", "90")])
    assert sorted_rows(billing.build_revenue_schedule(data.orders)) == [
        ("2024-01", 90, 30, 60),
        ("2024-02", 0, 60, 0),
    ]


def test_failed_payment_is_counted_only_after_recovery_window_closes(spark):
    history = [
        *[("quick", "01", "failed")] * 2,
        ("quick", "06", "completed"),
        ("slow", "01", "failed"),
        ("slow", "07", "completed"),
        ("recent", "03", "failed"),
    ]
    orders = [
        ("o", customer_id, f"2024-01-{day}", status)
        for customer_id, day, status in history
    ]
    recovery = billing.compute_payment_recovery(
        staged(spark, orders=orders).orders, within_days=5
    )
    assert rows(recovery) == [("2024-01", 2, 1, 0.5, 5)]


def test_value_at_threshold_is_not_an_anomaly(spark):
    # Mean 1 and standard deviation 2/3, so the threshold is exactly 3.
    baseline = [0] * 6 + [2] * 6 + [1] * 16
    series = [(n, n, 5) for n in baseline] + [(3, 4, 4)]
    mart = spark.createDataFrame(
        [(date(2024, 1, 1 + day), *counts) for day, counts in enumerate(series)],
        ["date", "new_customers", "activated_customers", "completed_orders"],
    ).withColumn("gross_revenue", F.expr("0.10"))
    assert sorted_rows(trends.detect_anomalies(mart), "measure", "direction") == [
        ("activated_customers", "high"),
        ("completed_orders", "low"),
    ]
