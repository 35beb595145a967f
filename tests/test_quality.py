"""Test the data quality checks, their exception-raising variants and the quality gate."""

from datetime import date

import pytest

from meristem.quality import checks, drift, gate, reconciliation
from meristem.quality.checks import DataQualityError
from tests.building import staged
from tests.comparing import rows


def test_unique_check_allows_at_most_one_null_key(spark):
    checks.require_unique(
        staged(spark, [("a",), ("A",), (None,)]).customers, "customer_id"
    )
    with pytest.raises(DataQualityError, match="key customer_id repeats"):
        checks.require_unique(
            staged(spark, [(None,), (None,)]).customers, "customer_id"
        )


def test_not_null_check_reports_all_failing_columns_in_given_order(spark):
    df = spark.sql("SELECT '' AS blank, STRING(NULL) AS b, DOUBLE('NaN') AS `a.x`")
    checks.require_not_null(df, ["blank"])
    checks.require_not_null(df, [])
    with pytest.raises(DataQualityError, match=r"nulls in b, a\.x$"):
        checks.require_not_null(df, ["b", "blank", "a.x"])


def test_non_negative_check_allows_zero_and_null(spark):
    orders = staged(
        spark, orders=[("o", "c", None, None, a) for a in ("0", None, "-0.01")]
    ).orders
    checks.require_non_negative(orders.where("row_no < 3"), "amount")
    with pytest.raises(DataQualityError, match="amount is below zero"):
        checks.require_non_negative(orders, "amount")


@pytest.mark.parametrize("orphan", ["A", "a ", None])
def test_referential_integrity_requires_exact_key_match(spark, orphan):
    data = staged(
        spark, customers=[("a",), (None,)], events=[("e1", "a"), ("e2", orphan)]
    )
    checks.require_referential_integrity(
        data.events.where("event_id = 'e1'"), data.customers, "customer_id"
    )
    with pytest.raises(DataQualityError, match="customer_id has no parent"):
        checks.require_referential_integrity(data.events, data.customers, "customer_id")


def test_accepted_values_check_allows_null_and_rejects_unknown_value(spark):
    statuses = ["Completed", None, "complete"]
    orders = staged(
        spark, orders=[("o", "c", None, status) for status in statuses]
    ).orders
    accepted = {"order_status": ["completed"]}
    checks.require_accepted_values(orders.where("row_no < 3"), accepted)
    with pytest.raises(DataQualityError, match="order_status.*'complete'"):
        checks.require_accepted_values(orders, accepted)


def test_category_drift_is_total_variation_distance_between_months(spark):
    plans = {"2024-01": "aabb", "2024-02": "ab", "2024-03": "accc", "2024-05": "d"}
    records = [
        ("c", f"{month}-01", None, None, plan)
        for month in plans
        for plan in plans[month]
    ]
    monthly_drift = drift.category_drift(
        staged(spark, records).customers, "signup_date", ["plan"]
    )
    assert rows(monthly_drift.orderBy("month"), "month", "drift", "rising_value") == [
        ("2024-02", 0, None),
        ("2024-03", 0.75, "c"),
    ]


def test_quality_gate_reports_all_failures_and_raises_on_first(spark):
    data = staged(
        spark,
        customers=[("a", None)],
        orders=[("o1", "stranger", None, "cancelled", "-1")],
        events=[("e1",), ("e1",), ("e1",)],
    )
    report = gate.publishing_report(*data)
    assert rows(
        report.where("NOT passed"), "check_name", "violations", "stops_run"
    ) == [
        ("event_id_unique", 2, True),
        ("signup_date_not_null", 1, False),
        ("amount_non_negative", 1, False),
    ]
    with pytest.raises(gate.GateFailure, match="event_id_unique failed for 2 rows"):
        gate.enforce(report)


def test_quality_gate_allows_orphan_records(spark):
    gate.enforce(gate.publishing_report(*staged(spark, orders=[("o1", "stranger")])))


def test_detects_daily_null_spike_above_baseline(spark):
    orders = [
        (
            "o",
            "c",
            f"2024-01-{day:02}",
            "completed",
            None if day == 9 or n == 0 else "1",
        )
        for day in range(1, 29)
        for n in range(20)
    ]
    data = staged(spark, orders=orders)
    spikes = checks.find_null_spikes(data.orders, "order_date", ["order_id", "amount"])
    assert rows(spikes, "date", "column_name", "null_rows") == [
        (date(2024, 1, 9), "amount", 20)
    ]


def test_suggests_customer_id_only_for_unambiguous_match(spark):
    data = staged(
        spark,
        customers=[("ann",), ("ann",), ("bo",), ("Bo",)],
        orders=[
            ("o", customer_id)
            for customer_id in (" ANN", " ANN", "ann", "BO", "cy", None)
        ],
    )
    suggestions = reconciliation.suggest_customer_ids(data.orders, data.customers)
    assert rows(suggestions) == [(" ANN", "ann", 2)]
