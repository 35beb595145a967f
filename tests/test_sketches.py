"""Tests that approximate aggregates stay within their error bounds."""

from collections import defaultdict
from itertools import combinations

import pytest

from meristem.analytics import queries, sketches
from meristem.sources.stored import KeyedTable
from tests.building import staged
from tests.comparing import rows, select


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_active_customer_estimates_are_within_five_percent(spark, data_dir, tmp_path):
    sql = """
        SELECT date + CAST(shift AS INTEGER) AS last_day, days, count(DISTINCT customer_id) AS n
        FROM (SELECT *, unnest(range(days)) AS shift
              FROM (SELECT *, unnest([1, 7, 30]) AS days FROM active_days))
        GROUP BY last_day, days
    """
    exact_counts = {
        (row["last_day"], row["days"]): row["n"] for row in select(sql, data_dir)
    }
    active_days = [day for day, window_days in exact_counts if window_days == 1]

    estimates = rows(queries.approx_active_customers(spark, data_dir, str(tmp_path)))
    assert len(estimates) == 3 * ((max(active_days) - min(active_days)).days + 1)
    for day, window_days, estimate in estimates:
        expected = exact_counts.get((day, window_days), 0)
        assert abs(estimate - expected) <= 0.05 * expected
    sketch_rows = (
        KeyedTable(spark, f"{tmp_path}/activity_sketches", ["date"]).read().collect()
    )
    assert len(sketch_rows) == len(active_days)
    assert max(len(row.sketch) for row in sketch_rows) < 17_000


def test_upsert_merges_sketches_from_overlapping_batches(spark, tmp_path):
    for customer_ids in ("ab", "bc", "bc"):
        data = staged(spark, events=[("e", cid, "2024-01-01") for cid in customer_ids])
        daily_df = sketches.build_daily_activity_sketches(data.orders, data.events)
        merged_df = sketches.upsert_sketches(daily_df, str(tmp_path))
    assert rows(
        sketches.estimate_active_customers(merged_df, [1]), "active_estimate"
    ) == [(3,)]


def test_order_value_quantile_rank_error_is_within_one_percent(spark, data_dir):
    sql = """
        SELECT acquisition_channel, order_month, list(amount) AS amounts
        FROM purchase_rows LEFT JOIN dim_customer USING (customer_id)
        WHERE order_date IS NOT NULL AND amount IS NOT NULL
        GROUP BY ALL
    """
    exact_rows = select(sql, data_dir)
    groups = {
        (row["acquisition_channel"], row["order_month"]): row["amounts"]
        for row in exact_rows
    }
    estimates = rows(queries.approx_order_value_quantiles(spark, data_dir))
    assert len(estimates) == 3 * len(groups)
    for channel, month, percentile, purchases, estimate in estimates:
        amounts = groups[channel, month]
        assert purchases == len(amounts)
        assert estimate in amounts
        assert (
            100 * sum(amount < estimate for amount in amounts)
            <= (percentile + 1) * purchases
        )
        assert (
            100 * sum(amount <= estimate for amount in amounts)
            >= (percentile - 1) * purchases
        )


def test_quantiles_preserve_decimal_precision_of_max_amount(spark):
    amount = "9" * 16 + ".99"
    data = staged(spark, orders=[("o", "c", "2024-01-01", "completed", amount)])
    quantiles_df = sketches.estimate_order_value_quantiles(data.customers, data.orders)
    assert {str(row.amount_estimate) for row in quantiles_df.collect()} == {amount}


def test_heavy_hitters_have_full_recall_and_bounded_error(spark, data_dir):
    sql = "SELECT customer_id, count(customer_id) AS n FROM stg_marketing_events GROUP BY 1"
    exact_counts = {row["customer_id"]: row["n"] for row in select(sql, data_dir)}
    total = sum(exact_counts.values())
    estimates = dict(rows(queries.approx_heavy_customers(spark, data_dir)))
    assert estimates.keys() >= {
        cid for cid, n in exact_counts.items() if n >= 0.002 * total
    }
    for customer_id, estimate in estimates.items():
        assert 0 <= estimate - exact_counts[customer_id] <= 0.00022 * total
        assert exact_counts[customer_id] >= 0.001 * total


def test_channel_overlap_error_is_within_five_percent_of_union_size(spark, data_dir):
    audiences = defaultdict(set)
    sql = "SELECT * FROM stg_marketing_events WHERE customer_id IS NOT NULL AND channel <> ''"
    for row in select(f"SELECT DISTINCT channel, customer_id FROM ({sql})", data_dir):
        audiences[row["channel"]].add(row["customer_id"])
    estimates = sorted(rows(queries.approx_channel_overlap(spark, data_dir)))
    assert [row[:2] for row in estimates] == list(combinations(sorted(audiences), 2))
    for a, b, union_estimate, intersection_estimate in estimates:
        union_size = len(audiences[a] | audiences[b])
        assert abs(union_estimate - union_size) <= 0.05 * union_size
        assert (
            abs(intersection_estimate - len(audiences[a] & audiences[b]))
            <= 0.05 * union_size
        )
        assert 0 <= intersection_estimate <= union_estimate
