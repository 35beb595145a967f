"""Test the marts on small datasets with hand-computed expected results."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from meristem.marts import (
    active_customers,
    channels,
    growth,
    queries,
    repeat_purchase,
    views,
)
from meristem.quality.queries import revenue_reconciliation
from tests.building import staged
from tests.comparing import rows


@pytest.fixture(scope="module")
def shop(spark):
    return staged(
        spark,
        customers=[
            ("ann", "2024-01-01", "organic"),
            ("bob", "2024-01-02", "referral"),
            ("cy", None, None),
            ("dee", "2024-01-02", "paid_search"),
        ],
        orders=[
            ("o1", "bob", "2024-01-01 08:00:00", "completed", "10"),
            ("o1", "bob", "2024-01-01 21:00:00", "completed", "10"),
            ("o2", "ann", "2024-01-02", "completed", None),
            ("o3", "stranger", "2024-01-01", "completed", "4"),
            ("o4", "ann", "2024-01-04", "cancelled", "99"),
            ("o5", "cy", None, "completed", "7"),
        ],
        events=[
            ("e1", "ann", "2024-01-01", "activation"),
            ("e2", "stranger", "2024-01-01", "activation"),
        ],
    )


def test_daily_mart_fills_date_gaps_and_computes_ratios_after_zero_fill(shop):
    assert rows(growth.daily_growth(shop)) == [
        (date(2024, 1, 1), 1, 2, 2, 24, 2.0, 12.0),
        (date(2024, 1, 2), 2, 0, 1, 0, 0.0, 0.0),
        (date(2024, 1, 3), 0, 0, 0, 0, None, None),
        (date(2024, 1, 4), 0, 0, 0, 0, None, None),
    ]


def test_sql_daily_mart_skips_date_gaps_and_computes_ratios_before_zero_fill(
    spark, shop
):
    assert rows(views.observed_daily_growth(shop)) == [
        (date(2024, 1, 1), 1, 2, 2, 24, 2.0, 12.0),
        (date(2024, 1, 2), 2, 0, 1, 0, None, None),
        (date(2024, 1, 4), 0, 0, 0, 0, None, None),
        (None, 0, 0, 0, 0, None, None),
    ]
    assert spark.sql("SELECT * FROM stg_marketing_events").count() == 2


def test_channel_mart_keeps_channels_without_orders_and_excludes_orphans(shop):
    assert rows(channels.channel_performance(shop.dimension, shop.orders)) == [
        ("referral", 1, 1, 20, 1, 1.0, 20.0),
        ("organic", 1, 1, 0, 1, 1.0, 0.0),
        ("paid_search", 1, 0, 0, 0, 0.0, 0.0),
    ]


def test_duplicate_order_id_within_channel_counts_once(spark):
    data = staged(
        spark,
        customers=[("a", None, "organic"), ("b", None, "organic")],
        orders=[("o1", customer_id, None, "completed", "1") for customer_id in "ab"],
    )
    mart = channels.channel_performance(data.customers, data.orders)
    assert rows(mart, "completed_orders", "purchasing_customers") == [(1, 2)]


def test_unique_order_ids_option_matches_default_aggregation(shop):
    orders = shop.orders.withColumn("order_id", F.nullif("row_no", F.lit(2)))
    per_buyer = channels.channel_performance(
        shop.dimension, orders, unique_order_ids=True
    )
    per_order = channels.channel_performance(shop.dimension, orders)
    assert per_buyer.dtypes == per_order.dtypes
    assert rows(per_buyer) == rows(per_order)


def test_duplicate_order_row_counts_as_repeat_purchase(shop):
    assert rows(repeat_purchase.repeat_purchase_rates(shop.customers, shop.orders)) == [
        ("2024-01", 3, 2, 1, 2 / 3, 0.5),
        (None, 1, 1, 0, 1.0, 0.0),
    ]


@pytest.mark.parametrize(
    ("days", "counts"), [(1, [3, 1, 0, 0]), (2, [3, 3, 1, 0]), (9, [3] * 4)]
)
def test_active_customers_are_counted_over_trailing_window(shop, days, counts):
    active = active_customers.trailing_active_customers(shop, days).orderBy("date")
    assert [row.active_customers for row in active.collect()] == counts


def test_integer_and_string_customer_ids_give_same_result(spark):
    data = staged(
        spark, [("1", "2024-01-01")], [("5", "1", "2024-01-01", "completed", "3")]
    )
    int_data = type(data)(
        *(df.withColumn("customer_id", df.customer_id.cast("int")) for df in data)
    )
    assert rows(growth.daily_growth(int_data)) == rows(growth.daily_growth(data))


def test_revenue_reconciles_across_marts(spark, sample_dir):
    def sum_column(query, column, condition="true"):
        return query(spark, sample_dir).where(condition).agg(F.sum(column)).first()[0]

    daily = sum_column(queries.mart_daily_growth, "gross_revenue")
    assert daily == sum_column(
        revenue_reconciliation, "recognized_revenue", "order_month IS NOT NULL"
    )
    assert daily == sum_column(
        queries.growth_by_period, "gross_revenue", "grain = 'quarter'"
    )
    by_channel = sum_column(queries.mart_channel_performance, "revenue")
    assert by_channel == sum_column(revenue_reconciliation, "channel_revenue")
