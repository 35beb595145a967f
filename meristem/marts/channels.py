"""Customers, conversion and revenue by acquisition channel and other customer segments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meristem.functions.measures import sum_money, coalesce_zero, safe_divide
from meristem.models.activity import buyer_totals, filter_identified_rows, purchases
from meristem.operators.rows import union_all
from meristem.operators.skew import Grouping, with_group_values

SEGMENTS = ("acquisition_channel", "country", "plan")


def channel_performance(
    dim_customers: DataFrame, orders: DataFrame, unique_order_ids: bool = False
) -> DataFrame:
    """Return one row per acquisition channel, sorted by revenue descending.

    ``dim_customers`` must have one row per customer. Channels without sales are zero-filled.
    Orders from unknown customers or customers without a channel are excluded.

    Set ``unique_order_ids`` for orders that have passed the publishing quality gate. Their counts
    are additive across customers, so the shuffle needs one row per buyer instead of one per order.
    """
    customers = dim_customers.select("customer_id", "acquisition_channel").where(
        "acquisition_channel IS NOT NULL"
    )
    if unique_order_ids:
        channels = _segment_totals(customers, orders, ["acquisition_channel"])
    else:
        channels = _aggregate_distinct_orders(customers, orders)
    return _with_rates(channels).orderBy(F.desc("revenue"), "acquisition_channel")


def segment_subtotals(dim_customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Build a cube of conversion and revenue over channel, country and plan.

    ``rolled_up`` is the grouping ID bitmask (channel = 4, country = 2, plan = 1), which
    distinguishes subtotals from actual nulls. Customers are pre-aggregated so that the cube
    expands segment rows rather than customer rows.
    """
    cube = (
        _segment_totals(filter_identified_rows(dim_customers), orders, SEGMENTS)
        .cube(*SEGMENTS)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("customers").alias("customers"),
            F.sum("purchasing_customers").alias("purchasing_customers"),
            sum_money("revenue").alias("revenue"),
        )
    )
    return _with_rates(
        cube.select(
            "rolled_up", *SEGMENTS, "customers", "purchasing_customers", "revenue"
        )
    )


def _segment_totals(
    customers: DataFrame, orders: DataFrame, segment_cols: Sequence[str]
) -> DataFrame:
    return (
        customers.join(buyer_totals(orders), "customer_id", "left")
        .groupBy(*segment_cols)
        .agg(
            F.count("customer_id").alias("customers"),
            coalesce_zero(F.sum("purchases_with_id")).alias("completed_orders"),
            sum_money("revenue").alias("revenue"),
            F.count("purchases").alias("purchasing_customers"),
        )
    )


def _aggregate_distinct_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate channel totals, counting distinct order IDs.

    An order ID can appear under several customers, so each order row needs its channel attached.
    A single shuffle of customers and purchases does this and also flags purchasing customers.
    """
    completed_orders = filter_identified_rows(purchases(orders)).select(
        "customer_id", "order_id", "amount"
    )
    is_customer = F.col("acquisition_channel").isNotNull()
    customer_aggs = Grouping(
        {"channel": F.max("acquisition_channel"), "buys": F.bool_or(~is_customer)}
    )
    return (
        with_group_values(
            union_all([customers, completed_orders]),
            "customer_id",
            customer_aggs,
            crowding=completed_orders,
        )
        .where("channel IS NOT NULL")
        .groupBy("channel")
        .agg(
            F.count_if(is_customer & F.isnotnull("customer_id")).alias("customers"),
            F.count_distinct("order_id").alias("completed_orders"),
            sum_money("amount").alias("revenue"),
            F.count_if(is_customer & F.col("buys")).alias("purchasing_customers"),
        )
        .withColumnRenamed("channel", "acquisition_channel")
    )


def _with_rates(segments: DataFrame) -> DataFrame:
    return segments.withColumns(
        {
            "customer_conversion_rate": safe_divide(
                "purchasing_customers", "customers"
            ),
            "revenue_per_customer": safe_divide("revenue", "customers"),
        }
    )
