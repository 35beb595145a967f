"""Attribution of purchases to the marketing touches that preceded them.

To avoid joining orders to events, both are aggregated into a single timeline with one row per
customer and day, and the lookback is computed with a window function.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meristem.functions.dates import month_label
from meristem.functions.measures import sum_money, safe_divide
from meristem.models.activity import (
    dated_purchases,
    filter_identified_rows,
    purchases,
    touches,
)
from meristem.operators.rows import optional_columns, union_all
from meristem.operators.skew import salted_join
from meristem.sources.datasets import require_delivery_columns

LOOKBACK_DAYS = 30


def attribute_last_touch(
    orders: DataFrame, events: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return each purchase with the date and channel of the last touch in its lookback window.

    Same-day ties are broken by latest ``received_at``, then by channel in ascending order.
    """
    require_delivery_columns(events.columns, "received_at")
    # Subtracting from a fixed timestamp reverses the sort order, so min() picks the latest arrival.
    arrival_sort_key = F.expr("TIMESTAMP_NTZ '2000-01-01 00:00:00' - received_at")
    touch_rows = touches(events).select(
        "customer_id",
        F.col("event_date").alias("day"),
        F.struct(arrival_sort_key, "channel", "event_date").alias("touch"),
    )
    purchase_rows = dated_purchases(orders).select(
        "customer_id", F.col("order_date").alias("day"), F.lit(True).alias("bought")
    )
    timeline_window = Window.partitionBy("customer_id").orderBy("day")
    attributed_days = (
        union_all([touch_rows, purchase_rows])
        .groupBy("customer_id", "day")
        .agg(F.min("touch").alias("touch"), F.bool_or("bought").alias("bought"))
        .withColumn("touch", F.last("touch", ignorenulls=True).over(timeline_window))
        .where(
            F.col("bought") & (F.datediff("day", "touch.event_date") <= lookback_days)
        )
        .select(
            "customer_id",
            F.col("day").alias("order_date"),
            F.col("touch.event_date").alias("touch_date"),
            F.col("touch.channel").alias("touch_channel"),
        )
    )
    id_cols = optional_columns(orders, "row_no", "order_id")
    join_keys = ["customer_id", "order_date"]
    attributed = salted_join(
        purchases(orders), attributed_days, join_keys, "left", salt_by=id_cols
    )
    return attributed.select(
        *id_cols, "order_date", "amount", "touch_date", "touch_channel"
    )


def attribute_multi_touch(
    orders: DataFrame,
    events: DataFrame,
    half_life_days: float | None = None,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Split each purchase across the touches in its lookback window and sum by month and channel.

    Touches are deduplicated by day and channel. Attribution is linear by default, or time-decayed
    if ``half_life_days`` is set. Purchases without touches are attributed to the null channel.
    """
    timeline_window = Window.partitionBy("customer_id").orderBy(F.unix_date("day"))
    touch_day = F.when(F.array_size("channels") > 0, F.struct("day", "channels"))
    recent_touches = F.collect_list(touch_day).over(
        timeline_window.rangeBetween(-lookback_days, 0)
    )

    def compute_weight(touch: Column) -> Column:
        if half_life_days is None:
            return F.lit(1.0)
        return F.pow(0.5, F.datediff("day", touch["day"]) / half_life_days)

    total_weight = F.aggregate(
        "recent",
        F.lit(0.0),
        lambda acc, x: acc + compute_weight(x) * F.array_size(x["channels"]),
    )
    share = F.coalesce(
        safe_divide(compute_weight(F.col("touched")), "total_weight"), F.lit(1.0)
    )
    return (
        build_customer_timelines(orders, events)
        .withColumn("recent", recent_touches)
        .where("purchases > 0")
        .withColumns(
            {"total_weight": total_weight, "revenue": F.col("revenue").cast("double")}
        )
        .withColumn("touched", F.explode_outer("recent"))
        .withColumn("channel", F.explode_outer("touched.channels"))
        .groupBy(F.trunc("day", "month").alias("order_month"), "channel")
        .agg(
            F.sum(share * F.col("purchases")).alias("attributed_orders"),
            F.sum(share * F.col("revenue")).alias("attributed_revenue"),
        )
        .withColumn("order_month", month_label("order_month"))
    )


def compute_conversion_paths(
    orders: DataFrame, events: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Aggregate buyers and revenue by the channel ``path`` that led to their first purchase.

    A path lists the touches in the lookback window, ordered by day and channel, for example
    ``organic > email``. Consecutive duplicate channels are collapsed, and buyers without touches
    have an empty path.
    """
    touch_days = F.sort_array(F.collect_list(F.struct("day", "channels")))
    steps = F.col("steps")
    collapsed_steps = F.filter(
        steps, lambda channel, i: ~channel.eqNullSafe(F.get(steps, i - 1))
    )
    return (
        filter_identified_rows(build_customer_timelines(orders, events))
        .withColumn("days_before", F.datediff(first_purchase_day(), "day"))
        .where(F.col("days_before").between(0, lookback_days))
        .groupBy("customer_id")
        .agg(
            F.flatten(touch_days["channels"]).alias("steps"),
            F.sum("revenue").alias("revenue"),
        )
        .groupBy(F.array_join(collapsed_steps, " > ").alias("path"))
        .agg(
            F.count("*").alias("buyers"),
            F.avg(F.array_size(steps)).alias("mean_touches"),
            sum_money("revenue").alias("first_day_revenue"),
        )
    )


def first_purchase_day() -> Column:
    """Return the customer's first purchase date, or null, per :func:`build_customer_timelines` row."""
    purchase_day = F.when(F.col("purchases") > 0, F.col("day"))
    return F.min(purchase_day).over(Window.partitionBy("customer_id"))


def build_customer_timelines(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Aggregate sorted touch ``channels``, ``purchases`` and ``revenue`` by customer and ``day``.

    Purchases with a null customer ID form a separate timeline with no touches.
    """
    touch_rows = touches(events).selectExpr(
        "customer_id", "event_date AS day", "channel"
    )
    purchase_rows = purchases(orders).selectExpr(
        "customer_id", "order_date AS day", "amount"
    )
    return (
        union_all([touch_rows, purchase_rows.where("day IS NOT NULL")])
        .groupBy("customer_id", "day")
        .agg(
            F.sort_array(F.collect_set("channel")).alias("channels"),
            F.count_if(F.isnull("channel")).alias("purchases"),
            sum_money("amount").alias("revenue"),
        )
    )
