"""Reconciliation across sources and marts, and profiling of late-arriving data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meristem.definitions import SIGNUP
from meristem.functions.dates import month_label
from meristem.functions.measures import sum_money, coalesce_zero, safe_divide
from meristem.functions.text import fold_case, strip
from meristem.models.activity import (
    cohort_members,
    filter_identified_rows,
    purchases,
    touches,
)
from meristem.models.star import order_fact
from meristem.models.warehouse import StagedTables
from meristem.operators.rows import union_all
from meristem.quality.checks import find_orphan_keys
from meristem.sources.datasets import require_delivery_columns


def reconcile_revenue(dimension: DataFrame, orders: DataFrame) -> DataFrame:
    """Split each month's recognized revenue into what the channel mart includes and excludes.

    The channel mart excludes unknown customers and customers without a channel. The daily mart
    excludes undated purchases, which appear here in the row with a null month.
    """
    monthly_spend = (
        purchases(orders)
        .groupBy("customer_id", F.trunc("order_date", "month").alias("month"))
        .agg(F.sum("amount").alias("amount"))
    )
    customers = dimension.select(
        "customer_id", F.isnotnull("acquisition_channel").alias("has_channel")
    )
    has_channel = F.col("has_channel")
    amount = F.col("amount")
    return (
        monthly_spend.join(customers, "customer_id", "left")
        .groupBy("month")
        .agg(
            sum_money(amount).alias("recognized_revenue"),
            sum_money(F.when(has_channel.isNull(), amount)).alias(
                "unknown_customer_revenue"
            ),
            sum_money(F.when(~has_channel, amount)).alias("no_channel_revenue"),
            sum_money(F.when(has_channel, amount)).alias("channel_revenue"),
        )
        .select(month_label("month").alias("order_month"), "*")
        .drop("month")
    )


def reconcile_signups(
    dimension: DataFrame, orders: DataFrame, events: DataFrame
) -> DataFrame:
    """Return one row per customer and ``issue`` where orders or events contradict the signup.

    Comparisons with null are not reported as issues.
    """
    # Some value differs from the recorded one if and only if the min or the max does.
    signups = (
        events.where(F.col("event_type") == SIGNUP)
        .groupBy("customer_id")
        .agg(
            _min_max("event_date").alias("dates"), _min_max("channel").alias("channels")
        )
    )
    first_orders = orders.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date")
    )
    issues = {
        "no_signup_event": F.col("dates").isNull(),
        "date_differs": _any_differs("dates", "signup_date"),
        "channel_differs": _any_differs("channels", "acquisition_channel"),
        "order_before_signup": F.col("first_order_date") < F.col("signup_date"),
    }
    issue_labels = F.array(
        *(F.when(condition, issue) for issue, condition in issues.items())
    )
    return (
        filter_identified_rows(dimension)
        .join(signups, "customer_id", "left")
        .join(first_orders, "customer_id", "left")
        .select(
            "customer_id", F.explode(issue_labels).alias("issue"), "acquisition_channel"
        )
        .where("issue IS NOT NULL")
    )


def reconcile_channels(dimension: DataFrame, events: DataFrame) -> DataFrame:
    """Count customers by recorded acquisition channel and first-touch channel.

    ``first_touch_channel`` is null if there is no touch on or before the signup date. Same-day
    ties go to the channel that sorts first. ``share`` sums to 1 within each recorded channel.
    """
    first_touch = F.min(F.struct("event_date", "channel")).alias("touch")
    first_touch_channel = F.when(
        F.expr("touch.event_date <= signup_date"), F.col("touch.channel")
    )
    channel_total = F.sum("customers").over(Window.partitionBy("acquisition_channel"))
    return (
        cohort_members(dimension)
        .join(
            touches(events).groupBy("customer_id").agg(first_touch),
            "customer_id",
            "left",
        )
        .groupBy(
            "acquisition_channel", first_touch_channel.alias("first_touch_channel")
        )
        .agg(F.count("*").alias("customers"))
        .withColumn("share", safe_divide("customers", channel_total))
    )


def reconcile_order_versions(orders: DataFrame) -> DataFrame:
    """Summarize the revenue impact of orders with multiple versions, by first and final status.

    The marts sum every completed row. ``overstated_revenue`` is the excess over each order's
    final version, which is the only one kept in the upserted fact table.
    """
    require_delivery_columns(orders.columns, "row_no", "received_at")
    delay_days = F.datediff(
        F.max("received_at").cast("date"), F.min("received_at").cast("date")
    )
    revenue = F.col("recognized_revenue")
    overstated_revenue = sum_money(revenue) - coalesce_zero(F.max_by(revenue, "row_no"))
    return (
        order_fact(orders.where("order_id IS NOT NULL"))
        .groupBy("order_id")
        .agg(
            F.min_by("order_status", "row_no").alias("first_status"),
            F.max_by("order_status", "row_no").alias("final_status"),
            (F.count("*") - 1).alias("later_rows"),
            delay_days.alias("delay"),
            overstated_revenue.alias("overstated"),
        )
        .where("later_rows > 0")
        .groupBy("first_status", "final_status")
        .agg(
            F.count("*").alias("orders"),
            F.sum("later_rows").alias("later_rows"),
            F.avg("delay").alias("mean_days_to_final"),
            sum_money("overstated").alias("overstated_revenue"),
        )
    )


def suggest_customer_ids(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the orphan ids that match exactly one customer, ignoring case and padding.

    Ids are opaque, so none are corrected automatically; the source owner must confirm each match.
    """
    normalized_id = fold_case(strip(F.col("customer_id"))).alias("loose_id")
    candidates = (
        filter_identified_rows(customers)
        .select("customer_id", normalized_id)
        .groupBy("loose_id")
        .agg(_min_max("customer_id").alias("ids"))
        .where("ids.least = ids.greatest")
    )
    return (
        find_orphan_keys(facts, customers, "customer_id")
        .select("*", normalized_id)
        .join(candidates, "loose_id")
        .select(
            "customer_id",
            F.col("ids.least").alias("suggested_customer_id"),
            "row_count",
        )
    )


def arrival_lags(staged: StagedTables) -> DataFrame:
    """Count rows by source and arrival lag in days, with a cumulative share per source."""
    for df in staged:
        require_delivery_columns(df.columns, "received_at")
    lags = union_all(
        df.where(F.col(dataset.date).isNotNull()).select(
            F.lit(dataset.name).alias("dataset"),
            F.datediff(F.col("received_at").cast("date"), dataset.date).alias(
                "lag_days"
            ),
        )
        for dataset, df in staged.by_dataset().items()
    )
    window = Window.partitionBy("dataset")
    row_total = F.sum("row_count")
    share = safe_divide(
        row_total.over(window.orderBy("lag_days")), row_total.over(window)
    )
    counts = lags.groupBy("dataset", "lag_days").agg(F.count("*").alias("row_count"))
    return counts.withColumn("cumulative_share", share)


def _min_max(column: str) -> Column:
    return F.struct(F.min(column).alias("least"), F.max(column).alias("greatest"))


def _any_differs(min_max_col: str, expected_col: str) -> Column:
    bounds = F.col(min_max_col)
    expected = F.col(expected_col)
    return (bounds["least"] != expected) | (bounds["greatest"] != expected)
