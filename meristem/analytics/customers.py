"""Customer-level analytics: profiles, rankings and scores."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meristem.definitions import ACTIVATION, COMPLETED, REFUNDED
from meristem.functions.dates import month_label
from meristem.functions.measures import to_money, sum_money, coalesce_zero, safe_divide
from meristem.models.activity import (
    buyer_totals,
    dated_purchases,
    filter_identified_rows,
    monthly_spend,
)
from meristem.operators.calendar import global_window_agg
from meristem.operators.ranking import count_below
from meristem.sources.folders import materialize


def build_customer_profiles(
    dim_customers: DataFrame, orders: DataFrame, events: DataFrame
) -> DataFrame:
    """Build one wide row per customer with their order and marketing activity."""
    return (
        filter_identified_rows(dim_customers)
        .join(_aggregate_order_activity(orders), "customer_id", "left")
        .join(_aggregate_event_activity(events), "customer_id", "left")
        .join(_get_main_channels(events), "customer_id", "left")
        .select(
            "customer_id",
            "signup_date",
            "acquisition_channel",
            "plan",
            coalesce_zero("completed_orders").alias("completed_orders"),
            coalesce_zero("refunded_orders").alias("refunded_orders"),
            to_money("revenue").alias("revenue"),
            "last_order_date",
            coalesce_zero("events").alias("events"),
            "first_activation_date",
            "last_event_date",
            "main_channel",
        )
    )


def get_top_customers(
    dim_customers: DataFrame, orders: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top buyers by revenue per acquisition channel and month, with their revenue share.

    Group totals are aggregated separately so that Spark can limit each partition to its top rows
    before the ranking shuffle.
    """
    channels = dim_customers.select("customer_id", "acquisition_channel").dropna()
    buyers = monthly_spend(orders).join(channels, "customer_id")
    group_keys = ["acquisition_channel", "month"]
    rank_window = Window.partitionBy(*group_keys).orderBy(
        F.desc("revenue"), "customer_id"
    )
    return (
        buyers.withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .join(
            buyers.groupBy(*group_keys).agg(F.sum("revenue").alias("group_revenue")),
            group_keys,
        )
        .select(
            "acquisition_channel",
            month_label("month").alias("order_month"),
            "place",
            "customer_id",
            "revenue",
            safe_divide("revenue", "group_revenue").alias("revenue_share"),
        )
    )


def compute_revenue_concentration(
    orders: DataFrame, num_buckets: int = 100
) -> DataFrame:
    """Compute cumulative revenue share over equal-sized buckets of buyers, highest revenue first.

    Buyers tied on revenue occupy a range of ranks, which is split across the buckets it spans.
    """
    # Ranks are 0-based. Bucket b covers ranks from ceil((b - 1) * n / num_buckets) up to the
    # start of the next bucket.
    rank_ranges = count_below(buyer_totals(orders), "revenue").selectExpr(
        "revenue",
        "population",
        "population - below - ties AS start",
        "population - below AS stop",
    )
    spanned_buckets = F.sequence(
        F.expr(f"{num_buckets} * start DIV population + 1"),
        F.expr(f"{num_buckets} * (stop - 1) DIV population + 1"),
    )
    bucket_start = F.expr(
        f"((bucket - 1) * population + {num_buckets - 1}) DIV {num_buckets}"
    )
    bucket_stop = F.expr(f"(bucket * population + {num_buckets - 1}) DIV {num_buckets}")
    revenue = F.sum("revenue")
    return (
        rank_ranges.withColumn("bucket", F.explode(spanned_buckets))
        .withColumn(
            "buyers", F.least("stop", bucket_stop) - F.greatest("start", bucket_start)
        )
        .where("buyers > 0")
        .groupBy(F.col("bucket").cast("int").alias("bucket"))
        .agg(
            F.sum("buyers").alias("customers"),
            sum_money(F.col("revenue") * F.col("buyers")).alias("revenue"),
        )
        .withColumn(
            "cumulative_share",
            safe_divide(
                revenue.over(Window.orderBy("bucket")), global_window_agg(revenue)
            ),
        )
    )


def compute_rfm_metrics(orders: DataFrame) -> DataFrame:
    """Compute recency, frequency (distinct orders) and revenue for each buyer.

    Recency is measured in days before the latest purchase in the data. The totals are materialized
    to scratch storage because every consumer scans them several times.
    """
    totals = (
        dated_purchases(orders)
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order_date"),
            F.count_distinct("order_id").alias("frequency"),
            sum_money("amount").alias("revenue"),
        )
    )
    buyers = materialize(totals, "buyers")
    recency = F.datediff(
        buyers.select(F.max("last_order_date")).scalar(), "last_order_date"
    )
    return buyers.select(
        "customer_id", recency.alias("recency_days"), "frequency", "revenue"
    )


def compute_rfm_scores(orders: DataFrame, num_levels: int = 5) -> DataFrame:
    """Score each buyer from 1 to ``num_levels`` by the exact share of buyers ranked strictly lower.

    Ranks are reduced to a minimum threshold per score, which avoids joining them back to buyers.
    """
    buyers = compute_rfm_metrics(orders)
    metrics = {
        "recency_score": to_money(-F.col("recency_days")),
        "frequency_score": to_money("frequency"),
        "revenue_score": to_money("revenue"),
    }
    unpivoted = buyers.withColumns(metrics).unpivot([], list(metrics), "name", "merit")
    thresholds = (
        count_below(unpivoted, "merit", by=["name"])
        .groupBy(
            "name", F.expr(f"{num_levels} * below DIV population + 1").alias("score")
        )
        .agg(F.min("merit").alias("least"))
        .collect()
    )
    scores = {name: F.lit(1) for name in metrics}
    for name, score, threshold in sorted(thresholds):
        scores[name] = F.when(metrics[name] >= threshold, score).otherwise(scores[name])
    return buyers.withColumns(scores)


def _aggregate_order_activity(orders: DataFrame) -> DataFrame:
    is_completed = F.col("order_status") == COMPLETED
    has_id = F.col("order_id").isNotNull()
    return (
        orders.where(F.col("order_status").isin(COMPLETED, REFUNDED))
        .groupBy("customer_id", "order_id", "order_status")
        .agg(F.sum("amount").alias("amount"), F.max("order_date").alias("order_date"))
        .groupBy("customer_id")
        .agg(
            F.count_if(has_id & is_completed).alias("completed_orders"),
            F.count_if(has_id & ~is_completed).alias("refunded_orders"),
            F.sum(F.when(is_completed, F.col("amount"))).alias("revenue"),
            F.max(F.when(is_completed, F.col("order_date"))).alias("last_order_date"),
        )
    )


def _aggregate_event_activity(events: DataFrame) -> DataFrame:
    activation_date = F.when(F.col("event_type") == ACTIVATION, F.col("event_date"))
    return events.groupBy("customer_id").agg(
        F.count_distinct("event_id").alias("events"),
        F.min(activation_date).alias("first_activation_date"),
        F.max("event_date").alias("last_event_date"),
    )


def _get_main_channels(events: DataFrame) -> DataFrame:
    most_frequent_channel = F.min_by("channel", F.struct(-F.col("count"), "channel"))
    channel_counts = (
        events.where("channel IS NOT NULL").groupBy("customer_id", "channel").count()
    )
    return channel_counts.groupBy("customer_id").agg(
        most_frequent_channel.alias("main_channel")
    )
