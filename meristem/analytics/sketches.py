"""Approximate aggregations that shuffle bounded-size, mergeable sketches instead of raw IDs."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meristem.functions.dates import month_label
from meristem.functions.measures import MONEY
from meristem.models.activity import activity, filter_identified_rows, purchases
from meristem.operators.calendar import fill_gaps, global_window_agg
from meristem.operators.frequent import frequent_values, merge_group
from meristem.operators.skew import salted_join
from meristem.sources.stored import KeyedTable

# 2**14 registers or entries give distinct counts a standard error of about 0.8%.
_DISTINCT_PRECISION = 14
# A KLL sketch of this size has a rank error of about 0.3 percentage points.
_QUANTILE_PRECISION = 1024


def build_daily_activity_sketches(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of active customers per ``date``, at most 16 KB each."""
    # Hash the ID first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), _DISTINCT_PRECISION)
    return (
        activity(orders, events)
        .select("*", merge_group())
        .groupBy("date", "merge_group")
        .agg(sketch.alias("sketch"))
        .groupBy("date")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
    )


def upsert_sketches(sketches: DataFrame, store_dir: str) -> DataFrame:
    """Merge daily sketches into the stored table by date and return the full table.

    Sketch union is idempotent, so batches may overlap or be replayed.
    """
    table = KeyedTable(
        sketches.sparkSession, f"{store_dir}/activity_sketches", ["date"]
    )
    union_agg = F.hll_union_agg("sketch").alias("sketch")
    table.merge(
        sketches, uuid.uuid4().hex, lambda df: df.groupBy("date").agg(union_agg)
    )
    return table.read()


def estimate_active_customers(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate rolling active customer counts per date and window size from daily sketches."""
    last_covered_date = F.least(
        F.date_add("date", F.col("window_days") - 1), "last_date"
    )
    estimates = (
        sketches.withColumn("last_date", global_window_agg(F.max("date")))
        .withColumn("window_days", F.explode(F.lit(list(window_days))))
        .withColumn("date", F.explode(F.sequence("date", last_covered_date)))
        .groupBy("date", "window_days")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active_estimate"))
    )
    return (
        fill_gaps(estimates, "date", by=["window_days"])
        .fillna(0)
        .select(*estimates.columns)
    )


def estimate_order_value_quantiles(
    customer_dim: DataFrame,
    orders: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Estimate purchase amount percentiles per acquisition channel and month.

    The sketch stores integer cents, so every estimate is an amount present in the data.
    """
    valid_purchases = purchases(orders).where(
        "order_date IS NOT NULL AND amount IS NOT NULL"
    )
    cents = (F.col("amount") * 100).cast("bigint")
    estimates = [
        F.struct(
            F.lit(percentile).alias("percent"),
            "purchases",
            (
                F.kll_sketch_get_quantile_bigint("sketch", F.lit(percentile / 100))
                * F.expr("0.01")
            )
            .cast(MONEY)
            .alias("amount_estimate"),
        )
        for percentile in percentiles
    ]
    channels = customer_dim.select("customer_id", "acquisition_channel")
    return (
        salted_join(
            valid_purchases,
            channels,
            ["customer_id"],
            "left",
            salt_by=["order_date", "amount"],
        )
        .select("*", F.trunc("order_date", "month").alias("month"), merge_group())
        .groupBy("acquisition_channel", "month", "merge_group")
        .agg(
            F.count("*").alias("purchases"),
            F.kll_sketch_agg_bigint(cents, _QUANTILE_PRECISION).alias("sketch"),
        )
        .groupBy("acquisition_channel", "month")
        .agg(
            F.sum("purchases").alias("purchases"),
            F.kll_merge_agg_bigint("sketch", _QUANTILE_PRECISION).alias("sketch"),
        )
        .select(
            "acquisition_channel",
            month_label("month").alias("order_month"),
            F.inline(F.array(*estimates)),
        )
    )


def find_heavy_hitters(events: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the accounts with at least ``min_share`` of the event rows.

    Estimates never undercount, and overcount by at most 0.022% of all rows. There are no false
    negatives, but accounts just below the threshold may be false positives.
    """
    heavy_hitters = frequent_values(
        filter_identified_rows(events), F.col("customer_id"), min_share
    )
    return heavy_hitters.select(F.col("value").alias("customer_id"), "rows_estimate")


def estimate_channel_overlap(events: DataFrame) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of marketing channels."""
    sketch = F.theta_sketch_agg(F.xxhash64("customer_id"), _DISTINCT_PRECISION)
    audiences = (
        filter_identified_rows(events)
        .where(F.col("channel") != "")
        .select("channel", "customer_id", merge_group())
        .groupBy("channel", "merge_group")
        .agg(sketch.alias("sketch"))
        .groupBy("channel")
        .agg(F.theta_union_agg("sketch", _DISTINCT_PRECISION).alias("sketch"))
        .withColumn("place", F.row_number().over(Window.orderBy("channel")))
    )
    preceding_ranks = F.explode(F.sequence(F.lit(1), F.col("place") - 1))
    right_audiences = audiences.where("place > 1").withColumn("place", preceding_ranks)
    pairs = audiences.toDF("channel_a", "sketch_a", "place").join(
        right_audiences.toDF("channel_b", "sketch_b", "place"), "place"
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("sketch_a", "sketch_b", _DISTINCT_PRECISION)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("sketch_a", "sketch_b")
    )
    return pairs.select(
        "channel_a",
        "channel_b",
        union_size.alias("either_estimate"),
        F.least(intersection_size, union_size).alias("both_estimate"),
    )
