"""Heavy-hitter detection in a single scan, with bounded memory and no shuffle of input rows."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spark's sketch allows up to a million counters. With n, it overestimates by 2.7 / n of all rows.
_COUNTERS_PER_VALUE = 8
SMALLEST_SHARE = _COUNTERS_PER_VALUE / 1_000_000
_MIN_COUNTERS = 10_000
_MERGE_GROUPS = 512


def merge_group() -> Column:
    """Return a grouping key for tree aggregation, so that no single task merges all sketches."""
    return (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")


def frequent_values(df: DataFrame, value: Column, min_share: float) -> DataFrame:
    """Return ``(value, rows_estimate, total_rows)`` for values in at least ``min_share`` of rows.

    Estimates never undercount. They overcount by less than a third of ``min_share`` and by at most
    0.022% of all rows, so the result has fewer than ``2 / min_share`` rows.
    """
    if min_share < SMALLEST_SHARE:
        raise ValueError(f"the sketch cannot resolve shares below {SMALLEST_SHARE}")
    num_counters = max(_MIN_COUNTERS, round(_COUNTERS_PER_VALUE / min_share))
    sketches = (
        df.select(value.alias("value"), merge_group())
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(value, {num_counters})").alias("sketch"),
            F.count("*").alias("row_count"),
        )
    )
    # Group by a constant so that empty input yields no rows; an ungrouped merge would fail on it.
    merged = sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        F.sum("row_count").alias("total_rows"),
    )
    top_k = F.inline(
        F.expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})")
    )
    estimates = merged.select(top_k.alias("value", "rows_estimate"), "total_rows")
    return estimates.where(F.col("rows_estimate") / F.col("total_rows") >= min_share)
