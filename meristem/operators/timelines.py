"""Ordered date sequences per customer or other key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ordered_days(df: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """Return each key's distinct non-null dates with ``day_no``, ``previous_day`` and ``next_day``.

    ``day_no`` starts at 1. ``distinct`` followed by a window would shuffle twice, and a window
    alone would send a hot key to a single task. ``collect_set`` needs one shuffle, combines a hot
    key's rows map-side, and is bounded by the number of days. The result stays partitioned by key.
    """
    position = F.col("place")
    return (
        df.groupBy(*keys)
        .agg(F.sort_array(F.collect_set(date_col)).alias("days"))
        .select(*keys, "days", F.posexplode("days").alias("place", date_col))
        .select(
            *keys,
            date_col,
            (position + 1).alias("day_no"),
            F.get("days", position - 1).alias("previous_day"),
            F.get("days", position + 1).alias("next_day"),
        )
    )
