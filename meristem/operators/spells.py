"""Gaps and islands over date intervals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_intervals(
    intervals: DataFrame, key: str, max_gap_days: int, *aggregates: Column
) -> DataFrame:
    """Merge each key's ``first_day``..``last_day`` intervals at most ``max_gap_days`` apart.

    Returns ``key, spell_no, first_day, last_day`` and the ``aggregates``. Pre-aggregate the input
    by day so that each window partition is bounded by the number of days, even for a hot key.
    """
    window = Window.partitionBy(key).orderBy("first_day")
    max_previous_end = F.max("last_day").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_island_start = F.coalesce(
        F.datediff("first_day", max_previous_end) > max_gap_days, F.lit(True)
    )
    return (
        intervals.withColumn("opens", is_island_start)
        .withColumn("spell_no", F.count_if("opens").over(window).cast("int"))
        .groupBy(key, "spell_no")
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            *aggregates
        )
    )
