"""Operators for time series that are already aggregated by day, week or month."""

import heapq
from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Each range lengthens the generated scan loop, and the JVM does not JIT-compile very long methods.
_MAX_DAY_RANGES = 12


def interval(*, months: int = 0, days: int = 0) -> Column:
    """Build a calendar interval column."""
    return F.make_interval(months=F.lit(months), days=F.lit(days))


def global_window_agg(aggregate: Column) -> Column:
    """Aggregate over an unpartitioned window. Runs in one task; for calendar-sized tables only."""
    return aggregate.over(Window.partitionBy())


def fill_gaps(
    series: DataFrame,
    period: str,
    step: Column | None = None,
    by: Sequence[str] = (),
    span: tuple[Column, Column] | None = None,
) -> DataFrame:
    """Add a row of nulls for each missing period in a time series.

    ``series`` has one row per ``by`` group and period; ``step`` defaults to a day. Each group
    runs from its first to its last period, or over ``span``. Each row is exploded to fill the gap
    that follows it, because joining to a date spine would compute the series twice.
    """
    step = interval(days=1) if step is None else step
    current = F.col(period)
    start, end = span or (current, current)
    window = Window.partitionBy(*by).orderBy(period)
    bounded = series.withColumns(
        {
            "_from": F.when(F.lag(period).over(window).isNull(), start).otherwise(
                current
            ),
            "_until": F.coalesce(F.date_sub(F.lead(period).over(window), 1), end),
        }
    )
    value_cols = [name for name in series.columns if name != period and name not in by]
    return bounded.withColumn(
        "_period", F.explode(F.sequence("_from", "_until", step))
    ).select(
        *by,
        F.col("_period").alias(period),
        *(
            F.when(F.col("_period") == current, F.col(name)).alias(name)
            for name in value_cols
        ),
    )


def distinct_days(df: DataFrame, column: str) -> list[date]:
    """Collect a column's distinct non-null dates, sorted. The date range bounds the result size."""
    return sorted(day for (day,) in df.select(column).dropna().distinct().collect())


def on_days(column: str, days: Sequence[date]) -> Column:
    """Build a date filter that supports Parquet predicate pushdown. ``days`` must be sorted.

    For a plain IN list, the reader compares only the min and max with its statistics, so one very
    late row would force a scan of everything in between. The list is therefore split into ranges
    at its widest gaps.
    """
    if not days:
        return F.lit(False)
    gaps = [
        (before, after) for before, after in pairwise(days) if (after - before).days > 1
    ]
    splits = sorted(
        heapq.nlargest(_MAX_DAY_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    starts = [days[0], *(after for _, after in splits)]
    ends = [*(before for before, _ in splits), days[-1]]
    # A SQL string sends all dates to the JVM in one call instead of one call per date.
    in_ranges = " OR ".join(
        f"`{column}` >= DATE '{start}' AND `{column}` <= DATE '{end}'"
        for start, end in zip(starts, ends)
    )
    if splits == gaps:
        return F.expr(in_ranges)
    date_literals = ", ".join(f"DATE '{day}'" for day in days)
    return F.expr(
        f"({in_ranges}) AND array_contains(array({date_literals}), `{column}`)"
    )


def day_range(spark: SparkSession, start: date | None, end: date | None) -> DataFrame:
    """Return one row per ``date`` from ``start`` to ``end`` inclusive; empty if either is None."""
    days = F.sequence(day_literal(start), day_literal(end))
    return spark.range(1, numPartitions=1).select(F.explode(days).alias("date"))


def day_literal(day: date | None) -> Column:
    """Build a date literal from a string, which unlike a Java date is correct in any century."""
    return F.lit(day and day.isoformat()).cast("date")
