"""Distribution drift in categorical columns, which row-level checks cannot detect."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meristem.functions.dates import month_label, month_number
from meristem.functions.measures import coalesce_zero, safe_divide


def category_drift(df: DataFrame, date_col: str, columns: Sequence[str]) -> DataFrame:
    """Compute the month-over-month distribution drift of each column.

    ``drift`` is the total variation distance: the share of rows that would have to change value
    to restore the previous distribution. ``rising_value`` is the value whose share grew the most.
    Null is treated as its own category, and a month is omitted if the previous month has no rows.
    """
    month_window = Window.partitionBy("column_name", "month")
    value_window = Window.partitionBy("column_name", "value").orderBy(
        month_number("month")
    )
    gain = F.col("gain")
    monthly_drift = (
        df.where(F.isnotnull(date_col))
        .select(F.trunc(date_col, "month").alias("month"), *columns)
        .unpivot("month", list(columns), "column_name", "value")
        .groupBy("column_name", "month", "value")
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "share", safe_divide("row_count", F.sum("row_count").over(month_window))
        )
        .withColumn(
            "share_before", F.sum("share").over(value_window.rangeBetween(-1, -1))
        )
        .withColumn("gain", F.col("share") - coalesce_zero("share_before"))
        .groupBy("column_name", "month")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum(F.greatest(gain, F.lit(0))).alias("drift"),
            F.min_by("value", F.when(gain > 0, F.struct(-gain, "value"))).alias(
                "rising_value"
            ),
        )
    )
    previous_month = F.lag("month").over(
        Window.partitionBy("column_name").orderBy("month")
    )
    return (
        monthly_drift.withColumn(
            "follows_on", previous_month == F.add_months("month", -1)
        )
        .where("follows_on")
        .withColumn("month", month_label("month"))
        .drop("follows_on")
    )
