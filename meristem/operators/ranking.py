"""Exact ranking without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Bands per factor of e. Even the full signed DECIMAL(38) range yields fewer than 90,000 bands.
_BANDS = 512


def count_below(df: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Return rank counts for each distinct numeric value in a group.

    ``ties`` counts equal rows, ``below`` counts smaller rows and ``population`` is the group size.
    ``value_col`` must be non-null, and ``by`` must define a small, fixed set of non-null groups.

    Ties are aggregated before the shuffle. The distinct values are then bucketed into narrow
    logarithmic bands that are ranked in parallel; only the band totals go through a single task.
    """
    number = F.col(value_col).cast("double")
    band = F.floor(F.signum(number) * F.log1p(F.abs(number)) * _BANDS)
    counts = (
        df.groupBy(*by, value_col)
        .agg(F.count("*").alias("ties"))
        .withColumn("band", band)
    )

    window = Window.partitionBy(*by)
    bands = (
        counts.groupBy(*by, "band")
        .agg(F.sum("ties").alias("size"))
        .select(
            *by,
            "band",
            (F.sum("size").over(window.orderBy("band")) - F.col("size")).alias(
                "below_band"
            ),
            F.sum("size").over(window).alias("population"),
        )
    )
    running_count = F.sum("ties").over(
        Window.partitionBy(*by, "band").orderBy(value_col)
    )
    below = F.col("below_band") + running_count - F.col("ties")
    return counts.join(F.broadcast(bands), [*by, "band"]).select(
        *by, value_col, "ties", below.alias("below"), "population"
    )
