"""Reusable data quality checks that return DataFrames, with ``require_*`` variants that raise."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meristem.definitions import COMPLETED
from meristem.functions.columns import as_column
from meristem.functions.measures import (
    MONEY_TOTAL,
    sum_money,
    coalesce_zero,
    safe_divide,
)
from meristem.models.staging import conversions, first_staging_error, readability
from meristem.sources.datasets import Dataset


class DataQualityError(AssertionError):
    """Raised when a table violates a constraint that downstream consumers rely on."""


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return ``key_value, row_count`` for each duplicate key. Nulls count as one value."""
    counts = df.groupBy(as_column(key).alias("key_value")).agg(
        F.count("*").alias("row_count")
    )
    return counts.where("row_count > 1")


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``column_name, row_count, null_rows, passed`` per column, in order, in one scan."""
    counts = df.agg(_null_count_array(df, columns)).select(F.inline("tallies"))
    return counts.withColumn("passed", F.col("null_rows") == 0)


def find_null_spikes(
    df: DataFrame,
    date_col: str,
    columns: Sequence[str],
    false_positive_rate: float = 1e-6,
) -> DataFrame:
    """Return the days on which a column's null rate far exceeds its overall ``usual_share``.

    Some nulls are expected, so a fixed threshold misses a feed that breaks for one day. A day is
    flagged if the Chernoff bound on seeing that many nulls is below ``false_positive_rate``.
    """
    window = Window.partitionBy("column_name")
    usual_share = safe_divide(
        F.sum("null_rows").over(window), F.sum("row_count").over(window)
    )
    null_rate = safe_divide("null_rows", "row_count")
    baseline = F.col("usual_share")
    kl_divergence = sum(
        coalesce_zero(observed * F.log(safe_divide(observed, expected)))
        for observed, expected in ((null_rate, baseline), (1 - null_rate, 1 - baseline))
    )
    return (
        df.where(as_column(date_col).isNotNull())
        .groupBy(as_column(date_col).alias("date"))
        .agg(_null_count_array(df, columns))
        .select("date", F.inline("tallies"))
        .withColumn("usual_share", usual_share)
        .where(
            (null_rate > baseline)
            & (F.col("row_count") * kl_divergence > -math.log(false_positive_rate))
        )
    )


def find_negative_rows(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` is negative. Zero and null pass."""
    return df.where(as_column(column) < 0)


def find_unexpected_values(
    df: DataFrame, accepted: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return ``column_name, value, row_count`` for non-null values not listed in ``accepted``."""
    unexpected_values = [
        F.when(~as_column(name).isin(*values), as_column(name)).alias(name)
        for name, values in accepted.items()
    ]
    return (
        df.select(*unexpected_values)
        .unpivot([], None, "column_name", "value")
        .where("value IS NOT NULL")
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("row_count"))
    )


def find_orphan_keys(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return foreign keys with no parent row and their ``row_count``. Null is always an orphan."""
    key_counts = child_df.groupBy(key).agg(F.count("*").alias("row_count"))
    return key_counts.join(parent_df.select(key).distinct(), key, "left_anti")


def find_unparseable_values(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return ``column_name, raw_value, row_count`` for dates and amounts staging cannot parse."""

    def build_error(name: str) -> Column:
        raw_value = F.col(name).cast("string").alias("raw_value")
        return F.struct(F.lit(name).alias("column_name"), raw_value)

    errors = [
        F.when(~is_parseable, build_error(name))
        for name, is_parseable in readability(dataset).items()
    ]
    return (
        raw_df.select(F.inline(F.array(*errors)))
        .where("column_name IS NOT NULL")
        .groupBy("column_name", "raw_value")
        .agg(F.count("*").alias("row_count"))
    )


def staging_losses(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return one row with the staged and dropped row counts and the parseable revenue dropped."""
    is_dropped = first_staging_error(raw_df, dataset).isNotNull()
    dropped_revenue = F.lit(None).cast(MONEY_TOTAL)
    if "amount" in dataset.amounts:
        staged_cols = conversions(dataset)
        is_sale = readability(dataset)["amount"] & (
            staged_cols["order_status"] == COMPLETED
        )
        dropped_revenue = sum_money(
            F.when(F.col("_is_dropped") & is_sale, staged_cols["amount"])
        )
    dropped_count = F.count_if("_is_dropped")
    return raw_df.withColumn("_is_dropped", is_dropped).agg(
        F.count("*").alias("source_rows"),
        (F.count("*") - dropped_count).alias("staged_rows"),
        dropped_count.alias("dropped_rows"),
        F.count_if(~F.col("_is_dropped") & F.isnull(dataset.date)).alias(
            "undated_rows"
        ),
        dropped_revenue.alias("dropped_revenue"),
        (dropped_count == 0).alias("passed"),
    )


def require_unique(df: DataFrame, key: str) -> None:
    """Raise if the key has duplicate values."""
    _require_no_violations(find_duplicate_keys(df, key), f"key {key} repeats")


def require_not_null(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise if any of the columns contains nulls, listing the failed columns in the order given."""
    counts = null_counts(df, columns).collect() if columns else []
    failed_columns = [row.column_name for row in counts if not row.passed]
    if failed_columns:
        raise DataQualityError(f"nulls in {', '.join(failed_columns)}")


def require_non_negative(df: DataFrame, column: str) -> None:
    """Raise if the column contains a negative value."""
    negative_df = find_negative_rows(df, column).select(as_column(column))
    _require_no_violations(negative_df, f"{column} is below zero")


def require_accepted_values(
    df: DataFrame, accepted: Mapping[str, Sequence[str]]
) -> None:
    """Raise if a column contains a value that is not in its accepted list."""
    _require_no_violations(
        find_unexpected_values(df, accepted), "a value is not among the accepted ones"
    )


def require_referential_integrity(
    child_df: DataFrame, parent_df: DataFrame, key: str
) -> None:
    """Raise if a child row has no matching parent row."""
    _require_no_violations(
        find_orphan_keys(child_df, parent_df, key), f"{key} has no parent row"
    )


def _require_no_violations(violations: DataFrame, message: str) -> None:
    example = violations.first()
    if example is not None:
        raise DataQualityError(f"{message}, for example {example.asDict()}")


def _null_count_array(df: DataFrame, columns: Sequence[str]) -> Column:
    count_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(_is_missing(df, name)).alias("null_rows"),
        )
        for name in columns
    ]
    return F.array(*count_structs).alias("tallies")


def _is_missing(df: DataFrame, name: str) -> Column:
    value = as_column(name)
    is_float = dict(df.dtypes)[name] in ("float", "double")
    return value.isNull() | F.isnan(value) if is_float else value.isNull()
