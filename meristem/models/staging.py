"""Staging: strict type casting and category normalization, applied before any business rules.

Ids and extra columns pass through unchanged and duplicates are kept. Invalid values are never
coerced to null: the row is either quarantined or fails the job. All functions support streaming.
"""

from collections.abc import Mapping
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meristem.functions.columns import first_matching_label
from meristem.functions.measures import MONEY
from meristem.functions.parsing import is_parseable_amount, is_parseable_date
from meristem.functions.text import lower_category, upper_category
from meristem.sources.csv_files import PARSE_ERROR, FILE_POSITION
from meristem.sources.datasets import Dataset


def stage(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the parseable rows of a source, cast and normalized. This is idempotent."""
    dataset.require_columns(raw.columns)
    well_formed = (
        raw.where(F.isnull(PARSE_ERROR)) if PARSE_ERROR in raw.columns else raw
    )
    return cast_and_normalize(
        well_formed.where(reduce(and_, readability(dataset).values())), dataset
    )


def stage_strict(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Stage rows like :func:`stage`, but fail when an action encounters an unparseable row."""
    dataset.require_columns(raw.columns)
    reason = first_staging_error(raw, dataset)
    message = F.format_string(f"{dataset.name} row %s: %s", dataset.key, reason)
    return cast_and_normalize(
        raw.where(F.assert_true(reason.isNull(), message).isNull()), dataset
    )


def unreadable_rows(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the raw rows rejected by :func:`stage`, with a ``reason`` column."""
    dataset.require_columns(raw.columns)
    with_reason = raw.withColumn("reason", first_staging_error(raw, dataset))
    return with_reason.dropna(subset="reason").drop(PARSE_ERROR, FILE_POSITION)


@cache
def readability(dataset: Dataset) -> Mapping[str, Column]:
    """Map each date and amount column to a predicate that is true if it is null or parseable."""
    date_checks = {dataset.date: is_parseable_date(F.col(dataset.date))}
    return date_checks | {
        name: is_parseable_amount(F.col(name)) for name in dataset.amounts
    }


def first_staging_error(raw: DataFrame, dataset: Dataset) -> Column:
    """Return the first reason a raw row cannot be staged, or null if it is valid."""
    error = first_matching_label(
        {f"unreadable_{name}": ~ok for name, ok in readability(dataset).items()}
    )
    return F.coalesce(PARSE_ERROR, error) if PARSE_ERROR in raw.columns else error


@cache
def conversions(dataset: Dataset) -> Mapping[str, Column]:
    """Return the cast and normalization expressions by column. Valid only for parseable rows."""
    return {
        dataset.date: F.col(dataset.date).try_cast("date"),
        **{name: F.col(name).try_cast(MONEY) for name in dataset.amounts},
        **{name: lower_category(F.col(name)) for name in dataset.lower_case},
        **{name: upper_category(F.col(name)) for name in dataset.upper_case},
    }


def cast_and_normalize(valid_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Cast and normalize rows that are known to be parseable."""
    return valid_df.withColumns(conversions(dataset)).drop(PARSE_ERROR)


def sort_for_storage(staged: DataFrame, dataset: Dataset) -> DataFrame:
    """Sort within partitions by kind and date to enable page skipping. Does not shuffle."""
    return staged.sortWithinPartitions(dataset.kind, dataset.date)
