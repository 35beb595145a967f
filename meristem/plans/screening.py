"""Validation and deduplication of source rows, with a quarantine reason for each rejected row.

Row-level checks run first. Rows that pass are then deduplicated by id.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meristem.functions.columns import first_matching_label
from meristem.models import staging
from meristem.models.star import source_order
from meristem.operators.sieve import BloomFilter
from meristem.operators.skew import Grouping, with_group_values
from meristem.sources.csv_files import FILE_POSITION
from meristem.sources.datasets import (
    CUSTOMERS,
    DELIVERY_COLUMNS,
    EVENTS,
    ORDERS,
    Dataset,
)
from meristem.sources.folders import save

REASON = "quarantine_reason"
_ROW_ERROR = "_own_fault"
_RAW_VALUES = "_delivered"
_ROW = "_row"
_INTERNAL_COLUMNS = (_ROW_ERROR, _RAW_VALUES, FILE_POSITION)

Cache = Callable[[DataFrame], DataFrame]


class ValidationResult(NamedTuple):
    """A source split into valid staged rows and rejected raw rows with a ``quarantine_reason``."""

    kept: DataFrame
    quarantined: DataFrame


def validate_source(
    raw_df: DataFrame, dataset: Dataset, work_dir: str, cache: Cache = lambda df: df
) -> ValidationResult:
    """Split a source into rows that pass the publishing checks and rows to quarantine.

    Null ids are treated as a single id. The source is parsed and written once. Both outputs read
    from ``work_dir``, which must outlive them. Without a ``cache``, deduplication is recomputed
    on every read.
    """
    return split_valid_and_quarantined(
        assign_quarantine_reasons(
            save(flag_row_errors(raw_df, dataset), work_dir), dataset, cache
        ),
        dataset,
    )


def flag_row_errors(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Stage all rows, recording each row's first error and any raw values that staging changes."""
    dataset.require_columns(raw_df.columns)
    row_error = F.coalesce(
        staging.first_staging_error(raw_df, dataset),
        first_matching_label(_invalid_value_conditions(dataset)),
    )
    raw_values = (
        F.nullif(F.col(name).cast("string"), staged_value.cast("string")).alias(name)
        for name, staged_value in staging.conversions(dataset).items()
    )
    flagged_df = raw_df.withColumns(
        {_ROW_ERROR: row_error, _RAW_VALUES: F.struct(*raw_values)}
    )
    return staging.cast_and_normalize(flagged_df, dataset)


def assign_quarantine_reasons(
    staged_df: DataFrame, dataset: Dataset, cache: Cache
) -> DataFrame:
    """Add or recompute ``quarantine_reason`` on the materialized output of :func:`flag_row_errors`.

    A row with a unique id needs no deduplication, so only its id is shuffled. ``cache`` is applied
    to the duplicate ids and to their flagged rows.
    """
    df, keys = staged_df.drop(REASON), [dataset.key]
    duplicate_keys = df.groupBy(keys).count().where("count > 1").select(keys)
    bloom_filter = BloomFilter(cache(duplicate_keys))
    candidates_df = bloom_filter.candidates(df, keys).withColumn(
        _ROW, F.monotonically_increasing_id()
    )
    flagged_df = cache(_DEDUPLICATION_RULES[dataset.name](candidates_df).drop(_ROW))
    return (
        bloom_filter.others(df, keys)
        .withColumn(REASON, F.col(_ROW_ERROR))
        .unionByName(flagged_df)
    )


def split_valid_and_quarantined(
    flagged_df: DataFrame, dataset: Dataset
) -> ValidationResult:
    """Split the output of :func:`assign_quarantine_reasons` into valid and quarantined rows."""
    raw_values = {
        name: F.coalesce(F.col(_RAW_VALUES)[name], F.col(name).cast("string"))
        for name in staging.conversions(dataset)
    }
    return ValidationResult(
        flagged_df.where(F.isnull(REASON)).drop(REASON, *_INTERNAL_COLUMNS),
        flagged_df.where(F.isnotnull(REASON))
        .withColumns(raw_values)
        .drop(*_INTERNAL_COLUMNS),
    )


def _invalid_value_conditions(dataset: Dataset) -> dict[str, Column]:
    staged_values = staging.conversions(dataset)
    non_nullable_columns = (
        (dataset.key, dataset.date) if dataset.name == CUSTOMERS.name else ()
    )
    return {
        **{f"missing_{name}": F.isnull(name) for name in non_nullable_columns},
        **{f"negative_{name}": staged_values[name] < 0 for name in dataset.amounts},
    }


def _flag_duplicate_customers(customers: DataFrame) -> DataFrame:
    return _flag_duplicates(customers, CUSTOMERS, F.min_by, "repeated_customer")


def _flag_superseded_orders(orders: DataFrame) -> DataFrame:
    return _flag_duplicates(orders, ORDERS, F.max_by, "superseded_order")


def _flag_duplicates(df: DataFrame, dataset: Dataset, agg_fn, reason: str) -> DataFrame:
    retained_row_id = agg_fn(
        _ROW, F.when(F.isnull(_ROW_ERROR), source_order(df, dataset))
    )
    enriched_df = with_group_values(
        df, dataset.key, Grouping({"_winner": retained_row_id})
    )
    duplicate_reason = F.when(F.col(_ROW) != F.col("_winner"), reason)
    return enriched_df.withColumn(
        REASON, F.coalesce(_ROW_ERROR, duplicate_reason)
    ).drop("_winner")


def _flag_duplicate_or_conflicting_events(events: DataFrame) -> DataFrame:
    excluded_columns = (*DELIVERY_COLUMNS, *_INTERNAL_COLUMNS, "event_id", _ROW)
    payload_columns = [name for name in events.columns if name not in excluded_columns]
    sort_columns = [
        n for n in ("received_at", "row_no", FILE_POSITION, _ROW) if n in events.columns
    ]
    is_valid = F.isnull(_ROW_ERROR)
    first_row_id = F.min_by(_ROW, F.when(is_valid, F.struct(*sort_columns)))
    enriched_df = with_group_values(
        events,
        "event_id",
        Grouping({"_rows_of_id": F.count_if(is_valid)}),
        Grouping(
            {"_copies": F.count_if(is_valid), "_original": first_row_id},
            also_by=payload_columns,
        ),
    )
    reasons = {
        "surplus_copy": F.col(_ROW) != F.col("_original"),
        "shared_event_id": F.col("_copies") < F.col("_rows_of_id"),
    }
    flagged_df = enriched_df.withColumn(
        REASON, F.coalesce(_ROW_ERROR, first_matching_label(reasons))
    )
    return flagged_df.drop("_rows_of_id", "_copies", "_original")


_DEDUPLICATION_RULES = {
    CUSTOMERS.name: _flag_duplicate_customers,
    ORDERS.name: _flag_superseded_orders,
    EVENTS.name: _flag_duplicate_or_conflicting_events,
}
