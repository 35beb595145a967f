"""Infer the date format of each delivery from its first parseable date."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spark date patterns in priority order, so ambiguous dates are parsed as month first.
DATE_FORMATS = ("yyyy-MM-dd", "MM/dd/yyyy", "dd/MM/yyyy", "yyyy/MM/dd")


def parse_date_exact(text: Column, fmt: str) -> Column:
    """Parse a date string, returning null unless it matches ``fmt`` exactly in ASCII digits."""
    year, month, day = (
        text.substr(fmt.index(p) + 1, len(p)) for p in ("yyyy", "MM", "dd")
    )
    is_match = text.rlike(rf"\A{re.sub('[yMd]', '[0-9]', fmt)}\z") & (year != "0000")
    return F.when(is_match, F.concat_ws("-", year, month, day).try_cast("date"))


def first_matching_format_index(text: Column) -> Column:
    """Return the index of the first format in ``DATE_FORMATS`` that parses ``text``, or null."""
    parsed_dates = (parse_date_exact(text, fmt) for fmt in DATE_FORMATS)
    return F.coalesce(
        *(F.when(day.isNotNull(), index) for index, day in enumerate(parsed_dates))
    )


def infer_delivery_formats(
    df: DataFrame, column: str, delivery_keys: Sequence[str]
) -> DataFrame:
    """Infer each delivery's date format and compute parsing statistics for that format.

    ``layout`` is the format index of the first parseable date, ordered by ``received_at``, then by
    text. The result also has ``row_count``, ``unreadable_rows``, ``first_date`` and ``last_date``.
    Date strings are deduplicated before parsing, and all formats are aggregated together, so the
    input is scanned only once.
    """
    text, count = F.col(column), F.col("copies")
    index = first_matching_format_index(text)
    candidate = F.when(
        index.isNotNull(), F.struct("received_at", text, index.alias("layout"))
    )
    format_stats = [
        F.struct(
            F.sum(F.when(day.isNotNull(), count)).alias("rows"),
            F.min(day).alias("first"),
            F.max(day).alias("last"),
        )
        for day in (parse_date_exact(text, fmt) for fmt in DATE_FORMATS)
    ]
    stats = F.get("tallies", F.col("layout"))
    return (
        df.groupBy(*delivery_keys, column)
        .agg(F.count("*").alias("copies"), F.min("received_at").alias("received_at"))
        .groupBy(*delivery_keys)
        .agg(
            F.min(candidate)["layout"].alias("layout"),
            F.sum(count).alias("row_count"),
            F.sum(F.when(text.isNotNull(), count)).alias("filled"),
            F.array(*format_stats).alias("tallies"),
        )
        .select(
            *delivery_keys,
            "layout",
            "row_count",
            (F.zeroifnull("filled") - F.zeroifnull(stats["rows"])).alias(
                "unreadable_rows"
            ),
            stats["first"].alias("first_date"),
            stats["last"].alias("last_date"),
        )
    )
