"""Strict format validation for source dates and amounts.

Spark's casts accept padding, trailing characters and exponents, so values are validated against
a regex and the cast is only relied on for those that match.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATETIME_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d(?:[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
)
_AMOUNT_PATTERN = r"\A-?\d{1,16}(?:\.\d\d?)?\z"


def is_parseable_date(value: Column) -> Column:
    """Check whether a value is null or a valid YYYY-MM-DD date with an optional HH:MM:SS time."""
    text = value.cast("string")
    return text.isNull() | (
        text.rlike(_ISO_DATETIME_PATTERN) & text.try_cast("date").isNotNull()
    )


def is_parseable_amount(value: Column) -> Column:
    """Check whether a value is null or a plain number of up to 16 integer digits and 2 decimals."""
    text = value.cast("string")
    return text.isNull() | text.rlike(_AMOUNT_PATTERN)


def to_iso_string(text: Column, date_format: str) -> Column:
    """Convert a date in ``date_format`` to an ISO timestamp string, or null if parsing fails."""
    return F.date_format(
        F.try_to_timestamp(text, F.lit(date_format)), "yyyy-MM-dd HH:mm:ss"
    )
