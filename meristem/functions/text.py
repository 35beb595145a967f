"""Normalization of categorical strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace and the four ASCII separator control characters.
_SPACE = r"[\s\x1c-\x1f]"
_PADDING = rf"(?U)\A{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z"


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace, including tabs and non-breaking spaces."""
    # Fast path: most values have no padding, and checking both ends is much cheaper than the regex.
    is_trimmed = text.between("!", "~") & text.substr(-1, 1).between("!", "~")
    return F.when(is_trimmed, text).otherwise(F.regexp_replace(text, _PADDING, ""))


def lower_category(text: Column) -> Column:
    """Strip and lowercase. The collation makes the result independent of the JVM's locale."""
    return F.lower(F.collate(strip(text), "UNICODE")).cast("string")


def upper_category(text: Column) -> Column:
    """Strip and uppercase, independently of the JVM's locale."""
    return F.upper(F.collate(strip(text), "UNICODE")).cast("string")


def fold_case(text: Column) -> Column:
    """Case-fold text for case-insensitive comparison, so that "Straße" matches "STRASSE"."""
    return F.lower(F.upper(F.collate(text, "UNICODE"))).cast("string")
