"""Column expressions that split raw CSV text into records and fields.

``from_csv`` parses a single record with a fixed schema, so it cannot handle a column of whole
files that each have their own header. The regex quantifiers are possessive, which avoids
backtracking and stack overflows on long fields.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that sources use to represent null.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None")

_FIELD = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_NEXT_RECORD = rf"\G(?:\A\ufeff)?+(?:\r?\n)*+({_RECORD})"
_CLOSED_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+'


def split_records(text: Column) -> Column:
    """Split a file into records, header first, skipping any byte-order mark and empty lines."""
    return F.regexp_extract_all(text, F.lit(_NEXT_RECORD), 1)


def first_line(text: Column) -> Column:
    """Return the first non-empty line after any byte-order mark, or an empty string if none."""
    return F.regexp_extract(text, r"\A\ufeff?+(?:\r?\n)*+((?:[^\r\n]++|\r(?!\n))*+)", 1)


def fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    regex_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD}),"), 1
    )
    return F.when(record.contains('"'), regex_fields).otherwise(F.split(record, ","))


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    return line.contains('"') & ~line.rlike(
        rf"\A{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\z"
    )


def unquote(field: Column) -> Column:
    """Remove a quoted field's enclosing quotes and unescape its doubled quotes."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def replace_null_markers(
    text: Column, null_markers: tuple[str, ...] = NULL_MARKERS
) -> Column:
    """Replace any value in ``null_markers`` with null."""
    return F.when(~text.isin(*null_markers), text)
