"""Small helpers for referencing and combining columns."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a name to a Column, quoted so that dots are literal. Columns pass through."""
    if isinstance(value, str):
        return F.col("`" + value.replace("`", "``") + "`")
    return value


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``default`` if none match."""
    labels = [F.when(condition, label) for label, condition in conditions.items()]
    return F.coalesce(*labels, F.lit(default))
