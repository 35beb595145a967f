"""Calendar expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_label(date_col: Column | str) -> Column:
    """Format a date as YYYY-MM, avoiding the time zone and formatter used by ``date_format``."""
    year = F.year(date_col).cast("string")
    month = F.month(date_col).cast("string")
    return F.concat(F.lpad(year, 4, "0"), F.lit("-"), F.lpad(month, 2, "0"))


def month_number(date_col: Column | str) -> Column:
    """Return a sequential month index, so that consecutive months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col)
