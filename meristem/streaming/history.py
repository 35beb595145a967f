"""Look up rows written by previous micro-batches.

Jobs that update or match historical rows keep them in Parquet rather than in the state store. Each
micro-batch reads only the dates it can affect, using the standard skew-safe batch operators.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meristem.operators.calendar import distinct_days, on_days
from meristem.sources.stored import AppendTable


def days_around(
    df: DataFrame, date_col: str, before: int = 0, after: int = 0
) -> list[date]:
    """Return the distinct dates in ``date_col``, each padded by ``before`` and ``after`` days."""
    ordinals = {
        day.toordinal() + offset
        for day in distinct_days(df, date_col)
        for offset in range(-before, after + 1)
    }
    return [
        date.fromordinal(n) for n in sorted(ordinals) if 1 <= n <= date.max.toordinal()
    ]


def append_new_rows(
    table: AppendTable, df: DataFrame, date_col: str, label: str
) -> None:
    """Append the distinct rows not already in the table, sorted by date within files.

    Nulls compare as equal, as they do in ``distinct``.
    """
    new_df = df.distinct()
    if table.steps():
        date_filter = on_days(date_col, distinct_days(df, date_col)) | F.isnull(
            date_col
        )
        new_df = new_df.subtract(table.before(label, df).where(date_filter))
    table.append(new_df.sortWithinPartitions(date_col), label)
