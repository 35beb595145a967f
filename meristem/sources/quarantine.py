"""Quarantine rejected rows so that source owners can fix them."""

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from meristem.sources.folders import save, scratch_folder

log = logging.getLogger(__name__)


def write_to_quarantine(
    df: DataFrame, name: str, quarantine_dir: str | None = None
) -> int:
    """Append rejected rows to the Parquet table ``name``, log the path and return the row count.

    Each call writes its own ``run`` partition. Without ``quarantine_dir``, rows are written to
    scratch storage, which is deleted when Spark exits.
    """
    root = quarantine_dir or scratch_folder(df.sparkSession, "quarantine")
    partition_dir = f"{root}/{name}/run={datetime.now(timezone.utc):%Y%m%dT%H%M%S_%f}"
    row_count = save(df, partition_dir).count()
    if row_count:
        log.warning("%s: %d rows set aside in %s", name, row_count, partition_dir)
    return row_count
