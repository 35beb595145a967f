"""Incremental loads of the records dated after the last successful run's watermark.

Late-arriving rows dated at or before the watermark are not loaded. If they are needed, repair the
target periodically or use :class:`meristem.streaming.events.EventFileLoad`.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from meristem.actions import run_concurrently
from meristem.functions.columns import first_matching_label
from meristem.functions.parsing import is_parseable_date
from meristem.models.staging import first_staging_error, stage, unreadable_rows
from meristem.models.warehouse import UnreadableRowsError
from meristem.sources.csv_files import FILE_POSITION
from meristem.sources.datasets import Dataset, require_delivery_columns
from meristem.sources.folders import materialize
from meristem.sources.stored import AppendTable

_EVENT_TIME = "_moment"


def filter_after_watermark(
    df: DataFrame, column: str, watermark: str | None, strict: bool = False
) -> DataFrame:
    """Return the rows dated strictly after an ISO watermark, or all rows if it is None.

    The comparison includes the time of day, which defaults to midnight. Null and unparseable dates
    are dropped; with ``strict``, unparseable dates raise ``UnreadableRowsError`` up front instead.
    The predicate is pushed down to the Parquet reader for both typed and string columns.
    """
    if watermark is None:
        return df
    if strict:
        _require_no_unreadable_rows(find_unparseable_dates(df, column), column)
    watermark_dt = datetime.fromisoformat(watermark)
    cutoff = F.lit(watermark_dt.isoformat()).cast("timestamp_ntz")
    value = F.col(column)
    if not isinstance(df.schema[column].dataType, StringType):
        return df.where(value > cutoff)
    # Parseable dates sort lexicographically, so the first predicate already prunes earlier days.
    return df.where(
        (value >= watermark_dt.date().isoformat())
        & is_parseable_date(value)
        & (value.try_cast("timestamp_ntz") > cutoff)
    )


def find_unparseable_dates(df: DataFrame, column: str) -> DataFrame:
    """Return the rows that :func:`filter_after_watermark` drops for an unparseable date."""
    return df.where(~is_parseable_date(F.col(column)))


class WatermarkLoad:
    """An incremental load that appends to a staged table in ``folder`` and tracks its watermark."""

    def __init__(self, spark: SparkSession, folder: str, dataset: Dataset):
        self.dataset = dataset
        self.target = AppendTable(spark, f"{folder}/{dataset.name}")
        self.runs = AppendTable(spark, f"{folder}/{dataset.name}_watermarks")
        self.quarantine = AppendTable(spark, f"{folder}/quarantine_{dataset.name}")

    def run(self, raw_df: DataFrame, strict: bool = False) -> None:
        """Append the valid rows dated after the stored watermark, then advance the watermark.

        Unparseable rows are quarantined when first seen. With ``strict`` they raise
        ``UnreadableRowsError`` instead, before anything is written. Retrying an interrupted run
        reuses the rows it already wrote and only advances the watermark.
        """
        if strict:
            _require_no_unreadable_rows(
                unreadable_rows(raw_df, self.dataset), self.dataset.name
            )
        last_run_id, watermark = self.position()
        run_id = last_run_id + 1
        label = f"run_{run_id}"
        staged_df = self._staged(
            filter_after_watermark(raw_df, self.dataset.date, watermark)
        )
        if last_run_id and watermark is None:
            staged_df = staged_df.exceptAll(self.target.before(label, staged_df))
        self._store(staged_df.withColumn("load_run", F.lit(run_id)), raw_df, label)

        new_watermark = F.coalesce(
            F.max(_EVENT_TIME), F.lit(watermark).cast("timestamp_ntz")
        )
        watermark_df = self.target.added(label).agg(new_watermark.alias("watermark"))
        self.runs.append(watermark_df.withColumn("load_run", F.lit(run_id)), label)

    def repair(self, raw_df: DataFrame) -> DataFrame:
        """Backfill late-arriving and undated rows from the full source, matching on ``row_no``.

        Returns the raw rows that were missing from the target, with a ``reason``: ``late``,
        ``undated``, or ``unreadable`` for rows that are quarantined instead. The watermark is
        unchanged, and rows after it are left for the next run. Missing rows are recomputed on each
        call, so repeating a repair creates no duplicates.
        """
        require_delivery_columns(raw_df.columns, "row_no")
        (last_run_id, watermark), date_col = self.position(), self.dataset.date
        excluded_keys = self.target.read().select("row_no")
        if watermark:
            excluded_keys = excluded_keys.union(
                self._staged(filter_after_watermark(raw_df, date_col, watermark))[
                    ["row_no"]
                ]
            )
        missing_df = materialize(
            raw_df.join(excluded_keys, "row_no", "left_anti"), "missing"
        )
        backfill_df = self._staged(missing_df).withColumn(
            "load_run", F.lit(last_run_id)
        )
        repair_id = len(self.target.steps()) + len(self.quarantine.steps())
        self._store(backfill_df, missing_df, f"repair_{repair_id}")
        reasons = {
            "unreadable": first_staging_error(missing_df, self.dataset).isNotNull(),
            "undated": F.isnull(date_col),
        }
        return missing_df.withColumn("reason", first_matching_label(reasons, "late"))

    def position(self) -> tuple[int, str | None]:
        """Return the number of successful runs and the starting watermark for the next run."""
        runs = self.runs.steps()
        if not runs:
            return 0, None
        watermark_df = self.runs.added(runs[-1].label).select(
            F.col("watermark").cast("string")
        )
        return len(runs), watermark_df.first().watermark

    def read(self) -> DataFrame:
        """Return the loaded rows, each with its ``load_run``."""
        return self.target.read().drop(_EVENT_TIME)

    def _staged(self, raw_df: DataFrame) -> DataFrame:
        event_time = F.col(self.dataset.date).try_cast("timestamp_ntz")
        return stage(raw_df.withColumn(_EVENT_TIME, event_time), self.dataset).drop(
            FILE_POSITION
        )

    def _store(self, staged_df: DataFrame, raw_df: DataFrame, label: str) -> None:
        """Append the staged rows and quarantine any unparseable raw rows not seen before."""
        invalid_df = unreadable_rows(raw_df, self.dataset)
        new_invalid_df = invalid_df.exceptAll(self.quarantine.before(label, invalid_df))
        writes = {self.target: staged_df, self.quarantine: new_invalid_df}
        run_concurrently(
            raw_df.sparkSession,
            lambda table: table.append(writes[table], label),
            writes,
        )


def _require_no_unreadable_rows(invalid_df: DataFrame, name: str) -> None:
    if count := invalid_df.count():
        raise UnreadableRowsError(f"{name} has {count} unreadable rows")
