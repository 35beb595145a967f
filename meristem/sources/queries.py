"""Ingestion queries for the ``landing_files`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from meristem.sources import landing
from meristem.sources.quarantine import write_to_quarantine
from meristem.sources.tables import read_table


def csv_source_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that each landing file has the columns required by its dataset.

    Returns one row per file, so schema errors can be reported to the producer before loading.
    ``status`` is ``ok``, ``unknown_dataset`` or ``missing_columns``, in which case the missing
    names are listed. Names must match exactly; column order and extra columns are ignored.
    """
    return landing.validate_files(read_table(spark, data_dir, "landing_files"))


def csv_source_load(
    spark: SparkSession, data_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Load the landing files, quarantining invalid files and records with too many fields.

    Values remain strings, and ``file_id`` and ``record_no`` trace each record to its position in
    the source file. Columns that belong only to other datasets are null. Nothing is deduplicated,
    so a file that was sent twice is loaded twice.
    """
    files_df = read_table(spark, data_dir, "landing_files")
    write_to_quarantine(
        landing.get_rejected_records(files_df), "landing_files", quarantine_dir
    )
    return landing.load_records(files_df)


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landing files that are exact duplicates of an earlier file.

    Each row includes the ``original_file_id``. Use this to filter out duplicates before loading.
    """
    return landing.find_duplicate_files(read_table(spark, data_dir, "landing_files"))
