"""Batch and streaming readers for the tables in a data directory."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meristem.sources import folders
from meristem.sources.csv_files import read_csv_source
from meristem.sources.datasets import Dataset

# Default value for a required column missing from a Parquet file, to distinguish it from nulls.
_MISSING_SENTINEL = "absent-7c1e52b09d4a4f6e8b3a"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a Parquet table, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether a Parquet table exists in the data directory."""
    return folders.exists(spark, table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    if not has_table(spark, data_dir, name):
        raise FileNotFoundError(f"{data_dir} has no table {name}")
    return spark.read.parquet(table_path(data_dir, name))


def read_source(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    """Read raw source data from ``raw_<name>.parquet``, falling back to ``<name>.csv``."""
    if has_table(spark, data_dir, dataset.raw_table):
        return read_table(spark, data_dir, dataset.raw_table)
    csv_path = f"{data_dir}/{dataset.name}.csv"
    if folders.exists(spark, csv_path):
        return read_csv_source(spark, csv_path, dataset)
    raise FileNotFoundError(
        f"{data_dir} holds neither {dataset.raw_table}.parquet nor {dataset.name}.csv"
    )


def stream_source(
    spark: SparkSession,
    data_dir: str,
    dataset: Dataset,
    max_batch_bytes: int = folders.MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream the files of ``raw_<name>.parquet`` with the dataset's declared schema.

    A file missing a required column fails its micro-batch, regardless of when it arrives. The
    oldest and newest files are validated up front, so an invalid source fails before a job starts.

    An optional column is dropped if it is missing from both and has no value in any other file.
    A later file that populates it also fails its micro-batch, and is read in full after a restart.
    """
    path = table_path(data_dir, dataset.raw_table)
    schema = StructType.fromDDL(dataset.raw_schema)
    seen_columns = set()
    for file in folders.oldest_and_newest_files(spark, path):
        columns = spark.read.parquet(file).columns
        dataset.require_columns(columns)
        seen_columns.update(columns)
    excluded = [
        name for name in schema.names if seen_columns and name not in seen_columns
    ]
    if excluded:
        counts = (
            spark.read.schema(schema).parquet(path).agg(*map(F.count, excluded)).first()
        )
        excluded = [name for name, count in zip(excluded, counts) if not count]
    for name in dataset.required:
        schema[name].metadata = {"EXISTS_DEFAULT": f"'{_MISSING_SENTINEL}'"}
    # File streams require a directory or glob; the braces make a single file work as well.
    pattern = f"{data_dir}/{{{dataset.raw_table}.parquet}}"
    df = (
        folders.file_stream_reader(spark, max_batch_bytes)
        .schema(schema)
        .parquet(pattern)
    )
    selected = (
        F.col(name).alias(name, metadata={})
        for name in df.columns
        if name not in excluded
    )
    return df.where(_assert_file_columns(dataset, excluded)).select(*selected)


def _assert_file_columns(dataset: Dataset, excluded: list[str]) -> Column:
    """Build a predicate that is true, or raises with the file path on a column mismatch."""
    missing_checks = {
        name: F.col(name) == _MISSING_SENTINEL for name in dataset.required
    }
    new_checks = {name: F.col(name).isNotNull() for name in excluded}

    def fail_if(checks: dict[str, Column], template: str) -> Column:
        names = F.concat_ws(
            ", ", *(F.when(condition, name) for name, condition in checks.items())
        )
        message = F.format_string(
            template, F.lit(dataset.name), names, "_metadata.file_path"
        )
        return F.when(
            reduce(or_, checks.values(), F.lit(False)), F.raise_error(message).isNull()
        )

    return F.coalesce(
        fail_if(missing_checks, "source %s lacks the columns %s in %s"),
        fail_if(
            new_checks,
            "source %s has the new columns %s in %s; restart the stream to take them",
        ),
        F.lit(True),
    )
