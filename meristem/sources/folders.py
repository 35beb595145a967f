"""Utilities for any file system configured in Spark, and for shared scratch storage."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from pathlib import Path
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

# A stream processes its backlog in micro-batches of this size, each checkpointed separately.
MAX_BATCH_BYTES = 256 * 2**30
# Use zstd for full copies of a source, because the default codec compresses IDs poorly.
ZSTD_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}

_RUN_ID = uuid.uuid4().hex[:12]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def oldest_and_newest_files(spark: SparkSession, path: str) -> set[str]:
    """Return reader paths for the first and last modified data files at or under a path."""
    if not exists(spark, path):
        return set()
    files_df = spark.read.format("binaryFile").load(path)
    agg_exprs = (
        agg("_metadata.file_path", "modificationTime") for agg in (F.min_by, F.max_by)
    )
    return set(map(reader_path, filter(None, files_df.agg(*agg_exprs).first())))


def reader_path(uri: str) -> str:
    """Decode and glob-escape a ``_metadata.file_path`` URI so a reader loads only that file."""
    return re.sub(r"[][*?{}\\]", r"\\\g<0>", unquote(uri))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, as required by programs other than Spark."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def file_stream_reader(spark: SparkSession, max_batch_bytes: int) -> DataStreamReader:
    """Return a stream reader that ingests every new file in size-limited micro-batches.

    Overrides ``maxFileAge``, because by default Spark skips files a week older than the newest
    one, such as restored files.
    """
    return spark.readStream.options(
        maxBytesPerTrigger=max_batch_bytes, maxFileAge="36500d"
    )


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new path under ``spark.checkpoint.dir``, which every executor can reach.

    All of a run's paths lie in one folder that it makes itself, and that goes when Spark exits.
    """
    run_dir = (
        f"{_shared_root(spark)}/meristem-{spark.sparkContext.applicationId}-{_RUN_ID}"
    )
    fs, hadoop_path = _get_filesystem_and_path(spark, run_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return f"{run_dir}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def working_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a scratch directory and delete it when the context exits."""
    folder = scratch_folder(spark, purpose)
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def write_new(rows: DataFrame, path: str) -> None:
    """Write rows as Parquet to a path that does not exist yet; see :func:`is_write_complete`."""
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    ).parquet(path)


def write_atomically(rows: DataFrame, path: str) -> None:
    """Run :func:`write_new` on a temporary path, then rename it so failed writes can be retried."""
    temp_path = f"{path}-attempt-{uuid.uuid4().hex[:12]}"
    write_new(rows, temp_path)
    fs, target_path = _get_filesystem_and_path(rows.sparkSession, path)
    _, source_path = _get_filesystem_and_path(rows.sparkSession, temp_path)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise FileExistsError(f"{path} is in the way of {temp_path}")


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the path contains a ``_SUCCESS`` marker."""
    return exists(spark, f"{path}/_SUCCESS")


def save(rows: DataFrame, path: str) -> DataFrame:
    """Write rows with :func:`write_new` and return a DataFrame backed by the written files."""
    write_new(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize rows for reuse. They are written to shared storage to survive executor loss."""
    return save(rows, scratch_folder(rows.sparkSession, purpose))


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
