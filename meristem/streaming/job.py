"""Base classes for streaming jobs: output directory, checkpointing and exactly-once writes."""

import re
from abc import ABC, abstractmethod

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from meristem.actions import configured
from meristem.sources.datasets import MissingColumnsError
from meristem.sources.stored import AppendTable, KeyedTable

# Jobs never drop late rows, so there is no watermark to evict state. Keep it on disk in RocksDB.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# A missing-columns error raised in a task only surfaces in the streaming exception's message.
_MISSING_COLUMNS_PATTERN = re.compile(r"source \w+ lacks the columns [\w, ]+ in \S+")


class StreamJob(ABC):
    """Writes raw streams to tables under ``folder``, resuming from the last checkpoint.

    On restart, Spark replays the unfinished micro-batch with the same batch ID. Each table commits
    a batch ID only once, so no rows are lost or duplicated even if only some tables were written.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def prepare(self, *sources: DataFrame) -> DataFrame:
        """Build the streaming DataFrame from the raw sources."""

    @abstractmethod
    def store(self, batch_df: DataFrame, label: str) -> None:
        """Write one micro-batch to the output tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, *sources: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query on a trigger interval (e.g. ``"5 minutes"``), else ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(*sources)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(
                lambda batch_df, batch_id: self.take(batch_df, f"batch_{batch_id}")
            )
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        # The query keeps its own copy of the session config it starts with.
        conf = {
            key: self.spark.conf.get(key, value)
            for key, value in _ROCKSDB_STATE_CONF.items()
        }
        with configured(self.spark, conf):
            return writer.start()

    def catch_up(self, *sources: DataFrame) -> DataFrame:
        """Process all pending files, then stop and return the output."""
        try:
            self.start(*sources).awaitTermination()
        except StreamingQueryException as exc:
            if error_match := _MISSING_COLUMNS_PATTERN.search(str(exc)):
                raise MissingColumnsError(error_match[0]) from exc
            raise
        return self.read()

    def take(self, batch_df: DataFrame, label: str) -> None:
        """Process a micro-batch, which may be a replay."""
        self.store(batch_df, label)


class AggregatingJob(StreamJob):
    """A job that keeps an aggregate in Spark's state store and writes to a single ``table``."""

    output_mode = "update"
    table: AppendTable | KeyedTable

    def take(self, batch_df: DataFrame, label: str) -> None:
        if self.table.has(label):
            # The output is already committed, but the batch must still run to update the state.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.store(batch_df, label)
