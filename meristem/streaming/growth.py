"""Streaming jobs for daily growth metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meristem.actions import persisted
from meristem.marts import growth
from meristem.models.activity import activations, dated_events
from meristem.models.staging import stage
from meristem.models.warehouse import StagedTables
from meristem.operators.rows import union_all
from meristem.sources.datasets import DATASETS, EVENTS
from meristem.sources.stored import AppendTable, KeyedTable
from meristem.streaming.history import append_new_rows
from meristem.streaming.job import StreamJob


class DailyGrowth(StreamJob):
    """Compute the daily mart's measures from the customer, order and event streams, in that order.

    IDs already counted for each date are stored, so a micro-batch counts only new ones.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = KeyedTable(spark, f"{folder}/daily_growth", ["date"])
        self.counted = AppendTable(spark, f"{folder}/counted_ids")

    def prepare(self, *raw_dfs: DataFrame) -> DataFrame:
        return growth.measure_contributions(
            StagedTables(*map(stage, raw_dfs, DATASETS))
        )

    def store(self, batch: DataFrame, label: str) -> None:
        append_new_rows(
            self.counted, batch.drop("amount").where("id IS NOT NULL"), "date", label
        )
        increments_df = union_all(
            [self.counted.added(label), batch.select("date", "amount")]
        )
        self.table.accumulate(growth.daily_totals(increments_df), label)

    def read(self) -> DataFrame:
        return growth.with_rates(self.table.read())


class DailyActivations(StreamJob):
    """Count activated customers per day. Rows more than ``grace_days`` late go to a side table.

    Counts are final after the grace period. Lateness is based on each row's arrival time, because
    a watermark would make it depend on the order in which files are read.
    """

    def __init__(self, spark: SparkSession, folder: str, grace_days: int = 3):
        super().__init__(spark, folder)
        self.grace_days = grace_days
        self.counts = KeyedTable(spark, f"{folder}/daily_activations", ["date"])
        self.counted = AppendTable(spark, f"{folder}/counted_customers")
        self.late = AppendTable(spark, f"{folder}/late_activations")

    def prepare(self, raw_events_df: DataFrame) -> DataFrame:
        return dated_events(activations(stage(raw_events_df, EVENTS)))

    def store(self, batch: DataFrame, label: str) -> None:
        is_late = (
            F.datediff(F.col("received_at").cast("date"), "event_date")
            > self.grace_days
        )
        with persisted(batch):
            self.late.append(batch.where(is_late), label)
            on_time_df = batch.where(~is_late).select("event_date", "customer_id")
            append_new_rows(self.counted, on_time_df, "event_date", label)
        appended_df = union_all(
            [
                self.counted.added(label),
                self.late.added(label).select("event_date", F.lit(True).alias("late")),
            ]
        )
        increments_df = appended_df.groupBy(F.col("event_date").alias("date")).agg(
            F.count("customer_id").alias("activated_customers"),
            F.count("late").alias("late_rows"),
        )
        self.counts.accumulate(increments_df, label)

    def read(self) -> DataFrame:
        return self.counts.read()
