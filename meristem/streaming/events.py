"""Streaming jobs for marketing events."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meristem.actions import run_concurrently
from meristem.models.activity import dated_events
from meristem.models.staging import stage, unreadable_rows
from meristem.models.star import event_fact
from meristem.operators.calendar import on_days
from meristem.operators.spells import merge_intervals
from meristem.sources.csv_files import CsvInbox
from meristem.sources.datasets import EVENTS
from meristem.sources.stored import AppendTable, KeyedTable
from meristem.streaming.history import append_new_rows, days_around
from meristem.streaming.job import StreamJob


class EventFactLoad(StreamJob):
    """Append each incoming file to the event fact table exactly once, however late its rows are."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.fact = AppendTable(spark, f"{folder}/fct_marketing_event")
        self.quarantine = AppendTable(spark, f"{folder}/quarantine_marketing_events")

    def prepare(self, raw_events_df: DataFrame) -> DataFrame:
        EVENTS.require_columns(raw_events_df.columns)
        return raw_events_df

    def store(self, batch: DataFrame, label: str) -> None:
        # Both writes scan the source files, which is cheaper than caching a large micro-batch.
        outputs = {
            self.quarantine: unreadable_rows(batch, EVENTS),
            self.fact: event_fact(stage(batch, EVENTS)),
        }
        run_concurrently(
            self.spark, lambda table: table.append(outputs[table], label), outputs
        )

    def read(self) -> DataFrame:
        return self.fact.read()


class EventFileLoad(EventFactLoad):
    """Load the event fact table from a CSV inbox. Start this job without an input stream.

    Its own stream only lists new files, so they are read and split the same way as in a batch run.
    """

    def __init__(self, spark: SparkSession, folder: str, inbox: CsvInbox):
        super().__init__(spark, folder)
        self.inbox = inbox

    def prepare(self) -> DataFrame:
        return self.inbox.arrivals(self.spark)

    def store(self, batch: DataFrame, label: str) -> None:
        super().store(self.inbox.read(batch), label)


class EventDeduplication(StreamJob):
    """Deduplicate staged events, regardless of how late a duplicate arrives.

    Duplicates share a date, so a micro-batch is compared only with stored events on its dates.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = AppendTable(spark, f"{folder}/distinct_events")

    def prepare(self, raw_events_df: DataFrame) -> DataFrame:
        return stage(raw_events_df, EVENTS).select(*EVENTS.required)

    def store(self, batch: DataFrame, label: str) -> None:
        append_new_rows(self.table, batch, "event_date", label)

    def read(self) -> DataFrame:
        return self.table.read()


class ChannelReach(StreamJob):
    """Count distinct customers per channel over a window of ``window_days`` that slides daily.

    Each visit is stored once rather than once per window. Its customer is counted only in windows
    not already covered by an earlier visit or by a visit from a previous micro-batch.
    """

    def __init__(self, spark: SparkSession, folder: str, window_days: int = 7):
        super().__init__(spark, folder)
        self.window_days = window_days
        self.visits = AppendTable(spark, f"{folder}/visits")
        self.reach = KeyedTable(
            spark, f"{folder}/channel_reach", ["last_day", "channel"]
        )

    def prepare(self, raw_events_df: DataFrame) -> DataFrame:
        events_df = dated_events(stage(raw_events_df, EVENTS))
        return events_df.select("customer_id", "channel", "event_date")

    def store(self, batch: DataFrame, label: str) -> None:
        self.visits.append(batch.distinct().sortWithinPartitions("event_date"), label)
        new_df = self.visits.added(label)
        margin = self.window_days - 1
        old_df = (
            self.visits.before(label, new_df)
            .where(
                on_days("event_date", days_around(new_df, "event_date", margin, margin))
            )
            .join(new_df.select("customer_id").distinct(), "customer_id", "left_semi")
        )
        self.reach.accumulate(self._newly_reached(new_df, old_df), label)

    def read(self) -> DataFrame:
        return self.reach.read()

    def _newly_reached(self, new_df: DataFrame, old_df: DataFrame) -> DataFrame:
        df = new_df.withColumn("is_new", F.lit(True)).union(
            old_df.withColumn("is_new", F.lit(False))
        )
        latest_first = Window.partitionBy("customer_id", "channel").orderBy(
            F.desc("event_date")
        )
        previous_visit = F.lead("event_date").over(latest_first)
        next_stored_visit = F.min(F.when(~F.col("is_new"), F.col("event_date"))).over(
            latest_first
        )
        start_date = F.greatest(
            "event_date", F.date_add(previous_visit, self.window_days)
        )
        end_date_exclusive = F.least(
            F.date_add("event_date", self.window_days), next_stored_visit
        )
        return (
            df.withColumns({"first": start_date, "stop": end_date_exclusive})
            .where("first < stop")
            .withColumn(
                "last_day", F.explode(F.sequence("first", F.date_sub("stop", 1)))
            )
            .groupBy("last_day", "channel")
            .agg(F.count("*").alias("customers"))
        )


class EngagementSessions(StreamJob):
    """Sessionize each customer's events, allowing gaps of up to ``max_gap_days``.

    A session window would finalize a session once the watermark has passed. Instead, late rows
    are merged with the customer's stored sessions, and the result replaces them.
    """

    def __init__(self, spark: SparkSession, folder: str, max_gap_days: int = 14):
        super().__init__(spark, folder)
        self.max_gap_days = max_gap_days
        self.spells = KeyedTable(spark, f"{folder}/engagement_spells", ["customer_id"])

    def prepare(self, raw_events_df: DataFrame) -> DataFrame:
        return dated_events(stage(raw_events_df, EVENTS)).select(
            "customer_id", "event_date"
        )

    def store(self, batch: DataFrame, label: str) -> None:
        daily_df = batch.groupBy("customer_id", "event_date").agg(
            F.count("*").alias("event_rows")
        )
        intervals_df = daily_df.selectExpr(
            "customer_id",
            "event_date AS first_day",
            "event_date AS last_day",
            "event_rows",
        )
        self.spells.merge(intervals_df, label, self._merge)

    def read(self) -> DataFrame:
        return self.spells.read()

    def _merge(self, df: DataFrame) -> DataFrame:
        event_count = F.sum("event_rows").alias("event_rows")
        return merge_intervals(df, "customer_id", self.max_gap_days, event_count).drop(
            "spell_no"
        )
