"""Run streaming jobs over the raw tables in a data directory and return their output.

With a ``store_dir``, the next call resumes from the checkpoint and reads only new files.
Without one, the job starts from the beginning in a scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from meristem.actions import run_concurrently
from meristem.models.warehouse import Warehouse
from meristem.sources.datasets import DATASETS, EVENTS, ORDERS, Dataset
from meristem.sources.folders import scratch_folder
from meristem.sources.tables import stream_source
from meristem.streaming import events, growth, orders
from meristem.streaming.job import StreamJob


def stream_daily_growth(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute daily growth metrics for the dates that have data.

    Results match the daily mart. An ID counts once per day even if its duplicates arrive in
    different micro-batches, and a late row updates the metrics for its date.
    """
    job = growth.DailyGrowth(spark, _folder(spark, store_dir))
    return _catch_up(job, data_dir, *DATASETS)


def stream_daily_activations(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute daily activation counts, finalized after three days, and late-arrival counts.

    Intended for consumers that need stable numbers. An activation that arrives more than three
    days after its date goes to a side table and counts only in ``late_rows``.
    """
    job = growth.DailyActivations(spark, _folder(spark, store_dir))
    return _catch_up(job, data_dir, EVENTS)


def stream_event_dedup(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Deduplicate marketing events that the source redelivers.

    Duplicates match on all five staged columns and may differ in arrival time. Distinct events
    that share an ID are all kept.
    """
    job = events.EventDeduplication(spark, _folder(spark, store_dir))
    return _catch_up(job, data_dir, EVENTS)


def stream_weekly_reach(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count the customers reached per marketing channel over a sliding seven-day window.

    Returns one row per channel and ``last_day`` of a non-empty window. The counts are exact.
    """
    job = events.ChannelReach(spark, _folder(spark, store_dir))
    return _catch_up(job, data_dir, EVENTS)


def stream_engagement_spells(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Sessionize each customer's engagement using a two-week inactivity gap.

    Returns one row per session, including open ones. A late event can extend or merge sessions.
    """
    job = events.EngagementSessions(spark, _folder(spark, store_dir))
    return _catch_up(job, data_dir, EVENTS)


def stream_channel_revenue(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute daily revenue per acquisition channel.

    Orders are joined to the customer dimension as they arrive. Unknown customers are grouped under
    a null channel, so daily revenue totals reconcile with the daily mart.
    """
    dimension = Warehouse(spark, data_dir).dimension
    job = orders.ChannelRevenue(spark, _folder(spark, store_dir), dimension)
    return _catch_up(job, data_dir, ORDERS)


def stream_customer_purchases(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Summarize each customer's purchases, including when they became a repeat purchaser.

    Returns one row per purchasing customer, for triggering lifecycle messages. A late order
    corrects the first, second and last purchase dates.
    """
    job = orders.CustomerPurchases(spark, _folder(spark, store_dir))
    return _catch_up(job, data_dir, ORDERS)


def stream_orders_after_activation(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the purchases made within a week after an activation.

    There is one row per completed order row and matching activation date of its customer,
    regardless of which arrives first.
    """
    job = orders.OrdersAfterActivation(spark, _folder(spark, store_dir))
    return _catch_up(job, data_dir, ORDERS, EVENTS)


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count accepted and quarantined order rows by arrival date and outcome.

    A row gets the first outcome that applies: ``unreadable``, ``missing_value``,
    ``negative_amount``, ``unknown_customer``, or else ``accepted``.
    """
    customers = Warehouse(spark, data_dir).customers
    job = orders.OrderQualityMonitor(spark, _folder(spark, store_dir), customers)
    return _catch_up(job, data_dir, ORDERS)


def _folder(spark: SparkSession, store_dir: str | None) -> str:
    return store_dir or scratch_folder(spark, "stream")


def _catch_up(job: StreamJob, data_dir: str, *datasets: Dataset) -> DataFrame:
    warehouse = Warehouse(job.spark, data_dir)
    warehouse.require_raw_sources()

    def read_stream(dataset: Dataset) -> DataFrame:
        warehouse.account_for(dataset)
        return stream_source(job.spark, data_dir, dataset)

    return job.catch_up(*run_concurrently(job.spark, read_stream, datasets))
