"""Queries for the staging, dimension and fact tables of a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from meristem.definitions import REVENUE_STATUSES
from meristem.models import channels, star
from meristem.models.activity import activations
from meristem.models.records import as_records
from meristem.models.warehouse import Warehouse
from meristem.operators.rows import union_all
from meristem.sources.csv_files import FILE_POSITION
from meristem.sources.datasets import CUSTOMERS, EVENTS, ORDERS, Dataset
from meristem.sources.quarantine import write_to_quarantine


def stg_customers(
    spark: SparkSession, data_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Stage customers: parse signup dates strictly, normalize categories, quarantine bad rows.

    All versions of a customer are kept. Channel and plan are lowercased and country is uppercased,
    so that case variants do not form separate groups in reports.
    """
    return _stage_with_quarantine(Warehouse(spark, data_dir), CUSTOMERS, quarantine_dir)


def stg_orders(
    spark: SparkSession, data_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Stage orders: parse dates and amounts strictly, normalize status, quarantine bad rows.

    Staging only checks that values are parseable. Duplicate orders, negative amounts and unknown
    statuses are kept for the data quality checks to report.
    """
    return _stage_with_quarantine(Warehouse(spark, data_dir), ORDERS, quarantine_dir)


def stg_marketing_events(
    spark: SparkSession, data_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Stage events: parse dates strictly, normalize type and channel, quarantine bad rows.

    Redelivered events are not deduplicated, and events with a null date are kept.
    """
    return _stage_with_quarantine(Warehouse(spark, data_dir), EVENTS, quarantine_dir)


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension.

    Keeps the entire first source row for each customer id, so that a later correction does not
    move a customer to another cohort or channel. Rows with a null id are treated as a single
    customer.
    """
    return Warehouse(spark, data_dir).dimension


def fct_order(
    spark: SparkSession,
    data_dir: str,
    revenue_statuses: Sequence[str] = REVENUE_STATUSES,
) -> DataFrame:
    """Build the order fact table.

    Includes every staged order row with its extra columns. ``recognized_revenue`` is the order
    amount if the status is in ``revenue_statuses`` and 0 otherwise, so that lost orders can be
    analysed without inflating sales.
    """
    return star.order_fact(Warehouse(spark, data_dir).orders, revenue_statuses)


def fct_marketing_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marketing event fact table.

    Includes every staged event, with ``is_signup`` and ``is_activation`` flags for reports to sum.
    """
    return star.event_fact(Warehouse(spark, data_dir).events)


def channel_scope(
    spark: SparkSession, data_dir: str, channel: str = "referral"
) -> DataFrame:
    """Return the customer, order and event records for one acquisition channel.

    This is the population behind a channel-filtered metric. Orders and events are matched through
    their customer, regardless of the event's own channel, and appear once even if that customer
    has duplicate rows.
    """
    scope = channels.scope_to_channel(Warehouse(spark, data_dir).staged, channel)
    return union_all(
        as_records(df, dataset) for dataset, df in scope.by_dataset().items()
    )


def channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order and activation with its customer's acquisition channel.

    The row count is preserved: unknown customers get a null channel, and duplicate ids in the
    dimension raise an error.
    """
    warehouse = Warehouse(spark, data_dir)
    facts = as_records(warehouse.orders, ORDERS).union(
        as_records(activations(warehouse.events), EVENTS)
    )
    attributed = channels.with_acquisition_channel(facts, warehouse.dimension)
    return attributed.select(*facts.columns, "acquisition_channel")


def _stage_with_quarantine(
    warehouse: Warehouse, dataset: Dataset, quarantine_dir: str | None
) -> DataFrame:
    write_to_quarantine(warehouse.unreadable(dataset), dataset.name, quarantine_dir)
    return warehouse.staged_rows(dataset).drop(FILE_POSITION)
