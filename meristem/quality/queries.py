"""Data quality reports for a data folder."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meristem.definitions import (
    APPROVED_CHANNELS,
    EVENT_TYPES,
    MARKETING_CHANNELS,
    ORDER_STATUSES,
)
from meristem.models.star import event_fact, order_fact
from meristem.models.warehouse import Warehouse
from meristem.operators.rows import optional_columns, union_all
from meristem.quality import checks, drift, gate, reconciliation
from meristem.sources.datasets import CUSTOMERS, DATASETS, EVENTS, ORDERS, Dataset

# Countries and plans change over time, so they have no list of accepted values.
ACCEPTED_VALUES = {
    CUSTOMERS: {"acquisition_channel": APPROVED_CHANNELS},
    ORDERS: {"order_status": ORDER_STATUSES},
    EVENTS: {"event_type": EVENT_TYPES, "channel": MARKETING_CHANNELS},
}


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the pre-publish check results and which check would stop a run.

    The three ids must be unique, every customer needs an id and a signup date, and no amount may be
    negative. All six checks are evaluated, so a single pass shows everything that needs fixing.
    """
    warehouse = Warehouse(spark, data_dir)
    return gate.publishing_report(
        warehouse.dimension, order_fact(warehouse.orders), event_fact(warehouse.events)
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the staged tables.

    A duplicate key violates the table's grain and causes join fan-out. Two null keys count as
    duplicates.
    """
    tables = Warehouse(spark, data_dir).staged.by_dataset()
    return _union_by_dataset(
        {d: checks.find_duplicate_keys(df, d.key) for d, df in tables.items()}
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every required column of the staged tables.

    Returns one row per column, including columns that pass. Blank strings do not count as null.
    """
    tables = Warehouse(spark, data_dir).staged.by_dataset()
    return _union_by_dataset(
        {d: checks.null_counts(df, d.required) for d, df in tables.items()}
    )


def check_null_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a required column's null rate spikes above its baseline.

    Detects a feed that broke for a day, which the totals in ``check_not_null`` would hide.
    """
    null_spikes = {
        dataset: checks.find_null_spikes(
            df,
            dataset.date,
            [name for name in dataset.required if name != dataset.date],
        )
        for dataset, df in Warehouse(spark, data_dir).staged.by_dataset().items()
    }
    return _union_by_dataset(null_spikes)


def check_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders whose amount is below zero.

    A refund is a status and not a sign, so such an amount is an error under any status.
    """
    negative_df = checks.find_negative_rows(Warehouse(spark, data_dir).orders, "amount")
    row_no_cols = optional_columns(negative_df, "row_no")
    return negative_df.select(
        *row_no_cols, "order_id", "customer_id", "order_status", "amount"
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find channels, statuses and event types that the business rules do not define.

    A new spelling such as ``complete`` would be silently excluded from revenue. Returns one row
    per column and value, with its row count.
    """
    tables = Warehouse(spark, data_dir).staged.by_dataset()
    return _union_by_dataset(
        {
            d: checks.find_unexpected_values(df, ACCEPTED_VALUES[d])
            for d, df in tables.items()
        }
    )


def check_category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the month-over-month distribution drift of each categorical column.

    A spike indicates a change in tracking or in the business, even if every value is valid.
    ``drift`` ranges from 0 for identical distributions to 1 for disjoint ones.
    """
    drift_by_dataset = {
        dataset: drift.category_drift(
            df, dataset.date, dataset.lower_case + dataset.upper_case
        )
        for dataset, df in Warehouse(spark, data_dir).staged.by_dataset().items()
    }
    return _union_by_dataset(drift_by_dataset)


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer ids in events or orders that are missing from the customer source.

    These orphans are counted in the daily mart but not in any channel or cohort. Rows with a null
    customer id are grouped into one row per source.
    """
    warehouse = Warehouse(spark, data_dir)
    facts = {EVENTS: warehouse.events, ORDERS: warehouse.orders}
    return _union_by_dataset(
        {
            d: checks.find_orphan_keys(df, warehouse.customers, "customer_id")
            for d, df in facts.items()
        }
    )


def check_readable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw dates and amounts that staging cannot parse, so they can be fixed upstream.

    Returns one row per column and distinct value, exactly as received, with the number of rows
    that contain it.
    """
    warehouse = Warehouse(spark, data_dir)
    return _union_by_dataset(
        {
            d: checks.find_unparseable_values(warehouse.unreadable(d), d)
            for d in DATASETS
        }
    )


def staging_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the staged and dropped row counts and the dropped revenue for each source.

    ``passed`` is true if no rows are dropped. ``undated_rows`` are kept, but cannot appear in
    daily reports.
    """
    warehouse = Warehouse(spark, data_dir)
    return _union_by_dataset(
        {d: checks.staging_losses(warehouse.raw(d), d) for d in DATASETS}
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly revenue between the daily mart and the channel mart.

    Recognized revenue is broken down into unknown customers, customers without a channel, and the
    remainder, which is the only part included in the channel mart.
    """
    warehouse = Warehouse(spark, data_dir)
    return reconciliation.reconcile_revenue(warehouse.dimension, warehouse.orders)


def signup_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose signup conflicts with their events or postdates their first order.

    Returns one row per customer and ``issue``: ``no_signup_event``, ``date_differs``,
    ``channel_differs`` or ``order_before_signup``. Each makes the cohort or channel unreliable.
    """
    warehouse = Warehouse(spark, data_dir)
    return reconciliation.reconcile_signups(
        warehouse.dimension, warehouse.orders, warehouse.events
    )


def channel_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often the recorded acquisition channel matches the first-touch channel.

    Every channel report relies on the customer record. This shows which channels bring in
    customers that are attributed to other channels.
    """
    warehouse = Warehouse(spark, data_dir)
    return reconciliation.reconcile_channels(warehouse.dimension, warehouse.events)


def order_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize resent and corrected orders and how much they overstate revenue in the marts.

    Returns one row per pair of first and final status, such as completed and then refunded.
    """
    return reconciliation.reconcile_order_versions(Warehouse(spark, data_dir).orders)


def orphan_id_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest fixes for orphan ids that match exactly one customer, ignoring case and padding.

    The suggestions are for the source owner to review; no report applies them.
    """
    warehouse = Warehouse(spark, data_dir)
    facts = warehouse.events.select("customer_id").union(
        warehouse.orders.select("customer_id")
    )
    return reconciliation.suggest_customer_ids(facts, warehouse.customers)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source's arrival lag to show what a date watermark would miss.

    Returns one row per source and lag in days between a row's date and its arrival.
    ``cumulative_share`` shows how complete a day's data is after that many days.
    """
    return reconciliation.arrival_lags(Warehouse(spark, data_dir).staged)


def _union_by_dataset(results: Mapping[Dataset, DataFrame]) -> DataFrame:
    return union_all(
        df.select(F.lit(dataset.name).alias("dataset"), "*")
        for dataset, df in results.items()
    )
