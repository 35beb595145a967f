"""Query entry points that build the marts from a data directory."""

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meristem.definitions import REVENUE_POLICIES
from meristem.marts import (
    active_customers,
    channels,
    growth,
    repeat_purchase,
    summaries,
    views,
)
from meristem.marts.revenue_policies import revenue_by_policy
from meristem.models.warehouse import Warehouse


def mart_daily_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily signups, activations, orders and revenue, with no date gaps.

    This is the primary report. It covers the date range of all sources and zero-fills days without
    activity. Customers and orders are counted once per day, whether or not a matching customer
    record exists. Revenue is the sum over completed order rows.
    """
    return growth.daily_growth(Warehouse(spark, data_dir).staged)


def mart_daily_growth_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily mart in SQL for observed dates only, computing ratios before zero-filling.

    The three staged tables remain registered as temporary views for further queries. Source rows
    with a null date produce a single empty row with a null date.
    """
    return views.observed_daily_growth(Warehouse(spark, data_dir).staged)


def growth_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the growth measures by week, month and quarter.

    Daily distinct counts are not additive, because an ID may occur on several days. Here each ID is
    counted once per period. Weeks start on Monday, and empty periods are zero-filled.
    """
    return growth.periodic_growth(Warehouse(spark, data_dir).staged)


def daily_mart_restatements(
    spark: SparkSession, data_dir: str, published_on: date = date(2025, 10, 1)
) -> DataFrame:
    """Return the daily values that late-arriving data has changed since publication.

    The result has one row per earlier date and measure where the current mart differs from its
    snapshot as of the start of ``published_on``. Use it to reconcile previously reported numbers.
    """
    return growth.restatements(Warehouse(spark, data_dir).staged, published_on)


def mart_channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers, conversion and revenue per acquisition channel, highest revenue first.

    Compares channels by their customers' purchases. Both rates use all of a channel's customers as
    the denominator. Orders from unknown customers or customers without a channel are excluded.
    """
    warehouse = Warehouse(spark, data_dir)
    return channels.channel_performance(warehouse.dimension, warehouse.orders)


def segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion and revenue by channel, country and plan, with all subtotals.

    Precomputed, so that a dashboard can look up any combination of filters. ``rolled_up`` is 0 for
    the finest segments and 7 for the grand total.
    """
    warehouse = Warehouse(spark, data_dir)
    return channels.segment_subtotals(warehouse.dimension, warehouse.orders)


def customer_purchase_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged customer row with its first order date, order count and purchaser flags.

    This is the row-level detail for the repeat-purchase mart. Every completed order row counts as
    a purchase, including duplicates and rows with a null date.
    """
    warehouse = Warehouse(spark, data_dir)
    return repeat_purchase.purchase_behavior(warehouse.customers, warehouse.orders)


def mart_repeat_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase and repeat-purchase rates per signup month.

    The denominator is the cohort's customers for ``purchase_rate`` and its purchasers for
    ``repeat_purchase_rate``. There is no time limit, so older cohorts have had longer to buy.
    """
    warehouse = Warehouse(spark, data_dir)
    return repeat_purchase.repeat_purchase_rates(warehouse.customers, warehouse.orders)


def rolling_active_customers(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Return the exact number of active customers in the trailing window ending on each date.

    A purchase or any marketing event makes an ID active; a customer record alone does not. The
    date range matches the daily mart.
    """
    return active_customers.trailing_active_customers(
        Warehouse(spark, data_dir).staged, days
    )


def events_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count marketing events per type.

    Counts distinct event IDs, so duplicates do not inflate the totals. Null and blank types are
    reported as separate rows.
    """
    return summaries.event_counts(Warehouse(spark, data_dir).events)


def orders_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count and amount per status, including cancelled and refunded orders.

    Shows the orders that the revenue marts exclude. An order whose status was corrected is counted
    under both statuses.
    """
    return summaries.order_totals(Warehouse(spark, data_dir).orders)


def revenue_status_policies(
    spark: SparkSession,
    data_dir: str,
    policies: Mapping[str, Collection[str]] = REVENUE_POLICIES,
) -> DataFrame:
    """Compare standard monthly revenue with policies that include pending or refunded orders.

    A policy is a named set of order statuses recognized as revenue. ``difference`` is its revenue
    minus that of completed orders. Orders with a null date are grouped under a null month.
    """
    return revenue_by_policy(Warehouse(spark, data_dir).orders, policies)


def daily_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count signups per day, reading only the customers table.

    Days without signups are omitted.
    """
    return summaries.signups_per_day(Warehouse(spark, data_dir).customers)


def daily_activations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count activated customers per day, reading only the events table.

    Days without activations are omitted. A customer who activates on two days is counted on both.
    """
    return summaries.activations_per_day(Warehouse(spark, data_dir).events)


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed orders and revenue per day, reading only the orders table.

    Days without completed orders are omitted.
    """
    return summaries.revenue_per_day(Warehouse(spark, data_dir).orders)


def calendar_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every date in the range covered by the sources.

    Use it as a date spine for reports that must include days without activity.
    """
    return summaries.spanned_dates(Warehouse(spark, data_dir).staged)


def calendar_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct dates present in any source.

    Includes null if any row has a null date. Dates that are in the dense calendar but missing here
    suggest an outage.
    """
    return summaries.observed_dates(Warehouse(spark, data_dir).staged)
