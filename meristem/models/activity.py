"""Shared filters and aggregations for purchases, activations, touchpoints and activity.

Orders and events can be heavily skewed towards one account. The aggregations reduce each account
to one row, or one per period, before any join or window.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meristem.definitions import ACTIVATION, COMPLETED
from meristem.functions.measures import sum_money


def purchases(orders: DataFrame) -> DataFrame:
    """Return completed orders."""
    return orders.where(F.col("order_status") == COMPLETED)


def dated_purchases(orders: DataFrame) -> DataFrame:
    """Return completed orders with a non-null customer id and date."""
    return purchases(orders).where("customer_id IS NOT NULL AND order_date IS NOT NULL")


def activations(events: DataFrame) -> DataFrame:
    """Return activation events."""
    return events.where(F.col("event_type") == ACTIVATION)


def dated_events(events: DataFrame) -> DataFrame:
    """Return events with a non-null customer id and date."""
    return events.where("customer_id IS NOT NULL AND event_date IS NOT NULL")


def touches(events: DataFrame) -> DataFrame:
    """Return events eligible for attribution: those with a customer id, date and channel."""
    return dated_events(events).where(F.col("channel") != "")


def filter_identified_rows(df: DataFrame) -> DataFrame:
    """Return rows with a non-null customer id."""
    return df.where("customer_id IS NOT NULL")


def cohort_members(dimension: DataFrame) -> DataFrame:
    """Return customers with a non-null id and signup date."""
    return filter_identified_rows(dimension).where("signup_date IS NOT NULL")


def activity(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Return ``customer_id, date`` for every purchase and event, including duplicates."""
    order_dates = dated_purchases(orders).select(
        "customer_id", F.col("order_date").alias("date")
    )
    event_dates = dated_events(events).select(
        "customer_id", F.col("event_date").alias("date")
    )
    return order_dates.unionByName(event_dates)


def buyer_totals(orders: DataFrame) -> DataFrame:
    """Aggregate purchases by buyer: row count, non-null id count, revenue, first and last date."""
    return (
        filter_identified_rows(purchases(orders))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("purchases"),
            F.count("order_id").alias("purchases_with_id"),
            sum_money("amount").alias("revenue"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )


def daily_spend(orders: DataFrame) -> DataFrame:
    """Aggregate ``purchases`` (row count) and ``revenue`` by buyer and ``order_date``."""
    return (
        dated_purchases(orders)
        .groupBy("customer_id", "order_date")
        .agg(F.count("*").alias("purchases"), sum_money("amount").alias("revenue"))
    )


def monthly_spend(orders: DataFrame) -> DataFrame:
    """Aggregate ``purchases`` (row count) and ``revenue`` by buyer and ``month`` (start date)."""
    return (
        dated_purchases(orders)
        .groupBy("customer_id", F.trunc("order_date", "month").alias("month"))
        .agg(F.count("*").alias("purchases"), sum_money("amount").alias("revenue"))
    )
