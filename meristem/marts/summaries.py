"""Single-source aggregations, and calendars derived from the source dates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meristem.functions.measures import sum_money
from meristem.models.activity import activations, purchases
from meristem.models.warehouse import StagedTables
from meristem.operators.rows import union_all


def event_counts(events: DataFrame) -> DataFrame:
    """Count distinct event IDs per type, so that duplicates are counted once."""
    return events.groupBy("event_type").agg(
        F.count_distinct("event_id").alias("events")
    )


def order_totals(orders: DataFrame) -> DataFrame:
    """Count distinct orders and sum the amounts of all rows per status."""
    return orders.groupBy("order_status").agg(
        F.count_distinct("order_id").alias("orders"),
        sum_money("amount").alias("amount"),
    )


def signups_per_day(customers: DataFrame) -> DataFrame:
    """Count distinct customers per signup date."""
    signup_count = F.count_distinct("customer_id").alias("new_customers")
    return _group_by_day(customers, "signup_date").agg(signup_count)


def activations_per_day(events: DataFrame) -> DataFrame:
    """Count distinct activated customers per date, including those with no customer record."""
    activated_count = F.count_distinct("customer_id").alias("activated_customers")
    return _group_by_day(activations(events), "event_date").agg(activated_count)


def revenue_per_day(orders: DataFrame) -> DataFrame:
    """Count distinct completed orders and sum revenue for each date with a purchase."""
    return _group_by_day(purchases(orders), "order_date").agg(
        F.count_distinct("order_id").alias("completed_orders"),
        sum_money("amount").alias("gross_revenue"),
    )


def observed_dates(staged: StagedTables) -> DataFrame:
    """Return each distinct ``date`` present in any source, including null."""
    return union_all(
        df.select(F.col(dataset.date).alias("date"))
        for dataset, df in staged.by_dataset().items()
    ).distinct()


def spanned_dates(staged: StagedTables) -> DataFrame:
    """Build a ``date`` spine from the earliest to the latest date in any source."""
    date_range = observed_dates(staged).agg(
        F.sequence(F.min("date"), F.max("date")).alias("dates")
    )
    return date_range.select(F.explode("dates").alias("date"))


def _group_by_day(df: DataFrame, date_col: str):
    return df.where(F.col(date_col).isNotNull()).groupBy(F.col(date_col).alias("date"))
