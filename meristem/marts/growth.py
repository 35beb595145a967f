"""Acquisition, activation and revenue over time.

The three sources are unioned into one narrow table and aggregated in two stages: first including
the ID, which distributes skewed dates across the cluster, and then without it. No joins are needed.
Rows that only extend the date range have a null ID and are combined before the shuffle.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meristem.definitions import ACTIVATION, COMPLETED
from meristem.functions.measures import to_money, sum_money, coalesce_zero, safe_divide
from meristem.models.activity import purchases
from meristem.models.warehouse import StagedTables
from meristem.operators.calendar import fill_gaps, interval
from meristem.operators.rows import union_all
from meristem.operators.timelines import ordered_days
from meristem.sources.datasets import require_delivery_columns

COUNT_MEASURES = ("new_customers", "activated_customers", "completed_orders")
MEASURES = (*COUNT_MEASURES, "gross_revenue")


def daily_growth(staged: StagedTables) -> DataFrame:
    """Build the daily mart, with one row per day across the date range of all sources.

    Customer and order counts use distinct IDs, while revenue is summed without deduplication.
    ``activation_rate`` divides a day's activations by the same day's signups, so it can exceed 1.
    """
    totals = daily_totals(measure_contributions(staged))
    return with_rates(fill_gaps(totals, "date")).orderBy("date")


def periodic_growth(staged: StagedTables) -> DataFrame:
    """Aggregate the growth measures by week, month and quarter, counting each ID once per period.

    Each ID is counted on its first date in a period. This takes a single shuffle to sort the dates
    of each ID, instead of one shuffle per grain.
    """
    grain_intervals = {
        "week": interval(days=7),
        "month": interval(months=1),
        "quarter": interval(months=3),
    }
    periods = [
        F.struct(
            F.lit(grain).alias("grain"), F.trunc("date", grain).alias("period_start")
        )
        for grain in grain_intervals
    ]
    id_days = ordered_days(measure_contributions(staged), ["id", "measure"], "date")
    purchases_by_date = purchases(staged.orders).groupBy(
        F.col("order_date").alias("date")
    )
    revenue = purchases_by_date.agg(F.sum("amount").alias("amount")).where(
        "date IS NOT NULL"
    )
    is_first_in_period = F.expr("previous_day IS NULL OR previous_day < period_start")
    totals = (
        union_all([id_days, revenue])
        .select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start")
        .agg(
            *(
                F.count_if(contributes_to_count(name) & is_first_in_period).alias(name)
                for name in COUNT_MEASURES
            ),
            sum_money("amount").alias("gross_revenue"),
        )
    )
    step = F.coalesce(
        *(
            F.when(F.col("grain") == grain, size)
            for grain, size in grain_intervals.items()
        )
    )
    return with_rates(fill_gaps(totals, "period_start", step, by=["grain"]))


def restatements(staged: StagedTables, published_on: date) -> DataFrame:
    """Return the daily values that differ from the snapshot as of the start of ``published_on``.

    The result has one row per date and measure, with ``earlier_value``, ``current_value`` and
    ``difference``. The earlier and current values are computed in a single scan.
    """
    for df in staged:
        require_delivery_columns(df.columns, "received_at")
    is_before_cutoff = F.col("received_at").cast("date") < published_on
    per_id = (
        measure_contributions(staged, "received_at")
        .where(F.col("date") < published_on)
        .groupBy("date", "measure", "id")
        .agg(
            F.bool_or(is_before_cutoff).alias("was_known"),
            F.sum(F.when(is_before_cutoff, F.col("amount"))).alias("earlier_amount"),
            F.sum("amount").alias("amount"),
        )
    )
    snapshot_aggs = {
        name: (
            F.count_if(contributes_to_count(name) & F.col("was_known")),
            F.count_if(contributes_to_count(name)),
        )
        for name in COUNT_MEASURES
    }
    snapshot_aggs["gross_revenue"] = (F.sum("earlier_amount"), F.sum("amount"))
    measure_structs = [
        F.struct(
            F.lit(name).alias("measure"),
            to_money(earlier).alias("earlier_value"),
            to_money(current).alias("current_value"),
        )
        for name, (earlier, current) in snapshot_aggs.items()
    ]
    return (
        per_id.groupBy("date")
        .agg(F.array(*measure_structs).alias("figures"))
        .select("date", F.inline("figures"))
        .withColumn(
            "difference", to_money(F.col("current_value") - F.col("earlier_value"))
        )
        .where("difference != 0")
    )


def measure_contributions(staged: StagedTables, *passthrough_cols: str) -> DataFrame:
    """Union all dated source rows into the long format ``date, measure, id, amount``."""
    is_activation = F.col("event_type") == ACTIVATION
    is_purchase = F.col("order_status") == COMPLETED

    def project_source(
        df: DataFrame, date_col: str, measure: str, id_expr: Column, *extra_cols: Column
    ):
        return df.where(F.col(date_col).isNotNull()).select(
            F.col(date_col).alias("date"),
            F.lit(COUNT_MEASURES.index(measure)).alias("measure"),
            id_expr.cast("string").alias("id"),
            *extra_cols,
            *passthrough_cols,
        )

    customer_id = F.col("customer_id")
    completed_order_id = F.when(is_purchase, F.col("order_id"))
    amount = F.when(is_purchase, F.col("amount")).alias("amount")
    activated_id = F.when(is_activation, customer_id)
    return union_all(
        [
            project_source(
                staged.orders,
                "order_date",
                "completed_orders",
                completed_order_id,
                amount,
            ),
            project_source(
                staged.customers, "signup_date", "new_customers", customer_id
            ),
            project_source(
                staged.events, "event_date", "activated_customers", activated_id
            ),
        ]
    )


def contributes_to_count(measure: str) -> Column:
    """Return whether a row has a non-null ID for ``measure``, one of ``COUNT_MEASURES``."""
    return (F.col("measure") == COUNT_MEASURES.index(measure)) & F.col("id").isNotNull()


def daily_totals(contributions: DataFrame) -> DataFrame:
    """Aggregate contributions into ``MEASURES`` for each date present in the input."""
    return (
        contributions.groupBy("date", "measure", "id")
        .agg(F.sum("amount").alias("amount"))
        .groupBy("date")
        .agg(
            *(
                F.count_if(contributes_to_count(name)).alias(name)
                for name in COUNT_MEASURES
            ),
            sum_money("amount").alias("gross_revenue"),
        )
    )


def with_rates(totals: DataFrame) -> DataFrame:
    """Fill null measures with 0, then add ``activation_rate`` and ``average_order_value``."""
    zero_filled = {name: coalesce_zero(name) for name in COUNT_MEASURES} | {
        "gross_revenue": to_money("gross_revenue")
    }
    return totals.withColumns(zero_filled).withColumns(
        {
            "activation_rate": safe_divide("activated_customers", "new_customers"),
            "average_order_value": safe_divide("gross_revenue", "completed_orders"),
        }
    )
