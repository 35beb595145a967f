"""Retention, lifetime value and conversion metrics for monthly signup cohorts.

Collected sets hold one customer's distinct days or months, so the date range bounds their size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meristem.functions.dates import month_label, month_number
from meristem.functions.measures import (
    sum_money,
    coalesce_zero,
    percentile_days,
    safe_divide,
)
from meristem.models.activity import (
    activations,
    cohort_members,
    daily_spend,
    dated_events,
    dated_purchases,
)
from meristem.operators.calendar import global_window_agg
from meristem.operators.rows import union_all


def compute_cohort_retention(dim_customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute the share of each signup cohort that buys in each month, up to the latest purchase."""
    cohorts = cohort_members(dim_customers).select(
        "customer_id", F.trunc("signup_date", "month").alias("cohort")
    )
    purchase_months = (
        dated_purchases(orders)
        .groupBy("customer_id")
        .agg(F.collect_set(month_number("order_date")).alias("months"))
        .select("customer_id", F.explode("months").alias("month"))
    )
    # Keep unmatched buyers (null cohort) so they count toward the latest purchase month.
    # Rows with a null month hold the cohort size.
    counts = (
        union_all([purchase_months.join(cohorts, "customer_id", "left"), cohorts])
        .groupBy("cohort", "month")
        .count()
    )
    has_month = F.col("month").isNotNull()
    cohort_stats = counts.groupBy("cohort").agg(
        F.max(F.when(~has_month, F.col("count"))).alias("cohort_size"),
        F.map_from_entries(
            F.collect_list(F.when(has_month, F.struct("month", "count")))
        ).alias("buyers"),
        F.max("month").alias("last_month"),
    )
    active_count = F.try_element_at(
        "buyers", month_number("cohort") + F.col("month_offset")
    )
    return (
        cohort_stats.withColumn(
            "age", global_window_agg(F.max("last_month")) - month_number("cohort")
        )
        .where("age >= 0")
        .withColumn("month_offset", F.explode(F.sequence(F.lit(0), "age")))
        .select(
            month_label("cohort").alias("signup_month"),
            "month_offset",
            "cohort_size",
            coalesce_zero(active_count).alias("active_customers"),
        )
        .withColumn("retention_rate", safe_divide("active_customers", "cohort_size"))
    )


def compute_lifetime_value(
    dim_customers: DataFrame,
    orders: DataFrame,
    horizons: Sequence[int] = (30, 90, 180, 365),
) -> DataFrame:
    """Compute revenue per customer by channel, cohort and horizon (days since signup).

    A customer is included only if the purchase data covers their full horizon, which avoids
    understating the value of recent cohorts.
    """
    members = cohort_members(dim_customers).select(
        "customer_id", "acquisition_channel", "signup_date"
    )
    tenure_days = F.datediff("order_date", "signup_date")
    horizon_revenues = [
        F.struct(
            F.lit(days).alias("horizon_days"),
            F.sum(F.when(tenure_days.between(0, days - 1), F.col("revenue"))).alias(
                "revenue"
            ),
        )
        for days in horizons
    ]
    signup_day_totals = (
        union_all([daily_spend(orders).join(members, "customer_id", "left"), members])
        .groupBy("acquisition_channel", "signup_date")
        .agg(
            F.count_if(F.isnull("order_date")).alias("customers"),
            F.array(*horizon_revenues).alias("revenues"),
            F.max("order_date").alias("last_purchase"),
        )
    )
    observed_days = (
        F.datediff(global_window_agg(F.max("last_purchase")), "signup_date") + 1
    )
    return (
        signup_day_totals.withColumn("days_on_record", observed_days)
        .select(
            "*", month_label("signup_date").alias("signup_month"), F.inline("revenues")
        )
        .where("days_on_record >= horizon_days")
        .groupBy("acquisition_channel", "signup_month", "horizon_days")
        .agg(
            F.sum("customers").alias("customers"), sum_money("revenue").alias("revenue")
        )
        .withColumn("revenue_per_customer", safe_divide("revenue", "customers"))
    )


def build_conversion_funnel(
    dim_customers: DataFrame, orders: DataFrame, events: DataFrame
) -> DataFrame:
    """Build the ordered funnel (signup, activation, purchase, repeat) by channel and cohort."""
    activated_on = F.array_min(
        _filter_dates_on_or_after("activation_days", "signup_date")
    )
    later_purchase_days = F.array_size(
        _filter_dates_on_or_after("purchase_days", "activated_on")
    )
    return (
        _get_milestone_dates(dim_customers, orders, events)
        .withColumn("activated_on", activated_on)
        .withColumn("later_purchase_days", later_purchase_days)
        .groupBy("acquisition_channel", "signup_month")
        .agg(
            F.count("*").alias("signed_up"),
            F.count("activated_on").alias("activated"),
            F.count_if(F.col("later_purchase_days") >= 1).alias("purchased"),
            F.count_if(F.col("later_purchase_days") >= 2).alias("repeated"),
        )
    )


def compute_time_to_conversion(
    dim_customers: DataFrame, orders: DataFrame, events: DataFrame
) -> DataFrame:
    """Summarize the days from signup to first activation and to first purchase, by channel.

    Percentiles are exact. Their aggregation buffer holds one count per distinct duration.
    """
    milestone_durations = [
        F.struct(
            F.lit(milestone).alias("milestone"),
            F.datediff(
                F.array_min(
                    _filter_dates_on_or_after(f"{milestone}_days", "signup_date")
                ),
                "signup_date",
            ).alias("wait"),
        )
        for milestone in ("activation", "purchase")
    ]
    return (
        _get_milestone_dates(dim_customers, orders, events)
        .select("acquisition_channel", F.inline(F.array(*milestone_durations)))
        .where("wait IS NOT NULL")
        .groupBy("acquisition_channel", "milestone")
        .agg(
            F.count("*").alias("customers"),
            F.avg("wait").alias("mean_days"),
            percentile_days("wait", 0.5).alias("median_days"),
            percentile_days("wait", 0.9).alias("p90_days"),
        )
    )


def _get_milestone_dates(
    dim_customers: DataFrame, orders: DataFrame, events: DataFrame
) -> DataFrame:
    activation_dates = (
        dated_events(activations(events))
        .groupBy("customer_id")
        .agg(F.collect_set("event_date").alias("activation_days"))
    )
    purchase_dates = (
        dated_purchases(orders)
        .groupBy("customer_id")
        .agg(F.collect_set("order_date").alias("purchase_days"))
    )
    members = cohort_members(dim_customers)
    return members.join(activation_dates, "customer_id", "left").join(
        purchase_dates, "customer_id", "left"
    )


def _filter_dates_on_or_after(dates_col: str, start_col: str) -> Column:
    return F.filter(dates_col, lambda day: day >= F.col(start_col))
