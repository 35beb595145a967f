"""Customer retention, churn and reactivation metrics.

Orders and events are aggregated to one row per customer and day, week or month before any window
function, so each customer's partition size is bounded by the number of periods.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meristem.functions.dates import month_label, month_number
from meristem.functions.measures import (
    to_money,
    sum_money,
    percentile_days,
    safe_divide,
)
from meristem.models.activity import (
    activity,
    buyer_totals,
    daily_spend,
    dated_purchases,
    monthly_spend,
)
from meristem.operators.calendar import fill_gaps, interval, global_window_agg
from meristem.operators.spells import merge_intervals
from meristem.operators.timelines import ordered_days


def compute_weekly_growth_accounting(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Count active, new, retained, resurrected and churned customers per week."""
    activity_df = activity(orders, events).withColumn(
        "week_start", F.trunc("date", "week")
    )
    gap_days = F.datediff("week_start", "previous_day")
    weekly_counts = (
        ordered_days(activity_df, ["customer_id"], "week_start")
        .groupBy("week_start")
        .agg(
            F.count("*").alias("active"),
            F.count_if(gap_days.isNull()).alias("new_customers"),
            F.count_if(gap_days == 7).alias("retained"),
            F.count_if(gap_days > 7).alias("resurrected"),
        )
    )
    prev_active = F.lag("active", 1, 0).over(Window.orderBy("week_start"))
    return (
        fill_gaps(weekly_counts, "week_start", interval(days=7))
        .fillna(0)
        .withColumn("churned", prev_active - F.col("retained"))
    )


def compute_monthly_stickiness(
    orders: DataFrame, events: DataFrame, regular_days: int = 4
) -> DataFrame:
    """Compute monthly engagement metrics from each customer's number of active days.

    ``stickiness`` is mean daily active customers divided by monthly active customers (DAU/MAU).
    Active days are encoded as a bitmask per customer and month to avoid a distinct count.
    """
    active_days = F.col("active_days")
    days_in_month = F.day(F.last_day("month"))
    return (
        activity(orders, events)
        .groupBy("customer_id", F.trunc("date", "month").alias("month"))
        .agg(
            F.bit_count(F.bit_or(F.expr("shiftleft(1L, day(date))"))).alias(
                "active_days"
            )
        )
        .groupBy("month")
        .agg(
            month_label("month").alias("activity_month"),
            F.count("*").alias("active_customers"),
            F.count_if(active_days == 1).alias("one_day_customers"),
            F.count_if(active_days >= regular_days).alias("regular_customers"),
            F.avg(active_days).alias("mean_active_days"),
            safe_divide(F.avg(active_days), days_in_month).alias("stickiness"),
        )
        .drop("month")
    )


def build_revenue_bridge(orders: DataFrame) -> DataFrame:
    """Reconcile each month's ``opening`` and ``closing`` revenue using five movement categories.

    A customer's negative monthly total is clamped to zero.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    spend = F.col("spend")
    prev_spend = F.col("spend_before")
    is_consecutive = F.lag("month").over(customer_window) == F.add_months("month", -1)
    is_starting = prev_spend == 0
    is_continuing = (prev_spend > 0) & (spend > 0)
    movements = {
        "new_revenue": F.when(is_starting & (F.col("paid_months") == 1), spend),
        "reactivation": F.when(is_starting & (F.col("paid_months") > 1), spend),
        "expansion": F.when(is_continuing & (spend > prev_spend), spend - prev_spend),
        "contraction": F.when(is_continuing & (spend < prev_spend), prev_spend - spend),
    }
    monthly_totals = (
        monthly_spend(orders)
        .withColumn("spend", F.greatest("revenue", F.lit(0)))
        .withColumns(
            {
                "spend_before": F.when(
                    is_consecutive, F.lag("spend").over(customer_window)
                ).otherwise(0),
                "paid_months": F.count_if(spend > 0).over(customer_window),
            }
        )
        .groupBy("month")
        .agg(
            *(F.sum(amount).alias(name) for name, amount in movements.items()),
            F.sum(F.when(is_continuing, prev_spend)).alias("carried_over"),
            F.sum(spend).alias("closing"),
        )
    )
    opening = to_money(F.lag("closing").over(Window.orderBy("month")))
    return fill_gaps(monthly_totals, "month", interval(months=1)).select(
        month_label("month").alias("order_month"),
        opening.alias("opening"),
        *(to_money(name).alias(name) for name in movements),
        to_money(opening - to_money("carried_over")).alias("churn"),
        to_money("closing").alias("closing"),
    )


def compute_revenue_retention(
    customer_dim: DataFrame, orders: DataFrame, months: int = 12
) -> DataFrame:
    """Compute revenue retention by channel and month for customers who paid ``months`` earlier.

    ``net_retention`` lets expansion offset losses; ``gross_retention`` caps each customer at their
    starting spend. Unknown buyers are grouped under the null channel.
    """
    customer_window = Window.partitionBy("customer_id").orderBy(month_number("month"))
    spend = F.greatest("revenue", F.lit(0))
    is_paying = F.col("spend") > 0
    return (
        monthly_spend(orders)
        .withColumn("spend", spend)
        .withColumn(
            "later",
            to_money(F.sum("spend").over(customer_window.rangeBetween(months, months))),
        )
        .join(customer_dim, "customer_id", "left")
        .groupBy("acquisition_channel", "month")
        .agg(
            F.count_if(is_paying).alias("customers"),
            F.count_if(is_paying & (F.col("later") > 0)).alias("retained_customers"),
            sum_money("spend").alias("starting_revenue"),
            F.sum(F.when(is_paying, F.col("later"))).alias("net"),
            F.sum(F.least("spend", "later")).alias("gross"),
        )
        .withColumn(
            "is_due", F.add_months("month", months) <= global_window_agg(F.max("month"))
        )
        .where("is_due AND customers > 0")
        .select(
            "acquisition_channel",
            month_label(F.add_months("month", months)).alias("order_month"),
            "customers",
            "retained_customers",
            "starting_revenue",
            safe_divide("net", "starting_revenue").alias("net_retention"),
            safe_divide("gross", "starting_revenue").alias("gross_retention"),
        )
    )


def compute_repurchase_rates(orders: DataFrame) -> DataFrame:
    """Compute the repurchase rate and days to the next purchase after each nth purchase day."""
    return (
        ordered_days(dated_purchases(orders), ["customer_id"], "order_date")
        .withColumn("gap", F.datediff("next_day", "order_date"))
        .groupBy(F.col("day_no").alias("purchase_no"))
        .agg(
            F.count("*").alias("customers"),
            F.count("gap").alias("continued"),
            safe_divide(F.count("gap"), F.count("*")).alias("continuation_rate"),
            F.avg("gap").alias("mean_gap_days"),
            percentile_days("gap", 0.5).alias("median_gap_days"),
        )
    )


def build_subscription_periods(orders: DataFrame, max_gap_days: int = 45) -> DataFrame:
    """Group each customer's purchases into continuous periods, numbered in date order."""
    daily_intervals = daily_spend(orders).withColumns(
        {"first_day": F.col("order_date"), "last_day": F.col("order_date")}
    )
    agg_exprs = (
        F.sum("purchases").alias("purchases"),
        sum_money("revenue").alias("revenue"),
    )
    return merge_intervals(
        daily_intervals, "customer_id", max_gap_days, *agg_exprs
    ).withColumnsRenamed(
        {"first_day": "first_order_date", "last_day": "last_order_date"}
    )


def compute_survival_curves(
    customer_dim: DataFrame, orders: DataFrame, inactivity_days: int = 60
) -> DataFrame:
    """Compute Kaplan-Meier buyer survival curves per channel, by days since the first purchase.

    A buyer churns ``inactivity_days`` after their last purchase. If that is later than the last
    purchase date in the data, the buyer is right-censored at that date.
    """
    buyers = buyer_totals(dated_purchases(orders))
    # Referencing both date columns lets this subquery reuse the shuffle of the join below.
    observation_end = buyers.select(
        F.max(F.greatest("first_order_date", "last_order_date"))
    ).scalar()
    churn_date = F.date_add("last_order_date", inactivity_days)
    tenure = F.datediff(F.least(churn_date, "end"), "first_order_date")
    exit_counts = (
        buyers.join(customer_dim, "customer_id")
        .withColumn("end", observation_end)
        .groupBy("acquisition_channel", tenure.alias("tenure_days"))
        .agg(
            F.count_if(churn_date <= F.col("end")).alias("churned"),
            F.count_if(churn_date > F.col("end")).alias("censored"),
        )
    )
    channel_window = Window.partitionBy("acquisition_channel")
    tenure_desc_window = channel_window.orderBy(F.desc("tenure_days"))
    at_risk = F.sum(F.col("churned") + F.col("censored")).over(tenure_desc_window)
    survival = F.product(1 - safe_divide("churned", "at_risk")).over(
        channel_window.orderBy("tenure_days")
    )
    return exit_counts.select(
        "acquisition_channel",
        "tenure_days",
        at_risk.alias("at_risk"),
        "churned",
        "censored",
    ).withColumn("survival", survival)
