"""Billing analytics: revenue recognition and failed payment recovery."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meristem.definitions import COMPLETED, FAILED
from meristem.functions.dates import month_label
from meristem.functions.measures import to_money, sum_money, safe_divide
from meristem.models.activity import filter_identified_rows, purchases
from meristem.operators.calendar import fill_gaps, interval, global_window_agg


def build_revenue_schedule(orders: DataFrame, service_days: int = 30) -> DataFrame:
    """Compute monthly ``billed`` and ``earned`` revenue and the month-end ``deferred`` balance.

    Revenue is recognized straight-line over ``service_days``, starting on the order date. Purchases
    are summed by day first, so only daily totals are exploded across the service period.
    """
    if service_days < 1:
        raise ValueError("service_days must be at least 1")
    service_period = F.sequence(
        "order_date", F.date_add("order_date", service_days - 1)
    )
    billed_amount = F.when(F.col("day") == F.col("order_date"), F.col("amount"))
    monthly_totals = (
        purchases(orders)
        .groupBy("order_date")
        .agg(sum_money("amount").alias("amount"))
        .withColumn("day", F.explode(service_period))
        .groupBy(F.trunc("day", "month").alias("month"))
        .agg(F.sum(billed_amount).alias("amount"), F.sum("amount").alias("amount_days"))
    )
    # Divide last to keep the running balance in decimal arithmetic, so it ends at exactly 0.
    billed = to_money("amount")
    amount_days = to_money("amount_days")
    period_days = F.lit(service_days)
    deferred_amount_days = F.sum(billed * period_days - amount_days).over(
        Window.orderBy("month")
    )
    return fill_gaps(monthly_totals, "month", interval(months=1)).select(
        month_label("month").alias("service_month"),
        billed.alias("billed"),
        safe_divide(amount_days, period_days).alias("earned"),
        safe_divide(deferred_amount_days, period_days).alias("deferred"),
    )


def compute_payment_recovery(orders: DataFrame, within_days: int = 45) -> DataFrame:
    """Count monthly failed payments and those recovered by a purchase within ``within_days``.

    Failures are deduplicated by customer and day, so same-day retries count once. A failure is
    included only if its recovery window ends on or before the latest purchase date in the data.
    """
    status = F.col("order_status")

    def collect_order_dates(target_status: str) -> Column:
        """Collect a customer's distinct dates for a status. Set size is bounded by the date range."""
        return F.collect_set(F.when(status == target_status, F.col("order_date")))

    next_purchase = F.array_min(
        F.filter("purchase_days", lambda day: day >= F.col("failed_on"))
    )
    days_to_recover = F.when(F.col("wait") <= within_days, F.col("wait"))
    # Keep buyers with no failures (null failed_on) so they count toward the latest purchase date.
    daily_failures = (
        filter_identified_rows(orders)
        .where(status.isin(COMPLETED, FAILED))
        .groupBy("customer_id")
        .agg(
            collect_order_dates(FAILED).alias("failed_days"),
            collect_order_dates(COMPLETED).alias("purchase_days"),
        )
        .withColumn("failed_on", F.explode_outer("failed_days"))
        .withColumn("wait", F.datediff(next_purchase, "failed_on"))
        .groupBy("failed_on")
        .agg(
            F.count("*").alias("failures"),
            F.count(days_to_recover).alias("recovered"),
            F.sum(days_to_recover).alias("days_waited"),
            F.max(F.array_max("purchase_days")).alias("last_purchase"),
        )
    )
    is_fully_observed = F.date_add("failed_on", within_days) <= global_window_agg(
        F.max("last_purchase")
    )
    failures = F.sum("failures")
    recovered = F.sum("recovered")
    return (
        daily_failures.withColumn("is_decided", is_fully_observed)
        .where("is_decided")
        .groupBy(month_label("failed_on").alias("failure_month"))
        .agg(
            failures.alias("failures"),
            recovered.alias("recovered"),
            safe_divide(recovered, failures).alias("recovery_rate"),
            safe_divide(F.sum("days_waited"), recovered).alias("mean_days_to_recover"),
        )
    )
