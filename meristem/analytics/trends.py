"""Revenue trends, revenue change decomposition and anomaly detection for growth measures."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meristem.functions.dates import month_label
from meristem.functions.measures import to_money, sum_money, coalesce_zero, safe_divide
from meristem.marts.growth import MEASURES
from meristem.models.activity import monthly_spend, purchases
from meristem.operators.calendar import fill_gaps, interval, global_window_agg

# Small counts can fall exactly on the threshold; floating-point error must not flag them.
_THRESHOLD_TOLERANCE_FACTOR = 1 + 1e-12


def compute_daily_channel_revenue(
    customer_dim: DataFrame, orders: DataFrame
) -> DataFrame:
    """Aggregate ``purchases`` and ``revenue`` by ``order_date`` and acquisition channel.

    Unknown buyers and buyers without a channel are grouped under the null channel.
    """
    daily_spend = (
        purchases(orders)
        .where("order_date IS NOT NULL")
        .groupBy("customer_id", "order_date")
        .agg(F.count("*").alias("purchases"), F.sum("amount").alias("amount"))
    )
    return (
        daily_spend.join(customer_dim, "customer_id", "left")
        .groupBy("order_date", "acquisition_channel")
        .agg(
            F.sum("purchases").alias("purchases"), sum_money("amount").alias("revenue")
        )
    )


def compute_revenue_trends(customer_dim: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute gap-filled daily channel revenue with rolling, month-to-date and running totals."""
    daily_revenue = (
        compute_daily_channel_revenue(customer_dim, orders)
        .where("acquisition_channel IS NOT NULL")
        .select("acquisition_channel", F.col("order_date").alias("date"), "revenue")
    )
    date_range = (global_window_agg(F.min("date")), global_window_agg(F.max("date")))
    channel_window = Window.partitionBy("acquisition_channel").orderBy("date")
    month_window = Window.partitionBy(
        "acquisition_channel", F.trunc("date", "month")
    ).orderBy("date")
    windows = {
        "revenue_7d": channel_window.rowsBetween(-6, 0),
        "revenue_28d": channel_window.rowsBetween(-27, 0),
        "month_to_date": month_window,
        "running_total": channel_window,
    }
    prev_week_revenue = F.lag("revenue_7d", 7).over(channel_window)
    return (
        fill_gaps(daily_revenue, "date", by=["acquisition_channel"], span=date_range)
        .withColumn("revenue", to_money("revenue"))
        .withColumns(
            {
                name: to_money(F.sum("revenue").over(window))
                for name, window in windows.items()
            }
        )
        .withColumn(
            "weekly_growth",
            safe_divide(F.col("revenue_7d") - prev_week_revenue, prev_week_revenue),
        )
    )


def decompose_revenue_change(customer_dim: DataFrame, orders: DataFrame) -> DataFrame:
    """Decompose each channel's month-over-month revenue change into three additive effects.

    Revenue = buyers * purchases per buyer * value per purchase. The current month's factors are
    substituted in that order, and each substitution gives one effect. Unknown buyers are grouped
    under the null channel.
    """
    monthly_totals = (
        monthly_spend(orders)
        .join(customer_dim, "customer_id", "left")
        .groupBy("acquisition_channel", "month")
        .agg(
            F.count("*").alias("buyers"),
            F.sum("purchases").alias("purchases"),
            F.sum("revenue").alias("revenue"),
        )
    )
    channel_window = Window.partitionBy("acquisition_channel").orderBy("month")
    prev_revenue = to_money(F.lag("revenue").over(channel_window))
    revenue = to_money("revenue")

    def scale_prev_revenue(count_col: str) -> Column:
        """Scale the previous month's revenue by the month-over-month ratio of ``count_col``.

        After a month with no purchases, the entire change is attributed to the buyer effect.
        """
        return F.coalesce(
            prev_revenue
            * safe_divide(
                coalesce_zero(count_col), F.lag(count_col).over(channel_window)
            ),
            revenue,
        )

    date_range = (F.col("month"), global_window_agg(F.max("month")))
    return fill_gaps(
        monthly_totals, "month", interval(months=1), ["acquisition_channel"], date_range
    ).select(
        "acquisition_channel",
        month_label("month").alias("order_month"),
        revenue.alias("revenue"),
        to_money(revenue - prev_revenue).alias("change"),
        (scale_prev_revenue("buyers") - prev_revenue).alias("buyer_effect"),
        (scale_prev_revenue("purchases") - scale_prev_revenue("buyers")).alias(
            "frequency_effect"
        ),
        (revenue - scale_prev_revenue("purchases")).alias("order_value_effect"),
    )


def detect_anomalies(
    daily_mart: DataFrame, baseline_days: int = 28, z_threshold: float = 3.0
) -> DataFrame:
    """Find daily values more than ``z_threshold`` standard deviations from the prior days' mean."""
    baseline_window = (
        Window.partitionBy("measure").orderBy("date").rowsBetween(-baseline_days, -1)
    )
    baseline_sum = F.sum("observed").over(baseline_window)
    # Subtract as decimals so that the deviation from a constant baseline is exactly 0.
    deviation = safe_divide(
        F.col("observed") * baseline_days - baseline_sum, F.lit(baseline_days)
    )
    return (
        daily_mart.select("date", *(to_money(name).alias(name) for name in MEASURES))
        .unpivot("date", list(MEASURES), "measure", "observed")
        .withColumns(
            {
                "baseline_mean": safe_divide(baseline_sum, F.lit(baseline_days)),
                "baseline_stddev": F.stddev_samp("observed").over(baseline_window),
                "history": F.count("*").over(baseline_window),
                "distance": deviation,
            }
        )
        .where(F.col("history") == baseline_days)
        .where(
            F.abs("distance")
            > F.col("baseline_stddev") * z_threshold * _THRESHOLD_TOLERANCE_FACTOR
        )
        .withColumn("direction", F.when(F.col("distance") > 0, "high").otherwise("low"))
        .drop("history", "distance")
    )
