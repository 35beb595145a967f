"""Short-term daily revenue forecast: a linear trend with multiplicative weekly seasonality."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from meristem.analytics.trends import compute_daily_channel_revenue
from meristem.definitions import APPROVED_CHANNELS
from meristem.functions.measures import to_money, coalesce_zero, safe_divide
from meristem.operators.calendar import day_range, fill_gaps
from meristem.operators.rows import union_all

# Weekday factors are shrunk towards 1 by a prior equivalent to this many non-seasonal weeks.
_PRIOR_WEEKS = 8


def forecast_revenue(
    customer_dim: DataFrame,
    orders: DataFrame,
    start: date,
    days: int = 28,
    half_life_days: float = 90,
    channels: Sequence[str] = APPROVED_CHANNELS,
) -> DataFrame:
    """Forecast each channel's daily revenue from ``start``, with ``actual_revenue`` to compare.

    The model is fitted on every day from the channel's first sale to the day before ``start``.
    Observation weights decay exponentially with age, with a half-life of ``half_life_days``.
    """
    end = start + timedelta(days=days - 1)
    daily_revenue = compute_daily_channel_revenue(
        customer_dim, orders.where(F.col("order_date") <= end)
    )
    date_spine = day_range(orders.sparkSession, start, end).select(
        F.col("date").alias("order_date"),
        F.explode(F.lit(list(channels))).alias("acquisition_channel"),
    )
    series = (
        union_all(
            [
                daily_revenue.where(F.col("acquisition_channel").isin(*channels)),
                date_spine,
            ]
        )
        .groupBy("acquisition_channel", "order_date")
        .agg(F.sum("revenue").alias("revenue"))
    )

    channel_window = Window.partitionBy("acquisition_channel")
    weekday_window = Window.partitionBy(
        "acquisition_channel", F.dayofweek("order_date")
    )
    t = F.col("t")
    y = F.col("past")
    weight = F.col("weight")

    def weighted_mean(value: Column, window: WindowSpec = channel_window) -> Column:
        return safe_divide(
            F.sum(weight * value).over(window), F.sum(weight).over(window)
        )

    is_history = (t < 0) & (F.count("revenue").over(channel_window.orderBy("t")) > 0)
    slope = safe_divide(
        weighted_mean(t * y) - weighted_mean(t) * weighted_mean(y),
        weighted_mean(t * t) - weighted_mean(t) * weighted_mean(t),
    )
    # Only extrapolate the slope if the history is at least as long as the forecast horizon.
    reliable_slope = F.when(F.count(y).over(channel_window) >= max(days, 2), slope)
    trend = weighted_mean(y) + coalesce_zero(reliable_slope) * (t - weighted_mean(t))
    seasonal_index = safe_divide(
        weighted_mean(y, weekday_window), weighted_mean(F.col("trend"), weekday_window)
    )
    effective_weeks = coalesce_zero(F.sum(weight).over(weekday_window))
    weekday_factor = 1 + coalesce_zero(seasonal_index - 1) * effective_weeks / (
        effective_weeks + _PRIOR_WEEKS
    )
    return (
        fill_gaps(series, "order_date", by=["acquisition_channel"])
        .withColumn("t", F.datediff("order_date", F.lit(start)).cast("double"))
        .withColumn("past", F.when(is_history, to_money("revenue").cast("double")))
        .withColumn("weight", F.when(y.isNotNull(), F.pow(2, t / half_life_days)))
        .withColumn("trend", F.greatest(trend, F.lit(0.0)))
        .withColumn(
            "forecast_revenue", F.greatest(F.col("trend") * weekday_factor, F.lit(0.0))
        )
        .where(t >= 0)
        .select(
            "acquisition_channel",
            F.col("order_date").alias("date"),
            "forecast_revenue",
            to_money("revenue").alias("actual_revenue"),
        )
    )
