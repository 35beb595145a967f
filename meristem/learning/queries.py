"""Model queries over a data directory. Default dates hold out the end of 2025 for backtesting."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meristem.learning import (
    forecast,
    nowcast,
    predictions,
    retention_curve,
    segments,
    uplift,
)
from meristem.models.warehouse import Warehouse


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five behavioural segments by recency, frequency and revenue.

    Unlike the fixed thresholds of ``rfm_scores``, the segments are learned from the data. They are
    numbered by ascending revenue and are deterministic for a given set of orders.
    """
    return segments.segment_buyers(Warehouse(spark, data_dir).orders)


def retention_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a retention curve per channel to project beyond the observed months.

    Fits the shifted beta-geometric model to each buyer's first streak of consecutive purchase
    months. ``retained_12`` is the fraction of buyers expected to renew twelve times.
    """
    warehouse = Warehouse(spark, data_dir)
    return retention_curve.fit_retention_curves(warehouse.dimension, warehouse.orders)


def conversion_propensity(
    spark: SparkSession,
    data_dir: str,
    learn_until: date = date(2025, 4, 30),
    signed_up: tuple[date, date] = (date(2025, 7, 1), date(2025, 10, 31)),
) -> DataFrame:
    """Predict the probability of a first purchase within 60 days of signup from first-week data.

    Used to prioritize onboarding follow-ups. Only customers with no purchase in their first week
    are scored, and ``converted`` holds the actual outcome.
    """
    warehouse = Warehouse(spark, data_dir)
    return predictions.predict_conversion(
        warehouse.dimension, warehouse.orders, warehouse.events, learn_until, signed_up
    )


def churn_prediction(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 9, 30)
) -> DataFrame:
    """Predict each paying customer's probability of making no purchase in the next 60 days.

    Scores customers who purchased in the 30 days up to ``as_of``, using records dated on or before
    that day. ``churned`` holds the actual outcome.
    """
    warehouse = Warehouse(spark, data_dir)
    return predictions.predict_churn(
        warehouse.dimension, warehouse.orders, warehouse.events, as_of
    )


def customer_value_prediction(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 9, 30)
) -> DataFrame:
    """Predict each customer's revenue over the next 90 days.

    Covers all customers signed up by ``as_of``, including non-buyers, using records dated on or
    before that day. ``actual_revenue`` holds the actual outcome.
    """
    warehouse = Warehouse(spark, data_dir)
    return predictions.predict_customer_revenue(
        warehouse.dimension, warehouse.orders, warehouse.events, as_of
    )


def daily_revenue_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2025, 11, 1)
) -> DataFrame:
    """Return four weeks of forecast and actual daily revenue per approved acquisition channel.

    Provides a baseline for planning and campaign evaluation. The forecast uses only orders dated
    before ``start``.
    """
    warehouse = Warehouse(spark, data_dir)
    return forecast.forecast_revenue(warehouse.dimension, warehouse.orders, start)


def daily_revenue_nowcast(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 9, 30)
) -> DataFrame:
    """Estimate daily revenue for the last 60 days, adjusted for late-arriving data.

    Distinguishes a real drop in revenue from incomplete data. Each day has its revenue as known
    on ``as_of``, the estimate, and its actual final revenue.
    """
    return nowcast.nowcast_revenue(Warehouse(spark, data_dir).orders, as_of)


def activation_uplift(
    spark: SparkSession, data_dir: str, horizon_days: int = 90
) -> DataFrame:
    """Estimate the adjusted effect of first-week activation on later conversion and revenue.

    Indicates the potential value of raising the activation rate. Returns one row per outcome,
    overall and per acquisition channel, with the unadjusted difference, the estimate and its 95%
    confidence interval.
    """
    warehouse = Warehouse(spark, data_dir)
    return uplift.estimate_activation_effects(
        warehouse.dimension, warehouse.orders, warehouse.events, horizon_days
    )
