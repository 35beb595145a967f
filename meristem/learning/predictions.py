"""Customer-level predictions, returned with the actual outcomes for backtesting.

Models are trained only on labels that were complete before the scored customers were observed.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meristem.learning.features import (
    build_engagement_features,
    build_purchase_features,
    build_feature_snapshots,
    materialize_activity_summaries,
)
from meristem.learning.regression import CUSTOMER_CATEGORIES, fit_amount, fit_chance
from meristem.models.activity import (
    cohort_members,
    dated_purchases,
    filter_identified_rows,
)

FIRST_WEEK_DAYS = 7
_ATTRIBUTES = ("customer_id", "signup_date", *CUSTOMER_CATEGORIES)
# Training snapshots are taken this many days before the latest one with a complete label window.
_TRAINING_OFFSETS = (0, 30, 60)


def predict_conversion(
    customer_dim: DataFrame,
    orders: DataFrame,
    events: DataFrame,
    training_cutoff: date,
    scoring_range: tuple[date, date],
    horizon_days: int = 60,
) -> DataFrame:
    """Predict conversion within ``horizon_days`` of signup for first-week non-buyers.

    Trains on signups up to ``training_cutoff`` and scores signups in ``scoring_range``.
    """
    signup_date = F.col("signup_date")
    is_training = signup_date <= training_cutoff
    is_scoring = signup_date.between(*scoring_range)
    week_end_offset = FIRST_WEEK_DAYS - 1
    customers = (
        cohort_members(customer_dim)
        .where(is_training | is_scoring)
        .select(*_ATTRIBUTES, F.date_add(signup_date, week_end_offset).alias("as_of"))
    )
    snapshots = build_feature_snapshots(
        customers, orders, events, horizon_days - week_end_offset
    )
    candidates = materialize_activity_summaries(
        snapshots.where("purchase_days = 0"), customer_dim, orders, events
    )
    score = fit_chance(
        candidates.where(is_training), F.col("buys_next"), build_engagement_features()
    )
    return candidates.where(is_scoring).select(
        "customer_id",
        "signup_date",
        score.alias("score"),
        F.col("buys_next").alias("converted"),
    )


def predict_churn(
    customer_dim: DataFrame,
    orders: DataFrame,
    events: DataFrame,
    as_of: date,
    inactivity_days: int = 60,
) -> DataFrame:
    """Predict churn for customers who purchased in the 30 days up to ``as_of``.

    Churn means making no purchase in the following ``inactivity_days``.
    """
    lookback_days = inactivity_days + max(_TRAINING_OFFSETS) + 30
    recent_purchases = dated_purchases(orders).where(
        F.datediff(F.lit(as_of), "order_date").between(0, lookback_days)
    )
    buyers = customer_dim.join(
        recent_purchases.select("customer_id").distinct(), "customer_id", "left_semi"
    )
    customers = _explode_snapshot_dates(buyers, as_of, inactivity_days)
    active_snapshots = build_feature_snapshots(
        customers, orders, events, inactivity_days
    ).where("purchase_days_30 > 0")
    active_snapshots = materialize_activity_summaries(
        active_snapshots, customer_dim, orders, events
    )
    churned = ~F.col("buys_next")
    features = build_purchase_features() | build_engagement_features()
    score = fit_chance(
        active_snapshots.where(F.col("as_of") < as_of), churned, features
    )
    return active_snapshots.where(F.col("as_of") == as_of).select(
        "customer_id", score.alias("score"), churned.alias("churned")
    )


def predict_customer_revenue(
    customer_dim: DataFrame,
    orders: DataFrame,
    events: DataFrame,
    as_of: date,
    horizon_days: int = 90,
) -> DataFrame:
    """Predict revenue over the next ``horizon_days`` for each customer signed up by ``as_of``."""
    customers = _explode_snapshot_dates(
        filter_identified_rows(customer_dim), as_of, horizon_days
    )
    snapshots = build_feature_snapshots(
        customers.where("signup_date <= as_of"), orders, events, horizon_days
    )
    snapshots = materialize_activity_summaries(snapshots, customer_dim, orders, events)
    revenue = F.col("revenue_next")
    features = build_purchase_features() | build_engagement_features()
    prediction = fit_amount(snapshots.where(F.col("as_of") < as_of), revenue, features)
    return snapshots.where(F.col("as_of") == as_of).select(
        "customer_id",
        prediction.alias("predicted_revenue"),
        revenue.alias("actual_revenue"),
    )


def _explode_snapshot_dates(
    customers: DataFrame, as_of: date, horizon_days: int
) -> DataFrame:
    training_dates = [
        as_of - timedelta(days=horizon_days + offset) for offset in _TRAINING_OFFSETS
    ]
    return customers.select(
        *_ATTRIBUTES, F.explode(F.lit([as_of, *training_dates])).alias("as_of")
    )
