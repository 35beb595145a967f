"""Point-in-time customer features and forward-looking labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meristem.actions import bounded_tasks
from meristem.definitions import ACTIVATION, COMPLETED, ENGAGEMENT_TYPES
from meristem.functions.measures import sum_money, coalesce_zero
from meristem.operators.rows import union_all
from meristem.sources.folders import materialize

PURCHASE = "purchase"
LOST_ORDER = "lost_order"
_ACTIVITY_TYPES = (PURCHASE, LOST_ORDER, ACTIVATION, *ENGAGEMENT_TYPES)


def build_daily_activity(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Aggregate ``revenue`` and a bitmask for :func:`has_activity` per customer and ``day``."""
    is_purchase = F.col("order_status").eqNullSafe(COMPLETED)
    order_activity = orders.select(
        "customer_id",
        F.col("order_date").alias("day"),
        F.when(is_purchase, _activity_bitmask(PURCHASE))
        .otherwise(_activity_bitmask(LOST_ORDER))
        .alias("kinds"),
        F.when(is_purchase, F.col("amount")).alias("amount"),
    )
    event_bitmasks = F.create_map(
        *(
            F.lit(item)
            for event_type in (ACTIVATION, *ENGAGEMENT_TYPES)
            for item in (event_type, _activity_bitmask(event_type))
        )
    )
    event_activity = events.select(
        "customer_id",
        F.col("event_date").alias("day"),
        coalesce_zero(F.try_element_at(event_bitmasks, "event_type")).alias("kinds"),
    )
    return (
        union_all([order_activity, event_activity])
        .where("customer_id IS NOT NULL AND day IS NOT NULL")
        .groupBy("customer_id", "day")
        .agg(F.bit_or("kinds").alias("kinds"), F.sum("amount").alias("revenue"))
    )


def has_activity(*activity_types: str) -> Column:
    """Check whether a daily activity row includes any of the given order or event types."""
    return F.col("kinds").bitwiseAND(_activity_bitmask(*activity_types)) != 0


def build_feature_snapshots(
    customers: DataFrame, orders: DataFrame, events: DataFrame, horizon_days: int
) -> DataFrame:
    """Compute features for each row of ``customers`` as of the end of its ``as_of`` day.

    Only the labels ``buys_next`` and ``revenue_next`` use later data, from the next
    ``horizon_days``. Counts are of distinct days, so redelivered rows do not inflate them.
    """
    age_days = F.datediff("as_of", "day")
    is_history = age_days >= 0
    in_horizon = age_days.between(-horizon_days, -1)
    has_purchase = has_activity(PURCHASE)
    has_engagement = has_activity(*ENGAGEMENT_TYPES)

    def in_lookback(days: int) -> Column:
        return age_days.between(0, days - 1)

    aggregations = {
        "days_since_purchase": F.min(F.when(is_history & has_purchase, age_days)),
        "days_since_first_purchase": F.max(F.when(is_history & has_purchase, age_days)),
        "days_since_engagement": F.min(F.when(is_history & has_engagement, age_days)),
        "purchase_days": F.count_if(is_history & has_purchase),
        "lost_order_days_90": F.count_if(in_lookback(90) & has_activity(LOST_ORDER)),
        **{
            f"purchase_days_{n}": F.count_if(in_lookback(n) & has_purchase)
            for n in (30, 90)
        },
        **{
            f"engaged_days_{n}": F.count_if(in_lookback(n) & has_engagement)
            for n in (30, 90)
        },
        **{
            f"revenue_{n}": sum_money(F.when(in_lookback(n), F.col("revenue")))
            for n in (30, 90)
        },
        **{
            f"{event_type}_days": F.count_if(is_history & has_activity(event_type))
            for event_type in (ACTIVATION, *ENGAGEMENT_TYPES)
        },
        "buys_next": F.count_if(in_horizon & has_purchase) > 0,
        "revenue_next": sum_money(F.when(in_horizon, F.col("revenue"))),
    }
    return (
        customers.join(build_daily_activity(orders, events), "customer_id", "left")
        .groupBy(*customers.columns)
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )


def materialize_activity_summaries(
    summaries: DataFrame, *sources: DataFrame
) -> DataFrame:
    """Materialize :func:`build_daily_activity` rollups, bounding task size as ``sources`` grow."""
    row_count = union_all(source.select(F.lit(1)) for source in sources).count()
    with bounded_tasks(summaries.sparkSession, row_count):
        return materialize(summaries, "customer_summaries")


def build_engagement_features() -> dict[str, Column]:
    """Build feature expressions from a snapshot's marketing history."""
    log_counts = {
        event_type: F.log1p(f"{event_type}_days") for event_type in ENGAGEMENT_TYPES
    }
    return log_counts | {"activated": F.col("activation_days") > 0}


def build_purchase_features() -> dict[str, Column]:
    """Build tenure, recency, frequency and revenue feature expressions from a snapshot."""
    numeric_cols = (
        "days_since_purchase",
        "days_since_first_purchase",
        "days_since_engagement",
        "purchase_days",
        "purchase_days_30",
        "purchase_days_90",
        "lost_order_days_90",
        "engaged_days_30",
        "engaged_days_90",
        "revenue_30",
        "revenue_90",
    )
    tenure = _clipped_log1p(F.datediff("as_of", "signup_date"))
    never_bought = F.col("purchase_days") == 0
    return {name: _clipped_log1p(F.col(name)) for name in numeric_cols} | {
        "tenure": tenure,
        "never_bought": never_bought,
        "tenure_without_buying": F.when(never_bought, tenure).otherwise(0),
        "bought_in_30": F.col("purchase_days_30") > 0,
        "bought_in_90": F.col("purchase_days_90") > 0,
    }


def _clipped_log1p(value: Column) -> Column:
    return F.log1p(F.greatest(value, F.lit(0)))


def _activity_bitmask(*activity_types: str) -> int:
    return sum(
        1 << _ACTIVITY_TYPES.index(activity_type) for activity_type in activity_types
    )
