"""Nowcast of recent daily revenue, adjusted for late-arriving data.

The latest days of a daily report are understated because some of their rows have not arrived yet.
Completeness at each age is estimated from older days, as in the actuarial chain-ladder method.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meristem.functions.measures import sum_money, safe_divide
from meristem.models.activity import purchases
from meristem.operators.calendar import global_window_agg
from meristem.operators.rows import union_all
from meristem.sources.datasets import require_delivery_columns


def nowcast_revenue(orders: DataFrame, as_of: date, open_days: int = 60) -> DataFrame:
    """Return revenue known at ``as_of`` and its estimated final value for the last ``open_days``.

    ``completeness`` is the fraction of purchase rows that earlier, settled days had received by
    the same age. Only the backtest column ``final_revenue`` uses rows that arrived after ``as_of``.
    """
    require_delivery_columns(orders.columns, "received_at")
    age_days = F.datediff(F.lit(as_of), "order_date")
    arrival_lag = F.greatest(
        F.datediff(F.col("received_at").cast("date"), "order_date"), F.lit(0)
    )
    is_open = age_days < open_days
    # Bucket rows from open days by order age, and rows from settled days by arrival lag.
    purchases_by_age = (
        purchases(orders)
        .where(age_days >= 0)
        .select(
            F.when(is_open, age_days)
            .otherwise(F.least(arrival_lag, F.lit(open_days)))
            .alias("age"),
            (~is_open).alias("is_settled"),
            F.when(is_open & (arrival_lag <= age_days), F.col("amount")).alias("known"),
            F.when(is_open, F.col("amount")).alias("final"),
        )
    )
    all_ages = orders.sparkSession.range(open_days, numPartitions=1).selectExpr(
        "INT(id) AS age"
    )
    arrivals = F.sum("arrivals")
    completeness = safe_divide(
        arrivals.over(Window.orderBy("age")), global_window_agg(arrivals)
    )
    estimated_revenue = F.coalesce(
        safe_divide("known_revenue", "completeness"), "known_revenue"
    )
    return (
        union_all([purchases_by_age, all_ages])
        .groupBy("age")
        .agg(
            F.count_if("is_settled").alias("arrivals"),
            sum_money("known").alias("known_revenue"),
            sum_money("final").alias("final_revenue"),
        )
        .withColumn("completeness", completeness)
        .where(F.col("age") < open_days)
        .select(
            F.date_sub(F.lit(as_of), "age").alias("date"),
            "known_revenue",
            "completeness",
            estimated_revenue.alias("estimated_revenue"),
            "final_revenue",
        )
    )
