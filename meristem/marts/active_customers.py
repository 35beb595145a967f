"""Exact distinct counts of active customers over a trailing window."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meristem.definitions import COMPLETED
from meristem.models.warehouse import StagedTables
from meristem.operators.calendar import fill_gaps, global_window_agg
from meristem.operators.rows import union_all
from meristem.operators.timelines import ordered_days


def trailing_active_customers(staged: StagedTables, days: int = 30) -> DataFrame:
    """Count customers with a purchase or event in the last ``days`` days, per daily mart date.

    Each active day emits a +1 delta, then a -1 when it leaves the window or on the customer's next
    active day, whichever comes first. The running sum of these deltas is the distinct count, so the
    cost does not grow with ``days``.
    """
    if days < 1:
        raise ValueError("days must be at least 1")
    # Keep non-activity rows with a null customer id, since their dates extend the date range.
    buyer_id = F.when(F.col("order_status") == COMPLETED, F.col("customer_id"))
    activity_df = union_all(
        [
            staged.events.select(F.col("event_date").alias("date"), "customer_id"),
            staged.orders.select(
                F.col("order_date").alias("date"), buyer_id.alias("customer_id")
            ),
            staged.customers.select(F.col("signup_date").alias("date")),
        ]
    )
    weight = F.isnotnull("customer_id").cast("int")
    entry_delta = F.struct(
        "date", weight.alias("change"), F.lit(True).alias("observed")
    )
    exit_delta = F.struct(
        F.col("until").alias("date"),
        (-weight).alias("change"),
        F.lit(False).alias("observed"),
    )
    daily_deltas_df = (
        ordered_days(activity_df, ["customer_id"], "date")
        .withColumn("until", F.least(F.date_add("date", days), "next_day"))
        .select(F.inline(F.array(entry_delta, exit_delta)))
        .groupBy("date")
        .agg(F.sum("change").alias("change"), F.bool_or("observed").alias("observed"))
        .withColumn(
            "last_date",
            global_window_agg(F.max(F.when(F.col("observed"), F.col("date")))),
        )
        .where("date <= last_date")
    )
    active_count = F.sum("change").over(Window.orderBy("date"))
    return fill_gaps(daily_deltas_df.select("date", "change"), "date").select(
        "date", active_count.alias("active_customers")
    )
