"""Purchase and repeat-purchase metrics. Purchases are completed order rows, with no time limit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meristem.functions.dates import month_label
from meristem.functions.measures import coalesce_zero, safe_divide
from meristem.models.activity import buyer_totals
from meristem.operators.rows import optional_columns
from meristem.operators.skew import salted_join


def purchase_behavior(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each customer row with its first purchase date, purchase count and purchaser flags."""
    row_no_cols = optional_columns(customers, "row_no")
    purchase_count = coalesce_zero("purchases")
    joined = salted_join(
        customers, buyer_totals(orders), ["customer_id"], "left", salt_by=row_no_cols
    )
    return joined.select(
        *row_no_cols,
        "customer_id",
        "signup_date",
        "first_order_date",
        purchase_count.alias("completed_order_count"),
        month_label("signup_date").alias("signup_month"),
        (purchase_count > 0).alias("is_purchaser"),
        (purchase_count > 1).alias("is_repeat_purchaser"),
    )


def repeat_purchase_rates(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute purchase and repeat-purchase rates per signup month, sorted by month, nulls last.

    Customers are counted by distinct ID but purchasers by row, so pass the customer dimension to
    avoid double-counting duplicate customers.
    """

    def count_purchasers(min_purchases: int):
        return coalesce_zero(
            F.sum(F.when(F.col("purchases") >= min_purchases, F.col("row_count")))
        )

    return (
        customers.groupBy(
            "customer_id", month_label("signup_date").alias("signup_month")
        )
        .agg(F.count("*").alias("row_count"))
        .join(buyer_totals(orders), "customer_id", "left")
        .groupBy("signup_month")
        .agg(
            F.count("customer_id").alias("customers"),
            count_purchasers(1).alias("purchasers"),
            count_purchasers(2).alias("repeat_purchasers"),
        )
        .withColumn("purchase_rate", safe_divide("purchasers", "customers"))
        .withColumn(
            "repeat_purchase_rate", safe_divide("repeat_purchasers", "purchasers")
        )
        .orderBy(F.asc_nulls_last("signup_month"))
    )
