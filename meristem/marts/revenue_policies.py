"""Revenue under different recognition policies, each defined by a set of order statuses."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meristem.definitions import COMPLETED, REVENUE_STATUSES
from meristem.functions.dates import month_label
from meristem.functions.measures import to_money, sum_money
from meristem.models.star import has_revenue_status


def revenue_by_policy(
    orders: DataFrame, policies: Mapping[str, Collection[str]]
) -> DataFrame:
    """Compute recognized revenue per policy and month, and its difference from standard revenue.

    All policies are aggregated in one pass; only the monthly totals are exploded by policy.
    """

    def sum_revenue(statuses: Collection[str]) -> Column:
        return sum_money(F.when(has_revenue_status(statuses), F.col("amount")))

    policy_structs = [
        F.struct(
            F.lit(name).alias("policy"),
            F.col("order_month"),
            F.count_if(has_revenue_status(statuses)).alias("recognized_rows"),
            sum_revenue(statuses).alias("recognized_revenue"),
            F.count_if(has_revenue_status([COMPLETED])).alias("completed_rows"),
            to_money(sum_revenue(statuses) - sum_revenue(REVENUE_STATUSES)).alias(
                "difference"
            ),
        )
        for name, statuses in policies.items()
    ]
    return (
        orders.withColumn("order_month", month_label("order_date"))
        .groupBy("order_month")
        .agg(F.array(*policy_structs).alias("figures"))
        .select(F.inline("figures"))
    )
