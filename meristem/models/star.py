"""Star schema: the customer dimension and two fact tables, built from staged rows."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meristem.definitions import (
    ACTIVATION,
    COMPLETED,
    PRO_PLAN,
    REVENUE_STATUSES,
    SIGNUP,
)
from meristem.functions.dates import month_label
from meristem.functions.measures import MONEY
from meristem.operators.rows import first_per_key
from meristem.sources.csv_files import FILE_POSITION
from meristem.sources.datasets import CUSTOMERS, Dataset


def source_order(df: DataFrame, dataset: Dataset) -> Column:
    """Return a sort key that reflects source row order.

    Orders by ``row_no``, then by position in the CSV files. If neither column exists, falls back
    to the required columns' values so that the order is still deterministic.
    """
    sort_cols = [name for name in ("row_no", FILE_POSITION) if name in df.columns]
    return (
        F.col(sort_cols[0])
        if len(sort_cols) == 1
        else F.struct(*(sort_cols or dataset.required))
    )


def customer_dimension(customers: DataFrame) -> DataFrame:
    """Deduplicate customers, keeping the first source row, and add signup month and pro flag."""
    deduplicated = first_per_key(
        customers.select(
            *CUSTOMERS.required, source_order(customers, CUSTOMERS).alias("place")
        ),
        ["customer_id"],
        "place",
    )
    return with_customer_attributes(deduplicated.drop("place"))


def with_customer_attributes(customers: DataFrame) -> DataFrame:
    """Add the dimension's derived columns."""
    return customers.withColumns(
        {
            "signup_month": month_label("signup_date"),
            "is_pro": F.col("plan").eqNullSafe(PRO_PLAN),
        }
    )


def has_revenue_status(statuses: Collection[str]) -> Column:
    """Check whether the order status is in ``statuses`` (already normalized); false for null."""
    return F.col("order_status").isin(*statuses).eqNullSafe(True)


def order_fact(
    orders: DataFrame, revenue_statuses: Collection[str] = REVENUE_STATUSES
) -> DataFrame:
    """Build the order fact; ``recognized_revenue`` is the amount for revenue statuses, else 0."""
    is_completed = F.col("order_status").eqNullSafe(COMPLETED)
    revenue = (
        F.when(has_revenue_status(revenue_statuses), F.col("amount"))
        .otherwise(0)
        .cast(MONEY)
    )
    return orders.drop(FILE_POSITION).withColumns(
        {"recognized_revenue": revenue, "is_completed": is_completed}
    )


def event_fact(events: DataFrame) -> DataFrame:
    """Build the marketing event fact, with non-null signup and activation flags."""
    event_type = F.col("event_type")
    return events.drop(FILE_POSITION).withColumns(
        {
            "is_signup": event_type.eqNullSafe(SIGNUP),
            "is_activation": event_type.eqNullSafe(ACTIVATION),
        }
    )
