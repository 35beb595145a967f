"""Incremental merges of numbered deliveries into the customer dimension and order fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meristem.actions import persisted
from meristem.models import staging
from meristem.models.star import order_fact, with_customer_attributes
from meristem.operators.rows import last_per_key
from meristem.sources.datasets import CUSTOMERS, ORDERS, require_delivery_columns
from meristem.sources.stored import AppendTable, KeyedTable


class CustomerDimensionMerge:
    """Maintains the dimension, keeping each id's lowest ``row_no`` regardless of arrival order."""

    def __init__(self, spark: SparkSession, store_dir: str):
        self.table = KeyedTable(spark, f"{store_dir}/dim_customer", ["customer_id"])

    def apply(self, raw_customers: DataFrame, delivery_no: int) -> None:
        """Idempotently merge a delivery with the existing rows for its customers."""
        require_delivery_columns(raw_customers.columns, "row_no")
        staged_df = staging.stage(raw_customers, CUSTOMERS).select(
            *CUSTOMERS.required, "row_no", F.lit(delivery_no).alias("first_delivery")
        )
        self.table.merge(staged_df, f"delivery_{delivery_no}", _first_customer_rows)

    def read(self) -> DataFrame:
        """Return the dimension, with the ``first_delivery`` in which each customer appeared."""
        return self.table.read().drop("row_no")


class OrderFactUpsert:
    """Maintains the order fact, keeping each id's highest ``row_no`` regardless of arrival order."""

    def __init__(self, spark: SparkSession, store_dir: str):
        self.table = KeyedTable(spark, f"{store_dir}/fct_order", ["order_id"])
        self.quarantine = AppendTable(spark, f"{store_dir}/quarantine_orders")

    def apply(self, raw_orders: DataFrame, delivery_no: int) -> None:
        """Upsert new and changed orders, quarantining rows that are unparseable or have no id."""
        require_delivery_columns(raw_orders.columns, "row_no")
        label = f"delivery_{delivery_no}"
        valid_df = staging.stage(raw_orders, ORDERS).where("order_id IS NOT NULL")
        missing_id_reason = F.when(F.isnull("order_id"), "missing_order_id")
        reason = F.coalesce(
            staging.first_staging_error(raw_orders, ORDERS), missing_id_reason
        )
        flagged_df = raw_orders.withColumn("reason", reason)
        self.quarantine.append(flagged_df.where("reason IS NOT NULL"), label)

        with persisted(last_per_key(valid_df, ["order_id"], "row_no")) as changes:
            if self.table.steps():
                existing_df = self.table.matching(changes)
                stored_versions = existing_df.selectExpr(
                    "order_id AS stored_id", "row_no AS stored_no"
                )
                is_stale = F.expr("order_id = stored_id AND row_no <= stored_no")
                changes = changes.join(stored_versions, is_stale, "left_anti")
            self.table.upsert(order_fact(changes), label)

    def read(self) -> DataFrame:
        """Return the fact table, with one row per order."""
        return self.table.read()


def _first_customer_rows(rows: DataFrame) -> DataFrame:
    attributes = [name for name in CUSTOMERS.required if name != "customer_id"]
    earliest_df = rows.groupBy("customer_id").agg(
        *(F.min_by(name, "row_no").alias(name) for name in attributes),
        F.min("row_no").alias("row_no"),
        F.min("first_delivery").alias("first_delivery"),
    )
    return with_customer_attributes(earliest_df).select(
        *CUSTOMERS.required, "signup_month", "is_pro", "first_delivery", "row_no"
    )
