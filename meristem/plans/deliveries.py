"""Daily job that applies one delivery of all three sources to every target table."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from meristem.models.staging import unreadable_rows
from meristem.models.warehouse import Warehouse
from meristem.plans.merges import CustomerDimensionMerge, OrderFactUpsert
from meristem.plans.refresh import DailyMartRefresh
from meristem.sources.datasets import (
    CUSTOMERS,
    EVENTS,
    ORDERS,
    require_delivery_columns,
)
from meristem.sources.stored import AppendTable


def apply_delivery(
    spark: SparkSession, delivery_dir: str, store_dir: str, delivery_no: int
) -> None:
    """Merge the dimension, upsert the orders and refresh the daily mart in ``store_dir``.

    Invalid rows go to a ``quarantine_<source>`` table. A delivery with a missing column is
    rejected before anything is written. Writes to each table are idempotent per ``delivery_no``,
    so an interrupted delivery can be completed by applying it again.
    """
    delivery = Warehouse(spark, delivery_dir)
    staged = delivery.staged
    customers = delivery.raw(CUSTOMERS)
    orders = delivery.raw(ORDERS)
    for df in (customers, orders):
        require_delivery_columns(df.columns, "row_no")

    # The upsert writes the orders quarantine itself, since it also rejects rows without an id.
    for dataset, df in {CUSTOMERS: customers, EVENTS: delivery.raw(EVENTS)}.items():
        quarantine = AppendTable(spark, f"{store_dir}/quarantine_{dataset.name}")
        quarantine.append(unreadable_rows(df, dataset), f"delivery_{delivery_no}")
    CustomerDimensionMerge(spark, store_dir).apply(customers, delivery_no)
    OrderFactUpsert(spark, store_dir).apply(orders, delivery_no)
    DailyMartRefresh(spark, store_dir).apply(staged, delivery_no)


def arrived_before(cutoff: str) -> Column:
    """Return a predicate for rows received before the ``cutoff`` timestamp."""
    return F.col("received_at") < F.lit(cutoff).cast("timestamp_ntz")


def split_by_arrival(cutoffs: Sequence[str]) -> Iterator[tuple[int, Column]]:
    """Yield a 1-based delivery number and a row predicate for each range split by ``cutoffs``."""
    has_arrived = [F.lit(False), *map(arrived_before, cutoffs), F.lit(True)]
    for delivery_no in range(1, len(has_arrived)):
        yield delivery_no, has_arrived[delivery_no] & ~has_arrived[delivery_no - 1]
