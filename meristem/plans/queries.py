"""Jobs that write a data directory's tables to ``store_dir``, or to scratch space by default.

The incremental jobs run as backfills, replaying the directory's history in arrival order.
``cutoffs`` are the ``received_at`` timestamps at which one delivery ends and the next
begins.
"""

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meristem.models.records import as_records
from meristem.models.staging import cast_and_normalize, stage
from meristem.models.star import order_fact
from meristem.models.warehouse import StagedTables, Warehouse
from meristem.operators.rows import union_all
from meristem.plans.batch import control_totals
from meristem.plans.deliveries import arrived_before, split_by_arrival
from meristem.plans.merges import CustomerDimensionMerge, OrderFactUpsert
from meristem.plans.refresh import DailyMartRefresh
from meristem.plans.staged_layer import build_staged_layer
from meristem.plans.watermark import (
    WatermarkLoad,
    filter_after_watermark,
    find_unparseable_dates,
)
from meristem.sources.datasets import CUSTOMERS, DATASETS, ORDERS
from meristem.sources.folders import scratch_folder
from meristem.sources.quarantine import write_to_quarantine

DEFAULT_CUTOFFS = ("2025-10-01 12:00:00", "2025-11-01 12:00:00", "2025-12-01 12:00:00")
DEFAULT_WATERMARKS = MappingProxyType(
    {"orders": "2025-10-01 00:00:00", "marketing_events": "2025-10-01 12:00:00"}
)
_LOADED_ORDER_COLUMNS = ("row_no", *ORDERS.required)


def staged_layer_build(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the staged tables and the dimension to a new data directory and return row counts.

    Reports that use ``store_dir`` as their data directory then skip staging.
    """
    tables = build_staged_layer(
        spark, data_dir, store_dir or scratch_folder(spark, "staged_layer")
    )
    return control_totals(tables).select("table_name", "row_count")


def incremental_filter(
    spark: SparkSession,
    data_dir: str,
    watermarks: Mapping[str, str] = DEFAULT_WATERMARKS,
    quarantine_dir: str | None = None,
) -> DataFrame:
    """Return each source's records after its watermark, or all records if it has no watermark.

    Records whose date cannot be compared with the watermark are reported as ``unreadable_dates``.
    """
    warehouse = Warehouse(spark, data_dir)
    records = {d.name: as_records(warehouse.raw(d), d) for d in DATASETS}
    if watermarks:
        unparseable_df = union_all(
            find_unparseable_dates(records[name], "record_date") for name in watermarks
        )
        write_to_quarantine(unparseable_df, "unreadable_dates", quarantine_dir)
    return union_all(
        filter_after_watermark(df, "record_date", watermarks.get(name))
        for name, df in records.items()
    )


def watermark_incremental_load(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[str] = DEFAULT_CUTOFFS,
    store_dir: str | None = None,
) -> DataFrame:
    """Run a watermark load at each cutoff and once at the end, and return the loaded orders.

    The first run is a full load, and later runs load only rows dated after the stored watermark.
    This is cheap but misses late-arriving rows. ``load_run`` is the run that loaded each row.
    """
    return _replay_watermark_load(
        Warehouse(spark, data_dir).raw(ORDERS), cutoffs, store_dir
    ).read()


def watermark_backfill(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[str] = DEFAULT_CUTOFFS,
    store_dir: str | None = None,
) -> DataFrame:
    """Backfill the orders that the watermark load missed into its target, and return them.

    ``seen_run`` is the first run in which a row was available, and ``reason`` is why it was
    skipped: ``unreadable``, ``undated`` or ``late``. Unreadable rows are quarantined, and all
    others are marked ``recovered``.
    """
    raw_df = Warehouse(spark, data_dir).raw(ORDERS)
    missed_df = _replay_watermark_load(raw_df, cutoffs, store_dir).repair(
        raw_df.select(*_LOADED_ORDER_COLUMNS)
    )
    seen_run = F.coalesce(
        *(F.when(in_delivery, run) for run, in_delivery in split_by_arrival(cutoffs))
    )
    is_recovered = F.col("reason") != "unreadable"
    return (
        order_fact(cast_and_normalize(missed_df, ORDERS))
        .join(raw_df.select("row_no", "received_at"), "row_no")
        .select(
            "row_no",
            "order_id",
            seen_run.alias("seen_run"),
            "reason",
            is_recovered.alias("recovered"),
            *(
                F.when(is_recovered, F.col(n)).alias(n)
                for n in ("order_date", "recognized_revenue")
            ),
        )
    )


def dim_customer_merge(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[str] = DEFAULT_CUTOFFS,
    store_dir: str | None = None,
) -> DataFrame:
    """Merge each delivery into the customer dimension and return the result.

    Matches ``dim_customer``, but each delivery rewrites only its own customers. ``first_delivery``
    is the delivery in which each customer first appeared.
    """
    raw_df = Warehouse(spark, data_dir).raw(CUSTOMERS)
    dimension = CustomerDimensionMerge(
        spark, store_dir or scratch_folder(spark, "dimension")
    )
    for delivery_no, in_delivery in split_by_arrival(cutoffs):
        dimension.apply(raw_df.where(in_delivery), delivery_no)
    return dimension.read()


def fct_order_upsert(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[str] = DEFAULT_CUTOFFS,
    store_dir: str | None = None,
) -> DataFrame:
    """Upsert each delivery into the order fact table and return it, with one row per order.

    The latest version of an order replaces earlier ones, so a refund reverses its revenue and a
    resent row is not double counted.
    """
    raw_df = Warehouse(spark, data_dir).raw(ORDERS)
    fact = OrderFactUpsert(spark, store_dir or scratch_folder(spark, "order_fact"))
    for delivery_no, in_delivery in split_by_arrival(cutoffs):
        fact.apply(raw_df.where(in_delivery), delivery_no)
    return fact.read()


def daily_mart_refresh(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[str] = DEFAULT_CUTOFFS,
    store_dir: str | None = None,
) -> DataFrame:
    """Recompute the days affected by each delivery and return the daily mart.

    Matches ``mart_daily_growth`` after every delivery, without recomputing unaffected days.
    ``last_delivery`` is the most recent delivery that contained a row for each day.
    """
    sources = {dataset: Warehouse(spark, data_dir).raw(dataset) for dataset in DATASETS}
    mart = DailyMartRefresh(spark, store_dir or scratch_folder(spark, "daily_mart"))
    for delivery_no, in_delivery in split_by_arrival(cutoffs):
        mart.apply(
            StagedTables(*(stage(sources[d].where(in_delivery), d) for d in DATASETS)),
            delivery_no,
        )
    return mart.read()


def _replay_watermark_load(
    raw_df: DataFrame, cutoffs: Sequence[str], store_dir: str | None
) -> WatermarkLoad:
    spark = raw_df.sparkSession
    load = WatermarkLoad(
        spark, store_dir or scratch_folder(spark, "watermark_load"), ORDERS
    )
    for has_arrived in [*map(arrived_before, cutoffs), F.lit(True)]:
        load.run(raw_df.where(has_arrived).select(*_LOADED_ORDER_COLUMNS))
    return load
