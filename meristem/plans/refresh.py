"""Incremental refresh of the daily mart, including late-arriving rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meristem.actions import run_concurrently
from meristem.marts import growth
from meristem.models.activity import activations, purchases
from meristem.models.staging import sort_for_storage
from meristem.models.warehouse import StagedTables
from meristem.operators.calendar import day_literal, day_range, distinct_days, on_days
from meristem.operators.rows import union_all
from meristem.sources.datasets import DATASETS, Dataset
from meristem.sources.stored import AppendTable, KeyedTable


class DailyMartRefresh:
    """Maintains the staged tables in ``store_dir`` and the daily mart built from them.

    Distinct counts are not additive across deliveries, so each affected day is recomputed from the
    stored rows. Rows are sorted within files so that Spark can skip the data for other days.
    """

    def __init__(self, spark: SparkSession, store_dir: str):
        self.spark = spark
        self.staged = {
            d: AppendTable(spark, f"{store_dir}/{d.staged_table}") for d in DATASETS
        }
        self.mart = KeyedTable(spark, f"{store_dir}/mart_daily_growth", ["date"])

    def apply(self, delivery: StagedTables, delivery_no: int) -> None:
        """Append a delivery and recompute the days that it affects or adds to the date range."""
        label = f"delivery_{delivery_no}"
        if self.mart.has(label):
            return
        incoming_dfs = delivery.by_dataset()

        def append_staged(dataset: Dataset) -> list[date]:
            self.staged[dataset].append(
                sort_for_storage(incoming_dfs[dataset], dataset), label
            )
            return distinct_days(self.staged[dataset].added(label), dataset.date)

        affected_days = sorted(
            set().union(*run_concurrently(self.spark, append_staged, DATASETS))
        )
        customers, orders, events = (
            self.staged[d].read().where(on_days(d.date, affected_days))
            for d in DATASETS
        )
        contributions = growth.measure_contributions(
            StagedTables(customers, purchases(orders), activations(events))
        )
        totals = growth.daily_totals(
            union_all([contributions, self._days_to_write(affected_days)])
        )
        last_delivery = F.when(on_days("date", affected_days), delivery_no)
        updates_df = growth.with_rates(totals).withColumn(
            "last_delivery", last_delivery
        )
        self.mart.upsert(updates_df, label)

    def read(self) -> DataFrame:
        """Return the daily mart, with the ``last_delivery`` that contained a row for each day."""
        return self.mart.read().orderBy("date")

    def _days_to_write(self, affected_days: list[date]) -> DataFrame:
        """Return the affected days, plus any new days needed to keep the date range contiguous."""
        min_date, max_date = None, None
        if self.mart.steps():
            min_date, max_date = (
                self.mart.read_with_replaced().agg(F.min("date"), F.max("date")).first()
            )
        dates = [day for day in (min_date, max_date, *affected_days) if day]
        date_spine = day_range(
            self.spark, min(dates, default=None), max(dates, default=None)
        )
        is_stored = (
            F.col("date")
            .between(day_literal(min_date), day_literal(max_date))
            .eqNullSafe(True)
        )
        return date_spine.where(on_days("date", affected_days) | ~is_stored)
