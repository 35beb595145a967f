"""Incremental version of the batch job. Its output always matches a full recompute.

All rows for an id are stored together with their validation results. Each delivery is validated
only against rows with the same ids, so a correction replaces an order and a conflicting duplicate
invalidates an event. The marts then recompute only the affected days, channels and signup months.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meristem.actions import bounded_tasks, caching, run_concurrently, configured
from meristem.marts import growth
from meristem.marts.channels import channel_performance
from meristem.marts.repeat_purchase import repeat_purchase_rates
from meristem.models.star import with_customer_attributes
from meristem.models.warehouse import StagedTables
from meristem.operators.calendar import distinct_days, fill_gaps, on_days
from meristem.operators.rows import union_all
from meristem.operators.skew import broadcast_or_salted_join
from meristem.plans import screening
from meristem.plans.batch import read_csv_sources, star_tables
from meristem.quality import gate
from meristem.sources.csv_files import FILE_POSITION, CsvOptions
from meristem.sources.datasets import CUSTOMERS, DATASETS, ORDERS, Dataset
from meristem.sources.folders import (
    ZSTD_COMPRESSION_CONF,
    materialize,
    save,
    working_folder,
)
from meristem.sources.stored import AppendTable, KeyedTable

DAILY = "mart_daily_growth"
CHANNELS = "mart_channel_performance"
COHORTS = "mart_repeat_purchase"
# Distinguishes days with data from gap-filled days, since the date range can shrink later.
_HAS_ROWS = "_has_rows"


class IncrementalBatch:
    """Maintain the tables in ``folder``. A delivery is published once all tables commit it."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.marts = {
            name: AppendTable(spark, f"{folder}/{name}")
            for name in (DAILY, CHANNELS, COHORTS)
        }

    def apply(
        self,
        delivery_dir: str,
        delivery_number: int,
        csv_options: CsvOptions = CsvOptions(),
    ) -> None:
        """Ingest a delivery's three CSV sources, unless ``delivery_number`` is already published.

        Partial writes from a failed or interrupted attempt are visible only to its retry.
        """
        published_labels = self._published()
        if any(
            label.startswith(f"delivery_{delivery_number}_")
            for label in published_labels
        ):
            return
        label = f"delivery_{delivery_number}_after_{len(published_labels)}"
        raw_dfs = read_csv_sources(self.spark, delivery_dir, csv_options)
        tables = self._sources([*published_labels, label])

        def upsert_dataset(dataset: Dataset, cache: screening.Cache) -> DataFrame:
            position = F.struct(F.lit(delivery_number).alias("delivery"), FILE_POSITION)
            df = screening.flag_row_errors(raw_dfs[dataset], dataset).withColumn(
                FILE_POSITION, position
            )
            table = tables[dataset]
            with working_folder(self.spark, "delivery") as work_dir:
                df = save(df, f"{work_dir}/delivered")
                if table.steps():
                    df = union_all(
                        [df, save(table.matching(df), f"{work_dir}/earlier")]
                    )
                was_stored = F.col(FILE_POSITION)["delivery"] != delivery_number
                table.upsert(
                    screening.assign_quarantine_reasons(df, dataset, cache),
                    label,
                    was_stored,
                )
            return table.written(label)

        spark = self.spark
        with bounded_tasks(spark), configured(spark, ZSTD_COMPRESSION_CONF), caching(
            spark
        ) as cache:
            changed = dict(
                zip(
                    DATASETS,
                    run_concurrently(
                        spark, lambda d: upsert_dataset(d, cache), DATASETS
                    ),
                )
            )
        gate.enforce(
            gate.publishing_report(*star_tables(_get_valid_tables(changed)).values())
        )
        valid_tables = _get_valid_tables(
            {dataset: table.read() for dataset, table in tables.items()}
        )
        restate_funcs = {
            DAILY: _restate_days,
            CHANNELS: _restate_channels,
            COHORTS: _restate_cohorts,
        }

        def restate_mart(name: str) -> None:
            previous = (
                self.marts[name].added(published_labels[-1])
                if published_labels
                else None
            )
            self.marts[name].append(
                restate_funcs[name](previous, valid_tables, changed), label
            )

        run_concurrently(self.spark, restate_mart, restate_funcs)

    def read(self) -> dict[str, DataFrame]:
        """Return the six output and three quarantine tables as of the last published delivery."""
        published_labels = self._published()
        validated_dfs = {
            dataset: table.read()
            for dataset, table in self._sources(published_labels).items()
        }
        marts = {
            name: mart.added(published_labels[-1]).drop(_HAS_ROWS)
            for name, mart in self.marts.items()
        }
        quarantine_tables = {
            f"quarantine_{dataset.name}": screening.split_valid_and_quarantined(
                df, dataset
            ).quarantined
            for dataset, df in validated_dfs.items()
        }
        return star_tables(_get_valid_tables(validated_dfs)) | marts | quarantine_tables

    def _published(self) -> list[str]:
        first, *others = (
            [step.label for step in mart.steps()] for mart in self.marts.values()
        )
        return [label for label in first if all(label in labels for labels in others)]

    def _sources(self, labels: list[str]) -> dict[Dataset, KeyedTable]:
        return {
            d: KeyedTable(self.spark, f"{self.folder}/{d.name}", [d.key], labels=labels)
            for d in DATASETS
        }


def _get_valid_tables(validated_dfs: Mapping[Dataset, DataFrame]) -> StagedTables:
    return StagedTables(
        *(
            screening.split_valid_and_quarantined(validated_dfs[dataset], dataset).kept
            for dataset in DATASETS
        )
    )


def _restate_days(
    previous: DataFrame | None, kept: StagedTables, changed: Mapping[Dataset, DataFrame]
) -> DataFrame:
    changed_dates = union_all(
        df.select(F.col(d.date).alias("date")) for d, df in changed.items()
    )
    affected_days = distinct_days(changed_dates, "date")
    affected_dfs = (
        df.where(on_days(d.date, affected_days)) for d, df in kept.by_dataset().items()
    )
    totals = growth.daily_totals(
        growth.measure_contributions(StagedTables(*affected_dfs))
    )
    if previous is not None:
        unaffected_df = previous.where(
            F.col(_HAS_ROWS) & ~on_days("date", affected_days)
        )
        totals = totals.unionByName(unaffected_df.select(*totals.columns))
    return growth.with_rates(
        fill_gaps(totals.withColumn(_HAS_ROWS, F.lit(True)), "date")
    )


def _restate_channels(
    previous: DataFrame | None, kept: StagedTables, changed: Mapping[Dataset, DataFrame]
) -> DataFrame:
    affected_customers, unaffected_dfs = _split_affected_groups(
        "acquisition_channel", previous, kept, changed
    )
    restated_df = channel_performance(
        affected_customers, kept.orders, unique_order_ids=True
    )
    return union_all([restated_df, *unaffected_dfs]).orderBy(
        F.desc("revenue"), "acquisition_channel"
    )


def _restate_cohorts(
    previous: DataFrame | None, kept: StagedTables, changed: Mapping[Dataset, DataFrame]
) -> DataFrame:
    affected_customers, unaffected_dfs = _split_affected_groups(
        "signup_month", previous, kept, changed
    )
    restated_df = repeat_purchase_rates(affected_customers, kept.orders)
    return union_all([restated_df, *unaffected_dfs]).orderBy("signup_month")


def _split_affected_groups(
    group_col: str,
    previous: DataFrame | None,
    kept: StagedTables,
    changed: Mapping[Dataset, DataFrame],
) -> tuple[DataFrame, list[DataFrame]]:
    """Return all customers in groups with a changed customer or order, and unaffected mart rows."""
    customers = with_customer_attributes(kept.customers)
    if previous is None:
        return customers, []
    buyers = customers.join(
        changed[ORDERS].select("customer_id").distinct(), "customer_id"
    )
    customer_versions = with_customer_attributes(changed[CUSTOMERS])
    affected_groups = materialize(
        buyers.select(group_col).union(customer_versions.select(group_col)).distinct(),
        "groups",
    )
    affected_customers = broadcast_or_salted_join(
        customers, affected_groups, [group_col], "left_semi"
    )
    return affected_customers, [previous.join(affected_groups, group_col, "left_anti")]
