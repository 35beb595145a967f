"""Batch job that builds one dimension, two fact tables and three marts from three CSV sources.

``source_dir`` contains ``customers.csv``, ``orders.csv`` and ``marketing_events.csv``, each a file
or a directory of files. Each table overwrites the subdirectory of the same name in ``output_dir``.
All checks run before any output is written, and an interrupted run is safe to rerun.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meristem.actions import caching, run_concurrently, configured
from meristem.functions.measures import MONEY_TOTAL, sum_money
from meristem.marts.channels import channel_performance
from meristem.marts.growth import daily_growth
from meristem.marts.repeat_purchase import repeat_purchase_rates
from meristem.models import staging, star
from meristem.models.warehouse import StagedTables
from meristem.operators.rows import union_all
from meristem.plans.screening import validate_source
from meristem.quality import gate
from meristem.sources.csv_files import (
    PARSE_ERROR,
    FILE_POSITION,
    OVERLONG,
    CsvOptions,
    publish,
    read_csv_source,
    require_replaceable,
)
from meristem.sources.datasets import CUSTOMERS, DATASETS, DELIVERY_COLUMNS, Dataset
from meristem.sources.folders import ZSTD_COMPRESSION_CONF, exists, save, working_folder

log = logging.getLogger(__name__)

# The column summed for each table's control total, used to verify that a copy is complete.
CONTROL_COLUMNS = {
    "dim_customer": "is_pro",
    "fct_order": "recognized_revenue",
    "fct_marketing_event": "is_activation",
    "mart_daily_growth": "gross_revenue",
    "mart_channel_performance": "revenue",
    "mart_repeat_purchase": "repeat_purchasers",
}
_IS_VIOLATION = "_offends"


def run_batch(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    file_format: str = "csv",
    csv: CsvOptions = CsvOptions(),
) -> dict[str, DataFrame]:
    """Quarantine invalid rows, publish the rest and return the tables read back from storage.

    The output includes the six main tables and a ``quarantine_<source>`` table for each source.
    """
    sources = read_csv_sources(spark, source_dir, csv)
    with working_folder(spark, "batch") as work_dir, caching(spark) as cache:
        with configured(spark, ZSTD_COMPRESSION_CONF):
            validation_results = run_concurrently(
                spark,
                lambda d: validate_source(sources[d], d, f"{work_dir}/{d.name}", cache),
                DATASETS,
            )
        valid_tables = StagedTables(*(result.kept for result in validation_results))
        tables = build_tables(valid_tables)
        gate.enforce(gate.publishing_report(*star_tables(valid_tables).values()))
        for dataset, result in zip(DATASETS, validation_results):
            tables[f"quarantine_{dataset.name}"] = result.quarantined
        return _publish_all(spark, tables, output_dir, file_format)


def run_strict_batch(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    file_format: str = "csv",
    csv: CsvOptions = CsvOptions(),
) -> dict[str, DataFrame]:
    """Publish the tables only if all checks pass. The first failed check raises ``GateFailure``."""
    sources = read_csv_sources(spark, source_dir, csv)
    raw_checks = _raw_source_checks()
    with working_folder(spark, "batch") as work_dir:

        def stage_source(dataset: Dataset) -> DataFrame:
            flags = (
                check.offends.alias(check.name)
                for check in raw_checks
                if check.dataset == dataset
            )
            flagged_df = (
                sources[dataset]
                .withColumn(_IS_VIOLATION, F.struct(*flags))
                .drop(FILE_POSITION)
            )
            return save(
                staging.cast_and_normalize(flagged_df, dataset),
                f"{work_dir}/{dataset.name}",
            )

        staged = dict(zip(DATASETS, run_concurrently(spark, stage_source, DATASETS)))
        precomputed_checks = [
            check._replace(offends=F.col(_IS_VIOLATION)[check.name])
            for check in raw_checks
        ]
        gate.enforce(
            gate.run_checks(precomputed_checks + gate.publishing_checks(), staged)
        )
        tables = build_tables(
            StagedTables(*(df.drop(_IS_VIOLATION) for df in staged.values()))
        )
        return _publish_all(spark, tables, output_dir, file_format)


def strict_batch_outcome(
    spark: SparkSession, source_dir: str, output_dir: str
) -> DataFrame:
    """Run the strict batch and return a status row for a run log. A failed check does not raise.

    On success, ``published`` is true and ``daily_rows`` is the daily mart's row count. Otherwise
    it is false, and ``failed_check`` and ``violations`` describe the failure.
    """
    failed_check = None
    violations = 0
    daily_rows = None
    try:
        daily_rows = run_strict_batch(spark, source_dir, output_dir)[
            "mart_daily_growth"
        ].count()
    except gate.GateFailure as failure:
        failed_check, violations = failure.check, failure.violations
    return spark.range(1, numPartitions=1).select(
        F.lit(failed_check is None).alias("published"),
        F.lit(failed_check).cast("string").alias("failed_check"),
        F.lit(violations).cast("bigint").alias("violations"),
        F.lit(daily_rows).cast("bigint").alias("daily_rows"),
    )


def read_csv_sources(
    spark: SparkSession, source_dir: str, csv: CsvOptions = CsvOptions()
) -> dict[Dataset, DataFrame]:
    """Read the three CSV sources in ``source_dir``, failing on any missing file or column."""

    def read_source(dataset: Dataset) -> DataFrame:
        path = f"{source_dir}/{dataset.name}.csv"
        if not exists(spark, path):
            raise FileNotFoundError(f"the source {path} does not exist")
        return read_csv_source(spark, path, dataset, csv)

    return dict(zip(DATASETS, run_concurrently(spark, read_source, DATASETS)))


def star_tables(staged: StagedTables) -> dict[str, DataFrame]:
    """Build the dimension and both fact tables from staged tables with unique ids."""
    return {
        "dim_customer": star.with_customer_attributes(
            staged.customers.select(*CUSTOMERS.required)
        ),
        "fct_order": star.order_fact(staged.orders),
        "fct_marketing_event": star.event_fact(staged.events),
    }


def build_tables(staged: StagedTables) -> dict[str, DataFrame]:
    """Build the six output tables from staged tables with unique ids."""
    tables = star_tables(staged)
    dim_customer = tables["dim_customer"]
    channel_mart = channel_performance(
        dim_customer, staged.orders, unique_order_ids=True
    )
    return tables | {
        "mart_daily_growth": daily_growth(staged),
        "mart_channel_performance": channel_mart,
        "mart_repeat_purchase": repeat_purchase_rates(dim_customer, staged.orders),
    }


def control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name, row_count, control_total`` per table, for downstream reconciliation."""

    def build_control_total(name: str):
        if name not in CONTROL_COLUMNS:
            return F.lit(None).cast(MONEY_TOTAL)
        return sum_money(F.col(CONTROL_COLUMNS[name]).cast(MONEY_TOTAL))

    return union_all(
        table.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            build_control_total(name).alias("control_total"),
        )
        for name, table in tables.items()
    )


def _raw_source_checks() -> list[gate.Check]:
    """Return the checks that a strict run applies to raw rows, before the publishing checks."""
    parse_error = F.col(PARSE_ERROR)
    metadata_errors = [f"unreadable_{name}" for name in DELIVERY_COLUMNS]
    field_count_checks = [
        gate.Check(f"{d.name}_fit_header", d, parse_error == OVERLONG) for d in DATASETS
    ]
    parse_checks = [
        gate.Check(
            f"{name}_readable",
            dataset,
            ~is_parseable | (parse_error == f"unreadable_{name}"),
        )
        for dataset in DATASETS
        for name, is_parseable in staging.readability(dataset).items()
    ]
    metadata_checks = [
        gate.Check(f"{d.name}_traceable", d, parse_error.isin(metadata_errors))
        for d in DATASETS
    ]
    return field_count_checks + parse_checks + metadata_checks


def _publish_all(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    output_dir: str,
    file_format: str,
) -> dict[str, DataFrame]:
    for name in tables:
        require_replaceable(spark, f"{output_dir}/{name}")
    written_dfs = run_concurrently(
        spark,
        lambda name: publish(tables[name], f"{output_dir}/{name}", file_format),
        tables,
    )
    published_tables = dict(zip(tables, written_dfs))
    daily_rows = published_tables["mart_daily_growth"].count()
    log.info(
        "published %d tables to %s; the daily mart has %d rows",
        len(tables),
        output_dir,
        daily_rows,
    )
    return published_tables
