"""Materialize the staged sources once for reuse by downstream reports.

Every query on raw sources re-parses dates and re-normalizes categories, and filters on normalized
text cannot be pushed down to the file reader. The staged layer is a data folder with that work
precomputed: typed tables, sorted within each file by the reports' filter columns, plus the
customer dimension.
"""

from pyspark.sql import DataFrame, SparkSession

from meristem.actions import run_concurrently
from meristem.models.staging import sort_for_storage, stage, unreadable_rows
from meristem.models.star import customer_dimension
from meristem.models.warehouse import DIMENSION_TABLE, Warehouse
from meristem.sources import folders
from meristem.sources.datasets import CUSTOMERS, DATASETS
from meristem.sources.tables import has_table, read_table, table_path

# Tables that reports read alongside the sources. They are copied without staging.
PASSTHROUGH_TABLES = ("metric_requests", "metric_questions", "triaged_questions")


def build_staged_layer(
    spark: SparkSession, data_dir: str, layer_dir: str
) -> dict[str, DataFrame]:
    """Write the staged, quarantine and dimension tables, and return them keyed by name.

    A layer is an immutable snapshot, so ``layer_dir`` must be new or empty. Reports return the
    same results on it as on ``data_dir``, and reject an incomplete layer. Loads, merges, streams
    and reports on raw deliveries require the raw folder and raise an error on a staged layer.
    """
    if folders.list_folder(spark, layer_dir):
        raise FileExistsError(
            f"{layer_dir} is not empty; each staged layer needs its own folder"
        )
    existing_names = (
        name for name in PASSTHROUGH_TABLES if has_table(spark, data_dir, name)
    )
    tables = {name: read_table(spark, data_dir, name) for name in existing_names}
    for dataset in DATASETS:
        raw_df = Warehouse(spark, data_dir).raw(dataset)
        tables[dataset.staged_table] = sort_for_storage(stage(raw_df, dataset), dataset)
        tables[f"quarantine_{dataset.name}"] = unreadable_rows(raw_df, dataset)

    def write_table(name: str, df: DataFrame) -> DataFrame:
        return folders.save(df, table_path(layer_dir, name))

    written = dict(
        zip(
            tables,
            run_concurrently(spark, lambda item: write_table(*item), tables.items()),
        )
    )
    staged = {
        name: df for name, df in written.items() if name not in PASSTHROUGH_TABLES
    }
    dimension = customer_dimension(staged[CUSTOMERS.staged_table])
    return staged | {DIMENSION_TABLE: write_table(DIMENSION_TABLE, dimension)}
