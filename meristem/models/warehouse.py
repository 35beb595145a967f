"""Access to the sources in a data directory, staged and modelled on demand."""

import logging
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from meristem.models.staging import stage, unreadable_rows
from meristem.models.star import customer_dimension
from meristem.sources.datasets import CUSTOMERS, DATASETS, EVENTS, ORDERS, Dataset
from meristem.sources.folders import is_write_complete
from meristem.sources.tables import read_source, read_table, table_path

log = logging.getLogger(__name__)

DIMENSION_TABLE = "dim_customer"

# Session config for handling rows that staging drops. Both modes below cost a scan of each source
# that is used. If neither is set, the rows are dropped silently.
DROPPED_ROWS_SETTING = "spark.meristem.droppedRows"
REPORT, FAIL = "report", "fail"


class UnreadableRowsError(ValueError):
    """Raised when staging would drop rows and the session is configured to fail on them."""


class RawSourceRequiredError(FileNotFoundError):
    """Raised when a job that requires raw sources is given a staged layer."""


class StagedTables(NamedTuple):
    """The three staged tables."""

    customers: DataFrame
    orders: DataFrame
    events: DataFrame

    @property
    def dimension(self) -> DataFrame:
        """The customer dimension, with one row per customer."""
        return customer_dimension(self.customers)

    def by_dataset(self) -> dict[Dataset, DataFrame]:
        """Return the tables keyed by source dataset."""
        return dict(zip(DATASETS, self))


class Warehouse:
    """Lazy DataFrames over a data directory. A source is opened only if it is used.

    Raw sources are staged within each query. If the directory was written by
    :mod:`meristem.plans.staged_layer`, its materialized tables are read directly.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._raw: dict[Dataset, DataFrame] = {}

    def raw(self, dataset: Dataset) -> DataFrame:
        """Return the raw rows of a source."""
        self.require_raw_sources()
        if dataset not in self._raw:
            self._raw[dataset] = read_source(self.spark, self.data_dir, dataset)
        return self._raw[dataset]

    def require_raw_sources(self) -> None:
        """Raise if the data directory is a staged layer."""
        if self._is_staged_layer:
            raise RawSourceRequiredError(
                f"this job needs raw sources, and {self.data_dir} is staged"
            )

    def unreadable(self, dataset: Dataset) -> DataFrame:
        """Return the raw rows that staging drops, with a ``reason`` column."""
        if self._is_staged_layer:
            return read_table(self.spark, self.data_dir, f"quarantine_{dataset.name}")
        return unreadable_rows(self.raw(dataset), dataset)

    def account_for(self, dataset: Dataset) -> None:
        """Log the dropped row count or raise if it is nonzero, depending on the session config."""
        mode = self.spark.conf.get(DROPPED_ROWS_SETTING, None)
        if mode in (REPORT, FAIL):
            dropped_count = self.unreadable(dataset).count()
            if dropped_count and mode == FAIL:
                raise UnreadableRowsError(
                    f"{dataset.name} has {dropped_count} unreadable rows"
                )
            level = logging.WARNING if dropped_count else logging.INFO
            log.log(
                level, "%s: %d unreadable rows left out", dataset.name, dropped_count
            )

    def staged_rows(self, dataset: Dataset) -> DataFrame:
        """Return the parseable rows of a source, cast and normalized."""
        self.account_for(dataset)
        if self._is_staged_layer:
            return read_table(self.spark, self.data_dir, dataset.staged_table)
        return stage(self.raw(dataset), dataset)

    @cached_property
    def customers(self) -> DataFrame:
        """The staged customer rows, including duplicates."""
        return self.staged_rows(CUSTOMERS)

    @cached_property
    def orders(self) -> DataFrame:
        """The staged order rows."""
        return self.staged_rows(ORDERS)

    @cached_property
    def events(self) -> DataFrame:
        """The staged marketing event rows."""
        return self.staged_rows(EVENTS)

    @cached_property
    def dimension(self) -> DataFrame:
        """The customer dimension, with one row per customer."""
        if self._is_staged_layer:
            return read_table(self.spark, self.data_dir, DIMENSION_TABLE)
        return customer_dimension(self.customers)

    @property
    def staged(self) -> StagedTables:
        """All three staged tables."""
        return StagedTables(self.customers, self.orders, self.events)

    @cached_property
    def _is_staged_layer(self) -> bool:
        """Whether a complete staged layer exists. Checks the dimension, which is written last."""
        return is_write_complete(self.spark, table_path(self.data_dir, DIMENSION_TABLE))
