"""Common schema for combining records from different sources."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meristem.sources.datasets import Dataset


def as_records(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Project rows to ``dataset, record_id, customer_id, record_date``."""
    return df.select(
        F.lit(dataset.name).alias("dataset"),
        F.col(dataset.key).alias("record_id"),
        "customer_id",
        F.col(dataset.date).alias("record_date"),
    )
