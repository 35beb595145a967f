"""Ingest CSV files from a landing table with one row per file: ``file_id, dataset, csv_text``.

Columns are resolved from each file's header, so producers may reorder and add columns freely.
Files are processed independently, so validation and loading need no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meristem.functions import csv_text
from meristem.functions.columns import first_matching_label
from meristem.operators.rows import union_all
from meristem.operators.skew import Grouping, with_group_values
from meristem.sources.datasets import DATASETS
from meristem.sources.folders import materialize

OK = "ok"
SOURCE_COLUMNS = tuple(
    dict.fromkeys(name for dataset in DATASETS for name in dataset.required)
)
# A record's values are extracted by their position among the required columns of its dataset.
_VALUE_COLUMNS = [
    f"value_{i}" for i in range(max(len(dataset.required) for dataset in DATASETS))
]


def validate_files(files_df: DataFrame) -> DataFrame:
    """Return each file's ``status`` (ok, unknown_dataset, missing_columns) and missing columns."""
    return _with_status(files_df).select(
        "file_id", "dataset", "status", "missing_columns"
    )


def load_records(files_df: DataFrame) -> DataFrame:
    """Parse valid files into one row per record, with the dataset's required columns as strings.

    Records with too few fields are padded with nulls. Records with too many are dropped, leaving
    gaps in ``record_no``.
    """
    records_df = _parse_records(files_df).where(~F.col("is_overlong"))
    id_columns = ["file_id", "record_no", "dataset"]
    fields = {
        name: F.get("fields", F.get("places", i))
        for i, name in enumerate(_VALUE_COLUMNS)
    }
    return (
        records_df.withColumns(fields)
        .withColumns({name: csv_text.unquote(F.col(name)) for name in _VALUE_COLUMNS})
        .withColumns(
            {
                name: csv_text.replace_null_markers(F.col(name))
                for name in _VALUE_COLUMNS
            }
        )
        .select(*id_columns, *map(_source_column, SOURCE_COLUMNS))
    )


def get_rejected_records(files_df: DataFrame) -> DataFrame:
    """Return the files and records :func:`load_records` drops, with the reason and raw text."""
    invalid_files_df = (
        _with_status(files_df)
        .where(F.col("status") != OK)
        .select(
            "file_id",
            "dataset",
            F.col("status").alias("reason"),
            "missing_columns",
            F.col("csv_text").alias("content"),
        )
    )
    overlong_records_df = (
        _parse_records(files_df)
        .where("is_overlong")
        .select(
            "file_id",
            "record_no",
            "dataset",
            F.lit("overlong_record").alias("reason"),
            F.col("record").alias("content"),
        )
    )
    return union_all([overlong_records_df, invalid_files_df])


def find_duplicate_files(files_df: DataFrame) -> DataFrame:
    """Return files whose dataset and content match an earlier file, with the ``original_file_id``.

    Loading does not deduplicate files, so their records are counted again. File contents are
    hashed so that only digests are shuffled.
    """
    digest = F.struct("dataset", F.sha2("csv_text", 256)).alias("digest")
    original_id = F.min_by("file_id", F.struct("received_at", "file_id"))
    hashed_df = materialize(
        files_df.select("file_id", "dataset", "received_at", digest), "digests"
    )
    matched_df = with_group_values(
        hashed_df, "digest", Grouping({"original_file_id": original_id})
    )
    return matched_df.where("file_id != original_file_id").drop("digest")


def _required_columns() -> Column:
    per_dataset = [
        F.when(F.col("dataset") == d.name, F.lit(list(d.required))) for d in DATASETS
    ]
    return F.coalesce(*per_dataset)


def _source_column(name: str) -> Column:
    per_dataset = [
        F.when(
            F.col("dataset") == dataset.name,
            F.col(_VALUE_COLUMNS[dataset.required.index(name)]),
        )
        for dataset in DATASETS
        if name in dataset.required
    ]
    return F.coalesce(*per_dataset).alias(name)


def _with_status(files_df: DataFrame) -> DataFrame:
    header = F.transform(
        csv_text.fields(csv_text.first_line(F.col("csv_text"))), csv_text.unquote
    )
    missing = F.array_join(F.sort_array(F.array_except("required", "header")), ",")
    error_conditions = {
        "unknown_dataset": F.col("required").isNull(),
        "missing_columns": F.col("missing_columns").isNotNull(),
    }
    return (
        files_df.withColumns({"required": _required_columns(), "header": header})
        .withColumn("missing_columns", F.nullif(missing, F.lit("")))
        .withColumn("status", first_matching_label(error_conditions, OK))
    )


def _parse_records(files_df: DataFrame) -> DataFrame:
    indices = F.transform(
        "required", lambda name: F.array_position("header", name).cast("int") - 1
    )
    valid_df = _with_status(files_df).where(F.col("status") == OK)
    indexed_df = valid_df.withColumns(
        {"places": indices, "width": F.array_size("header")}
    )
    exploded = F.posexplode(csv_text.split_records(F.col("csv_text"))).alias(
        "record_no", "record"
    )
    return (
        indexed_df.select("file_id", "dataset", "places", "width", exploded)
        .where("record_no > 0")
        .withColumn("record_no", F.col("record_no").cast("bigint"))
        .withColumn("fields", csv_text.fields(F.col("record")))
        .withColumn("is_overlong", F.array_size("fields") > F.col("width"))
    )
