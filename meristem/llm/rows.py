"""Helpers for row identity, passing columns through an operator, and prefix sums."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meristem.actions import get_shuffle_partitions
from meristem.functions.columns import as_column


def document_id() -> Column:
    """Return ``doc_id`` cast to BIGINT."""
    return F.col("doc_id").cast("long").alias("doc_id")


def document_text() -> Column:
    """Return ``text`` with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def identity(documents: DataFrame) -> Column:
    """Return an ``identity`` struct of the document id and a hash of the entire row.

    This is the join key for matching results back to input rows, so ids may be null or duplicated.
    """
    hash_inputs = []
    for name, dtype in documents.dtypes:
        column = as_column(name)
        is_hashable = "map<" not in dtype and "variant" not in dtype
        hash_inputs += [
            column.isNull(),
            column if is_hashable else column.cast("string"),
        ]
    # Match the nullable type it has once stored, so a join needs no cast and can reuse a shuffle.
    row_key = F.struct(document_id(), F.xxhash64(*hash_inputs))
    return row_key.cast("struct<doc_id: long, content: long>").alias("identity")


def pack_row(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return F.struct(*map(as_column, df.columns)).alias("row")


def with_row_identity(documents: DataFrame) -> DataFrame:
    """Return each document as ``(identity, row)``."""
    return documents.select(identity(documents), pack_row(documents))


def deduplicate_by_identity(df: DataFrame) -> DataFrame:
    """Keep one row per ``identity``. Spark drops duplicates within each task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy("identity").orderBy("identity"))
    return df.withColumn("_copy", row_number).where(F.col("_copy") == 1).drop("_copy")


def unpack_row(
    df: DataFrame, new_columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Expand the ``row`` struct and append ``new_columns``, replacing fields of the same name."""
    new_columns = new_columns or {}
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in new_columns
    ]
    passthrough = [F.col("row").getField(name).alias(name) for name in names]
    return df.select(
        *passthrough, *(value.alias(name) for name, value in new_columns.items())
    )


def with_shuffled_prefix_sum(
    df: DataFrame,
    amount: Column,
    group_key: str,
    shuffle_by: Sequence[str],
    seed: int = 0,
) -> DataFrame:
    """Order each group randomly and add the exclusive prefix sum of ``amount`` as ``total_before``.

    Rows are ordered by a hash of the ``shuffle_by`` columns, so the result does not depend on
    partitioning. The leading bits of the hash split each group into buckets that are summed in
    parallel, and only the bucket totals are combined in a single task. ``df`` is read twice.
    """
    bits = get_shuffle_partitions(df.sparkSession).bit_length()
    sort_key = F.xxhash64(F.lit(seed), *shuffle_by)
    bucketed = df.withColumns(
        {
            "_lot": sort_key,
            "_bucket": F.shiftright(sort_key, 64 - bits),
            "_amount": amount.cast("long"),
        }
    )
    bucket_cumsum = F.sum("_sum").over(Window.partitionBy(group_key).orderBy("_bucket"))
    bucket_offsets = (
        bucketed.groupBy(group_key, "_bucket")
        .agg(F.sum("_amount").alias("_sum"))
        .select(group_key, "_bucket", (bucket_cumsum - F.col("_sum")).alias("_amount"))
    )
    # Offset rows have a null sort key (_lot), so they sort first in their bucket.
    window = Window.partitionBy(group_key, "_bucket").orderBy("_lot", *shuffle_by)
    running_total = F.sum("_amount").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed.unionByName(bucket_offsets, allowMissingColumns=True)
        .withColumn("total_before", running_total - F.col("_amount"))
        .where(F.col("_lot").isNotNull())
        .drop("_lot", "_bucket", "_amount")
    )
