"""Helpers for running NumPy and Arrow code in Spark tasks on batches of bounded size."""

import io
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meristem.sources.library import ship_library

# Process text in sub-batches of about this size, since intermediate arrays are many times larger.
SUB_BATCH_BYTES = 2 * 2**20
# Per-row overhead added to the text size, so that a sub-batch of empty texts is also bounded.
_ROW_BYTES = 64

Columns = Mapping[str, object]
Arrays = Mapping[str, np.ndarray]


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields dicts of column name to array or list."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches):
        return (
            pa.RecordBatch.from_pydict(columns, arrow_schema)
            for columns in func(batches)
        )

    ship_library(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., Columns], schema: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that returns a struct. ``func`` maps Arrow arrays to the struct's fields.

    If the first argument is a text column, ``func`` is called once per sub-batch.
    """
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def apply_in_sub_batches(*columns: pa.Array) -> pa.Array:
        slices = (
            [slice(None)]
            if pa.types.is_primitive(columns[0].type)
            else _slice_by_bytes(columns[0])
        )
        results = (
            func(*(column[row_slice] for column in columns)) for row_slice in slices
        )
        batches = (
            pa.RecordBatch.from_pydict(result, arrow_schema) for result in results
        )
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    ship_library(spark)
    # Mark as nondeterministic, or a filter on the result makes Spark evaluate the UDF twice.
    return F.arrow_udf(apply_in_sub_batches, return_type).asNondeterministic()


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of ``column``. An oversized row is never split."""
    for batch in batches:
        yield from (batch[row_slice] for row_slice in _slice_by_bytes(batch[column]))


def runs(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[object, Iterator[pa.RecordBatch]]]:
    """Group sorted batches by ``key``, yielding each value with a lazy iterator of its batches."""

    def slice_by_key():
        for batch in batches:
            keys = pc.run_end_encode(batch[key])
            bounds = pairwise([0, *keys.run_ends.to_pylist()])
            yield from zip(
                keys.values.to_pylist(), (batch[start:end] for start, end in bounds)
            )

    for value, group in groupby(slice_by_key(), itemgetter(0)):
        yield value, map(itemgetter(1), group)


def pack_arrays(arrays: Arrays) -> bytes:
    """Serialize NumPy arrays into a shard's ``arrays`` value for :func:`ask_shards`."""
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    return buffer.getvalue()


def ask_shards(
    shards: DataFrame,
    shard_count: int,
    requests: DataFrame,
    answer: Callable[[Arrays, pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Route requests by ``shard`` and call ``answer`` with that shard's arrays for each batch.

    ``shards`` has at most one ``(shard, arrays)`` row per shard id below ``shard_count``. A task
    holds one shard and one request batch in memory. Requests for a missing shard are dropped.
    """

    def process_requests(batches):
        for _, shard_batches in runs(batches, "shard"):
            first_batch = next(shard_batches)
            if first_batch["arrays"][0].is_valid:
                arrays = dict(np.load(io.BytesIO(first_batch["arrays"][0].as_py())))
                yield from (
                    answer(arrays, batch)
                    for batch in chain([first_batch[1:]], shard_batches)
                )

    combined_df = shards.unionByName(requests, allowMissingColumns=True)
    partitioned_df = combined_df.repartitionById(
        shard_count, F.col("shard").cast("int")
    )
    return map_batches(
        partitioned_df.sortWithinPartitions("shard", F.isnull("arrays")),
        process_requests,
        schema,
    )


def _slice_by_bytes(values: pa.Array) -> list[slice]:
    sizes = (
        pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // SUB_BATCH_BYTES, prepend=-1))
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(values)])
    ]
