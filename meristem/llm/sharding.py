"""Uniform random shuffle into exactly sized shards, using one exchange and no global sort.

Each source partition permutes its rows. A communication matrix, sampled from the multivariate
hypergeometric distribution, determines how many rows go to each target partition. Each target then
permutes the rows it receives. Every global ordering is equally likely (Gustedt, 2003), even though
the target sizes are fixed in advance.

Each target is a contiguous slot range within a shard, which preserves parallelism when there are
only a few large shards. The matrix is never materialized: each task samples the matrix rows it
needs from the partition sizes and the seed.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meristem.actions import get_shuffle_partitions
from meristem.llm.arrays import lengths_to_offsets
from meristem.llm.hypergeometric import allocate_to_bins, split_evenly
from meristem.llm.rows import unpack_row, pack_row
from meristem.llm.tasks import make_arrow_udf
from meristem.sources.folders import materialize

# monotonically_increasing_id stores the row index in these low bits and the partition id above.
_INDEX_BITS = 33


def shuffle_into_shards(df: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a ``shard`` in ``[0, num_shards)`` and a consecutive 0-based ``slot`` in it.

    Shard sizes differ by at most one row, with larger shards first; trailing shards are empty if
    there are too few rows. Assignment is independent of row values, so nulls, duplicates and long
    texts get no special treatment. Existing ``shard`` and ``slot`` columns are overwritten. The
    result is deterministic for the same seed, input partitions and number of shuffle partitions.

    The permuted partitions are materialized so that a retried task sends the same rows.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    spark = df.sparkSession
    source_sort_key = F.xxhash64(
        F.lit(seed), F.lit("sent"), F.monotonically_increasing_id()
    )
    permuted_df = materialize(
        df.select(pack_row(df), source_sort_key.alias("lot"))
        .sortWithinPartitions("lot")
        .select("row", F.monotonically_increasing_id().alias("position")),
        "permuted",
    )
    source_sizes = dict(
        permuted_df.groupBy(F.shiftright("position", _INDEX_BITS)).count().collect()
    )
    targets_per_shard = -(-get_shuffle_partitions(spark) // num_shards)
    target_sizes = [
        split_evenly(size, targets_per_shard)
        for size in split_evenly(sum(source_sizes.values()), num_shards)
    ]

    routed_df = permuted_df.withColumn(
        "to", _compute_destination(spark, source_sizes, np.array(target_sizes), seed)
    )
    shuffled_df = routed_df.select("row", "position", "to.*").repartitionById(
        num_shards * targets_per_shard, "target"
    )
    target_sort_key = F.xxhash64(F.lit(seed), F.lit("received"), "position")
    row_number = F.row_number().over(
        Window.partitionBy("target").orderBy(target_sort_key, "position")
    )
    return unpack_row(
        shuffled_df,
        {"shard": F.col("shard"), "slot": F.col("first_slot") + row_number - 1},
    )


def _compute_destination(
    spark: SparkSession,
    source_sizes: dict[int, int],
    target_sizes: np.ndarray,
    seed: int,
) -> Column:
    """Map each row's ``position`` to its target partition, shard and the target's first slot."""
    partition_ids = np.array(sorted(source_sizes), np.int64)
    source_offsets = lengths_to_offsets(
        [source_sizes[partition_id] for partition_id in partition_ids]
    )
    first_slots = (np.cumsum(target_sizes, axis=1) - target_sizes).ravel()

    def sample_matrix_row(partition_id: int) -> np.ndarray:
        index = np.searchsorted(partition_ids, partition_id)
        return next(
            allocate_to_bins(
                target_sizes.ravel(), source_offsets, range(index, index + 1), seed
            )
        ).counts

    def assign_targets(positions: pa.Array) -> dict:
        source_ids, row_indices = np.divmod(positions.to_numpy(), 2**_INDEX_BITS)
        targets = np.empty(len(positions), np.int32)
        for source_id in np.unique(source_ids):
            mask = source_ids == source_id
            targets[mask] = np.searchsorted(
                sample_matrix_row(source_id).cumsum(), row_indices[mask], side="right"
            )
        shard = targets // target_sizes.shape[1]
        return {"target": targets, "shard": shard, "first_slot": first_slots[targets]}

    return make_arrow_udf(
        spark, assign_targets, "target int, shard int, first_slot long"
    )("position")
