"""Exact top-k inner product search, using one KD-tree per shard of the vectors.

Each query first searches a single shard. Its k-th score there is passed to all other shards as a
lower bound, pruning every bounding box that cannot beat it. Neither side is broadcast, and each
task holds one tree and one batch of queries.
"""

import math
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meristem.llm.kd_tree import KdTree, as_matrix
from meristem.llm.tasks import Arrays, ask_shards, map_batches, pack_arrays, runs
from meristem.sources.folders import materialize

_HIT_SCHEMA = "query_id long, vec_id long, score long"


class VectorIndex(NamedTuple):
    """Materialized KD-trees, one per non-empty shard."""

    trees: DataFrame
    shard_count: int


def quantize(embedding: Column, scale: int = 256) -> Column:
    """Quantize each component ``x`` to ``floor(scale * x)``, or null if it is not finite."""

    def quantize_component(value: Column) -> Column:
        as_double = value.cast("double")
        return F.when(F.abs(as_double) < math.inf, F.floor(as_double * scale))

    return F.transform(embedding, quantize_component)


def build_index(
    vectors: DataFrame, shard_size: int = 16_384, leaf_size: int = 256
) -> VectorIndex:
    """Index all ``(vec_id, vector)`` rows, where each vector is an array of integers.

    Rows are sharded by id, so duplicate vectors are spread across all shards. Rows with a null id,
    vector or component are skipped. Duplicate ids are resolved by keeping the smallest vector.
    Short vectors are treated as zero-padded. Other columns are ignored.
    """
    shard_count = max(1, math.ceil(vectors.count() / shard_size))

    def build_trees(batches):
        for shard, shard_batches in runs(batches, "shard"):
            rows = pa.concat_batches(list(shard_batches))
            tree = KdTree.build(
                rows["vec_id"].to_numpy(), as_matrix(rows["vector"]), leaf_size
            )
            yield {"shard": [shard], "arrays": [pack_arrays(tree._asdict())]}

    partitioned = _partition_by_shard(vectors, shard_count).sortWithinPartitions(
        "shard"
    )
    trees = map_batches(partitioned, build_trees, "shard int, arrays binary")
    return VectorIndex(materialize(trees, "trees"), shard_count)


def search_top_k(
    index: VectorIndex, queries: DataFrame, k: int, skip_own_id: bool = True
) -> DataFrame:
    """Return up to ``k`` top-scoring hits per query as ``(query_id, rank, vec_id, score)``.

    Queries follow the same schema and rules as the input to :func:`build_index`. Ties go to the
    smaller ``vec_id``. A query with no candidates, such as on an empty index, produces no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    search = partial(_search_shard, k=k, skip_own_id=skip_own_id)
    query_shards = partial(ask_shards, *index, answer=search, schema=_HIT_SCHEMA)
    sharded_queries = _partition_by_shard(queries, index.shard_count).withColumnRenamed(
        "vec_id", "query_id"
    )
    initial_hits = materialize(query_shards(sharded_queries), "first-hits")

    kth_hits = _rank_hits(initial_hits).where(F.col("rank") == k)
    other_shards = F.array_remove(
        F.sequence(F.lit(0), F.lit(index.shard_count - 1)), F.col("shard")
    )
    other_hits = query_shards(
        sharded_queries.join(kth_hits, "query_id", "left").withColumn(
            "shard", F.explode(other_shards)
        )
    )
    return _rank_hits(initial_hits.unionByName(other_hits)).where(F.col("rank") <= k)


def _partition_by_shard(vectors: DataFrame, shard_count: int) -> DataFrame:
    """Drop invalid rows, repartition by shard, and deduplicate by ``vec_id``."""
    valid_vectors = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    ).where(F.isnotnull("vec_id") & F.forall("vector", F.isnotnull))
    return (
        valid_vectors.withColumn(
            "shard", F.pmod(F.xxhash64("vec_id"), shard_count).cast("int")
        )
        .repartitionById(shard_count, "shard")
        .groupBy("shard", "vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def _search_shard(
    arrays: Arrays, queries: pa.RecordBatch, k: int, skip_own_id: bool
) -> dict:
    """Search one tree. A query may include a prior hit's ``score`` and ``vec_id`` as a bound."""
    tree = KdTree(**arrays)
    results = {"query_id": [], "vec_id": [], "score": []}
    vectors = as_matrix(queries["vector"], tree.points.shape[1])
    for query, vector in zip(queries.drop_columns("vector").to_pylist(), vectors):
        lower_bound = (
            (query["score"], -query["vec_id"]) if query.get("rank") else (-math.inf, 0)
        )
        hits = tree.search(
            vector, k, lower_bound, query["query_id"] if skip_own_id else None
        )
        results["query_id"] += [query["query_id"]] * len(hits)
        results["vec_id"] += [-negated_id for _, negated_id in hits]
        results["score"] += [score for score, _ in hits]
    return results


def _rank_hits(hits: DataFrame) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.select(
        "query_id", F.row_number().over(window).alias("rank"), "vec_id", "score"
    )
