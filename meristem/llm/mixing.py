"""Mix sources to target weights, in shards that each hold a representative sample of the mix.

Each source's documents are shuffled, and that order is repeated for as many epochs as its target
requires. The resulting word stream is split into equal blocks, giving each source an exact block
quota. A tree of multivariate hypergeometric draws splits the quotas among equal-sized shards. Each
shard takes its own range from a permutation of every source's blocks, and shuffles their documents.

The mix is planned on ids and sizes alone. Texts are joined back only by :func:`apply_mix`.
"""

import math
from collections.abc import Mapping
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meristem.llm.arrays import hash_longs, lengths_to_offsets
from meristem.llm.hypergeometric import allocate_to_bins, split_evenly
from meristem.llm.rows import (
    with_row_identity,
    identity,
    deduplicate_by_identity,
    unpack_row,
    with_shuffled_prefix_sum,
)
from meristem.llm.tasks import map_batches
from meristem.llm.words import first_words, word_count
from meristem.sources.folders import materialize

Source = str | None

# Every task holds a few values per source in memory, so the source count is validated up front.
MAX_SOURCES = 1_000_000

_FEISTEL_ROUNDS = 4


class Mix(NamedTuple):
    """A mix plan. Sizes are in words, and ``row_id`` is the join key between the two tables."""

    # One row per document of a weighted source: row_id, doc_id, source, size, source_size, target.
    offered: DataFrame
    # One row per draw: row_id, identity, source, size, epoch, taken, shard, position.
    draws: DataFrame


def compute_source_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: int,
    max_epochs: float,
) -> dict[Source, Fraction]:
    """Allocate ``total`` by weight, cap sources at ``max_epochs`` and redistribute the excess."""
    shares = {
        source: Fraction(weights[source]) for source in sizes if weights[source] > 0
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining = Fraction(total)
    remaining_shares = sum(shares.values())
    for source in sorted(shares, key=lambda source: sizes[source] / shares[source]):
        uncapped_target = remaining * shares[source] / remaining_shares
        targets[source] = min(uncapped_target, Fraction(max_epochs) * sizes[source])
        remaining = remaining - targets[source]
        remaining_shares = remaining_shares - shares[source]
    return targets


def plan_mix(
    documents: DataFrame,
    weights: Mapping[Source, float],
    total_words: int | None = None,
    max_epochs: float = 3,
    whole_documents: bool = False,
    block_words: int = 1_024,
    shard_words: int = 2**24,
    min_shards: int = 64,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``total_words``, which defaults to the total size of the weighted sources.

    Each source contributes its target, rounded down to a whole word, by truncating its last drawn
    document. With ``whole_documents``, that document is included in full if at least half of it
    fits, and dropped otherwise. Shards hold at most about ``shard_words``. The result is
    deterministic regardless of input partitioning.

    A null ``source`` maps to the key None, and sources without a weight are excluded. Null texts
    and texts without words are never drawn. Every row counts as a separate document, even if it is
    a duplicate or has no id. Empty input produces two empty tables.
    """
    if len(weights) > MAX_SOURCES:
        raise ValueError(
            f"a mix has at most {MAX_SOURCES} sources; give groups of them one name"
        )
    spark = documents.sparkSession
    sources = sorted(weights, key=by_code_point)
    word_counts = documents.select(
        identity(documents),
        F.col("source").cast("string").alias("name"),
        word_count(F.col("text")).alias("size"),
    )
    source_lookup = _build_source_lookup(spark, source=pa.array(sources, pa.string()))
    doc_sizes = materialize(
        word_counts.join(source_lookup, F.col("name").eqNullSafe(F.col("source")))
        .drop("name")
        .withColumn("row_id", F.monotonically_increasing_id()),
        "sizes",
    )
    observed_sizes = dict(doc_sizes.groupBy("source").sum("size").collect())
    sizes = {source: observed_sizes.get(source, 0) for source in sources}
    total = sum(sizes.values()) if total_words is None else total_words
    targets = compute_source_targets(sizes, weights, total, max_epochs).values()
    budgets = np.array([math.floor(target) for target in targets], np.int64)
    source_stats = _build_source_lookup(
        spark,
        source_size=np.array(list(sizes.values()), np.int64),
        target=np.array(list(targets), np.float64),
        budget=budgets,
    )

    ordered = with_shuffled_prefix_sum(
        doc_sizes, F.col("size"), "source_number", ["identity"], seed
    )
    doc_epochs = _expand_epochs(
        ordered.join(source_stats, "source_number"), whole_documents
    )
    shard_count = max(min_shards, -(-int(budgets.sum()) // shard_words))
    blocks = _assign_blocks_to_shards(
        spark, -(-budgets // block_words), shard_count, seed
    )
    sort_key = F.xxhash64(F.lit(seed), "epoch", "identity")
    position = (
        F.row_number().over(Window.partitionBy("shard").orderBy(sort_key, "start")) - 1
    )
    draws = (
        doc_epochs.withColumn("block", F.expr(f"start DIV {block_words:d}"))
        .join(blocks, ["source_number", "block"])
        .withColumn("position", position)
        .select(
            "row_id",
            "identity",
            "source",
            "size",
            "epoch",
            "taken",
            "shard",
            "position",
        )
    )
    candidates = doc_sizes.join(source_stats, "source_number").select(
        "row_id", "identity.doc_id", "source", "size", "source_size", "target"
    )
    return Mix(candidates, draws)


def apply_mix(documents: DataFrame, mix: Mix) -> DataFrame:
    """Return one document row per draw in ``mix``, preserving the input columns.

    Each shard is sorted by position within a single partition. Partial draws truncate ``text``.
    """
    text = F.col("row.text")
    truncated = F.when(
        F.col("taken") < F.col("size"), first_words(text, F.col("taken"))
    )
    return unpack_row(
        deduplicate_by_identity(with_row_identity(documents))
        .join(mix.draws, "identity")
        .withColumn("row", F.col("row").withField("text", truncated.otherwise(text)))
        .repartition("shard")
        .sortWithinPartitions("shard", "position")
    )


def by_code_point(source: Source) -> tuple[bool, str]:
    """Return a sort key that orders sources by code point, with None last."""
    return source is None, source or ""


def _build_source_lookup(spark: SparkSession, **columns) -> DataFrame:
    """Build a lookup table with one row per weighted source, small enough to broadcast."""
    table = pa.table(columns)
    numbered = table.append_column("source_number", [np.arange(table.num_rows)])
    return F.broadcast(spark.createDataFrame(numbered))


def _expand_epochs(ordered: DataFrame, whole_documents: bool) -> DataFrame:
    """Emit one row per document and epoch within the source's budget, with its word offset."""
    size = F.col("size")
    offset = F.col("total_before")
    budget = F.col("budget")
    last_epoch = F.expr("(budget - total_before - 1) DIV source_size")
    doc_epochs = (
        ordered.where((size > 0) & (offset < budget))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .withColumn("start", F.col("epoch") * F.col("source_size") + offset)
    )
    remaining_budget = budget - F.col("start")
    if whole_documents:
        return doc_epochs.where(2 * remaining_budget >= size).withColumn("taken", size)
    return doc_epochs.withColumn("taken", F.least(size, remaining_budget))


def _assign_blocks_to_shards(
    spark: SparkSession, quotas: np.ndarray, shard_count: int, seed: int
) -> DataFrame:
    """Assign each block to a shard. A task traverses only its branches of the splitting tree."""

    def assign_blocks(batches):
        edges = lengths_to_offsets(split_evenly(quotas.sum(), shard_count))
        for batch in batches:
            shard_ids = batch["id"].to_numpy()
            for allocation in allocate_to_bins(
                quotas, edges, range(shard_ids[0], shard_ids[-1] + 1), seed
            ):
                sources = np.repeat(np.arange(len(quotas)), allocation.counts)
                rank_offsets = (
                    allocation.before - lengths_to_offsets(allocation.counts)[:-1]
                )
                ranks = rank_offsets[sources] + np.arange(len(sources))
                yield {
                    "source_number": sources,
                    "block": permute(ranks, quotas[sources], hash_longs(seed, sources)),
                    "shard": np.full(len(sources), allocation.bin, np.int32),
                }

    assignments = map_batches(
        spark.range(shard_count),
        assign_blocks,
        "source_number long, block long, shard int",
    )
    # Force a sort-merge join: Spark estimates the size from the shard list and would broadcast it.
    return assignments.hint("merge")


def permute(values: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each value through the permutation of ``range(size)`` selected by its key.

    A Feistel network permutes the next power of four, with cycle walking for out-of-range results.
    """
    half_bits = (np.frexp(sizes)[1].astype(np.int64) + 1) // 2
    values, pending = values.copy(), np.arange(len(values))
    while len(pending):
        bits = half_bits[pending]
        left, right = np.divmod(values[pending], 1 << bits)
        for round_index in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ hash_longs(
                round_index, keys[pending], right
            ) % (1 << bits)
        values[pending] = left << bits | right
        pending = pending[values[pending] >= sizes[pending]]
    return values
