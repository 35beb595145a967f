"""Near-duplicate detection using b-bit MinHash and a multi-index Hamming join.

1. Documents with the same shingle set collapse into one node, so duplicates need no comparisons.
2. Each chunk of a node's signature is indexed once for each allowed error. Any two signatures
   within the layout's Hamming radius then share a bucket.
3. A bucket's leader is its minimum node id. Buckets whose leaders have the same minimum leader are
   merged into a neighbourhood. This needs one row per member rather than one per pair.
4. Within each neighbourhood, pairs within the radius are verified against their full shingle sets.
5. Connected components are computed over the verified edges.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meristem.actions import configured
from meristem.llm.arrays import to_list_array, lengths_to_offsets
from meristem.llm.linking import Linker
from meristem.llm.rows import (
    document_text,
    with_row_identity,
    identity,
    deduplicate_by_identity,
    unpack_row,
)
from meristem.llm.signatures import SignatureLayout, compute_shingle_sets
from meristem.llm.tasks import make_arrow_udf
from meristem.operators.skew import Grouping, salted_join, with_group_values
from meristem.sources.folders import materialize, save, working_folder

# Every step is materialized, so shuffle files can be removed without waiting for GC.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    miss_rate: float = 1e-4,
    block_shingles: int = 2**18,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``identity`` for each row.

    Documents match if the shingle sets of their full texts (see :func:`compute_shingle_sets`) have
    a Jaccard similarity of at least ``similarity``. Each connected component is identified by its
    smallest ``doc_id``, and that document is kept. There are no false positives. A match is missed
    only if its signatures differ by more than the radius, which has probability at most
    ``miss_rate`` at the threshold and far less above it. ``block_shingles`` bounds task memory and
    does not affect the result.

    Null texts and texts without words never match. Every row counts as a document: null ids sort
    last, and a hash breaks ties between matching rows that share an id. Identical rows get the
    same result. Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < similarity <= 1 or shingle_words < 1:
        raise ValueError(
            "need a similarity above 0 and up to 1, and shingles of at least one word"
        )
    layout = SignatureLayout.for_similarity(similarity, miss_rate)
    linker = Linker(layout, Fraction(similarity).limit_denominator(), block_shingles)
    sketches = materialize(
        _compute_sketches(documents, shingle_words, layout), "sketches"
    )
    spark = documents.sparkSession
    with configured(spark, _SHUFFLE_CLEANUP_CONF), working_folder(
        spark, "links"
    ) as folder:
        nodes = save(_deduplicate_shingle_sets(sketches), f"{folder}/nodes")
        bucket_leaders = save(_find_bucket_leaders(nodes, layout), f"{folder}/led")
        members = save(_merge_buckets(bucket_leaders), f"{folder}/members")
        candidates = nodes.join(members, "node", "left_semi")
        sets = save(
            _recompute_shingle_sets(documents, candidates, shingle_words),
            f"{folder}/sets",
        )
        canonical_docs = materialize(
            _select_canonical_documents(
                nodes, linker.components(members, sets, folder)
            ),
            "keepers",
        )

    canonical_identity = F.coalesce("keeper", "identity")
    return salted_join(
        sketches, canonical_docs, ["digest"], "left", salt_by=["identity"]
    ).select(
        "identity.doc_id",
        "n_shingles",
        canonical_identity["doc_id"].alias("component_id"),
        (canonical_identity == F.col("identity")).alias("kept"),
        "identity",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep one unchanged row per component found by :func:`find_near_duplicates`."""
    components = find_near_duplicates(documents, shingle_words, similarity)
    duplicates = components.where(~F.col("kept")).select("identity")
    return unpack_row(
        deduplicate_by_identity(with_row_identity(documents)).join(
            duplicates, "identity", "left_anti"
        )
    )


def _compute_sketches(
    documents: DataFrame, shingle_words: int, layout: SignatureLayout
) -> DataFrame:
    """Compute each row's signature and a 128-bit ``digest`` of its shingle set (null if empty)."""

    def sketch_batch(texts: pa.Array) -> dict:
        sets = list(compute_shingle_sets(texts, shingle_words))
        chunks = np.concatenate([layout.signature(shingles) for shingles in sets])
        return {
            "n_shingles": list(map(len, sets)),
            "digest": [
                xxhash.xxh3_128_digest(hashes) if len(hashes) else None
                for hashes in sets
            ],
            "signature": to_list_array(
                chunks, np.arange(len(sets) + 1) * layout.chunks
            ),
        }

    schema = "n_shingles long, digest binary, signature array<long>"
    sketch_col = make_arrow_udf(documents.sparkSession, sketch_batch, schema)(
        document_text()
    )
    sketches = documents.select(identity(documents), sketch_col.alias("sketch"))
    return sketches.select("identity", "sketch.*")


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Assign a node id to each distinct non-empty shingle set and record its ``first`` document."""
    first_document = F.min(F.struct(F.isnull("identity.doc_id"), "identity"))
    return (
        sketches.where(F.col("digest").isNotNull())
        .groupBy("digest", "n_shingles")
        .agg(first_document.alias("first"), F.any_value("signature").alias("signature"))
        .withColumn("node", F.monotonically_increasing_id())
    )


def _find_bucket_leaders(nodes: DataFrame, layout: SignatureLayout) -> DataFrame:
    """Pair each ``node`` with the ``leader`` of every bucket it shares with another node.

    ``company`` is the total size of the node's buckets under that leader.
    """
    chunk = F.col("chunk")
    keys = [
        F.xxhash64("place", F.lit(mask), chunk.bitwiseAND(mask))
        for mask in layout.masks()
    ]
    index = nodes.select(
        "node", F.posexplode("signature").alias("place", "chunk")
    ).select("node", F.explode(F.array(*keys)).alias("key"))
    bucket_stats = Grouping({"leader": F.min("node"), "size": F.count("*")})
    collisions = with_group_values(index, "key", bucket_stats).where(F.col("size") > 1)
    return collisions.groupBy("leader", "node").agg(F.sum("size").alias("company"))


def _merge_buckets(bucket_leaders: DataFrame) -> DataFrame:
    """Merge buckets under fewer leaders, keeping the schema. Nodes that shared a bucket still do.

    A near duplicate has dozens of leaders, nearly all with the same parent (their own minimum
    leader). Reassigning each bucket to that parent avoids shuffling the duplicate's shingle set
    to dozens of tasks.
    """
    parents = (
        bucket_leaders.groupBy("node").agg(F.min("leader")).toDF("leader", "superior")
    )
    return (
        salted_join(
            bucket_leaders,
            materialize(parents, "superiors"),
            ["leader"],
            salt_by=["node"],
        )
        .groupBy(F.col("superior").alias("leader"), "node")
        .agg(F.sum("company").alias("company"))
    )


def _recompute_shingle_sets(
    documents: DataFrame, nodes: DataFrame, shingle_words: int
) -> DataFrame:
    """Recompute shingles for ``nodes``, as storing all sets would take more space than the text."""

    def shingle_batch(texts: pa.Array) -> dict:
        sets = list(compute_shingle_sets(texts, shingle_words))
        return {
            "shingles": to_list_array(
                np.concatenate(sets), lengths_to_offsets(list(map(len, sets)))
            )
        }

    shingles_col = make_arrow_udf(
        documents.sparkSession, shingle_batch, "shingles array<long>"
    )("text")
    candidates = nodes.select("first.identity", "node", "n_shingles", "signature")
    texts = documents.select(identity(documents), document_text())
    return deduplicate_by_identity(texts.join(candidates, "identity")).select(
        "node", "n_shingles", "signature", shingles_col["shingles"].alias("shingles")
    )


def _select_canonical_documents(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Map each shingle set's ``digest`` to the identity of the first document in its component."""
    labelled = nodes.join(components, "node", "left").select(
        "digest", "first", F.coalesce("component", "node").alias("component")
    )
    grouped = with_group_values(
        labelled, "component", Grouping({"keeper": F.min("first")})
    )
    return grouped.select("digest", F.col("keeper.identity").alias("keeper"))
