"""Downweight exact and near-duplicate texts so that each cluster counts once in corpus statistics.

Every distinct text is kept and weighted equally within its cluster. Two texts in the same language
are a candidate pair if their MinHash signatures match on a whole chunk (LSH band), which is almost
certain if they share 80% of their shingles. A candidate pair is a near-duplicate if at least a
third of the full signature matches.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meristem.llm.arrays import to_list_array
from meristem.llm.components import connected_components
from meristem.llm.rows import document_text
from meristem.llm.signatures import SignatureLayout, compute_shingle_sets
from meristem.llm.tasks import make_arrow_udf
from meristem.operators.rows import union_all
from meristem.operators.sieve import BloomFilter
from meristem.operators.skew import salted_join
from meristem.sources.folders import materialize, save, working_folder

# Weight of a text with no near-duplicates. Weights are integers so that their sums are exact.
FULL_WEIGHT = 2**20

_SHINGLE_WORDS = 3
_LAYOUT = SignatureLayout(chunks=16, chunk_symbols=3, chunk_errors=0)
_MIN_AGREEING_SYMBOLS = _LAYOUT.length // 3


def text_key() -> Column:
    """Hash ``lang`` and the full ``text`` into a deduplication key."""
    return F.xxhash64(F.col("lang").cast("string"), document_text()).alias("text_key")


def compute_duplicate_weights(documents_df: DataFrame) -> DataFrame:
    """Materialize the ``text_key`` and weight (``share``) of each exact or near-duplicate text."""
    spark = documents_df.sparkSession
    signature_udf = make_arrow_udf(spark, _compute_signatures, "chunks array<long>")
    signatures_df = documents_df.select(
        text_key(),
        F.col("lang").cast("string"),
        signature_udf(document_text()).alias("signature"),
    )
    grouped = signatures_df.groupBy(
        "text_key", "lang", F.col("signature.chunks").alias("chunks")
    )
    with working_folder(spark, "signatures") as work_dir:
        texts = save(
            grouped.agg((F.count("*") > 1).alias("repeats")), f"{work_dir}/texts"
        )
        components_df = connected_components(_links(texts, work_dir)).toDF(
            "text_key", "group"
        )
        cluster_sizes_df = components_df.groupBy("group").agg(
            (F.count("*") + 1).alias("size")
        )
        clustered_df = texts.join(components_df, "text_key", "left").select(
            "text_key", "repeats", F.coalesce("group", "text_key").alias("group")
        )
        joined_df = salted_join(
            clustered_df, cluster_sizes_df, ["group"], "left", salt_by=["text_key"]
        )
        weight = F.ceil(FULL_WEIGHT / F.coalesce("size", F.lit(1))).alias("share")
        return materialize(
            joined_df.where("repeats OR size > 1").select("text_key", weight), "copies"
        )


def with_duplicate_weights(df: DataFrame, weights_df: DataFrame) -> DataFrame:
    """Deduplicate rows by ``text_key`` and add each row's weight as ``share``.

    A Bloom filter limits the shuffle to rows that may be in ``weights_df``, and each task
    deduplicates its own rows first.
    """
    bloom = BloomFilter(weights_df.select("text_key"))
    row_num = F.row_number().over(Window.partitionBy("text_key").orderBy("text_key"))
    deduped_df = (
        bloom.candidates(df, ["text_key"])
        .withColumn("repeat", row_num)
        .where("repeat = 1")
    )
    dfs = [
        deduped_df.join(weights_df, "text_key", "left"),
        bloom.others(df, ["text_key"]),
    ]
    return union_all(dfs).fillna({"share": FULL_WEIGHT}).drop("text_key", "repeat")


def _links(texts: DataFrame, work_dir: str) -> DataFrame:
    """Build edges from each text (``node``) to its smallest matching representative (``other``).

    Each LSH bucket is represented by its minimum key, so a text needs at most one comparison per
    chunk, regardless of cluster size.
    """
    members_df = texts.select(
        "*", F.posexplode("chunks").alias("place", "chunk")
    ).select(
        F.col("text_key").alias("node"),
        F.xxhash64("lang", "place", "chunk").alias("bucket"),
    )
    buckets_df = members_df.groupBy("bucket").agg(
        F.min("node").alias("other"), F.count("*").alias("n")
    )
    representatives_df = save(
        buckets_df.where("n > 1").drop("n"), f"{work_dir}/leaders"
    )
    candidates_df = salted_join(
        members_df, representatives_df, ["bucket"], salt_by=["node"]
    ).where("node != other")
    pairs_df = save(
        candidates_df.select("node", "other").distinct(), f"{work_dir}/pairs"
    )

    def add_match_count(acc: Column, chunk_xor: Column) -> Column:
        masks = (
            (2**_LAYOUT.bits - 1) << _LAYOUT.bits * n
            for n in range(_LAYOUT.chunk_symbols)
        )
        return acc + sum(
            (chunk_xor.bitwiseAND(mask) == 0).cast("int") for mask in masks
        )

    chunk_xors = F.zip_with("own", "its", lambda left, right: left.bitwiseXOR(right))
    n_matching_symbols = F.aggregate(chunk_xors, F.lit(0), add_match_count)
    signatures_df = texts.select("text_key", "chunks")
    return (
        salted_join(
            pairs_df, signatures_df.toDF("other", "its"), ["other"], salt_by=["node"]
        )
        .join(signatures_df.toDF("node", "own"), "node")
        .where(n_matching_symbols >= _MIN_AGREEING_SYMBOLS)
        .groupBy("node")
        .agg(F.min("other").alias("other"))
    )


def _compute_signatures(texts: pa.Array) -> dict:
    chunks = np.concatenate(
        list(map(_LAYOUT.signature, compute_shingle_sets(texts, _SHINGLE_WORDS)))
    )
    return {"chunks": to_list_array(chunks, _LAYOUT.chunks * np.arange(len(texts) + 1))}
