"""Tests for sharding, covering exact shard sizes and shuffle uniformity."""

import zlib
from collections import Counter

import numpy as np

from meristem.llm import queries
from meristem.llm.sharding import shuffle_into_shards
from tests.comparing import capture_explain, rows, sorted_rows
from tests.llm.building import EDGE_CASE_RECORDS


def test_shuffle_is_uniform_with_skewed_input_partitions(spark):
    skewed_df = spark.range(12_000, numPartitions=1).union(
        spark.range(12_000, 24_000, 1, 9)
    )
    shuffled_df = shuffle_into_shards(skewed_df, 3, seed=5)
    assert capture_explain(shuffled_df).count("Exchange") == 1
    order = np.array(
        [row[2] for row in sorted_rows(shuffled_df, "shard", "slot", "id")]
    )
    assert sorted(order) == list(range(24_000))
    # Chi-squared test of input deciles against output deciles, with 81 degrees of freedom.
    cell_counts = np.bincount(order // 2_400 * 10 + np.arange(24_000) // 2_400)
    assert 45 < ((cell_counts - 240) ** 2 / 240).sum() < 130
    assert abs(np.corrcoef(order[:-1], order[1:])[0, 1]) < 0.025


def test_seed_determines_shuffle_order(spark):
    baseline, same_seed, other_seed = (
        sorted_rows(shuffle_into_shards(spark.range(99), 4, n)) for n in (1, 1, 2)
    )
    assert baseline == same_seed != other_seed


def test_assigns_unique_slots_to_edge_case_rows(odd_documents):
    sharded_df = shuffle_into_shards(odd_documents, 5)
    assert sorted(sharded_df.columns) == sorted(odd_documents.columns)
    assert Counter(rows(sharded_df, "doc_id", "text", "lang", "source")) == Counter(
        EDGE_CASE_RECORDS
    )
    expected_slots = sorted((n % 5, n // 5) for n in range(len(EDGE_CASE_RECORDS)))
    assert sorted_rows(sharded_df, "shard", "slot") == expected_slots


def test_small_or_empty_input_leaves_shards_empty(spark, no_documents):
    assert sorted_rows(shuffle_into_shards(spark.range(2), 24), "shard", "slot") == [
        (0, 0),
        (1, 0),
    ]
    assert shuffle_into_shards(no_documents, 24).isEmpty()


def test_query_preserves_texts_and_balances_shard_row_counts(
    spark, sample_dir, sample_documents
):
    result_df = queries.shuffled_shards(spark, sample_dir)
    texts = {doc_id: row["text"].encode() for doc_id, row in sample_documents.items()}
    assert sorted_rows(
        result_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == [
        (doc_id, len(text) + 8, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    ]
    expected_slots = sorted((n % 24, n // 24) for n in range(len(texts)))
    assert sorted_rows(result_df, "shard", "slot") == expected_slots
