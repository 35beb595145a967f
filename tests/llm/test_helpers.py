"""Tests for shared helpers: hashing, prefix sums, hypergeometric sampling and cached encoding."""

import json
import math
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meristem.llm import encoding, tasks
from meristem.llm.arrays import hash_longs, lengths_to_offsets
from meristem.llm.encoding import Encoder, resolve_tokenizer_path
from meristem.llm.hypergeometric import allocate_to_bins, sample_hypergeometric
from meristem.llm.long_map import ABSENT, LongMap
from meristem.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from meristem.llm.rows import (
    with_row_identity,
    identity,
    deduplicate_by_identity,
    with_shuffled_prefix_sum,
)
from meristem.sources.folders import materialize
from tests.comparing import capture_explain, rows, sorted_rows
from tests.llm.building import generate_text, deterministic_settings, tricky_texts


@cache
def encoder_for(name: str) -> Encoder:
    return Encoder(resolve_tokenizer_path(name), end_id=1)


def encode_to_lists(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


def test_hash_longs_matches_spark_xxhash64(spark):
    hashed = spark.range(-3, 4).select(F.xxhash64(F.lit(-(2**62)), "id"))
    assert [value for value, in rows(hashed)] == hash_longs(
        -(2**62), np.arange(-3, 4)
    ).tolist()


def test_long_map_preserves_entries_when_resized():
    keys = np.random.default_rng(0).choice(2**62, 5_000, replace=False)
    long_map = LongMap()
    for chunk in np.array_split(keys[:4_000], 9):
        long_map.add(chunk, chunk // 2)
    assert long_map.get(keys).tolist() == [*(keys[:4_000] // 2), *[ABSENT] * 1_000]


def test_split_batches_bounds_size_without_splitting_texts():
    texts = ["x" * 100_000] * 60 + [None, "y" * 5_000_000] + [""] * 100_000
    sub_batches = list(tasks.split_batches([pa.record_batch({"text": texts})]))
    assert pa.concat_batches(sub_batches)["text"].to_pylist() == texts
    assert max(batch[1:].nbytes for batch in sub_batches) < 1.1 * tasks.SUB_BATCH_BYTES
    assert max(map(len, sub_batches)) <= 2**15


def test_identity_distinguishes_null_positions(spark):
    df = spark.createDataFrame([(1, "a", None), (1, None, "a")], ["doc_id", "a", "b"])
    assert df.select(identity(df)).distinct().count() == 2


def test_dedup_and_join_on_identity_shuffle_full_rows_once(configure, odd_documents):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    decisions = materialize(odd_documents.select(identity(odd_documents)), "decisions")
    joined = deduplicate_by_identity(with_row_identity(odd_documents)).join(
        decisions, "identity"
    )
    assert capture_explain(joined).count("Exchange") == 2
    assert joined.count() == odd_documents.count()


def test_prefix_sums_are_contiguous_and_independent_of_partitioning(spark, configure):
    df = spark.range(900).withColumn("group", F.when(F.col("id") % 3 > 0, "hot"))
    totals = sorted_rows(with_shuffled_prefix_sum(df, F.lit(2), "group", ["id"]))
    for group, size in (("hot", 600), (None, 300)):
        assert sorted(row[2] for row in totals if row[1] == group) == list(
            range(0, 2 * size, 2)
        )
    configure({"spark.sql.shuffle.partitions": "3"})
    assert (
        sorted_rows(
            with_shuffled_prefix_sum(df.repartition(5), F.lit(2), "group", ["id"])
        )
        == totals
    )


def test_samples_follow_hypergeometric_distribution():
    group_sizes = [5, 3, 0, 2]
    rng = np.random.default_rng(1)
    observed = Counter(
        tuple(sample_hypergeometric(group_sizes, 4, rng).tolist()) for _ in range(6_000)
    )
    for outcome, count in observed.items():
        probability = math.prod(map(math.comb, group_sizes, outcome)) / math.comb(10, 4)
        assert abs(count - 6_000 * probability) < 4 * math.sqrt(6_000 * probability)


def test_large_bin_allocation_has_exact_marginals_and_supports_subranges():
    group_sizes = np.array([3 * 10**12, 7, 10**12 - 7])
    edges = lengths_to_offsets([8 * 10**11] * 5)
    allocations = list(allocate_to_bins(group_sizes, edges, range(5), seed=-3))
    matrix = np.array([allocation.counts for allocation in allocations])
    assert (matrix.sum(axis=0) == group_sizes).all() and (
        matrix.sum(axis=1) == np.diff(edges)
    ).all()
    [single_bin] = allocate_to_bins(group_sizes, edges, range(3, 4), seed=-3)
    assert (single_bin.counts == matrix[3]).all() and (
        single_bin.before == matrix[:3].sum(axis=0)
    ).all()


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@deterministic_settings
@given(tricky_texts)
def test_per_word_encoding_matches_full_text_encoding(library_ids, name, texts):
    assert encode_to_lists(encoder_for(name), texts) == [
        library_ids(name, text) + [1] for text in texts
    ]


def test_encoder_handles_cache_eviction_and_hash_collisions(monkeypatch, library_ids):
    monkeypatch.setattr(encoding, "_MAX_WORDS", 150)
    monkeypatch.setattr(
        encoding, "hash_bytes", lambda words: np.arange(len(words), dtype="u8")
    )
    encoder = Encoder(resolve_tokenizer_path(BYTE_TOKENIZER), end_id=70_000)
    for text in (generate_text(seed, 90) for seed in range(6)):
        assert encode_to_lists(encoder, [text]) == [
            library_ids(BYTE_TOKENIZER, text) + [70_000]
        ]


def test_cross_word_normalizer_falls_back_to_full_text_encoding(tmp_path):
    definition = json.loads(
        Path(resolve_tokenizer_path(BYTE_TOKENIZER)).read_text(encoding="utf-8")
    )
    definition["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "aa bb"},
        "content": "c",
    }
    path = tmp_path / "tokenizer.json"
    path.write_text(json.dumps(definition))
    expected = Tokenizer.from_file(str(path)).encode("so aa bb").ids + [1]
    assert encode_to_lists(Encoder(str(path), end_id=1), ["so aa bb"]) == [expected]
