"""Tests for source mixing, checked against hand-computed targets and output word counts."""

import math
from collections import Counter

import numpy as np
import pytest

from meristem.llm import queries
from meristem.llm.mixing import apply_mix, permute, plan_mix, compute_source_targets
from tests.comparing import rows, sorted_rows
from tests.llm.building import EDGE_CASE_RECORDS, documents, generate_text


def count_words(text: str | None) -> int:
    return len((text or "").encode().split())


@pytest.mark.parametrize(
    ("sizes", "expected"),
    [
        ((400, 200, 200), (500, 200, 100)),
        ((10, 200, 590), (30, 1540 / 3, 770 / 3)),
        ((10, 100, 690), (30, 300, 470)),
        ((0, 0, 8), (0, 0, 8)),
    ],
)
def test_redistributes_shortfall_of_small_sources(sizes, expected):
    targets = compute_source_targets(
        dict(zip("abc", sizes)), dict(a=5, b=2, c=1), sum(sizes), 3
    )
    assert list(map(float, targets.values())) == pytest.approx(expected)


@pytest.mark.parametrize("size", [1, 2, 5, 64, 1_000])
def test_blocks_are_permuted(size):
    permuted = permute(np.arange(size), np.full(size, size), np.full(size, -9)).tolist()
    assert sorted(permuted) == list(range(size))
    assert size < 5 or permuted != sorted(permuted)


def test_each_shard_is_a_representative_shuffled_sample(spark):
    records = [
        (n, generate_text(n, 10), "en", "hot" if n % 3 else "rare")
        for n in range(1_800)
    ]
    corpus_df = documents(spark, [*records, (-1, "left out", "en", "unweighted")])
    options = {"weights": {"hot": 1, "rare": 3}, "block_words": 10, "min_shards": 6}
    draws_df = plan_mix(corpus_df, **options).draws
    actual = sorted_rows(
        draws_df, "shard", "position", "source", "identity.doc_id", "epoch"
    )
    assert [row[:2] for row in actual] == [
        (shard, n) for shard in range(6) for n in range(300)
    ]
    assert Counter(row[2] for row in actual) == {"hot": 450, "rare": 1_350}
    assert len({row[3:] for row in actual}) == 1_800
    assert set(Counter(row[3] for row in actual if row[2] == "rare").values()) == {2, 3}
    half_shard_counts = Counter(
        (row[0], row[1] < 150) for row in actual if row[2] == "hot"
    )
    assert len(half_shard_counts) == 12 and all(
        20 < count < 55 for count in half_shard_counts.values()
    )

    repartitioned_draws_df = plan_mix(corpus_df.repartition(7), **options).draws
    assert (
        sorted_rows(
            repartitioned_draws_df,
            "shard",
            "position",
            "source",
            "identity.doc_id",
            "epoch",
        )
        == actual
    )


@pytest.mark.parametrize("whole_documents", [False, True])
def test_mix_of_edge_case_documents_meets_source_targets(
    odd_documents, whole_documents
):
    weights = queries.weights_in_turn(odd_documents)
    assert weights == {"": 5, "books": 2, "web": 1, "Ünknown": 5, None: 2}
    mix = plan_mix(odd_documents, weights, whole_documents=whole_documents)
    assert mix.offered.count() == len(EDGE_CASE_RECORDS)
    mixed_df = apply_mix(odd_documents, mix)
    words_by_source = Counter()
    assert mixed_df.dtypes == odd_documents.dtypes
    for doc_id, text, source in rows(mixed_df, "doc_id", "text", "source"):
        originals = [
            record[1] or "" for record in EDGE_CASE_RECORDS if record[0] == doc_id
        ]
        assert text in (
            originals if whole_documents else (o[: len(text)] for o in originals)
        )
        words_by_source[source] += count_words(text)
    for source, target, max_size in rows(
        mix.offered.groupBy("source", "target").max("size")
    ):
        assert abs(words_by_source[source] - math.floor(target)) <= (
            max_size / 2 if whole_documents else 0
        )


def test_empty_input_returns_empty_mix(no_documents):
    mix = plan_mix(no_documents, {})
    assert mix.offered.isEmpty() and apply_mix(no_documents, mix).isEmpty()


def test_query_meets_word_targets_exactly(spark, sample_dir, sample_documents):
    result = queries.source_mix(spark, sample_dir).collect()
    words_by_source = Counter()
    targets = {}
    assert len(result) == len(sample_documents)
    for row in result:
        assert (
            row.taken
            <= 3 * row.size
            == 3 * count_words(sample_documents[row.doc_id]["text"])
        )
        words_by_source[row.source] += row.taken
        targets[row.source] = row.target
    assert words_by_source == {
        source: math.floor(target) for source, target in targets.items()
    }
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in result))
