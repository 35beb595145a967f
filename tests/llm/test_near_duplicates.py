"""Tests for near-duplicate detection, checked against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from meristem.llm import queries
from meristem.llm.components import connected_components
from meristem.llm.linking import Linker
from meristem.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from meristem.llm.signatures import SignatureLayout
from tests.comparing import assert_matches_sql, rows, sorted_rows
from tests.llm.building import EDGE_CASE_RECORDS, documents

LAYOUT = SignatureLayout.for_similarity(0.85, miss_rate=1e-4)
RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def brute_force_deduplicate(texts: list[str]) -> list[tuple]:
    tokenized = [text.encode().lower().split() for text in texts]
    shingles = [
        {tuple(w[start : start + 3]) for start in range(max(len(w) - 2, 1))} - {()}
        for w in tokenized
    ]
    labels = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if (
            100 * len(shingles[i] & shingles[j])
            >= 85 * len(shingles[i] | shingles[j])
            > 0
        ):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return [(n, len(shingles[n]), label, n == label) for n, label in enumerate(labels)]


def signature_symbols(hashes: np.ndarray) -> np.ndarray:
    return LAYOUT.symbols(LAYOUT.signature(hashes))


def make_numbered_words(start: int, count: int) -> str:
    return " ".join(f"w{n}" for n in range(start, start + count))


@pytest.mark.parametrize("layout", [LAYOUT, SignatureLayout(5, 8, chunk_errors=2)])
def test_signatures_within_hamming_radius_always_share_a_key(layout):
    rng = random.Random(0)

    def shares_a_key(errors_by_chunk: list[int]) -> bool:
        error_positions = (
            rng.sample(range(layout.chunk_symbols), errors)
            for errors in errors_by_chunk
        )
        error_masks = [
            sum(1 << layout.bits * pos for pos in positions)
            for positions in error_positions
        ]
        return any(
            not error_mask & mask
            for error_mask in error_masks
            for mask in layout.masks()
        )

    uniform_errors = [layout.chunk_errors + 1] * layout.chunks
    assert sum(uniform_errors) == layout.radius + 1 and not shares_a_key(uniform_errors)
    assert all(
        shares_a_key([*uniform_errors[1:], layout.chunk_errors]) for _ in range(200)
    )


def test_signature_distances_reflect_jaccard_similarity():
    random_sets = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, (400, 200))
    distances = [
        (signature_symbols(row[:185]) != signature_symbols(row[15:])).sum()
        for row in random_sets
    ]
    assert np.mean(distances) == pytest.approx(0.15 * LAYOUT.length, rel=0.04)
    assert np.var(distances) == pytest.approx(0.15 * 0.85 * LAYOUT.length, rel=0.25)


def test_threshold_is_inclusive_and_matches_are_transitive(spark):
    at_threshold = [
        make_numbered_words(0, 102),
        make_numbered_words(0, 87),
        make_numbered_words(200, 102),
        make_numbered_words(200, 86),
    ]
    chain = [make_numbered_words(1_000 + 6 * step, 100) for step in (3, 0, 4, 1, 2)]
    short_texts = [
        "Two WORDS",
        "two\twords\n",
        "two",
        "É",
        "é",
        "",
        " ",
        "a a a",
        "a a a a a",
    ]
    texts = at_threshold + chain + short_texts
    actual = sorted_rows(
        find_near_duplicates(documents(spark, enumerate(texts)), 3, 0.85),
        *RESULT_COLUMNS,
    )
    assert actual == brute_force_deduplicate(texts)
    assert [row[0] for row in actual if not row[3]] == [1, 5, 6, 7, 8, 10, 17]


def test_splitting_a_group_into_blocks_preserves_matches(spark, small_keys_are_hot):
    rng = random.Random(1)
    texts = [make_numbered_words(0, 120)]
    for i in range(260):
        words = rng.choice(texts[: 1 + i // 4]).split()
        for position in rng.sample(range(120), rng.randint(1, 5)):
            words[position] = f"x{i}"
        texts.append(" ".join(words))
    texts += texts[:1] * 130
    rng.shuffle(texts)
    result_df = find_near_duplicates(
        documents(spark, enumerate(texts)), 3, 0.85, block_shingles=4_000
    )
    assert sorted_rows(result_df, *RESULT_COLUMNS) == brute_force_deduplicate(texts)


def test_near_duplicates_matching_only_the_original_need_no_second_pass(
    spark, monkeypatch
):
    rng = random.Random(3)
    texts = []
    assignment_counts = []
    for i in range(600):
        changed_positions = rng.sample(range(200), 4 if i != 345 else 0)
        texts.append(
            " ".join(f"x{i}" if n in changed_positions else f"w{n}" for n in range(200))
        )
    original_links = Linker._links

    def links_spy(linker, assignments_df, shingle_sets):
        assignment_counts.append(assignments_df.count())
        return original_links(linker, assignments_df, shingle_sets)

    monkeypatch.setattr(Linker, "_links", links_spy)
    result_df = find_near_duplicates(
        documents(spark, enumerate(texts)), 3, 0.85, block_shingles=9_000
    )
    assert rows(result_df, "component_id") == [(0,)] * 600
    assert assignment_counts[0] < 5 * 600 and assignment_counts[1] == 0


def test_long_path_forms_one_connected_component(spark):
    path = random.Random(2).sample(range(300), 300)
    edges_df = spark.createDataFrame(
        [*zip(path, path[1:]), (501, 500), (7, 7)], ["node", "other"]
    )
    expected = [(n, 0) for n in range(1, 300)] + [(501, 500)]
    assert sorted_rows(connected_components(edges_df)) == expected


def test_deduplicates_edge_case_rows_to_one_per_group(odd_documents):
    deduplicated_df = drop_near_duplicates(odd_documents)
    assert deduplicated_df.dtypes == odd_documents.dtypes
    expected = {record for record in EDGE_CASE_RECORDS if record[0] != 3}
    assert Counter(
        rows(deduplicated_df, "doc_id", "text", "lang", "source")
    ) == Counter(expected)


def test_prefers_duplicate_with_non_null_id(spark):
    result_df = find_near_duplicates(
        documents(spark, [(None, "same"), (9, "same"), (None, None)])
    )
    expected = [(None, 0, None, True), (None, 1, 9, False), (9, 1, 9, True)]
    assert sorted_rows(result_df, *RESULT_COLUMNS) == expected


def test_empty_input_returns_no_rows(no_documents):
    assert find_near_duplicates(no_documents).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.near_duplicate_groups(spark, sample_dir)
    assert_matches_sql(result_df, "near_duplicate_groups", sample_dir)
