"""Tests for sequence packing, checked by an exact round trip and against exhaustive search."""

import math
import zlib
from collections import Counter
from itertools import accumulate, groupby, product

import numpy as np
import pytest

from meristem.llm import queries
from meristem.llm.cutting_stock import (
    find_best_patterns,
    plan_patterns,
    solve_relaxation,
)
from meristem.llm.encoding import resolve_tokenizer_path
from meristem.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from meristem.llm.queries import BYTE_TOKENIZER
from tests.comparing import sorted_rows
from tests.llm.building import EDGE_CASE_RECORDS, documents, generate_text


def chunk_corpus(corpus_df, max_length):
    return tokenize_and_split(
        corpus_df, resolve_tokenizer_path(BYTE_TOKENIZER), 1, max_length
    )


@pytest.mark.parametrize("seed", range(5))
def test_knapsack_finds_best_pattern_for_each_length(seed):
    lengths = np.array([2, 3, 5, 7, 13])
    prices = np.random.default_rng(seed).uniform(-0.2, 1, 5)
    feasible = np.array(
        [counts for counts in product(range(7), repeat=5) if counts @ lengths <= 13]
    )
    actual = find_best_patterns(lengths, prices, 13)
    assert (actual @ lengths <= 13).all()
    assert actual @ prices == pytest.approx(
        [(feasible[item_counts > 0] @ prices).max() for item_counts in feasible.T]
    )


def test_plan_uses_fewer_bins_than_first_fit_decreasing():
    # 900 bins hold these exactly, as 51 + 26 + 23 and 27 + 27 + 23 + 23. Greedy needs 1,100.
    demand = np.zeros(101, np.int64)
    demand[[51, 27, 26, 23]] = 600, 600, 600, 1_200
    assert sum(bins for _, bins in plan_patterns(demand)) in (900, 901)


@pytest.mark.parametrize(
    ("seed", "pieces", "scale"), [(0, 1, 1), (1, 300, 1), (2, 9_000, 10**7)]
)
def test_plan_meets_demand_exactly_and_is_near_lp_bound(seed, pieces, scale):
    lengths = (
        np.random.default_rng(seed).lognormal(3.6, 0.8, pieces).astype(int) % 128 + 1
    )
    demand = np.bincount(lengths, minlength=129) * scale
    plan = plan_patterns(demand)
    assert (sum(pattern * bins for pattern, bins in plan) == demand).all()
    assert all(pattern @ np.arange(129) <= 128 for pattern, _ in plan)
    assert (
        sum(bins for _, bins in plan)
        <= math.ceil(solve_relaxation(demand)[1].sum()) + 2
    )


def test_packs_each_token_of_edge_case_documents_exactly_once(
    odd_documents, library_ids
):
    packed_df = pack_pieces(chunk_corpus(odd_documents, 500), 500, length_classes=64)
    sequences = (
        assemble_sequences(packed_df, 500, padding_id=-1)
        .orderBy("sequence_id")
        .collect()
    )
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    actual, expected = Counter(), Counter()
    for row in sequences:
        assert row.input_ids[row.n_tokens :] == [-1] * (500 - sum(row.lengths))
        pieces = np.split(row.input_ids, list(accumulate(row.lengths)))
        actual.update(zip(row.doc_ids, row.starts, map(tuple, pieces)))
    for doc_id, text, *_ in EDGE_CASE_RECORDS:
        ids = (*library_ids(BYTE_TOKENIZER, text), 1)
        expected.update(
            (doc_id, start, ids[start : start + 500])
            for start in range(0, len(ids), 500)
        )
    assert actual == expected


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    corpus_df = documents(
        spark, [(n, generate_text(n * (n % 2), 5 + n % 2 * n % 40)) for n in range(400)]
    )
    single_partition_df, multi_partition_df = (
        pack_pieces(chunk_corpus(corpus_df.repartition(n), 128), 128) for n in (1, 7)
    )
    assert sorted_rows(single_partition_df) == sorted_rows(multi_partition_df)


def test_rejects_piece_longer_than_sequence(spark):
    with pytest.raises(ValueError, match="does not fit"):
        pack_pieces(chunk_corpus(documents(spark, [(1, generate_text(1, 99))]), 64), 32)


def test_empty_input_returns_no_sequences(no_documents):
    assert assemble_sequences(pack_pieces(chunk_corpus(no_documents, 2048))).isEmpty()


def test_query_packs_contiguously_with_little_padding(
    spark, sample_dir, sample_documents, library_ids
):
    pieces = (
        queries.packed_pieces(spark, sample_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    ids_by_doc = {
        n: library_ids(BYTE_TOKENIZER, row["text"]) + [1]
        for n, row in sample_documents.items()
    }
    for _, sequence in groupby(pieces, lambda piece: piece.sequence_id):
        offset = 0
        for piece in sequence:
            token_ids = np.array(ids_by_doc[piece.doc_id], "<u4")
            assert piece.ids_crc32 == zlib.crc32(
                token_ids[piece.start : piece.start + piece.length]
            )
            assert (piece.offset, piece.doc_tokens) == (offset, len(token_ids))
            offset += piece.length
        assert offset <= 2048
    total_tokens = sum(piece.length for piece in pieces)
    assert (
        total_tokens
        == sum(map(len, ids_by_doc.values()))
        > 0.985 * 2048 * (pieces[-1].sequence_id + 1)
    )
