"""Tests for token counts, checked against the tokenizers library."""

from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from meristem.llm import queries
from meristem.llm.encoding import resolve_tokenizer_path
from meristem.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from meristem.llm.token_counts import count_in_chunks, count_tokens
from meristem.llm.transducer import Transducer
from tests.comparing import capture_explain, rows, sorted_rows
from tests.llm.building import (
    EDGE_CASE_RECORDS,
    generate_text,
    deterministic_settings,
    tricky_texts,
)


@pytest.fixture(scope="module")
def assert_counts(library_ids):
    transducer = Transducer(resolve_tokenizer_path(BYTE_TOKENIZER))

    def check(texts: list[str], chunk_length: int) -> None:
        counts = count_in_chunks(transducer, pa.array(texts), chunk_length).tolist()
        assert counts == [len(library_ids(BYTE_TOKENIZER, text)) for text in texts]

    return check


@deterministic_settings
@given(tricky_texts, st.sampled_from([1, 2, 7, 128]))
def test_counts_are_exact_regardless_of_chunk_boundaries(
    assert_counts, texts, chunk_length
):
    assert_counts(texts, chunk_length)


def test_counts_all_short_combinations_of_whitespace_and_contractions(assert_counts):
    texts = [""]
    for _ in range(5):
        texts = [text + character for text in texts for character in " \n'rels1!"]
    assert_counts(texts, 4)


@pytest.mark.parametrize(
    "unit", ["a", "-", "ha", "abc", "0", "\n", " ", "中", "<|endoftext|>"]
)
def test_counts_long_repetitions_with_different_prefixes(assert_counts, unit):
    assert_counts([prefix + unit * 20_001 for prefix in ("", " ", "so x")], 50)


def test_counts_are_exact_after_transition_table_reset(assert_counts, monkeypatch):
    monkeypatch.setattr("meristem.llm.transducer._MAX_TRANSITIONS", 10)
    for seed in range(3):
        assert_counts([generate_text(seed, 300, "fr")], 16)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Transducer(resolve_tokenizer_path(WORD_TOKENIZER))


def test_counts_tokens_in_edge_case_rows_without_a_shuffle(
    odd_documents, no_documents, library_ids
):
    counts_df = count_tokens(odd_documents, resolve_tokenizer_path(BYTE_TOKENIZER))
    assert (
        counts_df.columns == odd_documents.columns
        and "Exchange" not in capture_explain(counts_df)
    )
    assert Counter(rows(counts_df, "doc_id", "n_tokens")) == Counter(
        (doc_id, len(library_ids(BYTE_TOKENIZER, text)))
        for doc_id, text, *_ in EDGE_CASE_RECORDS
    )
    assert count_tokens(no_documents, resolve_tokenizer_path(BYTE_TOKENIZER)).isEmpty()


def test_query_matches_library_token_counts(
    spark, sample_dir, sample_documents, library_ids
):
    expected = []
    for doc_id, document in sample_documents.items():
        count = len(library_ids(BYTE_TOKENIZER, document["text"]))
        expected.append((doc_id, len(document["text"].encode()), count, count > 1024))
    assert sorted_rows(queries.document_token_counts(spark, sample_dir)) == expected
