"""Round-trip tests for token files, checked against the tokenizers library."""

import pickle
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from meristem.llm import queries
from meristem.llm.encoding import resolve_tokenizer_path
from meristem.llm.queries import WORD_TOKENIZER
from meristem.llm.token_files import TokenSequences, read_documents, write_token_files
from tests.comparing import sorted_rows
from tests.llm.building import EDGE_CASE_RECORDS, documents, with_clashing_columns

LENGTH = 24


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write the edge-case documents to several token files, one with many record batches."""
    session = spark.newSession()
    path = tmp_path_factory.mktemp("tokens") / "odd ids"
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    edge_case_df = with_clashing_columns(documents(session, EDGE_CASE_RECORDS))
    write_token_files(
        edge_case_df, str(path), resolve_tokenizer_path(WORD_TOKENIZER), 1, LENGTH
    )
    return path


@pytest.fixture(scope="module")
def stored(spark, folder):
    return read_documents(spark, str(folder)).orderBy("start").collect()


def test_edge_case_documents_round_trip_in_doc_id_order(stored, library_ids):
    doc_ids = sorted(
        (record[0] for record in EDGE_CASE_RECORDS), key=lambda n: (n is None, n or 0)
    )
    assert [row.doc_id for row in stored] == doc_ids
    assert [row.start for row in stored] == [
        0,
        *accumulate(row.n_tokens for row in stored[:-1]),
    ]
    assert {
        (row.doc_id, *np.frombuffer(row.ids, "<u4").tolist()) for row in stored
    } == {
        (doc_id, *library_ids(WORD_TOKENIZER, text), 1)
        for doc_id, text, *_ in EDGE_CASE_RECORDS
    }


def test_files_are_plain_arrow_streams_of_fixed_size_lists(folder):
    tables = [pa.ipc.open_stream(path).read_all() for path in folder.glob("*.arrows")]
    assert (
        len(tables) > 1 and max(table["input_ids"].num_chunks for table in tables) > 1
    )
    for table in tables:
        assert table["input_ids"].type == pa.list_(pa.uint16(), LENGTH)
        assert table["attention_mask"].type == pa.list_(pa.bool_(), LENGTH)


def test_sequences_support_zero_copy_random_access(folder, stored):
    sequences = pickle.loads(pickle.dumps(TokenSequences(str(folder))))
    read_order = np.random.default_rng(0).permutation(len(sequences))
    allocated_before = pa.total_allocated_bytes()
    by_index = {index: sequences[index] for index in read_order}
    assert pa.total_allocated_bytes() <= allocated_before
    ids, attention_mask, is_end = map(
        np.concatenate, zip(*(by_index[index] for index in sorted(by_index)))
    )
    assert ids[attention_mask].astype("<u4").tobytes() == b"".join(
        row.ids for row in stored
    )
    end_offsets = [row.start + row.n_tokens - 1 for row in stored]
    assert np.flatnonzero(is_end[attention_mask]).tolist() == end_offsets
    with pytest.raises(IndexError):
        sequences[len(sequences)]


def test_ignores_partial_file_from_failed_task_attempt(spark, tmp_path):
    write_token_files(
        documents(spark, [(7, "")]),
        str(tmp_path),
        resolve_tokenizer_path(WORD_TOKENIZER),
        1,
    )
    (tmp_path / "tokens-000000-lost.arrows").write_bytes(b"half a file")
    assert sorted_rows(read_documents(spark, str(tmp_path))) == [
        (7, 0, 1, b"\x01\0\0\0")
    ]


def test_rejects_folder_with_existing_output(folder, no_documents):
    with pytest.raises(FileExistsError):
        write_token_files(
            no_documents, str(folder), resolve_tokenizer_path(WORD_TOKENIZER), 1
        )


def test_empty_input_produces_empty_dataset(spark, no_documents, tmp_path):
    write_token_files(
        no_documents, str(tmp_path), resolve_tokenizer_path(WORD_TOKENIZER), 1
    )
    assert read_documents(spark, str(tmp_path)).isEmpty()
    assert len(TokenSequences(str(tmp_path))) == 0


def test_query_matches_library_token_ids(
    spark, sample_dir, sample_documents, library_ids
):
    expected, start = [], 0
    for doc_id, document in sample_documents.items():
        ids = np.array(library_ids(WORD_TOKENIZER, document["text"]) + [1], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted_rows(queries.token_file_contents(spark, sample_dir)) == expected
