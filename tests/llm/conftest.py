"""Shared corpus and tokenizer fixtures for the training-data operator tests."""

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from meristem.llm.encoding import resolve_tokenizer_path
from meristem.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tests.llm.building import EDGE_CASE_RECORDS, documents, with_clashing_columns


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Documents with nulls, empty and very long texts, duplicate rows and IDs, and name clashes."""
    return with_clashing_columns(documents(spark, EDGE_CASE_RECORDS)).coalesce(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def sample_documents(sample_dir) -> dict[int, dict]:
    rows = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    return {row["doc_id"]: row for row in rows}


@pytest.fixture(scope="session")
def library_ids():
    """Return a function mapping a tokenizer name and text to reference IDs from ``tokenizers``."""
    names = (BYTE_TOKENIZER, WORD_TOKENIZER)
    tokenizers = {
        name: Tokenizer.from_file(resolve_tokenizer_path(name)) for name in names
    }
    return (
        lambda name, text: tokenizers[name]
        .encode(text or "", add_special_tokens=False)
        .ids
    )
