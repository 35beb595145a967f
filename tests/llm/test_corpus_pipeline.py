"""Tests for each corpus pipeline stage. The injected bad records and duplicates are synthetic."""

from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException

import corpus_pipeline
from meristem.llm.queries import BYTE_TOKENIZER
from tests.llm.building import (
    EDGE_CASE_RECORDS,
    documents,
    generate_text,
    with_clashing_columns,
)

CLEAN_RECORDS = [
    (100 + n, generate_text(100 + n, 150), "en", "news") for n in range(40)
]
INJECTED_RECORDS = [
    (200, "Съешь же ещё этих мягких французских булок, да выпей чаю", None, "web"),
    (
        201,
        " ".join(
            f"{word}#{n * 7919 % 997:x}"
            for n, word in enumerate(generate_text(201, 150).split())
        ),
    ),
    (202, generate_text(100, 150) + " thing", "en", "books"),
]


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    output_dir = tmp_path_factory.mktemp("stages")
    corpus = with_clashing_columns(
        documents(spark, EDGE_CASE_RECORDS + CLEAN_RECORDS + INJECTED_RECORDS)
    )
    corpus.coalesce(2).write.parquet(f"{data_dir}/documents.parquet")
    corpus_pipeline.run(spark, str(data_dir), str(output_dir))
    return str(data_dir), str(output_dir)


@pytest.fixture(scope="module")
def stages(spark, folders):
    names = [name for name, _ in corpus_pipeline.STAGES]
    return {
        name: spark.read.parquet(f"{folders[1]}/{name}").collect() for name in names
    }


def count_doc_ids(stage_rows) -> Counter:
    return Counter(row.doc_id for row in stage_rows)


def test_each_filter_drops_its_injected_records(stages):
    input_ids = {
        record[0] for record in EDGE_CASE_RECORDS + CLEAN_RECORDS + INJECTED_RECORDS
    }
    after_lang, after_quality, after_dedup = (
        set(count_doc_ids(stage)) for stage in list(stages.values())[:3]
    )
    assert {40, 41, 42, 43, 200} <= input_ids - after_lang
    assert 201 in after_lang - after_quality
    assert (
        202 in after_quality - after_dedup
        and count_doc_ids(stages["near_dedup"])[50] == 1
    )
    assert len(after_dedup & {record[0] for record in CLEAN_RECORDS}) >= 39


def test_preserves_columns_and_fills_missing_language(stages, odd_documents):
    for stage in list(stages.values())[:-1]:
        assert list(stage[0].asDict()) == odd_documents.columns
    assert [row.lang for row in stages["language_id"] if row.doc_id == 46] == ["en"]


def test_mixing_upsamples_whole_documents_and_packing_keeps_all_tokens(
    stages, library_ids
):
    mixed = Counter((row.doc_id, row.text) for row in stages["mixing"])
    assert mixed.keys() <= {(row.doc_id, row.text) for row in stages["near_dedup"]}
    assert max(mixed.values()) == 3
    expected, packed = Counter(), Counter()
    for _, text in mixed.elements():
        expected.update(library_ids(BYTE_TOKENIZER, text) + [1])
    for row in stages["packing"]:
        assert len(row.input_ids) == 2048
        packed.update(row.input_ids[: row.n_tokens])
    assert packed == expected


def test_skips_completed_stages(spark, folders, stages, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, None) for name in stages])
    assert corpus_pipeline.run(spark, *folders).count() == len(stages["packing"])


def test_reruns_stage_after_partial_failure(spark, folders, tmp_path, monkeypatch):
    def run_with_assertion(condition: str):
        stage = "only", lambda spark, docs, _: docs.where(
            f"assert_true({condition}) IS NULL"
        )
        monkeypatch.setattr(corpus_pipeline, "STAGES", [stage])
        return corpus_pipeline.run(spark, folders[0], str(tmp_path))

    with pytest.raises(SparkRuntimeException):
        run_with_assertion("doc_id < 200")
    assert run_with_assertion("true").count() == len(
        EDGE_CASE_RECORDS + CLEAN_RECORDS + INJECTED_RECORDS
    )


def test_all_stages_handle_empty_corpus(spark, no_documents, tmp_path):
    no_documents.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
