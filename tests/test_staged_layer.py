"""Tests for querying a materialized staged layer instead of its raw sources."""

from pathlib import Path

import pytest

from meristem import cli, crosscheck
from meristem.catalog import discover_queries
from meristem.plans import staged_layer
from tests.comparing import capture_explain
from tests.running import run_cases_concurrently

QUERIES = discover_queries()
CROSSCHECKED_QUERIES = QUERIES.keys() & crosscheck.load_statements().keys()
RAW_SOURCE_QUERIES = {"staging_loss_report"} | {
    name
    for name, query in QUERIES.items()
    if query.__module__.split(".")[1] in ("sources", "plans", "streaming")
}


@pytest.fixture(scope="module")
def layer_dir(spark, awkward_dir, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("layer"))
    assert cli.main(["stage", awkward_dir, output_dir]) == 0
    return output_dir


@pytest.fixture(scope="module")
def result(request, spark, layer_dir):
    def run_query(session, name):
        return QUERIES[name](session, layer_dir).toArrow()

    return run_cases_concurrently(request, spark, run_query)


@pytest.mark.parametrize(
    "name", sorted(QUERIES.keys() - CROSSCHECKED_QUERIES - RAW_SOURCE_QUERIES)
)
def test_approximate_queries_run_on_staged_layer(result, name):
    assert result(name).num_rows > 0 or name.startswith("question")


@pytest.mark.parametrize("name", sorted(RAW_SOURCE_QUERIES))
def test_raw_source_queries_report_missing_inputs(result, name):
    with pytest.raises(
        FileNotFoundError, match="needs raw sources|no table landing_files"
    ):
        result(name)


def test_filters_are_pushed_down_and_staging_is_not_recomputed(
    spark, configure, layer_dir
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    plan = capture_explain(QUERIES["metric_activation"](spark, layer_dir))
    assert "EqualTo(event_type,activation)" in plan
    assert "RLIKE" not in plan
    assert "min_by" not in plan


def test_existing_layer_is_not_overwritten(spark, awkward_dir, layer_dir):
    files = sorted(Path(layer_dir).rglob("*"))
    with pytest.raises(FileExistsError, match="not empty"):
        staged_layer.build_staged_layer(spark, awkward_dir, layer_dir)
    assert sorted(Path(layer_dir).rglob("*")) == files


def test_partially_written_layer_is_not_read(spark, monkeypatch, awkward_dir, tmp_path):
    def raise_storage_error(customers):
        raise ConnectionError("storage went away")

    monkeypatch.setattr(staged_layer, "customer_dimension", raise_storage_error)
    with pytest.raises(ConnectionError):
        staged_layer.build_staged_layer(spark, awkward_dir, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        QUERIES["events_by_type"](spark, str(tmp_path))
