"""Tests that every exact query matches its independent DuckDB reference SQL."""

from datetime import datetime

import pytest

from meristem import crosscheck
from meristem.catalog import discover_queries
from meristem.operators import skew
from meristem.sources.datasets import CUSTOMERS, EVENTS, ORDERS
from tests.building import raw_rows, write_data_folder
from tests.comparing import assert_same_table, run_sql
from tests.running import run_cases_concurrently

QUERIES = discover_queries()
QUERIES_WITH_REFERENCE_SQL = sorted(
    QUERIES.keys() & crosscheck.load_statements().keys()
)

# For the edge-case tables, also simulate a cluster (no auto broadcast) in a time zone far from UTC.
EDGE_CASE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Pacific/Chatham",
}


@pytest.fixture(scope="module")
def result(request, spark, data_dirs):
    def run_query(session, name, tables):
        if tables == "awkward":
            for key, value in EDGE_CASE_SETTINGS.items():
                session.conf.set(key, value)
        return QUERIES[name](session, data_dirs[tables]).toArrow()

    return run_cases_concurrently(request, spark, run_query)


@pytest.fixture(scope="module")
def salted_result(request, spark, awkward_dir):
    def run_query(session, name):
        return QUERIES[name](session, awkward_dir).toArrow()

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(skew, "HOT_KEY_ROWS", 3)
        monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
        return run_cases_concurrently(request, spark, run_query)


@pytest.fixture(scope="module")
def mistyped_dir(tmp_path_factory) -> str:
    """Write synthetic rows in which two mistyped years extend the date range to three centuries."""
    arrival_times = {
        "2025-06-01": datetime(2025, 6, 1),
        "1925-06-01": datetime(2025, 10, 15),
        "2205-06-01": datetime(2025, 12, 15),
    }
    tables = {
        "raw_customers": raw_rows(CUSTOMERS, [("c", "2025-06-01", "organic")]),
        "raw_orders": raw_rows(
            ORDERS,
            [
                (day, "c", day, "completed", "5", arrived_at)
                for day, arrived_at in arrival_times.items()
            ],
        ),
        "raw_marketing_events": raw_rows(
            EVENTS, [("e", "c", "2025-06-02", "activation")]
        ),
    }
    return write_data_folder(tmp_path_factory.mktemp("mistyped"), tables)


@pytest.fixture(scope="module")
def mistyped_result(request, spark, mistyped_dir):
    def run_query(session, name):
        return QUERIES[name](session, mistyped_dir).toArrow()

    return run_cases_concurrently(request, spark, run_query)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - QUERIES_WITH_REFERENCE_SQL))
@pytest.mark.parametrize("tables", ["empty"])
def test_queries_without_reference_sql_handle_empty_tables(result, tables, name):
    expected_rows = 4 * 28 if name == "daily_revenue_forecast" else 0
    assert result(name, tables).num_rows == expected_rows


@pytest.mark.parametrize(
    "name",
    [
        "channel_attribution",
        "channel_scope",
        "customer_purchase_behavior",
        "last_touch_attribution",
        "mart_channel_performance",
        "metric_request_answers",
        "stream_orders_after_activation",
        "stream_quality_monitor",
    ],
)
def test_salting_hot_keys_preserves_results(salted_result, awkward_dir, name):
    assert_same_table(
        salted_result(name), run_sql(crosscheck.statement(name), awkward_dir)
    )
