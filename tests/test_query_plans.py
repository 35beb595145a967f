"""Test the physical plan properties that determine whether a query scales on a cluster."""

import re

import pytest

from meristem.catalog import discover_queries
from meristem.metrics.answers import MetricLayer
from meristem.models.warehouse import Warehouse
from tests.comparing import capture_explain
from tests.running import run_cases_concurrently

QUERIES = discover_queries()
BATCH_PACKAGES = ("models", "marts", "quality", "analytics")
BATCH_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.split(".")[1] in BATCH_PACKAGES
]
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.maxMetadataStringLength": "2000",
}


@pytest.fixture(scope="module")
def plan_of(request, spark, awkward_dir):
    def build_query(session, name):
        for key, value in NO_BROADCAST_CONF.items():
            session.conf.set(key, value)
        return QUERIES[name](session, awkward_dir)

    get_query_df = run_cases_concurrently(request, spark, build_query)
    return lambda name, mode="simple": capture_explain(get_query_df(name), mode)


def get_scanned_tables(plan: str) -> list[str]:
    return sorted(re.findall(r"FileScan parquet .*/raw_(\w+)\.parquet", plan))


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_plan_has_no_python_udfs_nested_loop_joins_or_unbounded_broadcasts(
    plan_of, name
):
    plan = plan_of(name)
    assert not re.search("EvalPython|InPandas|CartesianProduct|NestedLoop", plan)
    has_bounded_side = name in (
        "revenue_concentration",
        "customer_plan_history",
        "plan_migrations",
    )
    assert has_bounded_side or "BroadcastExchange" not in plan


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("mart_daily_growth", ["customers", "marketing_events", "orders"]),
        ("mart_daily_growth_sql", ["customers", "marketing_events", "orders"]),
        ("daily_mart_restatements", ["customers", "marketing_events", "orders"]),
        ("rolling_active_customers", ["customers", "marketing_events", "orders"]),
        ("quality_gate", ["customers", "marketing_events", "orders"]),
        ("check_category_drift", ["customers", "marketing_events", "orders"]),
        ("mart_channel_performance", ["customers", "orders"]),
        ("staging_loss_report", ["customers", "marketing_events", "orders"]),
        ("revenue_status_policies", ["orders"]),
        ("metric_customers", ["customers"]),
        ("metric_revenue", ["customers", "orders"]),
        ("metric_activation", ["customers", "marketing_events"]),
        ("cohort_retention", ["customers", "orders"]),
        ("top_customers_by_channel", ["customers", "orders"]),
        ("churn_survival", ["customers", "orders"]),
        ("conversion_paths", ["marketing_events", "orders"]),
        ("revenue_concentration", ["orders"]),
        ("failed_payment_recovery", ["orders"]),
        ("daily_revenue_nowcast", ["orders"]),
        ("approx_channel_overlap", ["marketing_events"]),
    ],
)
def test_each_required_source_is_scanned_once(plan_of, name, tables):
    assert get_scanned_tables(plan_of(name)) == tables


def test_computing_all_metrics_scans_each_source_once(spark, configure, awkward_dir):
    configure(NO_BROADCAST_CONF)
    metrics = MetricLayer(Warehouse(spark, awkward_dir)).all_figures()
    assert get_scanned_tables(capture_explain(metrics)) == [
        "customers",
        "marketing_events",
        "orders",
    ]


@pytest.mark.parametrize("name", ["metric_request_answers"])
def test_metric_requests_are_answered_without_shuffle(plan_of, name):
    assert "Exchange hashpartitioning" not in plan_of(name)


@pytest.mark.parametrize(
    "name",
    [
        "engagement_stickiness",
        "failed_payment_recovery",
        "growth_accounting",
        "repurchase_intervals",
        "rolling_active_customers",
    ],
)
def test_shuffles_by_customer_id_once(plan_of, name):
    assert plan_of(name).count("Exchange hashpartitioning(customer_id") == 1


@pytest.mark.parametrize("name", ["mart_channel_performance", "metric_revenue"])
def test_unused_columns_are_pruned(plan_of, name):
    schemas = " ".join(re.findall(r"ReadSchema: (.*)", plan_of(name)))
    assert "amount" in schemas
    assert not re.search("note|received_at|country|plan", schemas)


@pytest.mark.parametrize("name", ["mart_channel_performance"])
def test_distinct_counts_avoid_expand_operator(plan_of, name):
    assert "Expand" not in plan_of(name)


@pytest.mark.parametrize("name", ["incremental_filter"])
def test_watermark_filter_is_pushed_down(plan_of, name):
    pushdown_pattern = (
        r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(order_date,2025-10-01\)"
    )
    assert re.search(pushdown_pattern, plan_of(name))


@pytest.mark.parametrize("name", ["top_customers_by_channel"])
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan_of(name))


@pytest.mark.parametrize(
    "name", ["fct_order", "fct_marketing_event", "csv_source_load"]
)
def test_row_wise_transformations_do_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


@pytest.mark.parametrize(
    "name",
    ["csv_source_load", "customer_profile", "growth_by_period", "mart_daily_growth"],
)
def test_codegen_methods_stay_below_jit_size_limit(plan_of, name):
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(name, "codegen"))
    assert max(map(int, method_sizes)) < 8_000
