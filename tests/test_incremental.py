"""Tests for watermarks, merges and the mart refresh, including failure recovery and idempotency."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from meristem import cli
from meristem.marts.growth import daily_growth
from meristem.models.warehouse import UnreadableRowsError
from meristem.plans import queries
from meristem.plans.merges import CustomerDimensionMerge, OrderFactUpsert
from meristem.plans.refresh import DailyMartRefresh
from meristem.plans.watermark import WatermarkLoad, filter_after_watermark
from meristem.sources.datasets import CUSTOMERS, EVENTS, ORDERS
from meristem.sources.stored import AppendTable
from meristem.sources.tables import read_source
from tests.building import raw, staged
from tests.comparing import assert_matches_sql, rows, select, sorted_rows
from tests.stopping import stopping


def create_orders_with_dates(spark, *dates):
    return raw(
        spark, ORDERS, [(f"o{n}", "c", text) for n, text in enumerate(dates, start=1)]
    )


@pytest.mark.parametrize("stored_as", ["string", "timestamp_ntz", "timestamp"])
def test_watermark_is_exclusive_at_second_precision(spark, stored_as):
    dates = [
        "2024-05-01",
        "2024-05-01T12:00:00",
        "2024-05-01 12:00:01",
        "2024-05-02",
        None,
        "soon",
    ]
    orders = create_orders_with_dates(spark, *dates)
    orders = orders.withColumn("order_date", F.col("order_date").try_cast(stored_as))
    filtered_df = filter_after_watermark(orders, "order_date", "2024-05-01 12:00:00")
    assert sorted_rows(filtered_df, "order_id") == [("o3",), ("o4",)]
    assert filtered_df.schema == orders.schema
    assert filter_after_watermark(orders, "order_date", None).count() == len(dates)


def test_malformed_dates_are_reported_only_when_watermark_is_set(
    spark, awkward_dir, tmp_path
):
    queries.incremental_filter(
        spark, awkward_dir, {"orders": "2025-10-01"}, str(tmp_path)
    )
    report = (
        spark.read.parquet(str(tmp_path / "unreadable_dates"))
        .groupBy("dataset")
        .count()
    )
    sql = "SELECT sum(row_count) AS n FROM check_readable WHERE column_name = 'order_date'"
    assert rows(report) == [("orders", select(sql, awkward_dir)[0]["n"])]


def test_load_interrupted_before_watermark_commit_retries_without_duplicates(
    spark, tmp_path
):
    dates = ["2024-01-02", "2024-01-01", "2024-01-03", "2024-01-04"]
    load = WatermarkLoad(spark, str(tmp_path), ORDERS)
    load.run(create_orders_with_dates(spark, *dates[:1]))
    with stopping(load.runs):
        load.run(create_orders_with_dates(spark, *dates[:3]))
    assert load.position() == (1, "2024-01-02 00:00:00")

    for _ in range(3):
        WatermarkLoad(spark, str(tmp_path), ORDERS).run(
            create_orders_with_dates(spark, *dates)
        )
    assert sorted_rows(load.read(), "order_id", "load_run") == [
        ("o1", 1),
        ("o3", 2),
        ("o4", 3),
    ]
    assert load.position() == (4, "2024-01-04 00:00:00")


def test_malformed_rows_are_quarantined_once_or_fail_strict_load(spark, tmp_path):
    load = WatermarkLoad(spark, str(tmp_path), ORDERS)
    for _ in range(2):
        load.run(create_orders_with_dates(spark, "2024-01-01", "soon"))
    quarantined_rows = rows(load.quarantine.read(), "order_date", "reason")
    assert quarantined_rows == [("soon", "unreadable_order_date")]

    updated_df = create_orders_with_dates(spark, "2024-01-01", "soon", "2024-01-02")
    with pytest.raises(UnreadableRowsError, match="orders has 1"):
        load.run(updated_df, strict=True)
    assert (load.read().count(), load.position()) == (1, (2, "2024-01-01 00:00:00"))
    with pytest.raises(UnreadableRowsError, match="order_date has 1"):
        filter_after_watermark(updated_df, "order_date", "2024-01-01", strict=True)


def test_repair_backfills_missed_rows_exactly_once_after_failure(spark, tmp_path):
    dates = ["2024-01-02", "2024-01-01", None, "soon", "2024-01-03"]
    load = WatermarkLoad(spark, str(tmp_path), ORDERS)
    all_orders = create_orders_with_dates(spark, *dates)
    load.run(create_orders_with_dates(spark, dates[0]))
    with stopping(load.quarantine):
        load.repair(all_orders)
    for _ in range(2):
        assert rows(load.repair(all_orders), "row_no", "reason") == [(4, "unreadable")]
    assert load.position() == (1, "2024-01-02 00:00:00")
    load.run(all_orders)
    assert sorted_rows(load.read(), "row_no") == [(1,), (2,), (3,), (5,)]
    assert rows(load.quarantine.read(), "row_no") == [(4,)]


def test_null_date_rows_load_once_while_watermark_is_unset(spark, tmp_path):
    dates = [None, None, "2024-01-01", None]
    load = WatermarkLoad(spark, str(tmp_path), ORDERS)
    for row_count in (1, 3, 4):
        load.run(create_orders_with_dates(spark, *dates[:row_count]))
    assert sorted_rows(load.read(), "row_no", "load_run") == [(1, 1), (2, 2), (3, 2)]


def test_null_date_rows_load_once_without_row_numbers(spark, tmp_path):
    events = [("e1", "c", None), ("e1", "c", None), ("e2", "c", "2024-01-01")]
    load = WatermarkLoad(spark, str(tmp_path), EVENTS)
    for row_count in (1, 3):
        load.run(raw(spark, EVENTS, events[:row_count]))
    assert sorted_rows(load.read(), "event_id", "load_run") == [
        ("e1", 1),
        ("e1", 2),
        ("e2", 2),
    ]


def test_late_arriving_first_row_replaces_existing_customer(spark, tmp_path):
    versions = raw(
        spark, CUSTOMERS, [(None, None, None, None, plan) for plan in ("pro", "b", "c")]
    )
    dimension = CustomerDimensionMerge(spark, str(tmp_path))
    dimension.apply(versions.where("row_no = 2"), 1)
    with stopping(dimension.table):
        dimension.apply(versions.where("row_no = 1"), 2)
    assert rows(dimension.read(), "plan", "is_pro", "first_delivery") == [
        ("b", False, 1)
    ]

    for row_no, batch_id in [(1, 2), (3, 3), (2, 1), (2, 4)]:
        dimension.apply(versions.where(F.col("row_no") == row_no), batch_id)
    assert rows(dimension.read(), "plan", "is_pro", "first_delivery") == [
        ("pro", True, 1)
    ]


def test_upserts_tolerate_reordering_replays_and_failures(spark, awkward_dir, tmp_path):
    orders = read_source(spark, awkward_dir, ORDERS)
    batches = {n: orders.where(F.col("row_no") % 3 == n) for n in range(3)}
    fact = OrderFactUpsert(spark, str(tmp_path))
    fact.apply(batches[2], 2)
    with stopping(fact.table):
        fact.apply(batches[0], 0)
    for n in (0, 1, 2):
        fact.apply(batches[n], n)

    assert_matches_sql(fact.read(), "fct_order_upsert", awkward_dir)
    valid_count = select("SELECT count(order_id) AS n FROM stg_orders", awkward_dir)[0][
        "n"
    ]
    assert fact.quarantine.read().count() == orders.count() - valid_count


def test_refresh_rewrites_only_affected_and_new_dates(spark, tmp_path):
    duplicate_order = ("o1", "c", "2024-01-03", "completed", "5")
    first_batch = [duplicate_order, ("o2", "c", "2024-01-05", "completed", "1")]
    late_batch = [duplicate_order, ("o0", "c", "2024-01-01", "failed", "9")]
    refresh = DailyMartRefresh(spark, str(tmp_path))
    refresh.apply(staged(spark, orders=first_batch), 1)
    expected_initial_df = daily_growth(staged(spark, orders=first_batch))
    assert rows(refresh.read().drop("last_delivery")) == rows(expected_initial_df)

    with stopping(refresh.mart):
        refresh.apply(staged(spark, orders=late_batch), 2)
    for _ in range(2):
        refresh.apply(staged(spark, orders=late_batch), 2)
    expected_final_df = daily_growth(staged(spark, orders=first_batch + late_batch))
    assert rows(refresh.read().drop("last_delivery")) == rows(expected_final_df)
    assert [row.last_delivery for row in refresh.read().collect()] == [
        2,
        None,
        2,
        None,
        1,
    ]
    rewritten = spark.read.parquet(refresh.mart.steps()[-1].path)
    assert sorted_rows(rewritten, "date") == [
        (date(2024, 1, day),) for day in (1, 2, 3)
    ]


def test_load_and_deliver_commands_populate_tables(
    spark, awkward_dir, tmp_path, capsys
):
    assert cli.main(["load", awkward_dir, str(tmp_path)]) == 0
    assert "Run 1 reached the watermark 2025-12-20" in capsys.readouterr().out
    assert cli.main(["deliver", awkward_dir, str(tmp_path), "1"]) == 0
    dimension = (
        CustomerDimensionMerge(spark, str(tmp_path)).read().drop("first_delivery")
    )
    assert_matches_sql(dimension, "dim_customer", awkward_dir)
    valid_count, quarantined_count = (
        AppendTable(spark, f"{tmp_path}/{prefix}_marketing_events").read().count()
        for prefix in ("stg", "quarantine")
    )
    assert (
        valid_count + quarantined_count
        == read_source(spark, awkward_dir, EVENTS).count()
        > valid_count
    )
