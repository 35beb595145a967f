"""Tests that streaming results match batch results across micro-batch splits and restarts."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from meristem import cli
from meristem.models.warehouse import Warehouse
from meristem.sources.datasets import DATASETS, EVENTS, ORDERS, MissingColumnsError
from meristem.sources.tables import stream_source
from meristem.streaming import events, growth, orders
from tests.comparing import assert_matches_sql, rows, select, sorted_rows
from tests.running import run_cases_concurrently
from tests.stopping import stopping

# Result name -> (job class, source datasets, table after whose write a failure is injected).
JOBS = {
    "stream_daily_growth": (growth.DailyGrowth, DATASETS, "table"),
    "stream_daily_activations": (growth.DailyActivations, [EVENTS], "counted"),
    "stream_event_dedup": (events.EventDeduplication, [EVENTS], "table"),
    "stream_weekly_reach": (events.ChannelReach, [EVENTS], "visits"),
    "stream_engagement_spells": (events.EngagementSessions, [EVENTS], "spells"),
    "fct_marketing_event": (events.EventFactLoad, [EVENTS], "quarantine"),
    "stream_channel_revenue": (orders.ChannelRevenue, [ORDERS], "revenue"),
    "stream_customer_purchases": (orders.CustomerPurchases, [ORDERS], "table"),
    "stream_orders_after_activation": (
        orders.OrdersAfterActivation,
        [ORDERS, EVENTS],
        "purchases",
    ),
    "stream_quality_monitor": (orders.OrderQualityMonitor, [ORDERS], "accepted"),
}


class StreamReplayer:
    """Replays source data to a job in three shuffled batches, restarting the job for each run."""

    def __init__(self, spark, name: str, data_dir: str, work_dir: Path):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = work_dir
        self.kind, self.datasets, self.stop_at = JOBS[name]

    def deliver(self, batch_index: int, datasets=None) -> None:
        for dataset in datasets or self.datasets:
            table = pq.read_table(f"{self.data_dir}/{dataset.raw_table}.parquet")
            indices = random.Random(3).sample(range(len(table)), len(table))
            target_dir = self.folder / "in" / f"{dataset.raw_table}.parquet"
            target_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                table.take(indices[batch_index::3]),
                target_dir / f"{batch_index}.parquet",
            )

    def new_job(self):
        warehouse = Warehouse(self.spark, self.data_dir)
        static_inputs = {
            orders.ChannelRevenue: [warehouse.dimension],
            orders.OrderQualityMonitor: [warehouse.customers],
        }
        return self.kind(
            self.spark, str(self.folder / "job"), *static_inputs.get(self.kind, [])
        )

    def run(self, job=None, **options):
        job = job or self.new_job()
        input_dir = str(self.folder / "in")
        job.catch_up(
            *(stream_source(self.spark, input_dir, d, **options) for d in self.datasets)
        )
        return job

    def run_with_a_stop(self):
        self.deliver(0)
        self.run()
        self.deliver(1)
        job = self.new_job()
        with stopping(getattr(job, self.stop_at), after_write=True):
            self.run(job)
        self.deliver(2)
        self.run()
        return self.run()


@pytest.fixture(scope="module")
def resumed(request, spark, awkward_dir, tmp_path_factory):
    """Run each job over three batches, resuming after a failure injected between two writes."""
    base_dir = tmp_path_factory.mktemp("resumed")

    def replay_with_failure(session, name):
        return StreamReplayer(
            session, name, awkward_dir, base_dir / name
        ).run_with_a_stop()

    return run_cases_concurrently(request, spark, replay_with_failure)


@pytest.fixture(scope="module")
def fed_in_turn(request, spark, awkward_dir, tmp_path_factory):
    """Run each job, ingesting one complete source at a time."""
    base_dir = tmp_path_factory.mktemp("in_turn")

    def replay_by_source(session, name, direction):
        replayer = StreamReplayer(
            session, name, awkward_dir, base_dir / f"{name}{direction}"
        )
        for dataset in replayer.datasets[::direction]:
            for batch_index in range(3):
                replayer.deliver(batch_index, [dataset])
            job = replayer.run()
        return job

    return run_cases_concurrently(request, spark, replay_by_source)


@pytest.mark.parametrize(
    ("job_name", "has_state"),
    [("stream_event_dedup", False), ("stream_customer_purchases", True)],
)
def test_backlog_is_processed_in_bounded_batches(
    spark, awkward_dir, tmp_path, job_name, has_state
):
    replayer = StreamReplayer(spark, job_name, awkward_dir, tmp_path)
    for batch_index in range(3):
        replayer.deliver(batch_index)
    job = replayer.run(max_batch_bytes=1)
    assert len(job.table.steps()) == 3
    assert_matches_sql(job.read(), job_name, awkward_dir)
    assert any(tmp_path.rglob("*.changelog")) == has_state, "state is kept in RocksDB"
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


@pytest.mark.parametrize("name", ["stream_quality_monitor"])
def test_every_order_is_accepted_or_quarantined(resumed, awkward_dir, name):
    job = resumed(name)
    raw_df = Warehouse(job.spark, awkward_dir).raw(ORDERS)
    routed_df = (
        job.accepted.read()
        .select("row_no")
        .union(job.quarantine.read().select("row_no"))
    )
    assert sorted_rows(routed_df) == sorted_rows(raw_df, "row_no")
    assert job.quarantine.read().drop("outcome").exceptAll(raw_df).isEmpty()


@pytest.mark.parametrize("name", ["stream_daily_activations"])
def test_late_activations_are_written_to_side_table(resumed, awkward_dir, name):
    job = resumed(name)
    late_count = select(
        "SELECT sum(late_rows) AS n FROM stream_daily_activations", awkward_dir
    )[0]["n"]
    assert job.late.read().count() == late_count > 0


def test_stream_missing_required_column_is_rejected(spark, awkward_dir, tmp_path):
    replayer = StreamReplayer(spark, "stream_channel_revenue", awkward_dir, tmp_path)
    replayer.deliver(0)
    orders_dir = tmp_path / "in" / "raw_orders.parquet"
    os.utime(orders_dir / "0.parquet", (1e9, 1e9))
    pq.write_table(
        pq.read_table(orders_dir).drop_columns("amount"), orders_dir / "1.parquet"
    )
    with pytest.raises(MissingColumnsError, match="amount"):
        replayer.run()
    assert not (tmp_path / "job").exists()


def deliver_files_with_missing_column(
    replayer: StreamReplayer, column: str, affected_batches: set[int]
) -> None:
    """Write three order files, oldest first, dropping `column` from those in `affected_batches`."""
    for batch_index in range(3):
        replayer.deliver(batch_index)
        file = replayer.folder / "in" / "raw_orders.parquet" / f"{batch_index}.parquet"
        if batch_index in affected_batches:
            pq.write_table(pq.read_table(file).drop_columns(column), file)
        os.utime(file, (1e9 + batch_index, 1e9 + batch_index))


@pytest.mark.parametrize("column", ["amount", "order_status"])
def test_middle_file_missing_required_column_is_rejected(
    spark, awkward_dir, tmp_path, column
):
    replayer = StreamReplayer(spark, "stream_channel_revenue", awkward_dir, tmp_path)
    deliver_files_with_missing_column(replayer, column, {1})
    job = replayer.new_job()
    with pytest.raises(MissingColumnsError, match=f"{column} in .*/1.parquet"):
        replayer.run(job)
    assert not job.revenue.steps()
    replayer.deliver(1)
    assert_matches_sql(replayer.run(job).read(), "stream_channel_revenue", awkward_dir)


def test_later_file_missing_required_column_is_rejected(spark, awkward_dir, tmp_path):
    replayer = StreamReplayer(spark, "stream_customer_purchases", awkward_dir, tmp_path)
    replayer.deliver(0)
    job = replayer.new_job()
    stream = stream_source(spark, str(tmp_path / "in"), ORDERS)
    deliver_files_with_missing_column(replayer, "amount", {2})
    with pytest.raises(MissingColumnsError, match="amount in .*/2.parquet"):
        job.catch_up(stream)
    assert not job.table.steps()


def test_optional_column_only_in_middle_file_is_preserved(spark, awkward_dir, tmp_path):
    replayer = StreamReplayer(spark, "stream_quality_monitor", awkward_dir, tmp_path)
    deliver_files_with_missing_column(replayer, "row_no", {0, 2})
    job = replayer.run()
    routed_df = (
        job.accepted.read()
        .select("row_no")
        .union(job.quarantine.read().select("row_no"))
    )
    middle_file_df = spark.read.parquet(f"{tmp_path}/in/raw_orders.parquet/1.parquet")
    assert sorted_rows(routed_df.dropna()) == sorted_rows(middle_file_df, "row_no")


def test_micro_batches_do_not_rescan_raw_customers(spark, awkward_dir, tmp_path):
    revenue_job = StreamReplayer(
        spark, "stream_channel_revenue", awkward_dir, tmp_path
    ).new_job()
    monitor_job = StreamReplayer(
        spark, "stream_quality_monitor", awkward_dir, tmp_path
    ).new_job()
    files = [*revenue_job.dimension.inputFiles(), *monitor_job.known.inputFiles()]
    assert files and not any("raw_customers" in file for file in files)


def test_load_events_handles_mixed_line_endings_and_special_filenames(spark, tmp_path):
    input_dir = tmp_path / "in box"
    header = ",".join(reversed(EVENTS.required))
    input_dir.mkdir()
    for filename, newlines in {
        "a [1].csv": ("\r\n", "\n"),
        "b%20.csv": ("\n", "\r\n"),
    }.items():
        records = [
            f',signup,2024-01-01,"a\r\nb",c\rd{newlines[n >= 60] * 2}'
            for n in range(100)
        ]
        (input_dir / filename).write_bytes(
            "".join([header, newlines[0], *records]).encode()
        )
    assert (
        cli.main(
            ["load-events", str(input_dir), f"{tmp_path}/store", f"--header={header}"]
        )
        == 0
    )
    fact_df = events.EventFactLoad(spark, f"{tmp_path}/store").read()
    assert rows(fact_df, "customer_id", "event_id") == [("a\r\nb", "c\rd")] * 200


def test_load_events_ingests_each_csv_file_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "store")
    input_dir.mkdir()
    header = ",".join([*EVENTS.required, "received_at"])
    # The malformed date is synthetic test data.
    lines = [
        "e1,NA,2024-01-01, Signup,,2024-03-01 10:00:00",
        "e2,c,01/02/2024,,,2024-03-01T10:00:00",
    ]
    for filename in ("a.csv", "b.csv", None):
        if filename:
            (input_dir / filename).write_text("\n".join([header, *lines]))
        if filename == "b.csv":
            os.utime(input_dir / filename, (1e9, 1e9))
        assert cli.main(["load-events", str(input_dir), output_dir]) == 0
    job = events.EventFactLoad(spark, output_dir)
    assert (
        rows(job.read(), "event_id", "customer_id", "is_signup")
        == [("e1", None, True)] * 2
    )
    assert rows(job.quarantine.read(), "event_date") == [("01/02/2024",)] * 2


def test_load_events_validates_and_applies_custom_header(spark, tmp_path, capsys):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "store")
    input_dir.mkdir()
    header = ",".join(reversed(EVENTS.required))
    (input_dir / "a.csv").write_text(f"{header}\nEmail,activation,2024-01-01,c,e1\n")
    assert (
        cli.main(
            ["load-events", str(input_dir), output_dir, "--header=event_id,channel"]
        )
        == 1
    )
    assert "lacks the columns customer_id" in capsys.readouterr().err
    assert (
        cli.main(["load-events", str(input_dir), output_dir, f"--header={header}"]) == 0
    )
    fact_df = events.EventFactLoad(spark, output_dir).read()
    assert rows(fact_df, "event_id", "channel", "is_activation") == [
        ("e1", "email", True)
    ]
