"""Tests for the batch job and CLI. All source data, including invalid rows, is synthetic."""

import csv
from pathlib import Path

import pytest

from meristem import cli
from meristem.operators.skew import with_group_values
from meristem.plans import batch
from meristem.plans.screening import validate_source
from meristem.quality.gate import GateFailure
from meristem.sources import folders
from meristem.sources.datasets import DATASETS, ORDERS, MissingColumnsError
from meristem.sources.tables import read_source
from tests.building import raw
from tests.comparing import rows, sorted_rows

CLEAN_CSV_LINES = {
    "customers": [
        "plan,customer_id,signup_date,acquisition_channel,country",
        "Pro,ann,2024-01-01, Organic,se",
        "basic,bob,2024-01-03,referral,NA",
    ],
    "orders": [
        "order_id,customer_id,order_date,order_status,amount,sales.note",
        'o1,ann,2024-01-02,completed,10.50,"two\nlines"',
        "o2,ann,2024-01-04,completed,4.50,",
        "o3,stranger,2024-01-04,completed,1,",
    ],
    "marketing_events": [
        "event_id,customer_id,event_date,event_type,channel,received_at",
        "e1,ann,2024-01-01,activation,email,2024-01-01T10:00:00",
        "e2,bob,2024-01-03,signup,referral,2024-01-03T10:00:00",
    ],
}


def sources(folder: Path, **more_lines: list[str]) -> str:
    folder.mkdir(exist_ok=True)
    for name, lines in CLEAN_CSV_LINES.items():
        (folder / f"{name}.csv").write_text(
            "\n".join(lines + more_lines.get(name, [])) + "\n"
        )
    return str(folder)


def read_published_tables(folder: Path) -> dict[str, list]:
    """Read the records of each published table without using Spark."""
    return {
        table.name: sorted(
            tuple(record.items())
            for file in table.glob("part-*")
            for record in csv.DictReader(file.read_text().splitlines(keepends=True))
        )
        for table in folder.iterdir()
    }


def test_strict_and_lenient_modes_publish_same_tables_for_clean_sources(
    spark, tmp_path
):
    source_dir = sources(tmp_path / "in")
    published = batch.run_strict_batch(spark, source_dir, str(tmp_path / "strict"))
    assert sorted_rows(batch.control_totals(published)) == [
        ("dim_customer", 2, 1),
        ("fct_marketing_event", 2, 1),
        ("fct_order", 3, 16),
        ("mart_channel_performance", 2, 15),
        ("mart_daily_growth", 4, 16),
        ("mart_repeat_purchase", 1, 1),
    ]
    assert (
        published["fct_order"].where("order_id = 'o1'").first()["sales.note"]
        == "two\nlines"
    )

    batch.run_batch(spark, source_dir, str(tmp_path / "lenient"))
    empty_quarantines = {f"quarantine_{name}": [] for name in CLEAN_CSV_LINES}
    assert (
        read_published_tables(tmp_path / "lenient")
        == read_published_tables(tmp_path / "strict") | empty_quarantines
    )


def test_invalid_rows_are_quarantined_with_first_failure_reason(spark, tmp_path):
    source_dir = sources(
        tmp_path / "in",
        customers=[
            "x,ann,2023-01-01,,",
            "x,,never",
            "x,,2024-01-01",
            "x,cy,,,",
            "y,cy,2024-01-02",
        ],
        orders=[
            "o1,ann,2024-01-02,refunded,10.50,",
            "o2,ann,2024-01-04,completed,-1,",
            "o4,,,,,,",
        ],
        marketing_events=[
            "e1,ann,2024-01-01,ACTIVATION,email,2024-02-01T10:00:00",
            "e2,bob,2024-01-03,signup,referral,2024-01-03T10:00:00",
            "e2,bob,2024-01-03,ad_view,referral,2024-01-03T10:00:00",
        ],
    )
    published = batch.run_batch(spark, source_dir, str(tmp_path / "out"), "parquet")
    assert sorted_rows(
        published["quarantine_customers"], "quarantine_reason", "signup_date"
    ) == [
        ("missing_customer_id", "2024-01-01"),
        ("missing_signup_date", None),
        ("repeated_customer", "2023-01-01"),
        ("unreadable_signup_date", "never"),
    ]
    assert sorted_rows(
        published["quarantine_orders"], "quarantine_reason", "order_id"
    ) == [
        ("negative_amount", "o2"),
        ("overlong_record", "o4"),
        ("superseded_order", "o1"),
    ]
    events = published["quarantine_marketing_events"]
    assert sorted_rows(events, "quarantine_reason", "event_type") == [
        ("shared_event_id", "ad_view"),
        ("shared_event_id", "signup"),
        ("surplus_copy", "ACTIVATION"),
        ("surplus_copy", "signup"),
    ]
    assert sorted_rows(published["dim_customer"], "plan") == [
        ("basic",),
        ("pro",),
        ("y",),
    ]
    assert sorted_rows(published["fct_order"], "recognized_revenue") == [
        (0,),
        (1,),
        (4.5,),
    ]
    assert rows(published["fct_marketing_event"], "event_id") == [("e1",)]


@pytest.mark.parametrize(
    ("more_lines", "check", "violations"),
    [
        (
            {"orders": ["o1,,,,free,", "o9,,,,?,"], "customers": ["x,ann,,,"]},
            "amount_readable",
            2,
        ),
        (
            {"customers": ["x,,2024-01-01,,"] * 3, "orders": ["o1,,,,1,"]},
            "customer_id_unique",
            2,
        ),
        (
            {"customers": ["x,cy,,,"], "orders": ["o9,,,,-1,"]},
            "signup_date_not_null",
            1,
        ),
        ({"orders": ["o9,,,cancelled,-0.01,"]}, "amount_non_negative", 1),
        ({"orders": ["o9,,,,1,,surplus"]}, "orders_fit_header", 1),
        ({"marketing_events": ["e9,,,,,noon"]}, "marketing_events_traceable", 1),
    ],
)
def test_strict_batch_stops_at_first_failed_check(
    spark, tmp_path, more_lines, check, violations
):
    with pytest.raises(GateFailure) as exc_info:
        batch.run_strict_batch(
            spark, sources(tmp_path / "in", **more_lines), str(tmp_path / "out")
        )
    assert (exc_info.value.check, exc_info.value.violations) == (check, violations)
    assert not (tmp_path / "out").exists()


def test_validation_shuffles_only_rows_with_duplicate_ids(spark, tmp_path, monkeypatch):
    shuffled = []

    def spy_with_group_values(duplicates_df, key, *groupings):
        shuffled.extend(sorted_rows(duplicates_df, key))
        return with_group_values(duplicates_df, key, *groupings)

    monkeypatch.setattr(
        "meristem.plans.screening.with_group_values", spy_with_group_values
    )
    ids = [(f"o{n}",) for n in range(50)] + [("o7",), (None,), (None,)]
    result = validate_source(raw(spark, ORDERS, ids), ORDERS, str(tmp_path / "work"))
    assert shuffled == [(None,), (None,), ("o7",), ("o7",)]
    assert sorted_rows(result.quarantined, "order_id") == [(None,), ("o7",)]
    assert result.kept.count() == 51


@pytest.mark.parametrize("dataset", DATASETS, ids=lambda dataset: dataset.name)
def test_skew_handling_preserves_validation_results(
    spark, request, awkward_dir, tmp_path, dataset
):
    source = read_source(spark, awkward_dir, dataset)
    baseline = validate_source(source, dataset, str(tmp_path / "ordinary"))
    request.getfixturevalue("small_keys_are_hot")
    skewed = validate_source(source, dataset, str(tmp_path / "hot"))
    assert list(map(sorted_rows, skewed)) == list(map(sorted_rows, baseline))
    assert skewed.kept.count() + skewed.quarantined.count() == source.count()
    assert skewed.quarantined.drop("quarantine_reason").exceptAll(source).isEmpty()


@pytest.mark.parametrize(
    ("job", "line_ends"),
    [(batch.run_batch, ("\r\n", "\n")), (batch.run_strict_batch, ("\n", "\r\n"))],
)
def test_all_rows_are_published_with_mixed_line_endings(
    spark, tmp_path, job, line_ends
):
    source_dir = sources(tmp_path / "in")
    for name, endings in {
        "orders": line_ends,
        "marketing_events": line_ends[::-1],
    }.items():
        suffix = (
            'completed,1,"a\r\nb"' if name == "orders" else "signup,email,2024-01-02"
        )
        records = [
            f"{n},c\rd,2024-01-02,{suffix}{endings[n >= 60] * 2}" for n in range(100)
        ]
        text = "".join([CLEAN_CSV_LINES[name][0], endings[0], *records])
        Path(source_dir, f"{name}.csv").write_bytes(text.encode())
    published = job(spark, source_dir, str(tmp_path / "out"))
    assert (
        rows(published["fct_order"], "customer_id", "`sales.note`")
        == [("c\rd", "a\r\nb")] * 100
    )
    assert rows(published["fct_marketing_event"], "customer_id") == [("c\rd",)] * 100
    assert all(
        table.isEmpty() for name, table in published.items() if "quarantine" in name
    )


@pytest.mark.parametrize("job", [batch.run_batch, batch.run_strict_batch])
def test_each_source_is_materialized_once_before_publishing(
    spark, tmp_path, monkeypatch, job
):
    written, write_new = [], folders.write_new

    def spy_write_new(table, path):
        written.append(Path(path).name)
        write_new(table, path)

    monkeypatch.setattr(folders, "write_new", spy_write_new)
    job(spark, sources(tmp_path / "in"), str(tmp_path / "out"))
    assert sorted(written) == sorted(CLEAN_CSV_LINES)


def test_reports_log_malformed_rows_or_fail_in_strict_mode(
    spark, tmp_path, capsys, caplog
):
    data_dir = sources(tmp_path)
    Path(data_dir, "orders.csv").write_text(
        f"{CLEAN_CSV_LINES['orders'][0]}\no,ann,01/02/2024,completed,8,"
    )
    revenue_command = ["metric", data_dir, "revenue_by_channel", "overall"]
    assert cli.main(revenue_command) == 0
    assert "orders: 1 unreadable rows left out" in caplog.text
    for command in ([*revenue_command, "--strict"], ["check", data_dir]):
        assert cli.main(command) == 1
        assert "orders has 1 unreadable rows" in capsys.readouterr().err
    assert (
        cli.main(["metric", data_dir, "customers_by_channel", "overall", "--strict"])
        == 0
    )
    assert cli.main([*revenue_command, "--strict", "--date-format=infer"]) == 0
    assert "|8.00 " in capsys.readouterr().out


def test_sql_command_writes_full_result(spark, tmp_path):
    command = [
        "sql",
        sources(tmp_path),
        "SELECT * FROM range(500)",
        f"--output-dir={tmp_path}/out",
    ]
    assert cli.main(command) == 0
    assert len(read_published_tables(tmp_path / "out")["result"]) == 500


def test_batch_fails_on_missing_column(spark, tmp_path):
    source_dir = sources(tmp_path / "in")
    Path(source_dir, "orders.csv").write_text(
        "order_id,customer_id,order_date,order_status\n"
    )
    with pytest.raises(MissingColumnsError, match="amount"):
        batch.run_batch(spark, source_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_missing_source_error_includes_file_name(spark, tmp_path, capsys):
    assert cli.main(["batch", str(tmp_path), str(tmp_path / "out")]) == 1
    assert "customers.csv does not exist" in capsys.readouterr().err


def test_rerun_after_failure_matches_uninterrupted_run(spark, tmp_path, monkeypatch):
    source_dir = sources(tmp_path / "in", orders=["o1,bob,2024-01-09,completed,3,"])
    batch.run_batch(spark, source_dir, str(tmp_path / "whole"))
    publish = batch.publish

    def fail_on_mart_publish(table, folder, file_format):
        if "mart" in Path(folder).name:
            raise ConnectionError("storage went away")
        return publish(table, folder, file_format)

    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(batch, "publish", fail_on_mart_publish)
        batch.run_batch(spark, source_dir, str(tmp_path / "stopped"))
    batch.run_batch(spark, source_dir, str(tmp_path / "stopped"))
    assert read_published_tables(tmp_path / "stopped") == read_published_tables(
        tmp_path / "whole"
    )


def test_failed_strict_command_exits_with_1_and_preserves_existing_output(
    spark, tmp_path, capsys
):
    output = tmp_path / "out"
    assert cli.main(["batch", sources(tmp_path / "in"), str(output), "--strict"]) == 0
    assert "mart_daily_growth" in capsys.readouterr().out
    files = sorted(output.rglob("*"))

    invalid_source_dir = sources(tmp_path / "in", orders=["o1,,,,,"])
    assert cli.main(["batch", invalid_source_dir, str(output), "--strict"]) == 1
    assert "order_id_unique" in capsys.readouterr().err
    assert sorted(output.rglob("*")) == files


def test_metric_and_ask_commands_run_on_plain_csv_sources(spark, tmp_path, capsys):
    data_dir = sources(tmp_path)
    assert (
        cli.main(
            ["metric", data_dir, "revenue_by_channel", "overall", "--channel=organic"]
        )
        == 0
    )
    assert "|15.00  |15.0 " in capsys.readouterr().out
    model_dir_arg = f"--model-dir={tmp_path / 'model'}"
    assert (
        cli.main(["ask", data_dir, "What is our activation rate?", model_dir_arg]) == 0
    )
    assert "|2      |1          |0.5 " in capsys.readouterr().out
    assert (
        cli.main(
            ["ask", data_dir, "How many customers came from referrals?", model_dir_arg]
        )
        == 0
    )
    assert (
        "customers_by_channel, grouped by overall, for referral"
        in capsys.readouterr().out
    )
    assert cli.main(["metric", data_dir, "revenue_by_channel", "signup_month"]) == 1
    assert "unsupported_grouping" in capsys.readouterr().err


def test_queries_are_listed_and_published_by_name(spark, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert "cohort_retention" in capsys.readouterr().out
    output = tmp_path / "out"
    assert (
        cli.main(
            ["query", "events_by_type", sources(tmp_path), f"--output-dir={output}"]
        )
        == 0
    )
    assert len(read_published_tables(output)["events_by_type"]) == 2


def test_query_options_are_described_parsed_and_validated(spark, tmp_path, capsys):
    assert cli.main(["describe", "paying_spells"]) == 0
    assert "max_gap_days" in capsys.readouterr().out
    output = tmp_path / "out"
    command = ["query", "paying_spells", sources(tmp_path), f"--output-dir={output}"]
    assert cli.main([*command, "--set", "max_gap_days=1"]) == 0
    assert len(read_published_tables(output)["paying_spells"]) == 3
    for setting in ("max_gap_days=soon", "data_dir=elsewhere"):
        assert cli.main([*command, "--set", setting]) == 1
        assert "max_gap_days" in capsys.readouterr().err


def test_checks_and_sql_run_on_plain_csv_sources(spark, tmp_path, capsys):
    data_dir = sources(tmp_path, orders=["o9,bob,2024-01-05,cancelled,-3,"])
    assert cli.main(["check", data_dir]) == 1
    assert "amount_non_negative failed for 1 rows" in capsys.readouterr().err
    assert cli.main(["query", "check_non_negative", data_dir]) == 0
    assert "|o9 " in capsys.readouterr().out
    assert cli.main(["sql", data_dir, "SELECT sum(amount) FROM stg_orders"]) == 0
    assert "|13.00 " in capsys.readouterr().out


@pytest.mark.parametrize("name", ["customer_plan_history", "late_arrival_profile"])
def test_arrival_time_queries_report_missing_received_at(spark, tmp_path, capsys, name):
    assert cli.main(["query", name, sources(tmp_path)]) == 1
    assert "needs sources with received_at" in capsys.readouterr().err
