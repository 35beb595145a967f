"""Tests comparing the incremental batch job with full runs. The input batches are synthetic."""

from pathlib import Path

import pytest

from meristem import cli
from meristem.actions import run_concurrently
from meristem.plans.batch import run_batch
from meristem.plans.incremental_batch import DAILY, IncrementalBatch
from meristem.sources.datasets import DATASETS, MissingColumnsError
from tests.comparing import sorted_rows
from tests.stopping import stopping

FIRST_BATCH = (
    [
        "ann,2024-01-01,organic,se,pro",
        "bob,2024-02-01,referral,se,",
        "eve,2023-12-01,email,,",
    ],
    [
        "o1,ann,2024-01-02,completed,10",
        "o2,late,2024-01-05,completed,7",
        "o3,eve,,completed,1",
    ],
    ["e1,ann,2024-01-01,activation,email", "e2,bob,2024-03-09, Ad_View,email"],
)
# Covers a late-arriving customer, a duplicate customer, an order whose customer and date change,
# and an event ID collision that removes the trailing dates from the date spine.
SECOND_BATCH = (
    ["late,2024-01-03,organic,,", "ann,2022-01-01,email,,", "bad,someday,,,"],
    ["o1,bob,2024-02-02,completed,12", "o3,eve,,completed,-1"],
    ["e1,ann,2024-01-01,ACTIVATION,email", "e2,ann,2024-01-04,signup,email"],
)


def deliver(folder: Path, *batches) -> str:
    folder.mkdir()
    for dataset, *parts in zip(DATASETS, *batches):
        lines = sum(parts, [",".join(dataset.required)])
        (folder / f"{dataset.name}.csv").write_bytes(
            "\r\n".join(lines).encode() + b"\n"
        )
    return str(folder)


def collect_tables(spark, tables) -> dict[str, list]:
    return dict(zip(tables, run_concurrently(spark, sorted_rows, tables.values())))


def test_incremental_batches_match_full_run_after_failure_and_retry(spark, tmp_path):
    first_dir = deliver(tmp_path / "1", FIRST_BATCH)
    second_dir = deliver(tmp_path / "2", SECOND_BATCH)
    job = IncrementalBatch(spark, str(tmp_path / "store"))
    job.apply(first_dir, 1)
    after_first = collect_tables(spark, job.read())
    with stopping(job.marts[DAILY]):
        job.apply(second_dir, 2)
    assert collect_tables(spark, job.read()) == after_first

    assert cli.main(["increment", second_dir, job.folder, "2"]) == 0
    files = sorted(Path(job.folder).rglob("*"))
    job.apply(first_dir, 1)
    assert sorted(Path(job.folder).rglob("*")) == files
    full_run = run_batch(
        spark,
        deliver(tmp_path / "all", FIRST_BATCH, SECOND_BATCH),
        f"{tmp_path}/out",
        "parquet",
    )
    after_second = collect_tables(spark, job.read())
    assert after_second == collect_tables(spark, full_run)
    assert len(after_second[DAILY]) < len(after_first[DAILY])


def test_batch_with_missing_column_writes_no_output(spark, tmp_path):
    batch_dir = deliver(tmp_path / "1", FIRST_BATCH)
    Path(batch_dir, "orders.csv").write_text("order_id,customer_id\n")
    with pytest.raises(MissingColumnsError, match="amount"):
        IncrementalBatch(spark, str(tmp_path / "store")).apply(batch_dir, 1)
    assert not (tmp_path / "store").exists()
