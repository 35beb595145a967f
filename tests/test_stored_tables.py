"""Tests for append-only tables, keyed tables and scratch directories."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from meristem.sources import folders
from meristem.sources.stored import AppendTable, KeyedTable
from tests.comparing import capture_explain, sorted_rows


def create_key_value_df(spark, *pairs):
    values_sql = ", ".join(
        f"({key!r}, {n})".replace("None", "STRING(NULL)") for key, n in pairs
    )
    return spark.sql(f"SELECT * FROM VALUES {values_sql} AS pairs (key, n)")


def test_append_is_idempotent_per_label(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    for label, n in [("first", 1), ("second", 2), ("first", 3)]:
        table.append(create_key_value_df(spark, ("a", n)), label)
    assert sorted_rows(table.read()) == [("a", 1), ("a", 2)]
    assert sorted_rows(table.added("second")) == [("a", 2)]
    assert sorted_rows(table.before("second", table.read())) == [("a", 1)]
    assert table.before("first", table.read()).isEmpty()


def test_upsert_replaces_all_rows_with_matching_keys(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(
        create_key_value_df(spark, ("a", 1), ("a", 2), ("b", 3), (None, 4)), "one"
    )
    table.upsert(create_key_value_df(spark, ("a", 5), (None, 6)), "two")
    table.upsert(create_key_value_df(spark, (None, 7), (None, 8)), "three")
    assert sorted_rows(table.read()) == [(None, 7), (None, 8), ("a", 5), ("b", 3)]


def test_upsert_supports_schema_evolution(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(create_key_value_df(spark, ("a", 1)), "one")
    table.upsert(
        create_key_value_df(spark, ("b", 2)).withColumn("note", F.lit("kept")), "two"
    )
    table.upsert(create_key_value_df(spark, ("c", 3)), "three")
    reopened = KeyedTable(spark, str(tmp_path), ["key"])
    assert sorted_rows(reopened.read()) == [
        ("a", 1, None),
        ("b", 2, "kept"),
        ("c", 3, None),
    ]


def test_append_preserves_column_missing_from_latest_batch(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    table.append(
        create_key_value_df(spark, ("a", 1)).withColumn("note", F.lit("kept")), "one"
    )
    table.append(create_key_value_df(spark, ("b", 2)), "two")
    assert sorted_rows(table.read()) == [("a", 1, "kept"), ("b", 2, None)]


def test_small_merge_avoids_shuffle_and_full_table_scan(
    spark, configure, monkeypatch, tmp_path
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(
        create_key_value_df(spark, ("a", 1), ("b", 2), ("c", 3), ("d", 4), (None, 5)),
        "one",
    )
    batch_df = create_key_value_df(spark, ("b", 0), ("d", 0), (None, 0))
    plan = capture_explain(table.matching(batch_df))
    assert "hashpartitioning(key" not in plan and "BroadcastHashJoin" in plan
    assert "GreaterThanOrEqual(key,b)" in plan

    table.upsert(create_key_value_df(spark, ("b", 6), ("c", 7)), "two")
    monkeypatch.setattr("meristem.sources.stored.MAX_BROADCAST_BYTES", 100)
    assert "Broadcast" not in capture_explain(table.matching(batch_df))
    assert sorted_rows(table.matching(batch_df)) == [(None, 5), ("b", 6), ("d", 4)]


def test_read_does_not_shuffle_unchanged_rows(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.upsert(spark.range(1_000, numPartitions=1), "one")
    table.upsert(spark.range(0, 1_000, 100), "two")
    key_partitions = sorted_rows(
        table.read().withColumn("task", F.spark_partition_id())
    )
    assert [key for key, _ in key_partitions] == list(range(1_000))
    assert len({partition_id for key, partition_id in key_partitions if key % 100}) == 1


def test_merge_above_broadcast_limit_filters_rows_before_join(
    spark, monkeypatch, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    batch_df = spark.range(0, 20_000, 200)
    table.upsert(spark.range(20_000), "one")
    original_join, join_input_counts = table._join, []

    def spy_join(stored_df, *args):
        join_input_counts.append(stored_df.count())
        return original_join(stored_df, *args)

    monkeypatch.setattr(table, "_join", spy_join)
    monkeypatch.setattr("meristem.sources.stored.MAX_BROADCAST_BYTES", 3_200)
    assert sorted_rows(table.matching(batch_df)) == sorted_rows(batch_df)
    assert max(join_input_counts) < 200


def test_upserts_with_and_without_replaces_predicate_can_be_mixed(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(create_key_value_df(spark, ("a", 1), ("b", 2), (None, 3)), "one")
    table.upsert(
        create_key_value_df(spark, ("a", 4), ("a", 5), ("c", 6)),
        "two",
        replaces=F.col("n") == 4,
    )
    table.upsert(create_key_value_df(spark, (None, 7)), "three")
    table.upsert(
        create_key_value_df(spark, ("c", 8), ("d", 9)),
        "four",
        replaces=F.col("key") == "c",
    )
    expected = [(None, 7), ("a", 4), ("a", 5), ("b", 2), ("c", 8), ("d", 9)]
    assert sorted_rows(table.read()) == expected
    assert (
        sorted_rows(table.matching(create_key_value_df(spark, *expected))) == expected
    )
    assert sorted_rows(table.written("four")) == expected[-2:]


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.upsert(spark.range(2), "one")
    failing_df = spark.range(8, numPartitions=8).where(
        F.assert_true(F.col("id") < 7).isNull()
    )
    with pytest.raises(SparkRuntimeException):
        table.upsert(failing_df, "two")
    assert table.read().count() == 2
    table.upsert(spark.range(8), "two")
    assert KeyedTable(spark, str(tmp_path), ["id"]).read().count() == 8


def test_totals_are_correct_after_compaction_and_replay(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_parts=2)
    for batch_id in (0, 1, 2, 3, 3, 4):
        table.accumulate(
            create_key_value_df(spark, (None, 1), (f"k{batch_id % 2}", 10)),
            f"step_{batch_id}",
        )
    assert sorted_rows(table.read()) == [(None, 5), ("k0", 30), ("k1", 20)]
    assert [commit.is_whole for commit in table.steps()] == [True, False, False] * 2 + [
        True
    ]
    assert table.superseded() == [commit.path for commit in table.steps()[:-1]]
    assert not any(
        path in file
        for path in table.superseded()
        for file in table.read().inputFiles()
    )


def test_reading_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nothing has been stored"):
        AppendTable(spark, str(tmp_path / "absent")).read()


def test_working_folder_is_created_under_checkpoint_dir_and_cleaned_up(spark):
    with folders.working_folder(spark, "trial") as work_dir:
        assert work_dir.startswith(spark.conf.get("spark.checkpoint.dir"))
        assert folders.save(spark.range(3), f"{work_dir}/numbers").count() == 3
    assert not Path(work_dir).exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "trial")
