"""Test the generic operators against pure Python implementations and standard Spark joins."""

import random
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from meristem.operators import skew
from meristem.operators.calendar import day_range, fill_gaps, interval, on_days
from meristem.operators.frequent import frequent_values
from meristem.operators.ranking import count_below
from meristem.operators.sieve import MAX_BLOOM_FILTER_BYTES, BloomFilter
from meristem.operators.skew import (
    Grouping,
    broadcast_or_salted_join,
    salted_join,
    with_group_values,
)
from meristem.operators.spells import merge_intervals
from meristem.operators.timelines import ordered_days
from meristem.sources.folders import save
from tests.comparing import capture_explain, sorted_rows

SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def lopsided_facts(spark, small_keys_are_hot):
    """Return a skewed fact table: a third of the rows have key 7 and a third have a null key."""
    key = F.expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END")
    return spark.range(3_000, numPartitions=16).select(
        key.alias("key"), F.lit("same").alias("row")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(spark, lopsided_facts, how):
    lookup = spark.createDataFrame(
        [(7, "a"), (7, "b"), (4, "c"), (None, "d")], "key INT, v STRING"
    )
    joined = salted_join(lopsided_facts, lookup, ["key"], how)
    assert sorted_rows(joined) == sorted_rows(lopsided_facts.join(lookup, ["key"], how))


def test_salted_join_distributes_duplicate_rows_and_null_keys(
    spark, configure, lopsided_facts
):
    configure(SHUFFLE_JOIN_CONF)
    lookup = spark.range(500).groupBy(F.col("id").alias("key")).count()
    joined = salted_join(lopsided_facts, lookup, ["key"], "left")
    row_counts = (
        joined.withColumn("task", F.spark_partition_id()).groupBy("key", "task").count()
    )
    assert row_counts.agg(F.max("count")).first()[0] < 400


def test_salted_join_distributes_hot_key_from_single_input_partition(
    spark, configure, small_keys_are_hot
):
    configure(SHUFFLE_JOIN_CONF)
    facts = spark.range(1_000, numPartitions=1).withColumn("key", F.expr("id DIV 1000"))
    joined = salted_join(facts, spark.range(5).toDF("key"), ["key"], salt_by=["id"])
    row_counts = (
        joined.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    total_rows, max_partition_rows = row_counts.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert total_rows == 1_000
    assert max_partition_rows < 250


@pytest.mark.parametrize(
    ("row_count", "key", "partitions", "hot_keys"),
    [
        (450_000, "IF(id % 3 = 0, id, -1 - (id DIV 3) % 1500)", 2_000, 1_500),
        (3_000_000, "IF(id % 15000 = 0, -1, id)", 40_000, 1),
    ],
)
def test_all_hot_keys_are_salted(
    spark, configure, monkeypatch, row_count, key, partitions, hot_keys
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 50)
    configure({"spark.sql.shuffle.partitions": str(partitions)})
    facts = spark.range(row_count).select(F.expr(key).alias("key"))
    hot_key_rows = facts.where(skew._salt_buckets_per_key(facts, ["key"]) > 1)
    assert set(hot_key_rows.toArrow()["key"].to_pylist()) == set(range(-hot_keys, 0))


def test_salted_join_rejects_join_types_that_would_duplicate_lookup_rows(spark):
    with pytest.raises(ValueError, match="full"):
        salted_join(spark.range(1), spark.range(1), ["id"], "full")


@pytest.mark.parametrize(("limit", "is_broadcast"), [(9, False), (10, True)])
def test_summary_is_broadcast_only_within_row_limit(
    spark, configure, monkeypatch, lopsided_facts, limit, is_broadcast
):
    monkeypatch.setattr("meristem.operators.skew.MAX_BROADCAST_ROWS", limit)
    configure(SHUFFLE_JOIN_CONF)
    summary = spark.range(10).toDF("key")
    joined = broadcast_or_salted_join(lopsided_facts, summary, ["key"])
    assert ("BroadcastHashJoin" in capture_explain(joined)) == is_broadcast
    assert sorted_rows(joined) == sorted_rows(lopsided_facts.join(summary, ["key"]))


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_group_values_match_window_aggregate_without_partition_skew(
    configure, monkeypatch, lopsided_facts, broadcast_rows
):
    monkeypatch.setattr("meristem.operators.skew.MAX_BROADCAST_ROWS", broadcast_rows)
    configure(SHUFFLE_JOIN_CONF)
    facts = lopsided_facts.withColumn("kind", F.when(F.col("key") > 100, "large"))
    actual = with_group_values(
        facts, "key", Grouping({"n": F.count("*")}, also_by=["kind"])
    )
    expected = facts.withColumn(
        "n", F.count("*").over(Window.partitionBy("key", "kind"))
    )
    assert sorted_rows(actual) == sorted_rows(expected)
    row_counts = (
        actual.withColumn("task", F.spark_partition_id())
        .groupBy("key", "n", "task")
        .count()
    )
    assert row_counts.agg(F.max("count")).first()[0] < 400


def test_frequent_values_are_merged_over_many_partitions(spark):
    numbers = spark.range(200_000, numPartitions=600)
    heavy_hitters = frequent_values(
        numbers, F.expr("IF(id % 100 = 0, -1, id)"), min_share=0.002
    )
    [(value, estimate, total)] = heavy_hitters.collect()
    assert (value, total) == (-1, 200_000)
    assert 2_000 <= estimate <= 2_044


def test_count_below_ranks_exactly_across_signs_and_magnitudes(spark):
    rng = random.Random(5)
    values = [
        Decimal(rng.randint(-(10**n), 10**n)) / 100
        for n in (1, 4, 25)
        for _ in range(150)
    ]
    values += [Decimal(10**24) + Decimal(cents) / 100 for cents in range(5)]
    df = spark.createDataFrame([(value,) for value in values], "value DECIMAL(28,2)")
    assert sorted_rows(count_below(df, "value")) == [
        (
            value,
            values.count(value),
            sum(other < value for other in values),
            len(values),
        )
        for value in sorted(set(values))
    ]


def test_fill_gaps_adds_missing_months_per_group(spark):
    series = spark.createDataFrame(
        [
            ("a", date(2024, 11, 1), 1),
            ("a", date(2025, 2, 1), 2),
            (None, date(2024, 1, 1), 3),
        ],
        "name STRING, month DATE, n INT",
    )
    assert sorted_rows(fill_gaps(series, "month", interval(months=1), by=["name"])) == [
        (None, date(2024, 1, 1), 3),
        ("a", date(2024, 11, 1), 1),
        ("a", date(2024, 12, 1), None),
        ("a", date(2025, 1, 1), None),
        ("a", date(2025, 2, 1), 2),
    ]


@pytest.mark.parametrize("count", [0, 1, 5, 200, 366])
def test_date_filter_returns_exactly_the_requested_dates(spark, count):
    start, end = date(2024, 1, 1), date(2024, 12, 31)
    days = sorted(
        start + timedelta(days=n) for n in random.Random(7).sample(range(366), count)
    )
    filtered = day_range(spark, start, end).where(on_days("date", days))
    assert sorted_rows(filtered) == [(day,) for day in days]


def test_date_filter_pushes_down_disjoint_ranges(spark, configure, tmp_path):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    stored = save(
        day_range(spark, date(2024, 1, 1), date(2024, 12, 31)), str(tmp_path / "days")
    )
    days = [date(2024, 1, 5), *(date(2024, 12, day) for day in range(1, 32))]
    plan = capture_explain(stored.where(on_days("date", days)))
    assert (
        "LessThanOrEqual(date,2024-01-05)),And(GreaterThanOrEqual(date,2024-12-01)"
        in plan
    )


def test_ordered_days_returns_rank_with_previous_and_next_dates(spark):
    first, second = date(2024, 1, 1), date(2024, 3, 1)
    records = [
        ("a", second),
        ("a", first),
        ("a", second),
        ("a", None),
        ("b", None),
        (None, first),
    ]
    df = spark.createDataFrame(records, ["key", "day"])
    assert sorted_rows(ordered_days(df, ["key"], "day")) == [
        (None, first, 1, None, None),
        ("a", first, 1, None, second),
        ("a", second, 2, first, None),
    ]


def test_nested_interval_does_not_truncate_merged_interval(spark):
    day_bounds = [(1, 20), (2, 3), (22, 22), (25, 26)]
    intervals = [
        ("k", date(2024, 1, start), date(2024, 1, end)) for start, end in day_bounds
    ]
    merged = merge_intervals(
        spark.createDataFrame(intervals, ["key", "first_day", "last_day"]), "key", 2
    )
    assert sorted_rows(merged) == [
        ("k", 1, date(2024, 1, 1), date(2024, 1, 22)),
        ("k", 2, date(2024, 1, 25), date(2024, 1, 26)),
    ]


@pytest.mark.parametrize(
    ("max_bytes", "most"), [(1, 1_001), (500, 200), (MAX_BLOOM_FILTER_BYTES, 101)]
)
def test_bloom_filter_has_no_false_negatives_and_preserves_all_rows(
    spark, max_bytes, most
):
    facts = spark.range(1_001).select(F.nullif("id", F.lit(1_000)).alias("key"))
    keys = facts.where("key % 10 = 0 OR key IS NULL").select(F.col("key").cast("int"))
    bloom = BloomFilter(keys, max_bytes)
    candidates = bloom.candidates(facts, ["key"])
    unmatched = bloom.others(facts, ["key"])
    assert set(sorted_rows(keys)) <= set(sorted_rows(candidates))
    assert candidates.count() <= most
    assert sorted_rows(candidates.union(unmatched)) == sorted_rows(facts)
