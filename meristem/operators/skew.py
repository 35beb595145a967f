"""Skew-aware joins and window aggregates for data that cannot be pre-aggregated.

These operators are eager: each call runs a job that scans the keys once to detect hot keys,
including null. Only hot keys get special handling, so data without skew uses a plain join or
window. Skew handling never drops rows.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meristem.actions import get_shuffle_partitions
from meristem.functions.columns import as_column
from meristem.operators.frequent import SMALLEST_SHARE, frequent_values
from meristem.sources.folders import materialize

# A key is hot if it has more rows than this and would fill half an average shuffle partition.
HOT_KEY_ROWS = 50_000
# A table is broadcast only after a count confirms that it has at most this many rows.
MAX_BROADCAST_ROWS = 10_000

# Salt buckets are hash partitioned, so they only spread evenly if there are enough of them.
_MIN_SLICES, _SLICES_PER_SHARE = 64, 4
_FACT_SIDE_JOINS = ("inner", "left", "left_semi", "left_anti")


class Grouping(NamedTuple):
    """Named aggregates grouped by a key and, optionally, additional columns."""

    aggregates: Mapping[str, Column]
    also_by: Sequence[str] = ()


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``fact_df.join(lookup_df, keys, how)``, salting hot keys to spread them over tasks.

    Only fact rows with hot keys are salted, and only their lookup rows are replicated. AQE skew
    join handling is no substitute, as it does not apply when the lookup side is an aggregate.

    The salt is a hash of the ``salt_by`` columns, which distinguish rows within a key, plus the
    input partition id, which also separates identical rows. Unlike a random salt, it is
    deterministic across task retries.
    """
    if how not in _FACT_SIDE_JOINS:
        raise ValueError(f"how must be one of {_FACT_SIDE_JOINS}, not {how!r}")
    num_buckets = _salt_buckets_per_key(fact_df, keys)
    if num_buckets is None:
        return fact_df.join(lookup_df, list(keys), how)
    salt = F.spark_partition_id() + F.hash(F.lit(0), *map(as_column, salt_by)).cast(
        "long"
    )
    salted_df = fact_df.withColumn("_salt", F.pmod(salt, num_buckets).cast("int"))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def broadcast_or_salted_join(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table that is expected, but not guaranteed, to be small.

    The lookup table is materialized and counted. If it is small it is broadcast, so ``fact_df`` is
    read once and never shuffled. Otherwise this falls back to :func:`salted_join`.
    """
    materialized_df = materialize(lookup_df, "lookup")
    if materialized_df.count() <= MAX_BROADCAST_ROWS:
        return fact_df.join(F.broadcast(materialized_df), list(keys), how)
    return salted_join(fact_df, materialized_df, keys, how)


def with_group_values(
    df: DataFrame, key: str, *groupings: Grouping, crowding: DataFrame | None = None
) -> DataFrame:
    """Add group aggregates to each row, like a window partitioned by ``key``.

    Non-skewed keys share one shuffle for all aggregates. A window would send a hot key to a single
    task, so those rows are instead materialized, aggregated and joined back with
    :func:`broadcast_or_salted_join`. Pass ``crowding``, the subset of ``df`` that can contain hot
    keys, if that is cheaper to scan.
    """
    window_columns = {
        name: aggregate.over(Window.partitionBy(key, *map(as_column, also_by)))
        for aggregates, also_by in groupings
        for name, aggregate in aggregates.items()
    }
    num_buckets = _salt_buckets_per_key(df if crowding is None else crowding, [key])
    if num_buckets is None:
        return df.repartition(key).withColumns(window_columns)

    hot_df = joined_df = materialize(df.where(num_buckets > 1), "hot_rows")
    for aggregates, also_by in groupings:
        # A struct makes the join key null-safe, since null fields compare equal.
        group_key = F.struct(key, *map(as_column, also_by))
        agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
        agg_df = hot_df.groupBy(group_key.alias("_group")).agg(*agg_exprs)
        joined_df = broadcast_or_salted_join(
            joined_df.withColumn("_group", group_key), agg_df, ["_group"]
        ).drop("_group")
    return (
        df.where(num_buckets == 1)
        .repartition(key)
        .withColumns(window_columns)
        .unionByName(joined_df)
    )


def _salt_buckets_per_key(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return an expression for each key's salt bucket count, or None if there are no hot keys.

    Every hot key is detected, and there are at most a few per shuffle partition.
    """
    # The lookup side uses this expression too. The cast makes its INT hash like a fact's BIGINT.
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(df.schema[key].dataType) for key in keys)
    )
    min_share = max(0.5 / get_shuffle_partitions(df.sparkSession), SMALLEST_SHARE)
    hot_keys = frequent_values(df, key_hash, min_share).where(
        F.col("rows_estimate") > HOT_KEY_ROWS
    )
    hashes_by_bucket_count = defaultdict(list)
    for hash_value, estimated_rows, total_rows in hot_keys.collect():
        target_buckets = max(
            _MIN_SLICES, _SLICES_PER_SHARE * estimated_rows / (min_share * total_rows)
        )
        hashes_by_bucket_count[2 ** math.ceil(math.log2(target_buckets))].append(
            hash_value
        )
    cases = [
        F.when(key_hash.isin(hashes), count)
        for count, hashes in hashes_by_bucket_count.items()
    ]
    return F.coalesce(*cases, F.lit(1)) if cases else None
