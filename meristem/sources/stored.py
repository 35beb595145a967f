"""Parquet tables updated through atomic, idempotent commits.

Each commit is a regular Spark write to a new subdirectory and becomes visible once Spark writes
the ``_SUCCESS`` marker. Readers never see a partial commit, and a commit retried with the same
label is skipped. Nothing is overwritten or deleted. A table supports only one writer at a time.
"""

import re
import uuid
from collections.abc import Callable, Collection, Sequence
from functools import reduce
from itertools import groupby, takewhile
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meristem.actions import persisted
from meristem.operators.rows import union_all
from meristem.operators.sieve import BloomFilter
from meristem.sources import folders

# Merge keys are broadcast only if their measured size is within this limit.
MAX_BROADCAST_BYTES = 64 * 2**20

_KEY_OVERHEAD_BYTES = 64
_COMMIT_FOLDER_PATTERN = re.compile(
    r"(?P<number>\d+)-(?P<kind>whole|part)-(?P<label>\w+)-[0-9a-f]+"
)
_STEP_COLUMN, _REPLACES = "_step", "_replaces"
_INTERNAL_COLUMNS = (_STEP_COLUMN, _REPLACES)


class Commit(NamedTuple):
    """A completed write. ``is_whole`` marks a full snapshot of the table as of that write."""

    number: int
    is_whole: bool
    label: str
    path: str


class _VersionedTable:
    def __init__(
        self, spark: SparkSession, path: str, labels: Collection[str] | None = None
    ):
        """If ``labels`` is given, commits with any other label are ignored."""
        self.spark = spark
        self.path = path
        self._labels = labels
        self._finished: dict[str, Commit] = {}
        self._schemas: dict[str, StructType] = {}

    def steps(self) -> list[Commit]:
        """Return the completed commits, oldest first."""
        names = folders.list_folder(self.spark, self.path)
        for name in set(names).difference(self._finished):
            match = _COMMIT_FOLDER_PATTERN.fullmatch(name)
            path = f"{self.path}/{name}"
            if match and folders.is_write_complete(self.spark, path):
                is_whole = match["kind"] == "whole"
                self._finished[name] = Commit(
                    int(match["number"]), is_whole, match["label"], path
                )
        commits = sorted(
            self._finished[name] for name in names if name in self._finished
        )
        return [c for c in commits if self._labels is None or c.label in self._labels]

    def has(self, label: str) -> bool:
        """Return whether a commit with this label has completed."""
        return any(commit.label == label for commit in self.steps())

    def _next_number(self) -> int:
        return max((commit.number for commit in self.steps()), default=0) + 1

    def _write(
        self, df: DataFrame, version: int, label: str, is_whole: bool = False
    ) -> None:
        if not re.fullmatch(r"\w+", label):
            raise ValueError(
                f"a label holds letters, digits and underscores only, not {label!r}"
            )
        kind = "whole" if is_whole else "part"
        path = f"{self.path}/{version:08d}-{kind}-{label}-{uuid.uuid4().hex[:12]}"
        folders.write_new(df, path)
        self._schemas[path] = df.schema.toNullable()

    def _schema_of(self, commit: Commit) -> StructType:
        """Return the commit's schema, cached because schema inference triggers a Spark job."""
        if commit.path not in self._schemas:
            self._schemas[commit.path] = self.spark.read.parquet(commit.path).schema
        return self._schemas[commit.path]

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        if not commits:
            raise FileNotFoundError(f"nothing has been stored in {self.path}")
        return union_all(
            self.spark.read.schema(schema).parquet(*(commit.path for commit in group))
            for schema, group in groupby(commits, self._schema_of)
        )


class AppendTable(_VersionedTable):
    """An append-only table."""

    def append(self, df: DataFrame, label: str) -> None:
        """Append the rows, unless this label has already been committed."""
        if not self.has(label):
            self._write(df, self._next_number(), label)

    def read(self) -> DataFrame:
        """Return all rows. Columns missing from a commit are filled with nulls."""
        return self._scan(self.steps())

    def added(self, label: str) -> DataFrame:
        """Return the rows appended under this label."""
        return self._scan([commit for commit in self.steps() if commit.label == label])

    def before(self, label: str, template_df: DataFrame) -> DataFrame:
        """Return the rows committed before this label, if any, with the schema of ``template_df``.

        A retry sees the same history as the first attempt.
        """
        commits = list(takewhile(lambda commit: commit.label != label, self.steps()))
        if not commits:
            return template_df.where(F.lit(False))
        return self.spark.read.schema(template_df.schema).parquet(
            *(c.path for c in commits)
        )


class KeyedTable(_VersionedTable):
    """A merge-on-read table where an upsert replaces all rows for its keys. Null keys are equal.

    A commit stores only its changes, sorted by key within files. A merge also scans existing rows
    in its key range, but shuffles only those it may change; a read shuffles only those that may
    have been replaced. After ``max_parts`` commits, the table is compacted into a full snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        max_parts: int = 16,
        labels: Collection[str] | None = None,
    ):
        super().__init__(spark, path, labels)
        self.keys = list(keys)
        self.max_parts = max_parts

    def read(self) -> DataFrame:
        """Return the current rows. Columns missing from a commit are filled with nulls."""
        commits = self._live_steps()
        df = self._scan(commits)
        if len(commits) == 1:
            return df
        updates_df = self._replacing(commits)
        bloom = BloomFilter(updates_df.select(*self.keys), MAX_BROADCAST_BYTES)
        unchanged_df = bloom.others(df, self.keys).drop(*_INTERNAL_COLUMNS)
        return unchanged_df.unionByName(
            self._current(bloom.candidates(df, self.keys), updates_df)
        )

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the current rows whose keys occur in ``df``, scanning it once to size the keys."""
        keys = self._keys_of(df)
        first_key = F.col(self.keys[0])
        commits = self._live_steps()
        size_expr = F.sum(
            F.octet_length(F.concat_ws("", *keys.columns)) + _KEY_OVERHEAD_BYTES
        )
        min_key, max_key, key_bytes = keys.agg(
            F.min(keys[0]), F.max(keys[0]), size_expr
        ).first()
        in_range = (
            first_key.between(F.lit(min_key), F.lit(max_key)) | first_key.isNull()
        )

        def read_current(key_filter: Callable[[DataFrame], DataFrame]) -> DataFrame:
            existing_df = key_filter(self._scan(commits).where(in_range))
            if len(commits) == 1:
                return existing_df
            return self._current(
                existing_df, key_filter(self._replacing(commits).where(in_range))
            )

        if (key_bytes or 0) <= MAX_BROADCAST_BYTES:
            return read_current(
                lambda scan_df: self._join(scan_df, F.broadcast(keys), "left_semi")
            )
        bloom = BloomFilter(keys, MAX_BROADCAST_BYTES)
        candidates_df = read_current(
            lambda scan_df: bloom.candidates(scan_df, self.keys)
        )
        # Materialize so that consumers don't each rebuild the Bloom filter and rescan the table.
        return folders.materialize(
            self._join(candidates_df, keys, "left_semi"), "matching"
        )

    def written(self, label: str) -> DataFrame:
        """Return the changes committed under this label."""
        first_commit = next(commit for commit in self.steps() if commit.label == label)
        return self._scan([first_commit]).drop(*_INTERNAL_COLUMNS)

    def read_with_replaced(self) -> DataFrame:
        """Return current rows and some superseded ones, using a plain scan unlike :meth:`read`."""
        return self._scan(self._live_steps()).drop(*_INTERNAL_COLUMNS)

    def upsert(
        self, changes_df: DataFrame, label: str, replaces: Column | None = None
    ) -> None:
        """Upsert ``changes_df`` by key, unless this label has already been committed.

        ``replaces`` lets readers skip looking up earlier rows for new keys. If given, it must be
        true for at least one row of each key that already exists in the table.
        """
        if self.has(label):
            return
        version = self._next_number()
        changes_df = changes_df.sortWithinPartitions(*self.keys)
        if version == 1:
            self._write(changes_df, version, label, is_whole=True)
            return
        if replaces is not None:
            changes_df = changes_df.withColumn(_REPLACES, replaces)
        self._write(changes_df.withColumn(_STEP_COLUMN, F.lit(version)), version, label)
        if len(self._live_steps()) > self.max_parts:
            snapshot_df = self.read().sortWithinPartitions(*self.keys)
            self._write(snapshot_df, version + 1, label, is_whole=True)

    def merge(
        self, df: DataFrame, label: str, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``combine`` to new and existing rows with the same keys, and upsert the result."""
        if not self.steps():
            self.upsert(combine(df), label)
        elif not self.has(label):
            with persisted(df):
                existing_df = self.matching(df).select(*df.columns)
                self.upsert(combine(df.unionByName(existing_df)), label)

    def accumulate(self, increments_df: DataFrame, label: str) -> None:
        """Add each non-key column of ``increments_df`` to the running total for its key."""
        sums = [
            F.sum(field.name).cast(field.dataType).alias(field.name)
            for field in increments_df.schema
            if field.name not in self.keys
        ]
        self.merge(increments_df, label, lambda df: df.groupBy(*self.keys).agg(*sums))

    def superseded(self) -> list[str]:
        """Return the commit paths new readers no longer need, for a retention policy to delete."""
        live_commits = self._live_steps()
        return [commit.path for commit in self.steps() if commit not in live_commits]

    def _live_steps(self) -> list[Commit]:
        commits = self.steps()
        snapshot_index = max(
            (i for i, commit in enumerate(commits) if commit.is_whole), default=0
        )
        return commits[snapshot_index:]

    def _replacing(self, commits: Sequence[Commit]) -> DataFrame:
        """Return the changes that may supersede earlier rows."""
        changes_df = self._scan(commits[1:])
        if _REPLACES in changes_df.columns:
            return changes_df.where(~F.col(_REPLACES).eqNullSafe(False))
        return changes_df

    def _current(self, df: DataFrame, updates_df: DataFrame) -> DataFrame:
        keys = (F.col(key).alias(f"_{key}") for key in self.keys)
        latest_versions_df = updates_df.groupBy(*keys).agg(
            F.max(_STEP_COLUMN).alias("_newest")
        )
        is_stale = F.zeroifnull(_STEP_COLUMN) < F.col("_newest")
        return self._join(df, latest_versions_df, "left_anti", is_stale).drop(
            *_INTERNAL_COLUMNS
        )

    def _keys_of(self, df: DataFrame) -> DataFrame:
        return df.select(*(F.col(key).alias(f"_{key}") for key in self.keys)).distinct()

    def _join(
        self, df: DataFrame, keys: DataFrame, how: str, *conditions: Column
    ) -> DataFrame:
        key_conditions = (F.col(key).eqNullSafe(F.col(f"_{key}")) for key in self.keys)
        return df.join(keys, reduce(and_, [*key_conditions, *conditions]), how)
