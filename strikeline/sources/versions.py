"""Keyed merge-on-read tables stored as append-only Parquet.

Each write is one Spark job that creates a new directory, ``revision=<n>/kind=changes`` (a delta) or
``kind=whole-<attempt>`` (a full snapshot), and is committed by Spark's success marker. Reads merge later deltas into
the latest snapshot. Files are never rewritten, renamed or deleted, so interrupted writes are invisible to readers and
a DataFrame reflects the table as of the time it was read.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from strikeline.cluster import broadcast_if_small
from strikeline.operators.rows import latest_per_key, overlay
from strikeline.sources.files import HadoopFileSystem
from strikeline.sources.schemas import INTEGER, TEXT, make_struct
from strikeline.sources.tables import (
    PartitionedTable,
    Partitioning,
    by_date,
    partition_values,
)

REVISION, WITHDRAWN = "revision", "withdrawn"
_CHANGES, _WHOLE = "changes", "whole-"
_MARK_SUCCESS = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
# Maximum number of symbols that can start earlier than the rest without forcing a full scan of older partitions.
_STRAGGLERS = 200


class _WriteInfo(NamedTuple):
    revision: int
    is_whole: bool
    folder: str
    entries: list[str]


class VersionedTable(PartitionedTable):
    """A table with one row per ``key``. Supports a single writer, though ``compact`` may run concurrently with it.

    For each key, the version with the greatest ``newest_by`` is current, with ties resolved by the latest write. Keys
    must be non-null and determine the row's partition. If ``schema`` is None, it is inferred from the first rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None,
        key: Sequence[str],
        partitioning: Partitioning = by_date(),
        newest_by: Sequence[str] = (),
    ):
        if schema is None and (existing_table := self.open(spark, path)):
            schema = existing_table.schema
        super().__init__(spark, path, schema, partitioning)
        self.key = list(key)
        self.newest_by = list(newest_by)

    @staticmethod
    def is_at(spark: SparkSession, path: str) -> bool:
        """Return whether ``path`` has the directory layout of a versioned table."""
        return bool(HadoopFileSystem(spark).glob(f"{path}/{REVISION}=*"))

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> VersionedTable | None:
        """Open a table from its stored metadata, for reading or compaction. Return None if it has no rows yet."""
        for commit in cls(spark, path, StructType(), ())._writes():
            for partition_dir in (entry for entry in commit.entries if "=" in entry):
                *fields, tombstone_field = spark.read.parquet(
                    f"{commit.folder}/{partition_dir}"
                ).schema
                column, metadata = (
                    partition_dir.partition("=")[0],
                    tombstone_field.metadata,
                )
                partitioning = Partitioning(column, lambda column=column: F.col(column))
                return cls(
                    spark,
                    path,
                    StructType(fields),
                    metadata["key"],
                    partitioning,
                    metadata["newest_by"],
                )
        return None

    def exists(self) -> bool:
        """Return whether any write has been committed, even an empty one."""
        return any(self._writes())

    def partitions(self) -> list[str]:
        entries = {entry for commit in self._writes() for entry in commit.entries}
        return sorted(partition_values(entries, self.partitioning.name))

    def scan(self, partitions: Collection[str] | None = None) -> DataFrame:
        return self._current(list(self._writes()), partitions)

    def versions(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Return every row a read scans, including superseded versions and tombstones, with its ``revision``."""
        return self._load(self._writes(), partitions)

    def revision(self) -> int:
        """Return the latest committed revision, or 0 if there is none."""
        return next((commit.revision for commit in self._writes()), 0)

    def changes(self, from_revision: int, to_revision: int) -> DataFrame:
        """Diff two revisions, returning each changed key with its ``before`` and ``after`` rows (null if absent).

        Only the keys and partitions written between the revisions are compared, unless that range includes a snapshot.
        Raise ``ValueError`` if a revision's directories have been expired.
        """
        from_commits = self._writes_until(from_revision)
        to_commits = self._writes_until(to_revision)
        new_commits = [
            commit for commit in to_commits if commit.revision > from_revision
        ]
        if any(commit.is_whole for commit in new_commits):
            before = self._current(from_commits, None)
            after = self._current(to_commits, None)
        else:
            affected_partitions = {
                value for commit in new_commits for value in self._values(commit, None)
            }
            keys = self._load(new_commits, None).select(*self.key)
            keys = broadcast_if_small(keys, keys.count())
            before, after = (
                self._current(
                    commits,
                    affected_partitions,
                    lambda df: df.join(keys, self.key, "left_semi"),
                )
                for commits in (from_commits, to_commits)
            )
        row = F.struct(*self.schema.names)
        before = before.select(*self.key, row.alias("before"))
        after = after.select(*self.key, row.alias("after"))
        return before.join(after, self.key, "full").where(
            ~F.col("before").eqNullSafe(F.col("after"))
        )

    def matching(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Semi-join the table to ``rows``, reading only their partitions. The key must determine ``columns``."""
        partition_counts = self.rows_per_partition(rows)
        join_keys = broadcast_if_small(
            rows.select(*columns).distinct(), sum(partition_counts.values())
        )
        matched = self._current(
            list(self._writes()),
            partition_counts,
            lambda df: df.join(join_keys, list(columns), "left_semi"),
        )
        return matched.select(self.schema.names)

    def onwards(self, start_times: DataFrame) -> DataFrame:
        """Return all rows for each ``symbol`` in ``start_times`` from its ``ts`` onward. May include extra rows.

        Files are sorted by key, so in partitions that only a few symbols need, a symbol filter skips most pages.
        """
        first_partition = self.partitioning.value().cast("string").alias("first")
        earliest = (
            start_times.orderBy("ts")
            .limit(_STRAGGLERS)
            .groupBy(first_partition)
            .agg(F.collect_list("symbol"))
        )
        symbols_by_start = dict(earliest.collect())
        partitions = {
            value
            for value in self.partitions()
            if symbols_by_start and value >= min(symbols_by_start)
        }
        full_scan_partitions = {
            value for value in partitions if value >= max(symbols_by_start)
        }
        predicates = [
            F.col("symbol").isin(symbols) & (F.col("ts") >= start)
            for start, symbols in symbols_by_start.items()
        ]
        return self.read(full_scan_partitions).union(
            self.read(partitions - full_scan_partitions).where(
                reduce(or_, predicates, F.lit(False))
            )
        )

    def append(self, versions: DataFrame) -> None:
        """Append rows without reading existing data. Multiple versions per key are allowed."""
        self._write_next(versions.withColumn(WITHDRAWN, F.lit(False)), whole=False)

    def upsert(self, rows: DataFrame, withdrawn: DataFrame | None = None) -> None:
        """Upsert ``rows`` (unique by key) and write tombstones for ``withdrawn``. A key present in both is kept."""
        versions = rows.withColumn(WITHDRAWN, F.lit(False))
        is_first_write = not self.exists()
        if withdrawn is not None and not is_first_write:
            tombstones = withdrawn.select(
                *self.key, *self.newest_by, F.lit(True).alias(WITHDRAWN)
            )
            versions = versions.unionByName(tombstones, allowMissingColumns=True)
        self._write_next(versions, whole=is_first_write)

    def merge(self, rows: DataFrame) -> None:
        """Upsert only the rows that change the table, so redelivered rows are not written again."""
        if self.partitions():
            rows, existing = rows.select(self.schema.names), self.matching(
                rows, self.key
            )
            combined = existing.withColumn(REVISION, F.lit(0)).union(
                rows.withColumn(REVISION, F.lit(1))
            )
            rows = (
                latest_per_key(combined, self.key, [*self.newest_by, REVISION])
                .select(existing.columns)
                .subtract(existing)
            )
        self.upsert(rows)

    def replace(self, rows: DataFrame, *, as_dealt: bool = False) -> VersionedTable:
        """Overwrite the table with ``rows``, which must be unique by key.

        ``as_dealt`` skips the rebalance shuffle: each task writes a file to every partition it has rows for.
        """
        self._write_next(
            rows.withColumn(WITHDRAWN, F.lit(False)), whole=True, as_dealt=as_dealt
        )
        return self

    def compact(
        self, filter_fn: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Write the current rows, optionally filtered by ``filter_fn``, as a snapshot without superseded versions.

        The snapshot is stored under its source revision, so concurrently written deltas still apply.
        """
        commits = list(self._writes())
        if commits and (filter_fn or not commits[0].is_whole):
            rows = self._current(commits, None)
            self._write(
                (filter_fn(rows) if filter_fn else rows).withColumn(
                    WITHDRAWN, F.lit(False)
                ),
                commits[0].revision,
                True,
            )

    def retired(self) -> list[str]:
        """List revision directories older than the latest snapshot. New reads skip them, so they can be expired."""
        oldest_active = min((commit.revision for commit in self._writes()), default=0)
        return [
            f"{self.path}/{REVISION}={revision}"
            for revision in self._revisions()
            if revision < oldest_active
        ]

    def _revisions(self) -> list[int]:
        return sorted(
            map(int, partition_values(self._files.names(self.path), REVISION))
        )

    def _writes_until(self, last: int) -> list[_WriteInfo]:
        revisions = [revision for revision in self._revisions() if revision <= last]
        commits = list(self._writes(revisions))
        base_revision = next(
            (commit.revision for commit in commits if commit.is_whole), 1
        )
        if missing := set(range(base_revision, last + 1)).difference(revisions):
            raise ValueError(
                f"{self.path} cannot be read at revision {last}: it lacks revision {max(missing)}"
            )
        return commits

    def _writes(self, revisions: Sequence[int] | None = None) -> Iterator[_WriteInfo]:
        """Yield committed writes, newest first, up to and including the latest snapshot."""
        for revision in reversed(self._revisions() if revisions is None else revisions):
            revision_dir = f"{self.path}/{REVISION}={revision}"
            for kind in sorted(
                partition_values(self._files.names(revision_dir), "kind"), reverse=True
            ):
                entries = self._files.names(f"{revision_dir}/kind={kind}")
                if "_SUCCESS" in entries:
                    yield _WriteInfo(
                        revision,
                        kind != _CHANGES,
                        f"{revision_dir}/kind={kind}",
                        entries,
                    )
                    if kind != _CHANGES:
                        return

    def _current(
        self,
        commits: Sequence[_WriteInfo],
        partitions: Collection[str] | None,
        filter_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Merge deltas into the snapshot to get the current rows. Partitions without deltas are read directly."""
        partition_col = self.partitioning.name
        snapshots, deltas = (
            [commit for commit in commits if commit.is_whole == is_snapshot]
            for is_snapshot in (True, False)
        )
        snapshot_partitions, delta_partitions = (
            {value for commit in group for value in self._values(commit, partitions)}
            for group in (snapshots, deltas)
        )
        rows = filter_fn(self._load(snapshots, snapshot_partitions - delta_partitions))
        if delta_partitions:
            base, changes = (
                filter_fn(self._load(group, delta_partitions))
                for group in (snapshots, deltas)
            )
            order_by = [*self.newest_by, REVISION, ~F.col(WITHDRAWN)]
            rows = rows.unionByName(
                overlay(base, changes, [partition_col, *self.key], order_by).where(
                    ~F.col(WITHDRAWN)
                )
            )
        return rows.select(*self.schema.names, partition_col)

    def _values(
        self, commit: _WriteInfo, partitions: Collection[str] | None
    ) -> list[str]:
        values = partition_values(commit.entries, self.partitioning.name)
        return [value for value in values if partitions is None or value in partitions]

    def _load(
        self, commits: Iterable[_WriteInfo], partitions: Collection[str] | None
    ) -> DataFrame:
        partition_col = self.partitioning.name
        schema = StructType(
            [
                *self.schema,
                *make_struct(
                    **{WITHDRAWN: BooleanType(), REVISION: INTEGER, partition_col: TEXT}
                ),
            ]
        )
        paths = [
            f"{commit.folder}/{partition_col}={value}"
            for commit in commits
            for value in self._values(commit, partitions)
        ]
        if not paths:
            return self.spark.read.schema(schema).parquet().limit(0)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .select(schema.names)
        )

    def _write_next(
        self, versions: DataFrame, whole: bool, as_dealt: bool = False
    ) -> None:
        if unexpected := [
            name
            for name in self._files.names(self.path)
            if not name.startswith((f"{REVISION}=", "_", "."))
        ]:
            raise ValueError(
                f"{self.path} is not a versioned table: it has {unexpected[0]}"
            )
        self.schema = self.schema or versions.drop(WITHDRAWN).schema
        with_partition = versions.withColumn(
            self.partitioning.name, self.partitioning.value()
        )
        self._write(
            with_partition, max(self._revisions(), default=0) + 1, whole, as_dealt
        )

    def _write(
        self, versions: DataFrame, revision: int, whole: bool, as_dealt: bool = False
    ) -> None:
        partition_col = self.partitioning.name
        revision_dir = f"{self.path}/{REVISION}={revision}"
        kind = (
            f"{_WHOLE}{len(self._files.names(revision_dir)):04}" if whole else _CHANGES
        )
        tombstone_flag = F.col(WITHDRAWN).alias(
            WITHDRAWN, metadata={"key": self.key, "newest_by": self.newest_by}
        )
        rows = versions.select(*self.schema.names, tombstone_flag, partition_col)
        rows = rows if as_dealt else rows.hint("rebalance", partition_col)
        writer = rows.sortWithinPartitions(partition_col, *self.key).write.option(
            _MARK_SUCCESS, True
        )
        writer.partitionBy(partition_col).parquet(f"{revision_dir}/kind={kind}")
