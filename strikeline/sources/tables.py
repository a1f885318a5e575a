"""Plain Parquet tables that any tool can read. See ``versions`` for tables that support upserts by key.

Overwriting a table never deletes its previous contents. They are archived under ``<path>.earlier`` by overwrite time.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strikeline.functions.clock import session_date, time_literal
from strikeline.operators.bars import newest_time
from strikeline.sources.files import HadoopFileSystem


class Partitioning(NamedTuple):
    """The name of a table's partition column and the expression that computes it."""

    name: str
    value: Callable[[], Column]


def by_date(column: str = "ts", name: str = "session") -> Partitioning:
    """Partition by calendar date."""
    return Partitioning(name, lambda: session_date(column))


def by_month(column: str = "ts") -> Partitioning:
    """Partition by calendar month, for tables with few rows per day."""
    return Partitioning("month", lambda: F.trunc(session_date(column), "month"))


def by_id_range(column: str) -> Partitioning:
    """Assign ranges of about a million ids round-robin to 1,024 partitions, so recent ids span few partitions."""
    return Partitioning(
        "id_range", lambda: F.pmod(F.shiftright(column, 20), F.lit(1024))
    )


def single_partition() -> Partitioning:
    """Use a single partition, for current-state tables."""
    return Partitioning("part", lambda: F.lit("all"))


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite an unpartitioned table and read it back. Raise ``ValueError`` if the path contains other data."""
    overwrite_directory(
        df.sparkSession, df.write.parquet, path, "a table without partitions", "part-"
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_directory(
    spark: SparkSession,
    write_fn: Callable[[str], None],
    path: str,
    description: str,
    *allowed_prefixes: str,
) -> None:
    """Write a directory with ``write_fn``. Overwrites are staged, so a failed write leaves existing data intact.

    Existing non-hidden entries must start with one of ``allowed_prefixes``. Otherwise a ``ValueError`` is raised,
    with ``description`` naming the expected contents.
    """
    fs, path = HadoopFileSystem(spark), path.rstrip("/")
    if not fs.exists(path):
        write_fn(path)
        return
    if unexpected := [
        name
        for name in fs.names(path)
        if not name.startswith((*allowed_prefixes, "_", "."))
    ]:
        raise ValueError(f"{path} is not {description}: it has {unexpected[0]}")
    with fs.draft_folder(path) as staging_dir:
        write_fn(staging_dir)
        fs.move_folder(path, f"{path}.earlier/{datetime.now(UTC):%Y%m%dT%H%M%S.%fZ}")
        fs.move_folder(staging_dir, path)


class PartitionedTable(ABC):
    """Base class for tables whose reads list and open only the requested partitions."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None,
        partitioning: Partitioning = by_date(),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partitioning = partitioning
        self._files = HadoopFileSystem(spark)

    @abstractmethod
    def partitions(self) -> list[str]:
        """Return the stored partition values as sorted strings."""

    @abstractmethod
    def scan(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Like ``read``, but include the partition column so that filters on it enable partition pruning."""

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or all by default. The result is empty if nothing has been written."""
        return self.scan(partitions).select(self.schema.names)

    def rows_per_partition(self, rows: DataFrame) -> dict[str, int]:
        """Count rows by target partition. The collected result is bounded by the number of partitions."""
        return dict(
            rows.groupBy(self.partitioning.value().cast("string")).count().collect()
        )

    def between(self, start: datetime | None, end: datetime | None) -> DataFrame:
        """Read rows with ``start <= ts < end`` from a session-partitioned table. None means unbounded."""
        start_date = (start or datetime.min).date().isoformat()
        end_date = (end or datetime.max).date().isoformat()
        df = self.read(
            [
                session
                for session in self.partitions()
                if start_date <= session <= end_date
            ]
        )
        df = df.where(F.col("ts") >= time_literal(start)) if start else df
        return df.where(F.col("ts") < time_literal(end)) if end else df

    def newest_time(self) -> datetime | None:
        """Return the maximum ``ts`` of a session-partitioned table, from its latest non-empty partition."""
        return next(
            filter(
                None,
                (
                    newest_time(self.read([session]))
                    for session in reversed(self.partitions())
                ),
            ),
            None,
        )


class StoredTable(PartitionedTable):
    """A table with one directory per partition that supports full overwrites and appends."""

    def partitions(self) -> list[str]:
        return sorted(
            partition_values(self._files.names(self.path), self.partitioning.name)
        )

    def scan(self, partitions: Collection[str] | None = None) -> DataFrame:
        partition_col = self.partitioning.name
        reader = self.spark.read.schema(self.schema)
        selected = [
            value
            for value in self.partitions()
            if partitions is None or value in partitions
        ]
        if not selected:
            return reader.parquet().withColumn(partition_col, self.partitioning.value())
        return reader.option("basePath", self.path).parquet(
            *(f"{self.path}/{partition_col}={value}" for value in selected)
        )

    def replace(self, rows: DataFrame) -> StoredTable:
        """Overwrite the table with ``rows``. Raise ``ValueError`` if the directory contains other data."""
        partition_col = self.partitioning.name
        overwrite_directory(
            self.spark,
            self._writer(rows).parquet,
            self.path,
            f"a table partitioned by {partition_col}",
            f"{partition_col}=",
        )
        return self

    def append(self, rows: DataFrame) -> None:
        """Append rows without reading existing data. Not idempotent: repeating a call writes duplicates."""
        self._writer(rows).mode("append").parquet(self.path)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        """Build a partitioned writer. Rebalancing avoids small files and splits skewed partitions across tasks."""
        partition_col = self.partitioning.name
        partition_expr = self.partitioning.value()
        return (
            rows.select(*self.schema.names, partition_expr.alias(partition_col))
            .hint("rebalance", partition_col)
            .write.partitionBy(partition_col)
        )


def partition_values(dir_names: Collection[str], column: str) -> list[str]:
    """Extract partition values from directory names of the form ``column=value``."""
    return [
        name.removeprefix(f"{column}=")
        for name in dir_names
        if name.startswith(f"{column}=")
    ]
