"""Shard rows into groups small enough to load into a Python worker."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, GroupedData, PandasCogroupedOps, SparkSession
from pyspark.sql import functions as F

from strikeline.cluster import (
    GroupStats,
    join_null_safe,
    max_group_rows,
    compute_group_stats,
    find_skewed_keys,
    task_count,
)

_SHARD = "_shard"
# Approximate overhead of each group's model, expressed in feature rows.
_MODEL_ROWS = 500


def model_tasks(spark: SparkSession, extent: GroupStats) -> int:
    """Return the task count for fitting or scoring. Spark sizes partitions by bytes, but this work is CPU-bound."""
    load = extent.total + _MODEL_ROWS * extent.n_groups
    return task_count(
        spark, load, fewest_rows=4_000, most_rows=100_000, tasks_per_core=3
    )


class GroupSizeStats(NamedTuple):
    """A table's group size statistics: the keys too large for a single task, and the overall task count."""

    keys: tuple[str, ...]
    oversized: DataFrame | None
    n_tasks: int

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], extent: GroupStats | None = None
    ) -> GroupSizeStats:
        """Compute group size statistics, using ``extent`` as a precomputed upper bound if provided."""
        spark = rows.sparkSession
        extent = extent or compute_group_stats(rows, keys)
        limit = max_group_rows(spark)
        n_tasks = model_tasks(spark, extent)
        return cls(
            tuple(keys),
            find_skewed_keys(rows, keys, limit) if extent.largest > limit else None,
            n_tasks,
        )

    def shards_with(self, rows: DataFrame, lookup_df: DataFrame) -> PandasCogroupedOps:
        """Cogroup each shard of ``rows`` with the matching row of ``lookup_df``, which has one row per key.

        Oversized groups are salted with a hash of symbol and timestamp; every other group is a single shard.
        """
        salted = self._with_count(rows).withColumn(
            _SHARD, F.pmod(F.xxhash64("symbol", "ts"), _SHARD)
        )
        replicated = self._with_count(lookup_df).withColumn(
            _SHARD, F.explode(F.sequence(F.lit(0), F.col(_SHARD) - 1))
        )
        # The two DataFrames may share lineage, so re-alias one side's columns to avoid ambiguous references.
        return self._by_shard(salted).cogroup(
            self._by_shard(replicated.toDF(*replicated.columns))
        )

    def _by_shard(self, rows: DataFrame) -> GroupedData:
        return rows.repartition(self.n_tasks, *self.keys, _SHARD).groupBy(
            *self.keys, _SHARD
        )

    def _with_count(self, rows: DataFrame) -> DataFrame:
        if self.oversized is None:
            return rows.withColumn(_SHARD, F.lit(1).cast("long"))
        n_shards = F.coalesce(
            F.ceil(F.col("group_rows") * 4 / max_group_rows(rows.sparkSession)),
            F.lit(1),
        )
        return (
            join_null_safe(rows, self.oversized, self.keys, "left")
            .withColumn(_SHARD, n_shards)
            .drop("group_rows")
        )
