"""Cluster execution utilities: skew handling, broadcast size checks and reliable checkpoints."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any, NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR = "spark.checkpoint.dir"
MAX_GROUP_ROWS = "spark.strikeline.maxGroupRows"
MAX_BROADCAST_ROWS = "spark.strikeline.maxBroadcastRows"

# Above this partition count, shuffle overhead outweighs the cost of larger tasks spilling to disk.
_MAX_TASKS = 200_000


def max_group_rows(spark: SparkSession, fair_share: int = 0) -> int:
    """Return the maximum number of rows per key for a single task; larger groups are split.

    Unless set in the session config, the limit is at least ``fair_share``, the rows per task under an even split.
    """
    return int(spark.conf.get(MAX_GROUP_ROWS, str(max(100_000, fair_share))))


def max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows to broadcast, assuming narrow rows."""
    return int(spark.conf.get(MAX_BROADCAST_ROWS, "500000"))


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to ``df`` if its row count is within the limit; otherwise return it unchanged."""
    return F.broadcast(df) if n_rows <= max_broadcast_rows(df.sparkSession) else df


def is_auto_broadcastable(df: DataFrame) -> bool:
    """Check whether the estimated size of ``df`` is within the auto-broadcast threshold, without running a job."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def group_sizes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows per key as ``group_rows``. Reads only the key columns and pre-aggregates before the shuffle."""
    return df.groupBy(*keys).agg(F.count("*").alias("group_rows"))


class GroupStats(NamedTuple):
    """A table's total row count, largest group size and number of groups."""

    total: int
    largest: int
    n_groups: int


def compute_group_stats(df: DataFrame, keys: Sequence[str]) -> GroupStats:
    """Compute group size statistics for ``keys`` in one job."""
    stats = (
        group_sizes(df, keys)
        .agg(F.sum("group_rows"), F.max("group_rows"), F.count("*"))
        .first()
    )
    return GroupStats(*(value or 0 for value in stats))


def task_count(
    spark: SparkSession,
    n_rows: int,
    fewest_rows: int,
    most_rows: int,
    tasks_per_core: int = 1,
) -> int:
    """Choose a task count for compute-heavy work, which Spark would otherwise partition by byte size alone.

    Uses every core as long as each task gets ``fewest_rows``, and adds tasks when they would exceed ``most_rows``.
    """
    parallelism = min(
        tasks_per_core * spark.sparkContext.defaultParallelism,
        math.ceil(n_rows / fewest_rows),
    )
    return min(max(parallelism, math.ceil(n_rows / most_rows), 2), _MAX_TASKS)


def find_skewed_keys(df: DataFrame, keys: Sequence[str], limit: int) -> DataFrame:
    """Return keys with more than ``limit`` rows and their ``group_rows``, checkpointed and broadcast if small."""
    skewed_keys = checkpoint(group_sizes(df, keys).where(F.col("group_rows") > limit))
    return broadcast_if_small(skewed_keys, skewed_keys.count())


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, consistent with grouping. The left key columns are kept."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``dfs``."""
    name = f"_{base_name}"
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_aggregates(
    df: DataFrame, aggregates: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to aggregates grouped by the same ``keys``, allowing a hot key to be split across tasks.

    AQE splits a skewed partition only if both sides come directly from a shuffle, but an aggregate would reuse its
    existing partitioning. A salt derived from the join keys forces Spark to reshuffle both sides.
    """
    salt = unique_column_name("salt", df, aggregates)
    left, right = (
        side.withColumn(salt, F.xxhash64(*keys)) for side in (df, aggregates)
    )
    return left.join(right, [*keys, salt], how).drop(salt)


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Repartition across all cores if ``df`` would use at most half of them. Use before expensive per-row work."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() * 2 <= n_cores else df


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured unless running in local mode."""
    folder = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="strikeline-"))
    return spark.sparkContext.getCheckpointDir()


def new_work_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared folder for a job with no output folder."""
    return f"{get_shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so it can be reused even after executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_most: int = 4
) -> list[Any]:
    """Run independent Spark actions concurrently so that low-parallelism stages overlap with other work."""
    with ThreadPoolExecutor(at_most) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
