"""Tests for size-based execution decisions and shared folder resolution."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from strikeline.cluster import (
    CHECKPOINT_DIR,
    MAX_BROADCAST_ROWS,
    GroupStats,
    broadcast_if_small,
    join_aggregates,
    compute_group_stats,
    get_shared_folder,
)
from strikeline.models.shards import GroupSizeStats


def make_mock_cluster_session(
    settings: dict[str, str], cores: int = 4000
) -> SimpleNamespace:
    """Return a minimal mock of a SparkSession on YARN, since the tests have no real cluster."""
    context = SimpleNamespace(
        master="yarn", defaultParallelism=cores, getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        get_shared_folder(make_mock_cluster_session({CHECKPOINT_DIR: "hdfs:///work/"}))
        == "hdfs:///work"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_shared_folder(make_mock_cluster_session({}))


def test_group_stats_count_null_key_as_group(spark):
    df = spark.range(10).selectExpr("if(id < 6, NULL, id) AS key")
    assert compute_group_stats(df, ["key"]) == GroupStats(
        total=10, largest=6, n_groups=5
    )
    assert compute_group_stats(df.where("false"), ["key"]) == GroupStats(0, 0, 0)


def test_broadcast_hint_applies_only_within_row_limit(spark, set_conf):
    set_conf(MAX_BROADCAST_ROWS, 10)
    df = spark.range(10)
    assert broadcast_if_small(df, 10) is not df
    assert broadcast_if_small(df, 11) is df


def test_many_single_row_groups_use_full_cluster_parallelism():
    mock_df = SimpleNamespace(sparkSession=make_mock_cluster_session({}))
    assert (
        GroupSizeStats.of(
            mock_df, ["symbol"], GroupStats(total=10**6, largest=1, n_groups=10**6)
        ).n_tasks
        >= 4000
    )


def test_join_aggregates_uses_skew_join_for_hot_key(spark, set_conf, capsys):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        set_conf(f"spark.sql.adaptive.{setting}", "1k")
    df = spark.range(0, 20_000, numPartitions=8).selectExpr(
        "if(id % 10 = 0, id, -1) AS key", "xxhash64(id) AS load"
    )
    joined_df = join_aggregates(df, df.groupBy("key").count(), ["key"], "left")
    assert joined_df.columns == ["key", "load", "count"]
    assert (
        sorted(row["count"] for row in joined_df.collect())
        == [1] * 2_000 + [18_000] * 18_000
    )
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out
