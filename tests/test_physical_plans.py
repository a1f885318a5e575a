"""Tests for physical plan properties that affect performance at scale but are not visible in query results."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from strikeline.cli import QUERIES
from strikeline.jobs.signal_run import forecast
from strikeline.operators.features import build_features
from strikeline.operators.scans import Ewma, RunningSum
from strikeline.operators.series import Series
from strikeline.sources.inputs import read_tables


@pytest.fixture
def plan_of(spark, tiny_dir, capsys, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", 2000)

    def explain(name: str) -> str:
        QUERIES[name](spark, tiny_dir).explain()
        return capsys.readouterr().out

    return explain


def test_features_and_split_share_one_shuffle_and_sort(plan_of):
    plan = plan_of("purged_split")
    assert (
        len(re.findall(r"\bExchange ", plan))
        == len(re.findall(r"\bSort \[", plan))
        == 1
    )
    assert "Python" not in plan


def test_forecast_scans_and_shuffles_bars_once(spark, tiny_dir, capsys):
    forecast(*read_tables(spark, tiny_dir, "bars", "vol_index")).explain()
    plan = capsys.readouterr().out
    assert len(re.findall(r"\bExchange ", plan)) == plan.count("bars.parquet") == 1


def test_feature_drift_shuffles_vectors_once_without_exploding(plan_of):
    plan = plan_of("feature_drift")
    assert "Generate" not in plan and len(re.findall(r"\bExchange ", plan)) == 1


def test_ewma_over_long_series_avoids_collect_list(spark, capsys):
    df = spark.range(20_000).selectExpr("'A' AS symbol", "id AS ts", "double(id) AS x")
    Series.of(df).with_scans(
        mean=Ewma(F.col("x"), 0.5), slow=Ewma(F.col("x"), 0.01)
    ).df.explain()
    assert "collect_list" not in capsys.readouterr().out


def test_ewma_shares_window_operator_with_other_running_aggregates(
    spark, tiny_dir, capsys
):
    df = spark.range(100).selectExpr("'A' AS symbol", "id AS ts", "double(id) AS x")
    Series.of(df).with_scans(
        mean=Ewma(F.col("x"), 0.5, clamped=True), total=RunningSum(F.col("x"))
    ).df.explain()
    # One Window operator assigns row numbers for the EWMA weights, and the other computes the sums.
    assert len(re.findall(r"\bWindow \[", capsys.readouterr().out)) == 2
    build_features(*read_tables(spark, tiny_dir, "bars", "vol_index")).explain()
    # The full feature set needs two more: one for deduplication and one for per-session sums.
    assert len(re.findall(r"\bWindow \[", capsys.readouterr().out)) == 4


def test_unused_ewma_columns_are_pruned(plan_of):
    assert "POWER(" in plan_of("purged_split")
    assert "POWER(" not in plan_of("rolling_realized_vol")


def test_lookback_filter_is_pushed_down(plan_of):
    assert re.search(
        r"PushedFilters: \[[^]]*GreaterThan\(ts,", plan_of("lookback_scan")
    )


def test_pricing_avoids_shuffles_and_python_udfs(plan_of):
    assert not re.search("Exchange|Python|market_premium", plan_of("option_premiums"))


def test_volume_surge_leaders_apply_group_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of("volume_surge_leaders"))


@pytest.mark.parametrize("name", ["signal_board", "snapshot_audit", "snapshot_changes"])
def test_json_documents_are_parsed_once(plan_of, name):
    assert plan_of(name).count("from_json(") == 1


@pytest.mark.parametrize(
    "name",
    ["vix_asof_join", "trade_spot_asof", "bar_gap_report", "published_signal_outcomes"],
)
def test_temporal_joins_avoid_cartesian_products_and_single_partition(plan_of, name):
    assert not re.search("CartesianProduct|NestedLoop|SinglePartition", plan_of(name))
