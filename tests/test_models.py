"""Tests for model training, scoring and validation on Spark."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from strikeline.cluster import MAX_GROUP_ROWS, checkpoint
from strikeline.config import MODEL_FEATURES, ModelConfig, RunConfig
from strikeline.jobs.signal_run import forecast
from strikeline.models import spread
from strikeline.models.explanation import explain
from strikeline.models.splits import TRAIN, filter_split
from strikeline.models.training import draw, log_failures
from strikeline.operators.features import feature_series
from tests.support import (
    assert_same_rows,
    bar_times,
    make_bars,
    table,
    generate_trending_closes,
)

FAST_MODEL_CONFIG = ModelConfig(n_trees=30)


def score_from_nodes(model_nodes: pd.DataFrame, vectors: np.ndarray) -> np.ndarray:
    """Predict probabilities using only the exported node table."""
    log_odds = np.full(len(vectors), model_nodes["base_log_odds"].iloc[0])
    pending_masks = {}
    for node in model_nodes.itertuples():
        node_mask = (
            pending_masks.pop((node.tree, node.node))
            if node.node
            else np.ones(len(vectors), bool)
        )
        if node.is_leaf:
            log_odds[node_mask] += node.leaf_value
        else:
            left_mask = vectors[:, MODEL_FEATURES.index(node.feature)] <= node.threshold
            (
                pending_masks[node.tree, node.left_node],
                pending_masks[node.tree, node.right_node],
            ) = (node_mask & left_mask, node_mask & ~left_mask)
    assert not pending_masks
    return 1 / (1 + np.exp(-log_odds))


def test_distributed_training_of_long_series_matches_single_task_forecasts(
    spark, set_conf, monkeypatch
):
    closes_by_symbol = {
        "LONG": generate_trending_closes(900, 1),
        "SHORT": generate_trending_closes(200, 2),
        "FLAT": [5.0] * 900,
    }
    bars = table(
        spark,
        "bars",
        [
            bar
            for symbol, closes in closes_by_symbol.items()
            for bar in make_bars(symbol, closes)
        ],
    )
    vol_index = table(
        spark,
        "vol_index",
        [(seq, ts, 14.0 + min(seq, 400)) for seq, ts in enumerate(bar_times(900))],
    )
    config = RunConfig(model=ModelConfig(n_trees=3, max_depth=3, max_bins=16))
    single_task_forecasts = forecast(bars, vol_index, config).toArrow()
    set_conf(MAX_GROUP_ROWS, 700)
    monkeypatch.setattr(spread, "_PASSES_PER_CHECKPOINT", 4)
    assert_same_rows(forecast(bars, vol_index, config), single_task_forecasts)


def test_log_failures_reports_total_count(spark, caplog):
    log_failures(spark.range(10, 35).selectExpr("concat('S', id) AS symbol"), n_named=2)
    assert "25 symbols" in caplog.text and "S10, S11\n" in caplog.text
