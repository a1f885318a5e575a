"""Tests for building the feature store table."""

from __future__ import annotations

from strikeline.jobs import feature_store
from strikeline.operators.features import build_features
from tests.support import (
    MARKET_OPEN,
    assert_same_rows,
    make_bars,
    count_shuffled_rows,
    table,
    generate_trending_closes,
)


def test_build_skips_second_shuffle_when_output_files_are_full(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(feature_store, "_FILE_ROWS", 50)
    bars = table(
        spark,
        "bars",
        [
            bar
            for seed in range(8)
            for bar in make_bars(f"S{seed}", generate_trending_closes(150, seed))
        ],
    )
    vol_index = table(spark, "vol_index", [(1, MARKET_OPEN, 14.0)])
    store = feature_store.FeatureStore(str(tmp_path), vol_index)
    assert count_shuffled_rows(spark, lambda: store.build(bars)) < 1.25 * bars.count()
    assert_same_rows(store.table.read(), build_features(bars, vol_index))
