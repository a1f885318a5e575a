"""Tests comparing indicators and features with hand-calculated values."""

from __future__ import annotations

from datetime import timedelta
from math import nan

import numpy as np
import pytest

from strikeline.operators import indicators
from strikeline.operators.bars import bar_series
from strikeline.operators.features import build_features, with_features
from strikeline.operators.indicators import with_indicators
from strikeline.operators.series import Series
from strikeline.operators.signals import market_states
from tests.support import (
    MARKET_OPEN,
    assert_same_rows,
    bar_times,
    make_bars,
    to_sorted_pandas,
    table,
    generate_trending_closes,
)


@pytest.fixture(scope="module")
def steady_index(spark):
    return table(spark, "vol_index", [(0, MARKET_OPEN, 14.0)])


def test_features_for_six_bars_over_two_sessions(spark):
    times = [*bar_times(3), *bar_times(3, MARKET_OPEN + timedelta(days=1))]
    values = [
        (101, 99, 100, 10),
        (103, 100, 102, 20),
        (103, 101, 102, 30),
        (98, 96, 97, 0),
        (100, 97, 99, 40),
        (104, 99, 103, 10),
    ]
    bars = table(
        spark, "bars", [("A", ts, 100.0, *bar) for ts, bar in zip(times, values)]
    )
    vol_index = table(
        spark,
        "vol_index",
        [(1, times[1], 10.0), (2, times[2], None), (3, times[3], 12.0)],
    )
    identity_ewma = indicators.ewma("same", "close", span=1)
    actual = to_sorted_pandas(
        with_features(bar_series(bars), vol_index, indicators.obv(), identity_ewma).df,
        "ts",
    )
    expected = {
        "log_return": [nan, 0.019803, 0.0, -0.050262, 0.020409, 0.039609],
        "true_range": [2, 3, 2, 6, 3, 5],
        "atr_14": [2.0, 2.071429, 2.066327, 2.347303, 2.393924, 2.580073],
        "rsi_14": [0.0, 99.999993, 99.999992, 25.644916, 43.68314, 63.010608],
        "obv": [0, 20, 20, 20, 60, 70],
        "obv_slope": [nan, nan, nan, nan, nan, 70],
        "vwap": [100.0, 101.333333, 101.666667, 0.0, 99.0, 99.8],
        "dist_to_vwap": [0.0, 0.006579, 0.003279, nan, 0.0, 0.032064],
        "ema_fast": [100.0, 100.307692, 100.568047, 100.019117, 99.86233, 100.345048],
        "ema_slow": [100.0, 100.052632, 100.103878, 100.022197, 99.995297, 100.074368],
        "trend_alignment": [0, 1, 1, -1, -1, 1],
        "vix_change": [nan, nan, 0.0, 0.2, 0.0, 0.0],
        "forward_return": [-0.030459, -0.029853, 0.009756, nan, nan, nan],
        "target": [0, 0, 1, 0, 0, 0],
        "same": [100, 102, 102, 97, 99, 103],
    }
    for name, expected_values in expected.items():
        np.testing.assert_allclose(
            actual[name], expected_values, rtol=0, atol=1e-6, err_msg=name
        )


def test_build_features_drops_incomplete_rows(spark, steady_index):
    closes = generate_trending_closes(100, 1)
    rows = [
        *make_bars("MOVING", closes),
        *make_bars("SILENT", closes, volume=0),
        *make_bars("FLAT", [269.5] * 100),
    ]
    rows += make_bars("SHORT", closes[:22])
    features = to_sorted_pandas(
        build_features(table(spark, "bars", rows), steady_index), "ts"
    )
    assert set(features["symbol"]) == {"MOVING", "FLAT"}
    assert list(features.query("symbol == 'MOVING'")["ts"]) == bar_times(100)[19:97]
    flat_features = features.query("symbol == 'FLAT'")
    assert (
        flat_features[
            ["rsi_14", "squeeze_factor", "trend_alignment", "log_return", "target"]
        ]
        == 0
    ).all(axis=None)


def test_extreme_values_do_not_affect_other_symbols(spark, steady_index):
    closes = generate_trending_closes(100, 1)
    normal_bars = make_bars("SOUND", closes)
    extreme_bars = [("VOLUME", *bar[1:-1], 2**63 - 1) for bar in normal_bars]
    extreme_bars += [
        *make_bars("HUGE", closes * 1e305),
        *make_bars("WILD", [1e-300, 1e300, 5e-324, 1.0] * 25),
    ]
    states = market_states(
        table(spark, "bars", normal_bars + extreme_bars), steady_index
    ).collect()
    expected = market_states(table(spark, "bars", normal_bars), steady_index).collect()
    assert sorted(row for row in states if row.symbol == "SOUND") == sorted(expected)


def test_later_bars_and_other_symbols_do_not_change_existing_features(
    spark, steady_index
):
    history = make_bars("A", generate_trending_closes(200, 2))
    initial_features = build_features(table(spark, "bars", history[:120]), steady_index)
    all_bars = table(
        spark,
        "bars",
        [*make_bars("B", generate_trending_closes(150, 3)), *reversed(history)],
    ).repartition(5)
    assert_same_rows(
        build_features(all_bars, steady_index).join(
            initial_features, ["symbol", "ts"], "left_semi"
        ),
        initial_features,
    )


def test_realized_vol_is_numerically_stable_after_spike(spark):
    noise = np.random.default_rng(4).normal(0, 3e-8, 300)
    returns = np.concatenate(
        [[1e-3, 1.000001e-3, 700.0, -700.0], noise, np.zeros(210), np.full(210, 0.0123)]
    )
    df = spark.createDataFrame(
        [("A", step, float(value)) for step, value in enumerate(returns)],
        ["symbol", "ts", "log_return"],
    )
    sigma = to_sorted_pandas(
        with_indicators(Series.of(df), indicators.realized_vol()).df, "ts"
    )["sigma"]
    expected = [
        returns[max(end - 200, 0) : end].std(ddof=1) * np.sqrt(252 * 75)
        for end in range(2, len(returns) + 1)
    ]
    assert np.isnan(sigma[0]) and sigma[513] == 0.0
    np.testing.assert_allclose(sigma[1:], expected, rtol=1e-9, atol=1e-14)


@pytest.mark.parametrize(
    "weights", [{}, {"alpha": 0.1, "span": 3}, {"alpha": 0.0}, {"span": 0.5}]
)
def test_ewma_requires_exactly_one_valid_smoothing_parameter(spark, weights):
    with pytest.raises(ValueError):
        indicators.ewma("mean", "close", **weights)


def test_rejects_indicators_with_conflicting_column_names(spark):
    with pytest.raises(ValueError, match="avg_gain"):
        with_indicators(
            bar_series(table(spark, "bars", [])),
            indicators.rsi(),
            indicators.rsi(7, "rsi_7"),
        )
