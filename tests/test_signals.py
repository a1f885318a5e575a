"""Edge case tests for signal filters, contract selection and ranking."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from strikeline.config import TradeConfig
from strikeline.operators.bars import bar_series
from strikeline.operators.exits import with_exit
from strikeline.operators.signals import (
    combine_signals,
    evaluate_forecasts,
    rank_signals,
    to_signals,
)
from strikeline.sources.inputs import standard_instruments
from tests.support import MARKET_OPEN, black_scholes, table


def judged(spark, *forecasts: dict, config: TradeConfig = TradeConfig()):
    defaults = {
        "symbol": "SBIN.NS",
        "prob_up": 0.6,
        "spot": 1042.0,
        "trend_alignment": 0,
        "sigma": 0.2,
    }
    rows = [
        (number, *(defaults | forecast).values())
        for number, forecast in enumerate(forecasts)
    ]
    schema = "number int, symbol string, prob_up double, spot double, trend_alignment int, sigma double"
    return evaluate_forecasts(
        spark.createDataFrame(rows, schema), standard_instruments(spark), config
    )


def collect_ordered(df, *columns: str) -> list:
    return [
        tuple(row) if len(columns) > 1 else row[0]
        for row in df.orderBy("number").select(*columns).collect()
    ]


def test_noise_band_boundaries_produce_signals(spark):
    forecasts = [{"prob_up": prob_up} for prob_up in (0.46, 0.4601, 0.5399, 0.54)]
    signals = to_signals(judged(spark, *forecasts))
    assert collect_ordered(signals, "direction", "confidence") == [
        ("BEARISH", 54.0),
        ("BULLISH", 54.0),
    ]
    wide_band_config = TradeConfig(bearish_at=0.45, bullish_at=0.55)
    assert (
        collect_ordered(judged(spark, *forecasts, config=wide_band_config), "status")
        == ["noise_band"] * 4
    )


def test_trend_filter_rejects_only_opposing_trends(spark):
    df = judged(
        spark,
        *(
            {"prob_up": p, "trend_alignment": trend}
            for p in (0.6, 0.4)
            for trend in (-1, 0, 1)
        ),
    )
    assert collect_ordered(df, "status") == [
        "trend_conflict",
        *["signal"] * 4,
        "trend_conflict",
    ]


def test_strike_steps_contract_names_and_lot_sizes(spark):
    spots = [1000.0, 1000.01, 2000.0, 2000.01, 1025.0, 1075.0]
    other_forecasts = [
        {"symbol": "^NSEI", "spot": 24025.0},
        {"symbol": "^NSEBANK", "spot": 950.0},
        {"symbol": "XNS.NS", "prob_up": 0.1},
    ]
    df = judged(spark, *({"spot": spot} for spot in spots), *other_forecasts)
    assert collect_ordered(df, "ticker", "strike_step", "contract", "lot_size") == [
        ("SBIN", 10, "1000 CE", 1500),
        ("SBIN", 50, "1000 CE", 1500),
        ("SBIN", 50, "2000 CE", 1500),
        ("SBIN", 100, "2000 CE", 1500),
        ("SBIN", 50, "1000 CE", 1500),
        ("SBIN", 50, "1100 CE", 1500),
        ("NIFTY", 50, "24000 CE", 25),
        ("BANKNIFTY", 100, "1000 CE", 15),
        ("XNS", 50, "1050 PE", 25),
    ]


def test_invalid_contract_does_not_affect_other_rows(spark):
    low_premium_forecast = {"symbol": "^NSEBANK", "spot": 100.0, "sigma": 0.01}
    df = judged(
        spark,
        {"spot": 5.0},
        {"sigma": None},
        {"spot": 1e300},
        low_premium_forecast,
        {"sigma": 0.0},
        {},
    )
    assert collect_ordered(df, "status") == [
        *["invalid_contract"] * 3,
        "unsizable",
        "unsizable",
        "signal",
    ]


def test_ranks_by_rounded_confidence_then_universe_order(spark):
    first_df = judged(
        spark,
        {"symbol": "OTHER", "prob_up": 0.5844},
        {"symbol": "ITC.NS", "prob_up": 0.5844},
    )
    second_df = judged(
        spark,
        {"symbol": "SBIN.NS", "prob_up": 0.5841},
        {"symbol": "TCS.NS", "prob_up": 0.3},
    )
    ranked = (
        rank_signals(combine_signals(to_signals(first_df), to_signals(second_df)))
        .orderBy("signal_rank")
        .collect()
    )
    assert [(row.ticker, row.confidence) for row in ranked] == [
        ("TCS", 70.0),
        ("SBIN", 58.4),
        ("ITC", 58.4),
        ("OTHER", 58.4),
    ]


def test_finds_exit_in_session_with_many_bars(spark):
    closes = [1000.0] * 1300 + [1010.0] + [1000.0] * 400
    times = [MARKET_OPEN + timedelta(seconds=step) for step in range(len(closes))]
    bars = bar_series(
        table(
            spark,
            "bars",
            [("A", ts, *[close] * 4, 1) for ts, close in zip(times, closes)],
        )
    )
    entries = [(0, "CE"), (600, "PE"), (1301, "CE"), (1700, "CE")]
    rows = [
        (
            step,
            times[step],
            option_type,
            black_scholes(option_type, 1000, 1000, 3 / 365, 0.065, 0.2),
        )
        for step, option_type in entries
    ]
    signals = spark.createDataFrame(
        rows, "number int, ts timestamp_ntz, option_type string, premium double"
    )
    exits = with_exit(
        signals.withColumns(
            {"symbol": F.lit("A"), "strike": F.lit(1000), "sigma": F.lit(0.2)}
        ),
        bars,
    )
    assert collect_ordered(
        exits, "outcome", "bars_held", "exit_ts", "exit_premium"
    ) == [
        (
            "target",
            1300,
            times[1300],
            pytest.approx(black_scholes("CE", 1010, 1000, 3 / 365, 0.065, 0.2)),
        ),
        (
            "stop",
            700,
            times[1300],
            pytest.approx(black_scholes("PE", 1010, 1000, 3 / 365, 0.065, 0.2)),
        ),
        ("session_end", 399, times[-1], pytest.approx(rows[2][-1])),
        ("no_bars", 0, None, None),
    ]
