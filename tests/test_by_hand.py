"""Query tests on small synthetic inputs, with expected results computed by hand from the intended behavior."""

from __future__ import annotations

import json
import math
from datetime import date, datetime, timedelta

import pytest
from pytest import approx

from strikeline.cli import QUERIES
from strikeline.config import ModelConfig
from strikeline.models.drift import compute_feature_drift
from strikeline.operators.exits import capital_in_use, profit_curve, realized_totals
from strikeline.operators.pricing import screen_quotes
from strikeline.operators.signals import count_by_status
from tests.awkward import signal
from tests.support import MARKET_OPEN, add_file, make_arrow_table, bar_times, table

DAY = date(2025, 11, 3)
NAN = math.nan


def at(minute: float, day: int = 0) -> datetime:
    return MARKET_OPEN + timedelta(days=day, minutes=minute)


def make_bar(
    ts: datetime, close: float = 10.0, volume: int = 1, symbol: str = "A"
) -> tuple:
    return (symbol, ts, close, close + 1, close - 1, close, volume)


def make_tick(seq: int, ts: datetime, price: float | None, size: int = 1) -> tuple:
    return (seq, "A", ts, price, size, ts)


def make_forecasts(*entries: tuple[float, float]) -> list[tuple]:
    """Build score rows for a single desk and symbol from (minute, probability) pairs."""
    return [
        (score_id, 1, "A", at(minute), prob_up)
        for score_id, (minute, prob_up) in enumerate(entries)
    ]


def make_document(*signals: dict) -> str:
    return json.dumps(
        {"meta": {"timestamp_ist": "2025-11-03 09:22 IST"}, "signals": signals}
    )


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name: str, *columns: str, **tables: list[tuple]) -> list[tuple]:
        for table_name, rows in tables.items():
            add_file(tmp_path, table_name, make_arrow_table(table_name, rows))
        result_df = QUERIES[query_name](spark, str(tmp_path)).select(*columns or ["*"])
        return sorted(
            map(tuple, result_df.collect()),
            key=lambda row: [(value is not None, value) for value in row],
        )

    return run_query


def test_gap_spans_overnight_and_excludes_holidays(run):
    bars = [
        make_bar(at(360)),
        make_bar(at(367)),
        make_bar(at(370), NAN),
        make_bar(at(5, day=3)),
        make_bar(at(10, day=3)),
    ]
    assert run("bar_gap_report", bars=bars) == [("A", at(365), at(0, day=3), 3)]


def test_revision_history_ignores_unchanged_refetch_but_records_reverted_values(run):
    closes = enumerate([5.0, 5.0, 6.0, NAN, 5.0])
    downloads = [
        (n, "A", str(MARKET_OPEN), None, 5.0, 7.0, 4.0, close, 1, at(n))
        for n, close in closes
    ]
    assert run(
        "bar_revision_history",
        "version",
        "close",
        "valid_from",
        "valid_to",
        raw_bars=downloads,
    ) == [
        (1, 5, at(0), at(2)),
        (2, 6, at(2), at(4)),
        (3, 5, at(4), None),
    ]


def test_reconciliation_counts_both_sources_without_volume_overflow(run):
    ticks = [
        make_tick(1, at(1), 12.0, 2**60),
        make_tick(2, at(6), 10.5, 2**60),
        make_tick(3, at(11), 9.0),
        make_tick(4, at(0, 1), 9.0),
    ]
    bars = [
        make_bar(at(0), volume=2**62),
        make_bar(at(5), volume=2**62),
        make_bar(at(20)),
        make_bar(at(25)),
    ]
    assert run("tick_bar_reconciliation", ticks=ticks, bars=bars) == [
        ("A", DAY, 2, 1, 2, 1, approx(0.2), 0.25)
    ]


def test_vwap_gap_handles_total_volume_exceeding_int64(run):
    bars = [make_bar(at(0), 10.0, 2**62), make_bar(at(5), 30.0, 2**62)]
    gaps = run(
        "latest_vwap_gap",
        "vwap",
        "dist_to_vwap",
        bars=bars,
        vol_index=[],
        instruments=[("A", 0, 1, None, None)],
    )
    assert gaps == [(20, 0.5)]


def test_hourly_bars_align_to_market_open(run):
    bars = [
        make_bar(at(0), 10.0, 1),
        make_bar(at(55), 20.0, 3),
        make_bar(at(55), 20.0, 3),
        make_bar(at(60), 5.0, 0),
    ]
    assert run("hourly_daily_bars", bars=bars) == [
        ("A", "day", datetime(2025, 11, 3), 10, 21, 4, 5, 4, 3, 17.5),
        ("A", "hour", at(0), 10, 21, 9, 20, 4, 2, 17.5),
        ("A", "hour", at(60), 5, 6, 4, 5, 0, 1, None),
    ]


def test_higher_timeframe_trend_uses_only_completed_hours_and_days(run):
    bars = [
        make_bar(at(0), 13.0),
        make_bar(at(0, 1), 26.0),
        make_bar(at(60, 1), 16.0),
        make_bar(at(65, 1), 14.0),
    ]
    assert run(
        "higher_timeframe_trend", "ts", "hour_ema", "day_ema", "trend", bars=bars
    ) == [
        (at(0), None, None, 0),
        (at(0, 1), 13, 13, 0),
        (at(60, 1), approx(15), 13, 1),
        (at(65, 1), approx(15), 13, 0),
    ]


def test_relative_volume_excludes_current_bar_from_mean(run):
    bars = [
        make_bar(ts, volume=volume)
        for ts, volume in zip(bar_times(22), [0, 20] * 10 + [40, 6])
    ]
    expected = [(None, None)] * 20 + [(10, 4), (12, 0.5)]
    assert run("relative_volume", "mean_volume", "rvol", bars=bars) == expected


def test_surge_leaders_returns_top_ten_with_ties_broken_by_time_and_symbol(run):
    peaks = dict(zip("ABCDEFGHIJK", [2, 3, 4, 5, 6, 7, 8, 9, 10, 12, 12]))
    volumes = {symbol: [10] * 20 + [10 * peak, 1] for symbol, peak in peaks.items()}
    volumes["B"] = [10] * 20 + [30, 33]
    bars = [
        make_bar(ts, 10.0, volume, symbol)
        for symbol in volumes
        for ts, volume in zip(bar_times(22), volumes[symbol])
    ]
    expected = [
        (rank, symbol, at(100), peaks[symbol])
        for rank, symbol in enumerate("JKIHGFEDCB", 1)
    ]
    assert (
        run("volume_surge_leaders", "surge_rank", "symbol", "ts", "rvol", bars=bars)
        == expected
    )


def test_ticks_to_bars_orders_by_time_then_sequence_and_excludes_window_end(run):
    ticks = [
        make_tick(9, at(0), 11.0),
        make_tick(8, at(0), 10.0, 2),
        make_tick(1, at(4.99), 9.0),
        make_tick(2, at(2), -1.0),
    ]
    ticks += [make_tick(1, at(4.99), 9.0), make_tick(3, at(5), 7.0, 0)]
    assert run("ticks_to_bars", ticks=ticks) == [
        ("A", at(0), 10, 11, 9, 9, 4, 3),
        ("A", at(5), 7, 7, 7, 7, 0, 1),
    ]


def test_market_hours_include_entire_closing_minute(run):
    ticks = [
        make_tick(1, at(-0.01), 1.0),
        make_tick(2, at(0), None),
        make_tick(2, at(0), None),
        make_tick(3, at(375.99), 1.0),
    ]
    assert run(
        "market_hours_filter", "seq", ticks=[*ticks, make_tick(4, at(376), 1.0)]
    ) == [(2,), (2,), (3,)]


def test_coverage_includes_symbols_from_either_table(run):
    bars = [make_bar(at(0), symbol="A.NS")] * 2 + [
        make_bar(at(0, 1), symbol="A.NS"),
        make_bar(at(5, 1), NAN, 1, "A.NS"),
    ]
    instruments = [("A.NS", 0, 50, None, None), ("^I", 1, None, 100, "INDEX")]
    tables = {
        "bars": [*bars, make_bar(at(0), symbol="B.NS.NS")],
        "instruments": instruments,
        "vol_index": [(1, at(0), 9.0)],
    }
    assert run("universe_coverage", **tables) == [
        ("A.NS", True, "A", 50, 4, 2, 2, at(0), at(0, 1), True),
        ("B.NS.NS", False, "B", 25, 1, 1, 1, at(0), at(0), False),
        ("^I", True, "INDEX", 25, 0, 0, 0, None, None, False),
    ]


def test_streak_ends_on_neutral_rescore_but_continues_overnight(run):
    scores = make_forecasts(
        (0, 0.54),
        (5, 0.7),
        (10, 0.9),
        (10, 0.5),
        (15, 0.6),
        (20, 0.46),
        (25, NAN),
        (1440, 0.25),
    )
    assert run(
        "direction_streaks",
        "start_ts",
        "end_ts",
        "direction",
        "n_scores",
        "peak_confidence",
        scores=scores,
    ) == [
        (at(0), at(5), "BULLISH", 2, 0.7),
        (at(15), at(15), "BULLISH", 1, 0.6),
        (at(20), at(1440), "BEARISH", 2, 0.75),
    ]


def test_skipped_predictions_do_not_extend_cooldown(run):
    scores = make_forecasts(
        (0, 0.6), (5, 0.4), (10, 0.6), (15, 0.4), (25, 0.6), (30, 0.5), (35, 0.6)
    )
    entries = run(
        "non_overlapping_entries",
        "score_id",
        "direction",
        "entry_no",
        "n_skipped",
        scores=scores,
    )
    assert entries == [(0, "BULLISH", 1, 2), (3, "BEARISH", 2, 1), (6, "BULLISH", 3, 0)]


def test_forecast_status_is_first_failed_check(spark):
    scores = make_forecasts(
        (99, 2.0),
        (99, 0.5),
        (0, 0.5),
        (0, 0.4),
        (5, 0.6),
        (10, 0.6),
        (0, 0.6),
        (0, 0.54),
    )
    states = [
        ("A", at(0), 1000.0, 1, 0.3),
        ("A", at(5), 1000.0, 0, None),
        ("A", at(10), 1000.0, 0, 0.0),
    ]
    states = spark.createDataFrame(
        states,
        "symbol string, ts timestamp_ntz, spot double, trend_alignment int, sigma double",
    )
    counts_df = count_by_status(
        table(spark, "scores", scores), states, table(spark, "instruments", [])
    )
    rejections = [
        "bad_score",
        "no_features",
        "noise_band",
        "trend_conflict",
        "invalid_contract",
        "unsizable",
    ]
    assert dict(counts_df.select("status", "share").collect()) == dict.fromkeys(
        rejections, 0.125
    ) | {"signal": 0.25}


# Over a three-bar horizon, the first close rises and the second is flat. Later bars have no outcome.
RISE_THEN_FLAT = [
    make_bar(ts, close)
    for ts, close in zip(bar_times(5), [10.0, 12.0, 9.0, 11.0, 12.0])
]


def test_calibration_uses_twenty_equal_width_bins(run):
    scores = make_forecasts((0, 0.55), (5, 0.59), (0, 1.0), (10, 0.55), (0, 1.5))
    expected = [(1, 11, 2, 1, approx(0.57), 0.5), (1, 19, 1, 1, 1, 1)]
    assert run("score_calibration", scores=scores, bars=RISE_THEN_FLAT) == expected


def test_wider_noise_band_retains_fewer_predictions(run):
    scores = make_forecasts((0, 0.5), (0, 0.48), (5, 0.46), (5, 0.56))
    expected = (
        [(4, 2, 1, 0.5)]
        + [(3, 1, 0.75, 1 / 3)] * 2
        + [(2, 1, 0.5, 0.5)] * 2
        + [(1, 0, 0.25, 0)] * 2
    )
    expected += [(0, 0, 0, None)] * 4
    assert run("noise_band_sweep", scores=scores, bars=RISE_THEN_FLAT) == [
        (1, w, *row) for w, row in enumerate(expected)
    ]


def test_fee_rollup_distinguishes_null_desk_from_daily_subtotal(run):
    """Buying for 10,000 and selling for 11,000 incurs fees of 40 + 16.5 + 7.3563 + 0.021 + 0.3 + 8.527914."""
    trades = [(1, 7, "A", at(0), 10.0, 100, 10)] * 2 + [
        (2, None, "A", at(5), 10.0, None, 40),
        (3, 7, "A", at(5), NAN, 1, 1),
    ]
    fees = 72.705214
    assert run(
        "daily_fee_totals",
        "level",
        "desk_id",
        "n_trades",
        "total_fees",
        trades=trades,
        instruments=[],
    ) == [
        ("all", None, 2, approx(2 * fees)),
        ("day", None, 2, approx(2 * fees)),
        ("desk_day", None, 1, approx(fees)),
        ("desk_day", 7, 1, approx(fees)),
    ]


def test_snapshot_changes_skips_malformed_document(run):
    first = make_document(*map(signal, "ABCD"))
    second = make_document(
        signal("A"),
        signal("B", direction="BULLISH", contract="1 CE"),
        signal("C", contract="1 PE"),
        signal("E"),
    )
    snapshots = [(1, 1, first), (2, 1, "{"), (3, 1, second)]
    assert run(
        "snapshot_changes",
        "snapshot_id",
        "ticker",
        "change",
        signal_snapshots=snapshots,
    ) == [
        *((1, ticker, "added") for ticker in "ABCD"),
        *zip([3] * 4, "BCDE", ["flipped", "rolled", "removed", "added"]),
    ]


def test_snapshot_audit_reports_only_violated_rules(run):
    signals = {
        None: signal("A"),
        "order": signal("B", confidence=58.1),
        "repeated_ticker": signal("A"),
        "missing_field": signal("C", spot=None),
        "wrong_side": signal("D", contract="730 CE"),
        "quantity": signal("E", lot_size=551),
        "fees": signal("F", plan={"capital_required": 22010.0}),
        "net": signal("G", plan={"gross_profit": 2200.02}),
        "under_target": signal(
            "H", plan={"gross_profit": 2103.3, "net_profit": 1999.99}
        ),
        "noise_band": signal("I", confidence=53.9),
    }
    findings = run(
        "snapshot_audit",
        "position",
        "rule",
        signal_snapshots=[(1, 1, make_document(*signals.values()))],
    )
    assert findings == list(enumerate(signals, 1))[1:]


def test_combined_ranking_uses_latest_complete_snapshot_per_desk(run):
    snapshots = [
        (
            1,
            1,
            make_document(
                signal("A"), signal("A", confidence=None), signal(None, confidence=70)
            ),
        ),
        (2, 1, "{"),
        (3, 2, make_document(signal("A"))),
        (4, 3, make_document(signal("A", confidence=99))),
        (5, 3, make_document()),
    ]
    ranking = run(
        "combined_signal_ranking",
        "overall_rank",
        "desk_id",
        "position",
        "n_desks",
        signal_snapshots=snapshots,
    )
    assert ranking == [(1, 1, 3, None), (2, 1, 1, 2), (3, 2, 1, 2), (4, 1, 2, 2)]


def test_signal_outcome_is_measured_from_last_bar_before_publish_time(run):
    bars = [
        make_bar(ts, close, symbol="A.NS")
        for ts, close in zip(bar_times(6), [3.0, 10.0, 4.0, 4.0, 5.0, 30.0])
    ]
    body = make_document(
        signal("A"),
        signal("A", direction="BULLISH"),
        signal("Z"),
        signal("A", direction="FLAT"),
    )
    tables = {
        "bars": bars,
        "instruments": [("A.NS", 0, 1, None, None)],
        "signal_snapshots": [(1, 1, body)],
    }
    assert run(
        "published_signal_outcomes",
        "position",
        "entry_ts",
        "exit_ts",
        "signed_return",
        "hit",
        **tables,
    ) == [
        (1, at(5), at(20), approx(math.log(2)), True),
        (2, at(5), at(20), approx(-math.log(2)), False),
        (3, None, None, None, None),
    ]


@pytest.fixture
def closed(spark):
    """Return sample trades. A 10,000 position nets 927.294786 if sold for 11,000, or -1,567.918879 for 8,500."""
    trades = [
        (1, "A", "CE", at(0), at(10), "target", 10.0, 11.0, 1000),
        (1, "A", "PE", at(5), at(20), "target", 10.0, 11.0, 1000),
        (1, "B", "CE", at(10), at(20), "stop", 10.0, 8.5, 1000),
        (1, "B", "CE", at(0, 1), at(5, 1), "stop", 10.0, 8.5, 1000),
        (1, "B", "CE", at(370, 1), None, "no_bars", 10.0, None, 1000),
    ]
    ddl = "desk_id long, symbol string, option_type string, ts timestamp_ntz, exit_ts timestamp_ntz, outcome string"
    return spark.createDataFrame(
        trades, f"{ddl}, premium double, exit_premium double, required_qty long"
    )


def test_profit_curve_measures_drawdown_from_running_peak(closed):
    curve_df = (
        profit_curve(closed)
        .orderBy("session")
        .select("n_trades", "n_targets", "cumulative_profit", "drawdown")
    )
    assert curve_df.collect() == [
        (3, 2, approx(286.670693), 0),
        (1, 0, approx(-1281.248186), approx(1567.918879)),
    ]


def test_realized_totals_aggregates_closed_trades_by_symbol_net_of_fees(closed):
    totals_df = (
        realized_totals(closed, ["symbol"])
        .orderBy("symbol")
        .select("n_trades", "n_stops", "buy_turnover", "net_profit")
    )
    assert totals_df.collect() == [
        (2, 0, 20_000, approx(1854.589572)),
        (2, 2, 20_000, approx(-3135.837758)),
    ]


def test_capital_is_in_use_from_entry_until_exit(closed):
    assert capital_in_use(closed).orderBy("ts").drop("desk_id").collect() == [
        (at(0), 1, 0, 1, 1, 10_000, 10_000),
        (at(5), 1, 0, 2, 1, 20_000, 10_000),
        (at(10), 1, 1, 2, 2, 20_000, 10_000),
        (at(20), 0, 2, 0, 0, 0, 0),
        (at(0, 1), 1, 0, 1, 1, 10_000, 10_000),
        (at(5, 1), 0, 1, 0, 0, 0, 0),
    ]


def test_drift_ignores_purged_rows_and_floating_point_noise(spark):
    drifting = [1.0, 2.0, 3.0, 4.0, 99.0, 99.0, 99.0, 3.0, 5.0]
    stable = [7.0] * 8 + [7.0 + 1e-12]
    splits = ["train"] * 4 + ["purged"] * 3 + ["test"] * 2
    rows = [
        ("A", position, 9, 4, split, vector)
        for position, (split, *vector) in enumerate(zip(splits, drifting, stable))
    ]
    rows = spark.createDataFrame(
        rows, ["symbol", "position", "series_rows", "n_train", "split", "features"]
    )
    report_df = compute_feature_drift(
        rows, ModelConfig(features=("moving", "still"))
    ).orderBy("feature")
    assert report_df.collect() == [
        ("A", "moving", 4, 2, 0.5, 1, True),
        ("A", "still", 4, 2, 0, 0, False),
    ]


def test_quote_at_fair_value_is_within_buy_limit(spark):
    """At zero volatility, a call with strike 100 and spot 110 is worth 10."""
    quotes = [
        (110.0, None, 1.0),
        (NAN, 0.0, 1.0),
        (110.0, 0.0, 0.0),
        (110.0, 0.0, 10.0),
        (110.0, 0.0, 10.5),
    ]
    quotes = spark.createDataFrame(
        quotes, "spot double, realized_vol double, market_premium double"
    )
    screened_df = screen_quotes(
        quotes.selectExpr(
            "*", "100d AS strike", "1d AS time_to_expiry", "'CE' AS option_type"
        )
    )
    assert screened_df.select("status", "fair_value", "edge").collect() == [
        ("no_volatility", None, None),
        ("invalid_contract", None, None),
        ("no_quote", 10, None),
        ("within_limit", 10, 0),
        ("above_limit", 10, -0.5),
    ]
