"""Queries that generate signals from desk forecasts and evaluate forecast quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strikeline.cluster import broadcast_if_small, checkpoint, new_work_folder
from strikeline.config import RunConfig
from strikeline.functions.calls import is_counter_trend
from strikeline.functions.clock import BAR_MINUTES
from strikeline.operators import episodes, forecast_quality, indicators, signals
from strikeline.operators.bars import bar_series, valid_bars
from strikeline.operators.exits import (
    OPEN_POSITION_COLUMNS,
    capital_in_use,
    profit_curve,
    with_exit,
)
from strikeline.operators.risk import value_at_risk
from strikeline.operators.universe import with_contract
from strikeline.sources.inputs import read_table, read_tables
from strikeline.sources.schemas import BAR_KEY, SIGNAL_COLUMNS
from strikeline.sources.tables import save_table

_SCORE_KEY = ("score_id", "desk_id", *BAR_KEY)


def _read_watched_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    scores, bars = read_tables(spark, data_dir, "scores", "bars")
    scored_symbols = checkpoint(scores.select("symbol").distinct())
    return bars.join(
        broadcast_if_small(scored_symbols, scored_symbols.count()),
        "symbol",
        "left_semi",
    )


def _load_signal_inputs(
    spark: SparkSession, data_dir: str, config: RunConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    scores, vol_index, instruments = read_tables(
        spark, data_dir, "scores", "vol_index", "instruments"
    )
    return (
        scores,
        signals.market_states(
            _read_watched_bars(spark, data_dir), vol_index, config.features
        ),
        instruments,
    )


def _load_labelled_scores(
    spark: SparkSession, data_dir: str, config: RunConfig
) -> DataFrame:
    return forecast_quality.with_outcome(
        *read_tables(spark, data_dir, "scores", "bars"), config.features.horizon_bars
    )


def _build_closed_trades(
    spark: SparkSession, data_dir: str, config: RunConfig
) -> DataFrame:
    accepted = signals.filter_passed(
        signals.evaluate_scores(
            *_load_signal_inputs(spark, data_dir, config), config.trade
        )
    )
    bars = bar_series(read_table(spark, data_dir, "bars"))
    return with_exit(
        accepted.select("score_id", "desk_id", *OPEN_POSITION_COLUMNS),
        bars,
        config.trade,
    )


def direction_calls(
    spark: SparkSession, data_dir: str, config: RunConfig = RunConfig()
) -> DataFrame:
    """Return the direction and confidence of each forecast outside the noise band."""
    calls = signals.directional_calls(
        read_table(spark, data_dir, "scores"), config.trade
    )
    return calls.select(*_SCORE_KEY, "direction", "confidence")


def trend_veto(
    spark: SparkSession, data_dir: str, config: RunConfig = RunConfig()
) -> DataFrame:
    """Join each directional call to its bar's trend and flag counter-trend calls."""
    trend_indicator = indicators.ema_trend(
        config.features.fast_span, config.features.slow_span
    )
    trends = indicators.with_indicators(
        bar_series(_read_watched_bars(spark, data_dir)), trend_indicator
    )
    calls = direction_calls(spark, data_dir, config).join(trends.df, list(BAR_KEY))
    return calls.select(
        *_SCORE_KEY, "direction", "trend_alignment", is_counter_trend().alias("vetoed")
    )


def contract_selection(
    spark: SparkSession, data_dir: str, config: RunConfig = RunConfig()
) -> DataFrame:
    """Return the at-the-money option, display name and lot size for each directional call."""
    bars, instruments = read_tables(spark, data_dir, "bars", "instruments")
    spot_prices = (
        valid_bars(bars).select(*BAR_KEY, F.col("close").alias("spot")).distinct()
    )
    calls = direction_calls(spark, data_dir, config).join(spot_prices, list(BAR_KEY))
    contracts = with_contract(calls, instruments, config.trade)
    return contracts.select(
        "score_id",
        "symbol",
        "ticker",
        "spot",
        "strike_step",
        "strike",
        "option_type",
        "contract",
        "lot_size",
    )


def signals_from_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: RunConfig = RunConfig(),
) -> DataFrame:
    """Convert forecasts to priced and sized signals, rank them per desk and bar timestamp, and write them."""
    scores, states, instruments = _load_signal_inputs(spark, data_dir, config)
    accepted = signals.to_signals(
        signals.evaluate_scores(scores, states, instruments, config.trade), config.trade
    )
    ranked = signals.rank_signals(
        accepted, ["desk_id", "ts"], "score_id", sized_by=scores
    )
    target_dir = output_dir or new_work_folder(spark, "signals")
    return save_table(
        ranked.select(*_SCORE_KEY, "signal_rank", *SIGNAL_COLUMNS),
        f"{target_dir}/signals",
    )


def gate_funnel_counts(
    spark: SparkSession, data_dir: str, config: RunConfig = RunConfig()
) -> DataFrame:
    """Count the forecasts rejected by each filter and those that become signals, per desk and day."""
    return signals.count_by_status(
        *_load_signal_inputs(spark, data_dir, config), config.trade
    )


def signal_exit_outcomes(
    spark: SparkSession, data_dir: str, config: RunConfig = RunConfig()
) -> DataFrame:
    """Determine whether each signal's option hit its target or its stop-loss first before the session ended."""
    closed_trades = _build_closed_trades(spark, data_dir, config).withColumnRenamed(
        "premium", "entry_premium"
    )
    return closed_trades.select(
        "score_id", "entry_premium", "outcome", "exit_ts", "exit_premium", "bars_held"
    )


def desk_pnl_curve(
    spark: SparkSession, data_dir: str, config: RunConfig = RunConfig()
) -> DataFrame:
    """Compute P&L net of fees per desk and session, assuming every signal is traded and held until its exit."""
    return profit_curve(_build_closed_trades(spark, data_dir, config), config.trade)


def desk_capital_in_use(
    spark: SparkSession, data_dir: str, config: RunConfig = RunConfig()
) -> DataFrame:
    """Compute each desk's concurrent open positions and capital in use throughout the day."""
    return capital_in_use(_build_closed_trades(spark, data_dir, config))


def desk_value_at_risk(
    spark: SparkSession, data_dir: str, config: RunConfig = RunConfig()
) -> DataFrame:
    """Compute the historical value at risk of each desk's portfolio of active signals over the forecast horizon."""
    scores, vol_index, instruments = read_tables(
        spark, data_dir, "scores", "vol_index", "instruments"
    )
    bars = _read_watched_bars(spark, data_dir)
    states = checkpoint(
        signals.market_states(bars, vol_index, config.features, "forward_return")
    )
    latest = checkpoint(signals.get_latest_forecasts(scores, states))
    return value_at_risk(
        signals.filter_passed(
            signals.evaluate_forecasts(latest, instruments, config.trade)
        ),
        states,
        config.trade,
    )


def direction_streaks(
    spark: SparkSession, data_dir: str, config: RunConfig = RunConfig()
) -> DataFrame:
    """Find streaks of consecutive forecasts in the same direction, per desk and symbol."""
    return episodes.find_streaks(read_table(spark, data_dir, "scores"), config.trade)


def non_overlapping_entries(
    spark: SparkSession, data_dir: str, config: RunConfig = RunConfig()
) -> DataFrame:
    """Select each desk's non-overlapping entries, holding positions for the forecast horizon (default 15 minutes)."""
    hold_minutes = BAR_MINUTES * config.features.horizon_bars
    return episodes.select_non_overlapping_entries(
        read_table(spark, data_dir, "scores"), hold_minutes, config.trade
    )


def score_quality(
    spark: SparkSession, data_dir: str, config: RunConfig = RunConfig()
) -> DataFrame:
    """Evaluate forecasts against realised outcomes, per desk and overall."""
    return forecast_quality.quality_by_desk(
        _load_labelled_scores(spark, data_dir, config)
    )


def score_calibration(
    spark: SparkSession, data_dir: str, config: RunConfig = RunConfig()
) -> DataFrame:
    """Compare each desk's predicted probabilities with the observed frequency of price increases."""
    return forecast_quality.calibration_bins(
        _load_labelled_scores(spark, data_dir, config)
    )


def noise_band_sweep(
    spark: SparkSession, data_dir: str, config: RunConfig = RunConfig()
) -> DataFrame:
    """Compare noise band widths by the number of directional calls retained and their hit rate."""
    return forecast_quality.sweep_noise_band(
        _load_labelled_scores(spark, data_dir, config)
    )


def score_recalibration(
    spark: SparkSession, data_dir: str, config: RunConfig = RunConfig()
) -> DataFrame:
    """Fit a mapping from predicted to calibrated probabilities for each desk."""
    return forecast_quality.fit_recalibration(
        _load_labelled_scores(spark, data_dir, config)
    )
