"""Convert forecast probabilities into ranked option signals: filtering, contract selection, pricing and sizing."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strikeline.config import FeatureConfig, TradeConfig
from strikeline.functions.calls import (
    is_counter_trend,
    signal_confidence,
    signal_direction,
    is_probability,
)
from strikeline.functions.clock import session_date
from strikeline.functions.numeric import is_false_or_null
from strikeline.operators.features import feature_series, with_volatility
from strikeline.operators.pricing import price_options, with_standard_terms
from strikeline.operators.rows import filter_without_pushdown, latest_per_key
from strikeline.operators.series import Series, with_rank
from strikeline.operators.sizing import size_positions, with_trade_levels
from strikeline.operators.universe import with_contract
from strikeline.sources.schemas import BAR_KEY

SIGNAL = "signal"
MARKET_STATE_COLUMNS = ("spot", "trend_alignment", "sigma")
# Deduplication key and ordering: one forecast per desk and symbol, by latest bar and then by last score sent.
WATCH = ("desk_id", "symbol")
RECENCY = ("ts", "score_id")


def directional_calls(
    scores: DataFrame, config: TradeConfig = TradeConfig()
) -> DataFrame:
    """Keep the forecasts outside the noise band, and add their ``direction`` and fractional ``confidence``."""
    directional = scores.withColumn(
        "direction", signal_direction("prob_up", config)
    ).where(F.col("direction").isNotNull())
    return directional.withColumn("confidence", signal_confidence())


def market_states(
    bars: DataFrame,
    vol_index: DataFrame,
    config: FeatureConfig = FeatureConfig(),
    *extra_cols: str,
) -> DataFrame:
    """Compute the per-bar market state used to evaluate forecasts: ``spot``, ``trend_alignment`` and ``sigma``."""
    return with_market_state(feature_series(bars, vol_index, config), config).select(
        *BAR_KEY, *MARKET_STATE_COLUMNS, *extra_cols
    )


def with_market_state(
    features: Series, config: FeatureConfig = FeatureConfig()
) -> Series:
    """Add the remaining ``MARKET_STATE_COLUMNS`` to feature rows."""
    return with_volatility(features, config).with_columns({"spot": F.col("close")})


def get_latest_forecasts(scores: DataFrame, states: DataFrame) -> DataFrame:
    """Inner-join valid forecasts to their bar's market state and return the latest per desk and symbol."""
    return latest_per_key(
        scores.where(is_probability()).join(states, list(BAR_KEY)), WATCH, RECENCY
    )


def evaluate_forecasts(
    forecasts: DataFrame, instruments: DataFrame, config: TradeConfig = TradeConfig()
) -> DataFrame:
    """Select, price and size a contract for each row of ``symbol``, ``prob_up`` and market state, and add ``status``.

    The status is ``signal`` or the first check that the row fails. No row is dropped or raises an error.
    """
    with_direction = forecasts.withColumn(
        "direction", signal_direction("prob_up", config)
    )
    contracts = with_standard_terms(
        with_contract(with_direction, instruments, config), config
    )
    priced = price_options(contracts, config.premium_floor)
    status = (
        F.when(F.col("direction").isNull(), "noise_band")
        .when(is_counter_trend(), "trend_conflict")
        .when(F.col("premium").isNull(), "invalid_contract")
        .when(F.col("required_lots").isNull(), "unsizable")
        .otherwise(SIGNAL)
    )
    return size_positions(priced, config).withColumn("status", status)


def filter_passed(evaluated: DataFrame) -> DataFrame:
    """Return the evaluated forecasts that passed every check, without rounding them."""
    return filter_without_pushdown(evaluated, F.col("status") == SIGNAL)


def to_signals(evaluated: DataFrame, config: TradeConfig = TradeConfig()) -> DataFrame:
    """Format the passing forecasts for publication, with trade levels and ``confidence`` as a percentage."""
    display_cols = {
        "spot": F.bround("spot", 2),
        "confidence": F.bround(signal_confidence() * 100.0, 1),
    }
    return with_trade_levels(filter_passed(evaluated), config).withColumns(display_cols)


def evaluate_scores(
    scores: DataFrame,
    states: DataFrame,
    instruments: DataFrame,
    config: TradeConfig = TradeConfig(),
) -> DataFrame:
    """Evaluate the directional forecasts whose bar has a market state."""
    directional = scores.where(signal_direction("prob_up", config).isNotNull())
    # Rebalance after the join to reduce skew from hot symbols and keep each stage's code small enough to compile.
    matched = directional.join(states, list(BAR_KEY)).hint("rebalance")
    return evaluate_forecasts(matched, instruments, config)


def rank_signals(
    signals: DataFrame,
    keys: Sequence[str] = (),
    tie_break: str = "symbol",
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add ``signal_rank`` by descending published confidence. Break ties by universe order, unlisted symbols last."""
    universe_order = F.col("universe_order")
    order = [
        -F.col("confidence"),
        universe_order.isNull(),
        universe_order,
        F.col(tie_break),
    ]
    return with_rank(signals, "signal_rank", order, keys, sized_by)


def combine_signals(*runs: DataFrame) -> DataFrame:
    """Union the signals from separate universe runs, without deduplicating."""
    return reduce(DataFrame.unionByName, runs)


def count_by_status(
    scores: DataFrame,
    states: DataFrame,
    instruments: DataFrame,
    config: TradeConfig = TradeConfig(),
) -> DataFrame:
    """Compute the count and share of forecasts with each status, per desk and session."""
    status = (
        F.when(is_false_or_null(is_probability()), "bad_score")
        .when(F.col("spot").isNull(), "no_features")
        .otherwise(F.col("status"))
    )
    counts = (
        evaluate_forecasts(
            scores.join(states, list(BAR_KEY), "left"), instruments, config
        )
        .groupBy("desk_id", session_date().alias("session"), status.alias("status"))
        .agg(
            F.count("*").alias("n_scores"),
            F.count_distinct("symbol").alias("n_symbols"),
        )
    )
    session_total = F.sum("n_scores").over(Window.partitionBy("desk_id", "session"))
    return counts.withColumn("share", F.col("n_scores") / session_total)
