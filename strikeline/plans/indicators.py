"""Queries for individual indicators over all valid bars, and market views derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strikeline.config import RunConfig
from strikeline.operators import indicators, market_views
from strikeline.operators.asof import with_vol_index
from strikeline.operators.bars import bar_series
from strikeline.operators.indicators import Indicator, with_indicators
from strikeline.operators.series import Series
from strikeline.operators.ticks import tick_series
from strikeline.sources.inputs import read_table, read_tables
from strikeline.sources.schemas import BAR_KEY


def _read_bars_with_indicators(
    spark: SparkSession, data_dir: str, *chosen: Indicator
) -> Series:
    return with_indicators(bar_series(read_table(spark, data_dir, "bars")), *chosen)


def log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's log return and 0-based position in its series."""
    bars = _read_bars_with_indicators(
        spark, data_dir, indicators.bar_count(), indicators.log_return()
    )
    return bars.select(
        *BAR_KEY, (F.col("n_bars") - 1).alias("position"), "close", "log_return"
    )


def vix_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volatility index level at each bar and its change since the symbol's previous bar."""
    bars, vol_index = read_tables(spark, data_dir, "bars", "vol_index")
    bars_with_vix = bar_series(bars).transform(lambda df: with_vol_index(df, vol_index))
    return with_indicators(bars_with_vix, indicators.vix_change()).select(
        *BAR_KEY, "vix_level", "vix_change"
    )


def average_true_range(
    spark: SparkSession, data_dir: str, config: RunConfig = RunConfig()
) -> DataFrame:
    """Compute each bar's true range and its 14-bar Wilder average (ATR)."""
    bars = _read_bars_with_indicators(
        spark, data_dir, indicators.atr(config.features.wilder_bars)
    )
    return bars.select(*BAR_KEY, "true_range", "atr_14")


def relative_strength(
    spark: SparkSession, data_dir: str, config: RunConfig = RunConfig()
) -> DataFrame:
    """Compute the 14-bar relative strength index (RSI) with its average gain and loss."""
    bars = _read_bars_with_indicators(
        spark, data_dir, indicators.rsi(config.features.wilder_bars)
    )
    return bars.select(*BAR_KEY, "avg_gain", "avg_loss", "rsi_14")


def volatility_squeeze(
    spark: SparkSession, data_dir: str, config: RunConfig = RunConfig()
) -> DataFrame:
    """Compute the Bollinger squeeze factor: the 20-bar standard deviation of the close relative to its mean."""
    bars = _read_bars_with_indicators(
        spark, data_dir, indicators.squeeze(config.features.band_bars)
    )
    return bars.select(*BAR_KEY, "bb_mid", "bb_std", "squeeze_factor")


def on_balance_volume(
    spark: SparkSession, data_dir: str, config: RunConfig = RunConfig()
) -> DataFrame:
    """Compute on-balance volume (OBV) and its five-bar change to track accumulation."""
    bars = _read_bars_with_indicators(
        spark,
        data_dir,
        indicators.obv(),
        indicators.obv_slope(config.features.obv_bars),
    )
    return bars.select(*BAR_KEY, "obv", "obv_slope")


def session_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each session's running volume-weighted average price (VWAP) and the close's distance from it."""
    bars = _read_bars_with_indicators(
        spark, data_dir, indicators.session_volume(), indicators.session_vwap()
    )
    return bars.select(*BAR_KEY, "session_volume", "vwap", "dist_to_vwap")


def ema_trend(
    spark: SparkSession, data_dir: str, config: RunConfig = RunConfig()
) -> DataFrame:
    """Compute each bar's trend from a fast (one-hour) and a slow (one-session) exponential moving average."""
    bars = _read_bars_with_indicators(
        spark,
        data_dir,
        indicators.ema_trend(config.features.fast_span, config.features.slow_span),
    )
    return bars.select(*BAR_KEY, "ema_fast", "ema_slow", "trend_alignment")


def forward_labels(
    spark: SparkSession, data_dir: str, config: RunConfig = RunConfig()
) -> DataFrame:
    """Compute the three-bar forward return and a label indicating whether it is positive."""
    bars = _read_bars_with_indicators(
        spark, data_dir, indicators.forward_label(config.features.horizon_bars)
    )
    return bars.select(*BAR_KEY, "forward_return", "target")


def relative_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's volume relative to the mean of the previous 20 bars to detect surges."""
    return _read_bars_with_indicators(
        spark, data_dir, indicators.relative_volume()
    ).select(*BAR_KEY, "volume", "mean_volume", "rvol")


def tick_price_ewma(
    spark: SparkSession, data_dir: str, span: float = 75, alpha: float = 0.001
) -> DataFrame:
    """Compute two exponentially weighted moving averages of tick prices, one from ``span`` and one from ``alpha``."""
    averages = indicators.ewma("ewma_span", "price", span=span), indicators.ewma(
        "ewma_alpha", "price", alpha=alpha
    )
    smoothed = with_indicators(
        tick_series(read_table(spark, data_dir, "ticks")), *averages
    )
    return smoothed.select("seq", "symbol", "ts", "ewma_span", "ewma_alpha")


def higher_timeframe_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's trend against completed hourly and daily bars, avoiding look-ahead bias."""
    return market_views.timeframe_trend(read_table(spark, data_dir, "bars"))


def latest_vwap_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance between each instrument's latest close and its session VWAP."""
    return market_views.vwap_gaps(
        *read_tables(spark, data_dir, "bars", "vol_index", "instruments")
    )


def volume_surge_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten symbols by relative volume for each session."""
    return market_views.top_symbols_by_relative_volume(
        read_table(spark, data_dir, "bars")
    )
