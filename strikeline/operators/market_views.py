"""Market context for a desk's signals: VWAP gaps, multi-timeframe trend and relative volume rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strikeline.cluster import broadcast_if_small, checkpoint
from strikeline.functions.clock import session_date
from strikeline.operators import indicators
from strikeline.operators.asof import with_vol_index
from strikeline.operators.bars import (
    bar_series,
    coarse_buckets,
    resample_bars,
    valid_bars,
)
from strikeline.operators.frames import lag
from strikeline.operators.indicators import with_indicators
from strikeline.operators.series import Series


def vwap_gaps(
    bars: DataFrame, vol_index: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Compare each listed symbol's latest close with its session VWAP, and add the volatility index as of that bar.

    Each symbol's latest session is found first, so only that session's bars are shuffled.
    """
    session_bars = valid_bars(bars).withColumn("session", session_date())
    latest_sessions = session_bars.groupBy("symbol").agg(
        F.max("session").alias("session")
    )
    listed_sessions = broadcast_if_small(
        latest_sessions.join(instruments, "symbol", "left_semi"), instruments.count()
    )
    latest_session_bars = session_bars.join(
        listed_sessions, ["symbol", "session"]
    ).distinct()
    totals = latest_session_bars.groupBy("symbol").agg(
        F.max("ts").alias("ts"),
        F.max_by("close", "ts").alias("close"),
        F.sum(F.col("close") * F.col("volume")).alias("turnover"),
        F.sum(F.col("volume").cast("double")).alias("volume"),
    )
    gaps = totals.withColumns(
        indicators.vwap_columns(F.col("turnover"), F.col("volume"))
    )
    return with_vol_index(gaps, vol_index).select(
        "symbol", "ts", "close", "vwap", "dist_to_vwap", "vix_close"
    )


def timeframe_trend(bars: DataFrame, span: int = 12) -> DataFrame:
    """Compute each bar's ``trend`` relative to EMAs of resampled hourly and daily closes.

    ``hour_ema`` and ``day_ema`` lag by one bucket, because the bar's own bucket is still incomplete.
    """
    base_bars = valid_bars(bars)
    # No need to deduplicate: duplicate bars cannot change a bucket's last close.
    closes = checkpoint(
        resample_bars(base_bars).select("symbol", "grain", "ts", "close")
    )
    emas = with_indicators(
        Series.of(closes, ["symbol", "grain"]),
        indicators.ewma("ema", "close", span=span),
    )
    lagged_emas = emas.with_frames(settled=lag("ema")).df
    bucketed_bars = (
        base_bars.select("symbol", "ts", "close")
        .distinct()
        .withColumns(coarse_buckets())
    )
    for grain in coarse_buckets():
        grain_emas = lagged_emas.where(F.col("grain") == grain)
        grain_emas = grain_emas.select(
            "symbol", F.col("ts").alias(grain), F.col("settled").alias(f"{grain}_ema")
        )
        bucketed_bars = bucketed_bars.join(grain_emas, ["symbol", grain], "left")
    trend = indicators.alignment(F.col("close"), F.col("hour_ema"), F.col("day_ema"))
    return bucketed_bars.select(
        "symbol", "ts", "hour_ema", "day_ema", trend.alias("trend")
    )


def top_symbols_by_relative_volume(bars: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` symbols per session by peak relative volume, each with its peak bar.

    Spark applies the top-N limit within each task before the ranking shuffle, regardless of the number of symbols.
    """
    rvol_bars = with_indicators(
        bar_series(bars), indicators.relative_volume()
    ).df.where(F.col("rvol").isNotNull())
    peak = F.min(F.struct((-F.col("rvol")).alias("weakness"), "ts", "volume", "rvol"))
    peaks = (
        rvol_bars.groupBy("symbol", "session")
        .agg(peak.alias("peak"))
        .select("symbol", "session", "peak.*")
    )
    rank = F.row_number().over(
        Window.partitionBy("session").orderBy("weakness", "symbol")
    )
    ranked = peaks.select(
        "session", rank.alias("surge_rank"), "symbol", "ts", "volume", "rvol"
    )
    return ranked.where(F.col("surge_rank") <= top_n)
