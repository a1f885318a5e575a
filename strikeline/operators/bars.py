"""Bar validation, lookback filtering and resampling."""

from __future__ import annotations

from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strikeline.functions.clock import (
    MARKET_OPEN,
    bucket_start,
    to_exchange_time,
    in_lookback,
    lookback_start,
    session_date,
)
from strikeline.functions.numeric import all_of, finite_or_null, is_positive
from strikeline.operators.series import Series
from strikeline.sources.schemas import BAR_COLUMNS, PRICE_COLUMNS

BAR_ORDER = ("session", "ts")


def has_valid_prices() -> Column:
    """Check that all four prices are finite and positive."""
    return all_of(*map(is_positive, PRICE_COLUMNS))


def is_valid_bar() -> Column:
    """Check that a bar has valid prices and non-negative volume, as indicators require."""
    return has_valid_prices() & (F.col("volume") >= 0)


def valid_bars(bars: DataFrame) -> DataFrame:
    """Filter to valid bars without removing duplicates."""
    return bars.where(is_valid_bar()).select(*BAR_COLUMNS)


def bar_series(bars: DataFrame, **options: Any) -> Series:
    """Build a time-ordered series of deduplicated valid bars per symbol, with a ``session`` column.

    Ordering by session first lets daily and whole-series windows share one sort. ``options`` go to ``Series.of``.
    """
    valid_df = valid_bars(bars).withColumn("session", session_date())
    return Series.of(
        valid_df, ["symbol"], BAR_ORDER, distinct=True, **{"sized_by": bars, **options}
    )


def with_finite_prices(bars: DataFrame) -> DataFrame:
    """Replace NaN and infinite prices with null."""
    return bars.withColumns({price: finite_or_null(price) for price in PRICE_COLUMNS})


def newest_time(bars: DataFrame) -> datetime | None:
    """Return the latest ``ts``, or None if the table is empty."""
    return bars.agg(F.max("ts")).first()[0]


def trailing(df: DataFrame, as_of: datetime | None, lookback_days: int) -> DataFrame:
    """Filter to the lookback window ending at ``as_of``, with partition pruning if partitioned by ``session``."""
    if as_of and "session" in df.columns:
        start = lookback_start(as_of, lookback_days)
        end = to_exchange_time(as_of)
        df = df.where(
            F.col("session").between(start.date().isoformat(), end.date().isoformat())
        )
    return df.where(in_lookback(as_of, lookback_days))


def universe_history(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return deduplicated bars, including invalid ones, for symbols in ``instruments``, with ``universe_order``."""
    universe_bars = bars.join(instruments.select("symbol", "universe_order"), "symbol")
    return with_finite_prices(
        universe_bars.select(*BAR_COLUMNS, "universe_order")
    ).distinct()


def coarse_buckets() -> dict[str, Column]:
    """Return hourly and daily bucket starts. Hours align to the market open so the first bucket is a full hour."""
    return {
        "hour": bucket_start("ts", 60, MARKET_OPEN.minute),
        "day": session_date().cast("timestamp_ntz"),
    }


def resample_bars(bars: DataFrame) -> DataFrame:
    """Resample deduplicated valid five-minute bars into hourly and daily bars, identified by ``grain``."""
    buckets = coarse_buckets()
    unpivoted = bars.withColumns(buckets).unpivot(
        list(BAR_COLUMNS), list(buckets), "grain", "start"
    )
    resampled = unpivoted.groupBy("symbol", "grain", "start").agg(
        F.min_by("open", "ts").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "ts").alias("close"),
        F.sum("volume").alias("volume"),
        F.count("*").alias("n_bars"),
        F.try_divide(F.sum(F.col("close") * F.col("volume")), F.sum("volume")).alias(
            "vwap"
        ),
    )
    return resampled.withColumnRenamed("start", "ts")
