"""Tick operators: validation, aggregation into bars, and feed monitoring."""

from __future__ import annotations

from datetime import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strikeline.functions.clock import (
    BAR_MINUTES,
    MARKET_CLOSE,
    MARKET_OPEN,
    bucket_start,
    in_market_hours,
    microseconds_between,
    minutes,
    session_date,
)
from strikeline.functions.numeric import is_positive
from strikeline.operators.asof import asof_join
from strikeline.operators.series import Series

TICK_COLUMNS = ("seq", "symbol", "ts", "price", "size")


def valid_ticks(ticks: DataFrame) -> DataFrame:
    """Keep ticks with a symbol, a finite positive price and a non-negative size. Does not deduplicate."""
    return ticks.where(
        F.col("symbol").isNotNull() & is_positive("price") & (F.col("size") >= 0)
    ).select(*TICK_COLUMNS)


def tick_series(ticks: DataFrame) -> Series:
    """Build a per-symbol series of deduplicated valid ticks, ordered by ``ts`` and ``seq``."""
    return Series.of(
        valid_ticks(ticks), ["symbol"], ["ts", "seq"], distinct=True, sized_by=ticks
    )


def filter_market_hours(
    df: DataFrame, start: time = MARKET_OPEN, end: time = MARKET_CLOSE
) -> DataFrame:
    """Filter a batch or streaming DataFrame to rows whose ``ts`` is within market hours."""
    return df.where(in_market_hours("ts", start, end))


def drop_late_ticks(
    ticks: DataFrame, grace_minutes: int = 10, bar_minutes: int = BAR_MINUTES
) -> DataFrame:
    """Keep ticks received at most ``grace_minutes`` after the end of their bar."""
    deadline = bucket_start("ts", bar_minutes) + minutes(bar_minutes + grace_minutes)
    return (
        ticks.withColumn("_deadline", deadline)
        .where(F.col("received_at") <= F.col("_deadline"))
        .drop("_deadline")
    )


def bar_aggregates() -> list[Column]:
    """Return OHLCV and tick count aggregates for batch or streaming use. Expects deduplicated valid ticks."""
    sort_key = F.struct("ts", "seq")
    return [
        F.min_by("price", sort_key).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", sort_key).alias("close"),
        F.sum("size").alias("volume"),
        F.count("*").alias("n_ticks"),
    ]


def to_bars(ticks: DataFrame, bar_minutes: int = BAR_MINUTES) -> DataFrame:
    """Aggregate ticks into OHLCV bars per symbol and time bucket. Buckets with no valid ticks are omitted."""
    grouped = (
        valid_ticks(ticks)
        .distinct()
        .groupBy("symbol", bucket_start("ts", bar_minutes).alias("start"))
    )
    return grouped.agg(*bar_aggregates()).withColumnRenamed("start", "ts")


def with_last_price(trades: DataFrame, ticks: DataFrame) -> DataFrame:
    """Add ``tick_seq``, ``tick_ts`` and ``spot`` from the symbol's latest valid tick as of each trade."""
    right_columns = [
        F.col("seq").alias("tick_seq"),
        F.col("ts").alias("tick_ts"),
        F.col("price").alias("spot"),
    ]
    return asof_join(
        trades,
        valid_ticks(ticks),
        right_columns,
        by=["symbol"],
        left_id=["trade_id"],
        tie_break="seq",
        right_sized_by=ticks,
    )


def latency_quantiles(ticks: DataFrame, accuracy: int = 5000) -> DataFrame:
    """Estimate per-symbol quantiles of tick latency in microseconds, with a rank error of 1 / ``accuracy``."""
    latency = microseconds_between("ts", "received_at").alias("delay")
    latencies = (
        ticks.where(F.col("symbol").isNotNull())
        .select("symbol", "seq", latency)
        .distinct()
    )
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "delay", [percentile / 100 for percentile in percentiles], accuracy
    )
    return latencies.groupBy("symbol").agg(
        F.count("*").alias("n_ticks"),
        *(
            quantiles[index].alias(f"p{percentile}")
            for index, percentile in enumerate(percentiles)
        ),
        F.max("delay").alias("max_delay"),
    )


def feed_breadth(ticks: DataFrame, sketch_bits: int = 16) -> DataFrame:
    """Count ticks and estimate distinct symbols at five-minute, hourly and daily grains.

    One HyperLogLog sketch is built per five-minute bucket (standard error 0.4% at 16 bits). Coarser grains
    merge those sketches instead of rescanning the ticks.
    """
    bucketed = valid_ticks(ticks).select(
        "seq", F.xxhash64("symbol").alias("name"), bucket_start("ts").alias("start")
    )
    sketch = F.hll_sketch_agg("name", sketch_bits).alias("sketch")
    bucket_stats = (
        bucketed.distinct().groupBy("start").agg(F.count("*").alias("n_ticks"), sketch)
    )
    day_start = session_date("start").cast("timestamp_ntz")
    grains = {
        "5min": F.col("start"),
        "hour": bucket_start("start", 60),
        "day": day_start,
    }
    unpivoted = bucket_stats.withColumns(grains).unpivot(
        ["n_ticks", "sketch"], list(grains), "grain", "ts"
    )
    return unpivoted.groupBy("grain", "ts").agg(
        F.sum("n_ticks").alias("n_ticks"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_symbols"),
    )
