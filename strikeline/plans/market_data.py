"""Ingestion and data quality queries for ticks and bars."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strikeline.cluster import checkpoint, run_concurrently, new_work_folder
from strikeline.config import RunConfig
from strikeline.jobs.compaction import compact_history
from strikeline.jobs.history import BarHistory, DownloadValidator
from strikeline.operators import bar_quality, ticks
from strikeline.operators.asof import with_vol_index
from strikeline.operators.bars import bar_series, resample_bars, universe_history
from strikeline.operators.series import tail
from strikeline.operators.universe import compute_history_coverage
from strikeline.sources.inputs import read_table, read_tables, scan_bars
from strikeline.sources.provider import STATUS_OK, validate_downloads
from strikeline.sources.schemas import BAR_COLUMNS, BAR_KEY, TICK_BAR_SCHEMA
from strikeline.sources.tables import StoredTable


def provider_bars_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest valid provider downloads, quarantine invalid ones, and return all rows with their status."""
    validator = DownloadValidator(spark, output_dir or new_work_folder(spark, "intake"))
    validator.ingest(read_table(spark, data_dir, "raw_bars"))
    accepted = validator.accepted.read().withColumn("status", F.lit(STATUS_OK))
    all_downloads = accepted.unionByName(
        validator.quarantine.read(), allowMissingColumns=True
    )
    return all_downloads.select("row_id", *BAR_COLUMNS, "fetched_at", "status")


def bar_history_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new, late and revised downloads into the bar history, and return each bar's merge outcome."""
    target_dir = output_dir or new_work_folder(spark, "history")
    bars, raw_bars = read_tables(spark, data_dir, "bars", "raw_bars")
    history = BarHistory(spark, target_dir)
    downloads, _ = run_concurrently(
        spark,
        lambda: DownloadValidator(spark, target_dir).screen(raw_bars),
        lambda: history.seed(bars),
    )
    history.merge(downloads)
    return history.outcomes(bars)


def bar_history_compaction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: RunConfig = RunConfig(),
) -> DataFrame:
    """Append bars and valid downloads, drop superseded versions, archive old bars, and report per session."""
    history = BarHistory(spark, output_dir or new_work_folder(spark, "history"))
    bars, raw_bars = read_tables(spark, data_dir, "bars", "raw_bars")
    history.add(bars)
    history.merge(validate_downloads(raw_bars).where(F.col("status") == STATUS_OK))
    return compact_history(history, lookback_days=config.lookback_days)


def bar_revision_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every version of each downloaded bar with its validity interval, for point-in-time queries."""
    downloads = validate_downloads(read_table(spark, data_dir, "raw_bars").distinct())
    versions = bar_quality.build_revision_history(
        checkpoint(downloads).where(F.col("status") == STATUS_OK)
    )
    target_dir = output_dir or new_work_folder(spark, "revisions")
    return (
        StoredTable(spark, f"{target_dir}/bar_versions", versions.schema)
        .replace(versions)
        .read()
    )


def lookback_scan(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    config: RunConfig = RunConfig(),
) -> DataFrame:
    """Read the universe's bars in the lookback window ending at ``as_of`` (default: the latest bar's timestamp)."""
    recent_bars = scan_bars(
        spark, f"{data_dir}/bars.parquet", as_of, lookback_days=config.lookback_days
    )
    return universe_history(recent_bars, read_table(spark, data_dir, "instruments"))


def universe_coverage(
    spark: SparkSession, data_dir: str, config: RunConfig = RunConfig()
) -> DataFrame:
    """Report each symbol's ticker, lot size and history coverage, and whether it has the inputs a run requires."""
    return compute_history_coverage(
        *read_tables(spark, data_dir, "instruments", "bars", "vol_index"), config.trade
    )


def ticks_to_bars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate ticks into five-minute bars and write them to a table."""
    table = StoredTable(
        spark,
        f"{output_dir or new_work_folder(spark, 'tick-bars')}/bars",
        TICK_BAR_SCHEMA,
    )
    return table.replace(ticks.to_bars(read_table(spark, data_dir, "ticks"))).read()


def market_hours_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticks that fall within market hours, unchanged."""
    return ticks.filter_market_hours(read_table(spark, data_dir, "ticks")).select(
        *ticks.TICK_COLUMNS
    )


def vix_asof_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join every bar, valid or not, to the volatility index, and add the age of the matched reading."""
    bars, vol_index = read_tables(spark, data_dir, "bars", "vol_index")
    age = (F.col("ts") - F.col("vix_ts")).cast("long").alias("age_seconds")
    return with_vol_index(bars.select(*BAR_KEY).distinct(), vol_index).select(
        *BAR_KEY, "vix_ts", "vix_close", age
    )


def trade_spot_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join every proposed trade to the last traded price of its underlying."""
    trades, raw_ticks = read_tables(spark, data_dir, "trades", "ticks")
    return ticks.with_last_price(
        trades.select("trade_id", "symbol", "ts").distinct(), raw_ticks
    )


def recent_bars_tail(
    spark: SparkSession, data_dir: str, n_bars: int = 200
) -> DataFrame:
    """Return the last ``n_bars`` bars of each series, with their offsets from its start and end."""
    last_bars = tail(bar_series(read_table(spark, data_dir, "bars")), n_bars)
    return last_bars.select(*BAR_KEY, "position", "bars_back", "close", "volume")


def hourly_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample five-minute bars to hourly and daily bars."""
    return resample_bars(bar_series(read_table(spark, data_dir, "bars")).df)


def bar_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps in each series, which indicators with row-based windows silently ignore."""
    return bar_quality.find_gaps(read_table(spark, data_dir, "bars"))


def suspect_bar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid bars that distort indicators: inconsistent ranges, spikes, stale closes and misaligned timestamps."""
    return bar_quality.find_suspect_bars(read_table(spark, data_dir, "bars"))


def tick_bar_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bars aggregated from ticks with provider bars, per symbol and session."""
    return bar_quality.reconcile_bars(*read_tables(spark, data_dir, "ticks", "bars"))


def tick_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate tick latency quantiles per symbol, to help choose the allowed lateness for streaming bars."""
    return ticks.latency_quantiles(read_table(spark, data_dir, "ticks"))


def active_symbol_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's ticks and estimate its distinct symbols at five-minute, hourly and daily grains."""
    return ticks.feed_breadth(read_table(spark, data_dir, "ticks"))
