"""Streaming jobs that run until all available input in the data directory is processed.

When rerun with the same ``output_dir``, each job resumes from its checkpoint and reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strikeline.cluster import new_work_folder
from strikeline.streaming.bars import ClosedBars, IndexAlignment, NewestBars, TickBars
from strikeline.streaming.indicators import BarScoring, CurrentIndicators
from strikeline.streaming.runner import StreamJob
from strikeline.streaming.signals import BoardStatus, LiveSignals, SignalRefresh


def _run_stream_job(
    job_class: type[StreamJob],
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
) -> DataFrame:
    job = job_class.over(
        spark, data_dir, output_dir or new_work_folder(spark, job_class.__name__)
    )
    return job.catch_up(job.source(data_dir))


def signal_refresh_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge incoming downloads into the history, refit on the lookback window and republish the signals."""
    return _run_stream_job(SignalRefresh, spark, data_dir, output_dir)


def stream_tick_bars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate a tick stream into five-minute bars, allowing ten minutes for late data."""
    return _run_stream_job(TickBars, spark, data_dir, output_dir)


def stream_closed_bars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate all ticks into five-minute bars, update them as late ticks arrive, and return the closed bars."""
    return _run_stream_job(ClosedBars, spark, data_dir, output_dir)


def stream_bar_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest valid version of each bar from a stream of downloads."""
    return _run_stream_job(NewestBars, spark, data_dir, output_dir)


def stream_indicator_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each symbol's indicators as bars arrive."""
    return _run_stream_job(CurrentIndicators, spark, data_dir, output_dir)


def stream_vix_join(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the bar stream with the volatility index stream, handling late data on either side."""
    return _run_stream_job(IndexAlignment, spark, data_dir, output_dir)


def stream_live_signals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each desk's live signals from a stream of forecasts."""
    return _run_stream_job(LiveSignals, spark, data_dir, output_dir)


def stream_board_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each desk's dashboard status from a stream of published snapshots."""
    return _run_stream_job(BoardStatus, spark, data_dir, output_dir)


def stream_model_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each incoming bar with the stored models between refits."""
    return _run_stream_job(BarScoring, spark, data_dir, output_dir)
