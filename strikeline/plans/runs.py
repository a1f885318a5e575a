"""End-to-end signal runs and historical backfills."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from strikeline.cluster import new_work_folder
from strikeline.jobs.signal_run import (
    RunOutput,
    backfill,
    get_month_end_times,
    run_on_folder,
)
from strikeline.sources.inputs import Market


def _run(
    spark: SparkSession, data_dir: str, output_dir: str | None, as_of: datetime | None
) -> RunOutput:
    return run_on_folder(
        spark, data_dir, output_dir or new_work_folder(spark, "run"), as_of
    )


def signal_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Refit every instrument's model, publish the ranked option signals, and return them."""
    return _run(spark, data_dir, output_dir, as_of).signals()


def signal_run_decisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Run the pipeline and report whether each instrument produced a signal or which check rejected it."""
    return _run(spark, data_dir, output_dir, as_of).decisions().drop("as_of")


def signal_run_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of_times: Sequence[datetime] | None = None,
) -> DataFrame:
    """Backfill runs for ``as_of_times`` (default: each month's last bar) and archive the decisions."""
    market = Market.read(spark, data_dir)
    as_of_times = (
        get_month_end_times(market.bars) if as_of_times is None else as_of_times
    )
    return backfill(
        market, output_dir or new_work_folder(spark, "backfill"), as_of_times
    )
