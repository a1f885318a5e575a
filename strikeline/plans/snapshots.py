"""Queries over the archive of signal snapshots published by trading desks."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from strikeline.cluster import checkpoint, new_work_folder
from strikeline.config import RunConfig
from strikeline.operators import snapshots
from strikeline.sources.inputs import read_table, read_tables
from strikeline.sources.schemas import SIGNAL_COLUMNS
from strikeline.sources.tables import save_table

log = logging.getLogger(__name__)


def _read_snapshot_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.parse_snapshots(read_table(spark, data_dir, "signal_snapshots"))


def snapshots_flatten(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten snapshots to one row per signal and record malformed documents in the ``unreadable`` table."""
    documents = checkpoint(_read_snapshot_archive(spark, data_dir))
    report_path = f"{output_dir or new_work_folder(spark, 'snapshots')}/unreadable"
    if n_unreadable := save_table(
        documents.where("NOT complete").select("snapshot_id", "desk_id"), report_path
    ).count():
        log.warning(
            "%d documents are not complete JSON objects; they are listed in %s",
            n_unreadable,
            report_path,
        )
    return snapshots.flatten(documents).select(
        "snapshot_id", "position", "desk_id", "run_ts", *SIGNAL_COLUMNS
    )


def unreadable_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshots that a dashboard cannot render, with the failure reason for each."""
    return snapshots.find_unreadable_snapshots(
        read_table(spark, data_dir, "signal_snapshots")
    )


def signal_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each snapshot to dashboard cards with labels and formatted amounts, or to an empty or error state."""
    return snapshots.build_dashboard_cards(
        _read_snapshot_archive(spark, data_dir),
        read_table(spark, data_dir, "instruments"),
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes between consecutive snapshots for each desk."""
    raw_snapshots = read_table(spark, data_dir, "signal_snapshots")
    return snapshots.diff_snapshots(
        snapshots.parse_snapshots(raw_snapshots), sized_by=raw_snapshots
    )


def snapshot_audit(
    spark: SparkSession, data_dir: str, config: RunConfig = RunConfig()
) -> DataFrame:
    """Return published signals that violate the signal generation rules."""
    return snapshots.audit_signals(
        _read_snapshot_archive(spark, data_dir), config.trade
    )


def combined_signal_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the current signals across all desks."""
    return snapshots.market_ranking(_read_snapshot_archive(spark, data_dir))


def published_signal_outcomes(
    spark: SparkSession, data_dir: str, config: RunConfig = RunConfig()
) -> DataFrame:
    """Evaluate each signal against the underlying's move after publication, over three bars by default."""
    instruments, bars = read_tables(spark, data_dir, "instruments", "bars")
    return snapshots.published_outcomes(
        _read_snapshot_archive(spark, data_dir),
        instruments,
        bars,
        config.features.horizon_bars,
    )
