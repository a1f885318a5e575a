"""Compaction of append-only tables. Safe to run while a stream is writing to them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strikeline.functions.clock import lookback_start, session_date, time_literal
from strikeline.jobs.history import VERSION_COLUMNS, BarHistory
from strikeline.operators.rows import overlay
from strikeline.sources.files import HadoopFileSystem
from strikeline.sources.schemas import BAR_KEY
from strikeline.sources.versions import VersionedTable


def compact_history(
    history: BarHistory, as_of: datetime | None = None, lookback_days: int = 60
) -> DataFrame:
    """Drop superseded versions, archive bars older than the lookback window, and return a per-session report.

    ``as_of`` defaults to the latest stored bar's timestamp. Archived bars within the window are restored. Bars are
    written to the destination before being removed from the source, so an interruption loses no data and the next
    call completes the move.
    """
    live, archive = history.table, history.archive
    before = live.versions().select(*BAR_KEY).union(archive.read().select(*BAR_KEY))
    if as_of := as_of or history.newest_time():
        start = lookback_start(as_of, lookback_days)
        restored_bars = archive.between(start, None)

        def archive_expired(bars: DataFrame) -> DataFrame:
            session = F.col("session")
            is_live = F.col("ts") >= time_literal(start)
            archive.merge(bars.where((session <= start.date()) & ~is_live))
            retained_bars = bars.where((session >= start.date()) & is_live).drop(
                "session"
            )
            return overlay(
                retained_bars, restored_bars, BAR_KEY, VERSION_COLUMNS
            ).withColumn("session", session_date())

        live.compact(archive_expired)
        if not restored_bars.isEmpty():
            archive.upsert(restored_bars.limit(0), withdrawn=restored_bars)
    return _build_compaction_report(before, live.read(), archive.read())


def compact_folder(
    spark: SparkSession,
    folder: str,
    as_of: datetime | None = None,
    lookback_days: int = 60,
) -> list[str]:
    """Compact every versioned table in a job's folder and return the folders that readers no longer need.

    Bar history is trimmed to the lookback window. Its archive is not compacted, since each bar is normally written
    to it only once.
    """
    history = BarHistory(spark, folder)
    compact_history(history, as_of, lookback_days)
    retired = []
    for name in sorted(HadoopFileSystem(spark).names(folder)):
        if (
            table := VersionedTable.open(spark, f"{folder}/{name}")
        ) and table.path != history.archive.path:
            table.compact()
            retired += table.retired()
    return retired


def _build_compaction_report(
    before: DataFrame, live: DataFrame, archived: DataFrame
) -> DataFrame:
    after = live.withColumn("is_live", F.lit(True)).union(
        archived.withColumn("is_live", F.lit(False))
    )
    retained_stats = after.groupBy(session_date().alias("session")).agg(
        F.count_if("is_live").alias("n_live"),
        F.count_if(~F.col("is_live")).alias("n_archived"),
        F.count_distinct("symbol").alias("n_symbols"),
        F.sum(F.col("close") * F.col("volume")).alias("turnover"),
    )
    n_dropped = (F.col("n_versions") - F.col("n_live") - F.col("n_archived")).alias(
        "n_dropped"
    )
    version_counts = before.groupBy(session_date().alias("session")).agg(
        F.count("*").alias("n_versions")
    )
    return version_counts.join(retained_stats, "session").select(
        "session",
        "n_versions",
        "n_live",
        "n_archived",
        n_dropped,
        "n_symbols",
        "turnover",
    )
