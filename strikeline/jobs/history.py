"""Ingest provider downloads and merge them into the bar history."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strikeline.cluster import broadcast_if_small, checkpoint, task_count
from strikeline.operators.bars import is_valid_bar, valid_bars
from strikeline.operators.rows import split_by_key_bucket, overlay
from strikeline.sources.provider import STATUS_OK, validate_downloads
from strikeline.sources.schemas import (
    BAR_COLUMNS,
    BAR_KEY,
    BAR_VALUE_FIELDS,
    INTEGER,
    TEXT,
    TIME,
    make_struct,
)
from strikeline.sources.tables import by_date
from strikeline.sources.versions import REVISION, VersionedTable

# Ordering columns for deduplication: the download with the highest values is the latest version of a bar.
VERSION_COLUMNS = ("fetched_at", "row_id")

VERSIONED_BAR_FIELDS = {
    "symbol": TEXT,
    "ts": TIME,
    **BAR_VALUE_FIELDS,
    "fetched_at": TIME,
    "row_id": INTEGER,
}
_REJECTED_BAR_SCHEMA = make_struct(
    **VERSIONED_BAR_FIELDS, status=TEXT, datetime_text=TEXT, date_text=TEXT
)


class DownloadValidator:
    """Validates downloads into two tables under ``folder``: ``accepted`` for valid rows, ``quarantine`` otherwise."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        by_fetch_date = by_date("fetched_at", "day")
        self.accepted = VersionedTable(
            spark, f"{folder}/accepted", make_struct(**VERSIONED_BAR_FIELDS), ["row_id"]
        )
        self.quarantine = VersionedTable(
            spark,
            f"{folder}/quarantine",
            _REJECTED_BAR_SCHEMA,
            ["row_id"],
            by_fetch_date,
        )

    def screen(self, raw_bars: DataFrame) -> DataFrame:
        """Quarantine invalid rows with their status and raw timestamp text, and return the distinct valid rows."""
        validated = checkpoint(validate_downloads(raw_bars.distinct()))
        self.quarantine.merge(validated.where(F.col("status") != STATUS_OK))
        return validated.where(F.col("status") == STATUS_OK).select(
            *VERSIONED_BAR_FIELDS
        )

    def ingest(self, raw_bars: DataFrame) -> DataFrame:
        """Validate downloads, then store and return the valid rows. This operation is idempotent."""
        valid_rows = self.screen(raw_bars)
        self.accepted.merge(valid_rows)
        return valid_rows


class BarHistory:
    """The latest valid version of each bar. Tolerates out-of-order and duplicate updates.

    Versions are appended to the ``history`` table under ``folder``. Compaction drops superseded versions and moves old
    bars to ``history_archive``; the read methods cover both tables.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table, self.archive = (
            VersionedTable(
                spark,
                f"{folder}/{name}",
                make_struct(**VERSIONED_BAR_FIELDS),
                BAR_KEY,
                newest_by=VERSION_COLUMNS,
            )
            for name in ("history", "history_archive")
        )

    def is_seeded(self) -> bool:
        """Return whether the history table has been initialised."""
        return self.table.exists()

    def seed(self, bars: DataFrame) -> None:
        """Initialise the history from existing bars, unless it is already seeded.

        Range partitioning by time co-locates both duplicate bars and the bars of a session in a single shuffle.
        """
        if not self.is_seeded():
            n_tasks = task_count(
                bars.sparkSession, bars.count(), fewest_rows=20_000, most_rows=1_000_000
            )
            self.table.replace(
                _to_versioned_bars(bars)
                .repartitionByRange(n_tasks, "ts", "symbol")
                .distinct(),
                as_dealt=True,
            )

    def add(self, bars: DataFrame) -> None:
        """Append the valid bars from a source other than downloads. Any downloaded version takes precedence."""
        self.table.append(_to_versioned_bars(bars))

    def merge(self, downloads: DataFrame) -> None:
        """Append validated downloads. Bars are never deleted."""
        self.table.append(downloads)

    def bars(self) -> DataFrame:
        """Return the full history."""
        return self._combined(VersionedTable.read).select(*BAR_COLUMNS)

    def between(self, start: datetime | None, end: datetime | None) -> DataFrame:
        """Return the bars from ``start`` up to ``end``; None means unbounded."""
        return self._combined(lambda table: table.between(start, end)).select(
            *BAR_COLUMNS
        )

    def versions_since(self, start: datetime | None) -> DataFrame:
        """Return the ``symbol`` and ``ts`` of every stored version, from the session of ``start`` onwards.

        The result has at least one row per bar and, unlike the deduplicated bars, needs no join or shuffle.
        """
        start_session = (start or datetime.min).date().isoformat()
        live, archived = (
            table.versions(
                {session for session in table.partitions() if session >= start_session}
            ).select(*BAR_KEY)
            for table in (self.table, self.archive)
        )
        return live.union(archived)

    def onwards(self, start_times: DataFrame) -> DataFrame:
        """Return the bars of each ``symbol`` in ``start_times`` from its ``ts`` onwards. May include extra bars."""
        return self._combined(lambda table: table.onwards(start_times)).select(
            *BAR_COLUMNS
        )

    def newest_time(self) -> datetime | None:
        """Return the latest bar timestamp, or None if the history is empty."""
        return max(
            filter(None, (self.table.newest_time(), self.archive.newest_time())),
            default=None,
        )

    def outcomes(self, original: DataFrame) -> DataFrame:
        """Return every bar with its merge outcome relative to ``original``: kept, inserted, confirmed or revised."""
        stored = self._combined(VersionedTable.read)
        is_updated = F.col("row_id").isNotNull()
        downloaded = checkpoint(stored.where(is_updated))
        keys = downloaded.select(*BAR_KEY)
        candidates, _ = split_by_key_bucket(valid_bars(original), keys)
        previous = candidates.join(
            broadcast_if_small(keys, keys.count()), list(BAR_KEY), "left_semi"
        )
        previous = previous.select(
            *BAR_KEY, F.struct(*BAR_VALUE_FIELDS).alias("before")
        )
        outcome = (
            F.when(F.col("before").isNull(), "inserted")
            .when(F.col("before") == F.struct(*BAR_VALUE_FIELDS), "confirmed")
            .otherwise("revised")
        )
        compared = downloaded.join(previous.distinct(), list(BAR_KEY), "left")
        unchanged = stored.where(~is_updated).select(
            *BAR_COLUMNS, F.lit("kept").alias("outcome")
        )
        return unchanged.unionByName(
            compared.select(*BAR_COLUMNS, outcome.alias("outcome"))
        )

    def _combined(self, read: Callable[[VersionedTable], DataFrame]) -> DataFrame:
        live = read(self.table)
        return (
            overlay(live, read(self.archive), BAR_KEY, VERSION_COLUMNS)
            if self.archive.partitions()
            else live
        )


def _to_versioned_bars(bars: DataFrame) -> DataFrame:
    """Add version columns to the valid bars. A source revision, if present, becomes ``row_id`` to preserve ordering."""
    row_id = F.col(REVISION) if REVISION in bars.columns else F.lit(None).cast(INTEGER)
    version_columns = F.lit(None).cast(TIME).alias("fetched_at"), row_id.alias("row_id")
    return bars.where(is_valid_bar()).select(*BAR_COLUMNS, *version_columns)
