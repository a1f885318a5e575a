"""Incrementally recompute indicators for new or changed bars, without reprocessing each full series."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strikeline.cluster import broadcast_if_small, checkpoint
from strikeline.functions.clock import session_date
from strikeline.jobs.history import BarHistory
from strikeline.operators.bars import BAR_ORDER
from strikeline.operators.frames import lead
from strikeline.operators.series import Series
from strikeline.sources.schemas import BAR_COLUMNS
from strikeline.sources.tables import by_month
from strikeline.sources.versions import VersionedTable

STATE = "state"
# The initial search for a state to resume from covers this many days before a change.
_NEARBY_DAYS = 10


def _is_session_end() -> Column:
    return ~F.col("next_session").eqNullSafe(F.col("session"))


class SessionStates:
    """Stores a snapshot of indicator state per symbol at the end of each session.

    Indicators depend on their full history, so a revised bar changes all later values. Resuming from the last
    state before the change matches a full recomputation, and reads only the sessions since then.

    :param compute: adds the indicators to a series; must include ``bar_count`` and pass ``state=STATE``.
    :param looks_back: number of preceding bars that the indicators' window frames read.
    :param looks_ahead: number of following bars they read, and hence the number of earlier bars a change affects.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        compute: Callable[[Series], Series],
        looks_back: int,
        looks_ahead: int,
    ) -> None:
        self._table = VersionedTable(spark, path, None, ["symbol", "day"], by_month())
        self._compute = compute
        self._looks_back = looks_back
        self._looks_ahead = looks_ahead

    def start(self, bars: Series, columns: Sequence[str]) -> DataFrame:
        """Compute each series in full, overwrite all stored states, and return the rows with at least ``columns``."""
        output_columns = dict.fromkeys(("symbol", *BAR_ORDER, "next_session", *columns))
        computed = checkpoint(
            self._run(bars).select(
                *output_columns, F.when(_is_session_end(), F.col(STATE)).alias(STATE)
            )
        )
        self._table.replace(self._session_ends(computed))
        return computed.drop(STATE)

    def advance(self, history: BarHistory, changed_bars: DataFrame) -> DataFrame:
        """Recompute and return the rows that the changed bars can affect, and upsert their session-end states.

        ``history`` must already contain the changes. The call is idempotent, even after an interrupted run.
        """
        resume_points = checkpoint(self._starting_points(changed_bars))
        recent_bars = history.onwards(
            resume_points.select("symbol", F.col("read_from").alias("ts"))
        )
        rows = recent_bars.select(*BAR_COLUMNS, session_date().alias("session"))
        rows = rows.join(
            broadcast_if_small(resume_points, resume_points.count()), "symbol"
        )
        if "resumed" in rows.columns:
            rows = rows.where(
                F.col("resumed").isNull() | (F.col("ts") >= F.col("resumed.ts"))
            )
            rows = rows.withColumn(
                STATE,
                F.when(F.col("ts") == F.col("resumed.ts"), F.col("resumed")[STATE]),
            )
        series = Series.of(
            checkpoint(rows.drop("resumed", "read_from")), ["symbol"], BAR_ORDER
        )
        affected = checkpoint(
            self._run(series).where(
                F.col("n_bars") > F.col("unchanged") - self._looks_ahead
            )
        )
        self._table.upsert(self._session_ends(affected))
        return affected

    def _run(self, bars: Series) -> DataFrame:
        return self._compute(bars.with_frames(next_session=lead("session"))).df

    @staticmethod
    def _session_ends(computed: DataFrame) -> DataFrame:
        last_bars = computed.where(_is_session_end())
        return last_bars.select("symbol", F.col("session").alias("day"), "ts", STATE)

    def _starting_points(self, changed_bars: DataFrame) -> DataFrame:
        """Return the resume point for each changed symbol.

        ``unchanged`` counts its bars in earlier sessions, and ``resumed`` holds the state to resume from, if any.
        Older monthly partitions are read only for symbols that are too new or too thinly traded to have a recent state.
        """
        changes = changed_bars.groupBy("symbol").agg(
            F.min(session_date()).alias("since")
        )
        if not self._table.partitions():
            return changes.select(
                "symbol", F.col("since").alias("read_from"), F.lit(0).alias("unchanged")
            )
        recent_points = checkpoint(
            self._search(changes, F.date_sub("since", _NEARBY_DAYS))
        )
        has_state = F.col("resumed").isNotNull()
        fallback_points = self._search(
            recent_points.where(~has_state).select("symbol", "since"),
            F.lit(date.min.isoformat()),
        )
        return recent_points.where(has_state).unionByName(fallback_points).drop("since")

    def _search(self, changes: DataFrame, start_date: Column) -> DataFrame:
        """Find each symbol's latest usable state, searching from ``start_date`` onwards.

        Each window partition has one row per session, so its size is bounded by the number of trading days.
        """
        n_bars = F.col(STATE)["n_bars"]
        states = self._table.onwards(changes.select("symbol", start_date.alias("ts")))
        prior_states = states.join(changes, "symbol").where(
            F.col("day") < F.col("since")
        )
        prior_states = prior_states.withColumn(
            "unchanged", F.max(n_bars).over(Window.partitionBy("symbol"))
        )
        is_resumable = (
            n_bars <= F.col("unchanged") - self._looks_ahead - self._looks_back + 1
        )
        state_summary = prior_states.groupBy("symbol", "unchanged").agg(
            F.min("day").alias("first_day"),
            F.max_by(F.struct("ts", STATE), F.when(is_resumable, n_bars)).alias(
                "resumed"
            ),
        )
        return changes.join(state_summary, "symbol", "left").select(
            "symbol",
            "since",
            F.coalesce(session_date("resumed.ts"), "first_day", "since").alias(
                "read_from"
            ),
            F.coalesce("unchanged", F.lit(0)).alias("unchanged"),
            "resumed",
        )
