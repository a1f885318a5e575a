"""Streaming jobs that update signals and dashboard status from downloads, forecasts and published documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from strikeline import __version__
from strikeline.cluster import checkpoint
from strikeline.config import RunConfig
from strikeline.functions.clock import lookback_start
from strikeline.jobs.history import BarHistory, DownloadValidator
from strikeline.jobs.signal_run import DOCUMENT_NAME, RunOutput, run_signals
from strikeline.operators.signals import (
    RECENCY,
    WATCH,
    get_latest_forecasts,
    evaluate_forecasts,
    market_states,
    rank_signals,
    to_signals,
)
from strikeline.operators.snapshots import dashboard_state
from strikeline.sources.documents import parse_documents, signal_count
from strikeline.sources.files import HadoopFileSystem
from strikeline.sources.schemas import (
    INTEGER,
    NUMBER,
    PLAN_FIELDS,
    SIGNAL_FIELDS,
    TEXT,
    TIME,
    make_struct,
)
from strikeline.sources.tables import StoredTable, by_id_range, single_partition
from strikeline.sources.versions import VersionedTable
from strikeline.streaming.runner import MarketJob, StreamJob

_MARKET_STATE_FIELDS = {
    "symbol": TEXT,
    "ts": TIME,
    "spot": NUMBER,
    "trend_alignment": IntegerType(),
    "sigma": NUMBER,
}
_CURRENT_SCORE_SCHEMA = make_struct(
    desk_id=INTEGER, score_id=INTEGER, prob_up=NUMBER, **_MARKET_STATE_FIELDS
)
_LIVE_SIGNAL_SCHEMA = make_struct(
    desk_id=INTEGER,
    symbol=TEXT,
    ts=TIME,
    score_id=INTEGER,
    signal_rank=INTEGER,
    **SIGNAL_FIELDS,
    **PLAN_FIELDS,
)
_DOCUMENT_SUMMARY_FIELDS = {"last_sync": TEXT, "n_signals": INTEGER, "top_ticker": TEXT}
_DASHBOARD_STATUS_SCHEMA = make_struct(
    desk_id=INTEGER,
    n_snapshots=INTEGER,
    n_errors=INTEGER,
    state=TEXT,
    last_good_id=INTEGER,
    **_DOCUMENT_SUMMARY_FIELDS,
    last_id=INTEGER,
    last_merged_id=INTEGER,
)


class SignalRefresh(MarketJob):
    """Periodically merge new downloads into the bar history, refit every model and republish the signals.

    The lookback window slides with every new bar, which resets the indicators and changes every training set.
    Each batch therefore triggers a full recompute, reading only the sessions within the lookback window.
    """

    input_table = "raw_bars"

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str,
        config: RunConfig = RunConfig(),
    ) -> None:
        super().__init__(spark, data_dir, output_dir, config)
        self._intake = DownloadValidator(spark, output_dir)
        self._history = BarHistory(spark, output_dir)

    def prepare(self) -> None:
        self._history.seed(self.market().bars)

    def apply(self, batch: DataFrame) -> None:
        self._history.merge(self._intake.screen(batch))
        self._publish()

    def _publish(self) -> None:
        as_of = self._history.newest_time()
        start = as_of and lookback_start(as_of, self.config.lookback_days)
        market = self.market()._replace(bars=self._history.between(start, None))
        run_signals(
            market,
            self.output_dir,
            as_of,
            self.config,
            sized_by=self._history.versions_since(start),
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input. If nothing has been published yet, publish a run on the seeded history."""
        self.start(stream, every=None).awaitTermination()
        if not HadoopFileSystem(self.spark).exists(
            f"{self.output_dir}/{DOCUMENT_NAME}"
        ):
            self._publish()
        return self.result()

    def result(self) -> DataFrame:
        """Return the latest run's decision for each instrument, with its signal's rank, contract and confidence."""
        run = RunOutput(self.spark, self.output_dir)
        signals = run.signals().select(
            "symbol", "signal_rank", "contract", "confidence"
        )
        return run.decisions().drop("as_of").join(signals, "symbol", "left")


class LiveSignals(MarketJob):
    """Maintain each desk's ranked signals from its latest forecasts.

    A signal is retracted when a newer forecast fails a trade filter. Forecasts are evaluated against the bars that
    exist when the job starts. A restart reuses the stored market states unless a bar file, a volatility index file
    or the feature config has changed.
    """

    input_table = "scores"

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str,
        config: RunConfig = RunConfig(),
    ) -> None:
        super().__init__(spark, data_dir, output_dir, config)
        self._states = StoredTable(
            spark, f"{output_dir}/market_states", make_struct(**_MARKET_STATE_FIELDS)
        )
        self._current = VersionedTable(
            spark,
            f"{output_dir}/scores",
            _CURRENT_SCORE_SCHEMA,
            WATCH,
            single_partition(),
            RECENCY,
        )
        self._live = VersionedTable(
            spark,
            f"{output_dir}/signals",
            _LIVE_SIGNAL_SCHEMA,
            WATCH,
            single_partition(),
        )

    def prepare(self) -> None:
        fs = HadoopFileSystem(self.spark)
        fingerprint_path = f"{self.output_dir}/market_states.made_from"
        input_stamps = [
            fs.stamp(f"{self.data_dir}/{name}.parquet")
            for name in ("bars", "vol_index")
        ]
        fingerprint = repr((__version__, self.config.features, *input_stamps))
        if fs.read_note(fingerprint_path) != fingerprint or not fs.exists(
            self._states.path
        ):
            bars, vol_index, _ = self.market()
            fs.write_note(fingerprint_path, "")
            self._states.replace(market_states(bars, vol_index, self.config.features))
            fs.write_note(fingerprint_path, fingerprint)

    def apply(self, batch: DataFrame) -> None:
        latest_forecasts = checkpoint(
            get_latest_forecasts(
                batch, self._states.read(self._states.rows_per_partition(batch))
            )
        )
        self._current.upsert(latest_forecasts)

        desk_forecasts = checkpoint(
            self._current.matching(latest_forecasts, ["desk_id"])
        )
        signals = to_signals(
            evaluate_forecasts(
                desk_forecasts, self.market().instruments, self.config.trade
            ),
            self.config.trade,
        )
        ranked = rank_signals(signals, ["desk_id"], "score_id", sized_by=desk_forecasts)
        self._live.upsert(ranked, withdrawn=desk_forecasts)

    def result(self) -> DataFrame:
        return self._live.read()


class BoardStatus(StreamJob):
    """Maintain each desk's dashboard state, document and error counts, and a summary of its latest valid document.

    New documents in each batch are aggregated per desk and merged into the stored status, without rereading old ones.
    """

    input_table = "signal_snapshots"

    def __init__(
        self, spark: SparkSession, output_dir: str, config: RunConfig = RunConfig()
    ) -> None:
        super().__init__(spark, output_dir, config)
        id_schema = make_struct(snapshot_id=INTEGER)
        self._seen = VersionedTable(
            spark,
            f"{output_dir}/seen",
            id_schema,
            id_schema.names,
            by_id_range("snapshot_id"),
        )
        self._status = VersionedTable(
            spark,
            f"{output_dir}/status",
            _DASHBOARD_STATUS_SCHEMA,
            ["desk_id"],
            single_partition(),
        )

    def apply(self, batch: DataFrame) -> None:
        is_valid = dashboard_state() != "error"
        snapshots = parse_documents(batch).select(
            "desk_id",
            "snapshot_id",
            F.col("snapshot_id").alias("last_id"),
            F.lit(1).alias("n_snapshots"),
            (~is_valid).cast("int").alias("n_errors"),
            dashboard_state().alias("state"),
            F.when(is_valid, F.col("snapshot_id")).alias("last_good_id"),
            F.col("meta.timestamp_ist").alias("last_sync"),
            signal_count().cast("long").alias("n_signals"),
            F.get("signals", 0)["ticker"].alias("top_ticker"),
        )
        snapshots = checkpoint(snapshots.distinct())
        new_snapshots = checkpoint(
            snapshots.join(
                self._seen.matching(snapshots, ["snapshot_id"]),
                "snapshot_id",
                "left_anti",
            )
        )

        # Each status stores the highest snapshot ID of its last merged batch, so a replay of that batch is skipped.
        updates = _merge_statuses(new_snapshots, F.max("last_id"))
        existing = self._status.matching(new_snapshots, ["desk_id"])
        updates = updates.join(existing, ["desk_id", "last_merged_id"], "left_anti")
        combined = existing.withColumn("is_new", F.lit(False)).unionByName(
            updates.withColumn("is_new", F.lit(True))
        )
        self._status.upsert(
            _merge_statuses(combined, F.max_by("last_merged_id", "is_new"))
        )
        self._seen.upsert(new_snapshots)

    def result(self) -> DataFrame:
        return self._status.read().drop("last_id", "last_merged_id")


def _merge_statuses(partial_statuses: DataFrame, last_merged_id: Column) -> DataFrame:
    """Aggregate partial statuses, which must cover disjoint sets of documents, into one status per desk."""
    return partial_statuses.groupBy("desk_id").agg(
        *(F.sum(name).alias(name) for name in ("n_snapshots", "n_errors")),
        *(F.max(name).alias(name) for name in ("last_id", "last_good_id")),
        F.max_by("state", "last_id").alias("state"),
        *(
            F.max_by(name, "last_good_id").alias(name)
            for name in _DOCUMENT_SUMMARY_FIELDS
        ),
        last_merged_id.alias("last_merged_id"),
    )
