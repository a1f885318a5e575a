"""Streaming jobs that build bar tables from ticks, downloaded bars and index readings."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strikeline.cluster import broadcast_if_small, checkpoint
from strikeline.config import RunConfig
from strikeline.functions.clock import (
    BAR_MINUTES,
    bucket_start,
    minutes,
    session_date,
    time_literal,
)
from strikeline.jobs.history import (
    VERSION_COLUMNS,
    VERSIONED_BAR_FIELDS,
    DownloadValidator,
)
from strikeline.operators.asof import with_vol_index
from strikeline.operators.rows import latest_per_key
from strikeline.operators.ticks import (
    TICK_COLUMNS,
    bar_aggregates,
    drop_late_ticks,
    to_bars,
    valid_ticks,
)
from strikeline.sources.inputs import stream_table
from strikeline.sources.schemas import (
    BAR_KEY,
    INTEGER,
    NUMBER,
    TABLE_SCHEMAS,
    TEXT,
    TICK_BAR_SCHEMA,
    TIME,
    make_struct,
)
from strikeline.sources.tables import StoredTable, by_month
from strikeline.sources.versions import REVISION, VersionedTable
from strikeline.streaming.runner import StreamJob

log = logging.getLogger(__name__)

_TICK_SCHEMA = make_struct(
    **{name: TABLE_SCHEMAS["ticks"][name].dataType for name in TICK_COLUMNS}
)


def aggregate_live_bars(
    tick_stream: DataFrame, memory_minutes: int, bar_minutes: int = BAR_MINUTES
) -> DataFrame:
    """Aggregate ticks into bars for update output mode. A bar is re-emitted whenever it receives a tick, late or not.

    A bar's state is evicted, and further ticks for it are dropped, once another bar starts ``memory_minutes`` later.
    """
    ticks = valid_ticks(tick_stream).withColumn(
        "start", bucket_start("ts", bar_minutes)
    )
    # Watermark on the bar start so that a bar's aggregation and deduplication state are evicted together. Watermarks
    # need a timezone-aware timestamp; treating wall-clock time as UTC makes it independent of the session time zone.
    ticks = ticks.withColumn("instant", F.expr("timestamp(string(start) || 'Z')"))
    deduplicated = ticks.withWatermark(
        "instant", f"{memory_minutes} minutes"
    ).dropDuplicates(["seq", "instant"])
    bars = deduplicated.groupBy("symbol", "start", "instant").agg(*bar_aggregates())
    return bars.drop("instant").withColumnRenamed("start", "ts")


class ClosedBars(StreamJob):
    """Builds five-minute bars from all ticks, correcting a bar in the same batch in which a late tick arrives.

    Corrections come from the state store, which retains ``memory_minutes`` of state and rereads no earlier ticks.
    Ticks are also logged, and bars whose state may have been evicted are rebuilt from the log, so no tick is lost.
    """

    input_table = "ticks"
    # A bar is considered closed once the feed is this many minutes past its end.
    closing_minutes = 10

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        config: RunConfig = RunConfig(),
        memory_minutes: int = 25 * 60,
    ) -> None:
        super().__init__(spark, output_dir, config)
        self._memory_minutes = memory_minutes
        self._log = StoredTable(spark, f"{output_dir}/ticks", _TICK_SCHEMA)
        self._bars = VersionedTable(
            spark, f"{output_dir}/bars", TICK_BAR_SCHEMA, BAR_KEY, newest_by=["n_ticks"]
        )

    def start(
        self, stream: DataFrame, every: str | None = "5 minutes"
    ) -> StreamingQuery:
        bars = aggregate_live_bars(stream, self._memory_minutes)
        return super().start(
            bars.unionByName(valid_ticks(stream), allowMissingColumns=True), every
        )

    def apply(self, batch: DataFrame) -> None:
        batch = checkpoint(batch)
        is_tick = F.col("n_ticks").isNull()
        state_cutoff = time_literal(self._bars.newest_time()) - minutes(
            self._memory_minutes - BAR_MINUTES
        )
        is_too_late = is_tick & (F.col("ts") < state_cutoff)
        n_rows, n_too_late = batch.agg(F.count("*"), F.count_if(is_too_late)).first()
        if not n_rows:
            return
        self._log.append(batch.where(is_tick))
        bars = batch.where(~is_tick).select(TICK_BAR_SCHEMA.names)
        if n_too_late:
            log.warning(
                "%d prints came too late for the state store; their bars are made from the log",
                n_too_late,
            )
            bars = latest_per_key(
                bars.union(self._from_log(batch.where(is_too_late))),
                BAR_KEY,
                ["n_ticks"],
            )
        self._bars.upsert(bars)

    def bars(self) -> DataFrame:
        """Return all bars, including those that have not closed yet."""
        return self._bars.read()

    def result(self) -> DataFrame:
        """Return the closed bars."""
        return self.bars().where(
            self._closes_at() <= time_literal(self._bars.newest_time())
        )

    def corrections(self) -> DataFrame:
        """Return late-tick corrections to closed bars, which consumers may already have acted on.

        There is one row per bar and batch since the last compaction; replays add none. ``feed_time`` is the latest bar
        timestamp before that batch. The ``*_before`` columns are null for bars built entirely from late ticks.
        """
        versions = self._bars.versions()
        price_cols = ("open", "high", "low", "close")
        batches = checkpoint(
            versions.groupBy(REVISION).agg(F.max("ts").alias("newest"))
        )
        feed_time = F.max("newest").over(
            Window.orderBy(REVISION).rowsBetween(Window.unboundedPreceding, -1)
        )
        feed_times = broadcast_if_small(
            batches.select(REVISION, feed_time.alias("feed_time")), batches.count()
        )

        version_window = Window.partitionBy(*BAR_KEY).orderBy("n_ticks", REVISION)
        lag_cols = {
            f"{name}_before": F.lag(name).over(version_window)
            for name in (*price_cols, "volume")
        }
        n_late = F.col("n_ticks") - F.lag("n_ticks", default=0).over(version_window)
        updates = versions.withColumns({**lag_cols, "n_late": n_late}).join(
            feed_times, REVISION
        )
        late_updates = updates.where(
            (F.col("n_late") > 0) & (self._closes_at() <= F.col("feed_time"))
        )
        return late_updates.select(
            *BAR_KEY, "feed_time", "n_ticks", "n_late", *price_cols, "volume", *lag_cols
        )

    def _closes_at(self) -> Column:
        return F.col("ts") + minutes(BAR_MINUTES + self.closing_minutes)

    def _from_log(self, ticks: DataFrame) -> DataFrame:
        bar_start = bucket_start("ts").alias("start")
        logged_ticks = self._log.read(self._log.rows_per_partition(ticks)).select(
            "*", bar_start
        )
        return to_bars(
            logged_ticks.join(
                ticks.select("symbol", bar_start).distinct(),
                ["symbol", "start"],
                "left_semi",
            )
        )


class TickBars(StreamJob):
    """Builds five-minute bars from ticks. Lateness is based on a tick's ``received_at``, never on processing time.

    Accepted ticks are logged, and the bars affected by each batch are rebuilt from the log.
    """

    input_table = "ticks"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        config: RunConfig = RunConfig(),
        allowed_lateness_minutes: int = 10,
    ) -> None:
        super().__init__(spark, output_dir, config)
        self._wait_minutes = allowed_lateness_minutes
        self._log = StoredTable(spark, f"{output_dir}/ticks", _TICK_SCHEMA)
        self._bars = VersionedTable(
            spark, f"{output_dir}/bars", TICK_BAR_SCHEMA, BAR_KEY
        )

    def apply(self, batch: DataFrame) -> None:
        accepted = valid_ticks(drop_late_ticks(batch, self._wait_minutes))
        bar_starts = accepted.select(bucket_start("ts").alias("ts"))
        min_ts, max_ts, sessions = bar_starts.agg(
            F.min("ts"), F.max("ts"), F.collect_set(session_date().cast("string"))
        ).first()
        if not sessions:
            return
        self._log.append(accepted)
        # Log files are written per batch, so min/max statistics let this filter skip nearly all earlier files.
        in_batch_range = (F.col("ts") >= time_literal(min_ts)) & (
            F.col("ts") < time_literal(max_ts) + minutes(BAR_MINUTES)
        )
        self._bars.upsert(to_bars(self._log.read(sessions).where(in_batch_range)))

    def result(self) -> DataFrame:
        return self._bars.read()


class NewestBars(StreamJob):
    """Maintains the latest valid version of each downloaded bar and a count of its valid versions."""

    input_table = "raw_bars"

    def __init__(
        self, spark: SparkSession, output_dir: str, config: RunConfig = RunConfig()
    ) -> None:
        super().__init__(spark, output_dir, config)
        self._intake = DownloadValidator(spark, output_dir)
        self._bars = VersionedTable(
            spark,
            f"{output_dir}/bars",
            make_struct(**VERSIONED_BAR_FIELDS, n_versions=INTEGER),
            BAR_KEY,
        )

    def apply(self, batch: DataFrame) -> None:
        versions = self._intake.accepted.matching(self._intake.ingest(batch), BAR_KEY)
        self._bars.upsert(
            latest_per_key(
                versions, BAR_KEY, VERSION_COLUMNS, F.count("*").alias("n_versions")
            )
        )

    def result(self) -> DataFrame:
        return self._bars.read()


class IndexAlignment(StreamJob):
    """Maintains an as-of join of bars to volatility index readings, correcting matches when a reading arrives late.

    A stream-stream join cannot retract a match, so both feeds are unioned into one tagged stream.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, config: RunConfig = RunConfig()
    ) -> None:
        super().__init__(spark, output_dir, config)
        self._index = VersionedTable(
            spark,
            f"{output_dir}/vol_index",
            TABLE_SCHEMAS["vol_index"],
            ["ts", "seq"],
            by_month(),
        )
        aligned_schema = make_struct(
            symbol=TEXT, ts=TIME, vix_seq=INTEGER, vix_ts=TIME, vix_close=NUMBER
        )
        self._aligned = VersionedTable(
            spark, f"{output_dir}/aligned", aligned_schema, BAR_KEY
        )

    def source(self, data_dir: str) -> DataFrame:
        return self.interleave(
            *(
                stream_table(self.spark, data_dir, name)
                for name in ("bars", "vol_index")
            )
        )

    @staticmethod
    def interleave(bars: DataFrame, vol_index: DataFrame) -> DataFrame:
        """Union bars and index readings into the job's input stream. Index readings have a null ``symbol``."""
        return bars.select(*BAR_KEY).unionByName(vol_index, allowMissingColumns=True)

    def apply(self, batch: DataFrame) -> None:
        is_reading = F.col("symbol").isNull()
        bars = batch.where(~is_reading).select(*BAR_KEY)
        readings = checkpoint(batch.where(is_reading).distinct())
        min_ts, max_ts = readings.agg(F.min("ts"), F.max("ts")).first()
        if min_ts is not None:
            is_versioned = REVISION in readings.columns
            self._index.upsert(
                latest_per_key(readings, self._index.key, [REVISION])
                if is_versioned
                else readings
            )
            # New readings only affect stored bars from min_ts up to the first existing reading after max_ts.
            [next_reading_ts] = (
                self._index.read()
                .where(F.col("ts") > time_literal(max_ts))
                .agg(F.min("ts"))
                .first()
            )
            bars = bars.unionByName(
                self._aligned.between(min_ts, next_reading_ts).select(*BAR_KEY)
            )
        self._aligned.upsert(with_vol_index(bars.distinct(), self._index.read()))

    def result(self) -> DataFrame:
        return self._aligned.read()
