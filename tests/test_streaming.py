"""Tests that each streaming job produces the same result as a batch computation over the same rows.

Rows arrive out of order across several files and include duplicates. The job restarts after each file,
and one micro-batch fails after writing its output but before committing.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from strikeline.cluster import checkpoint
from strikeline.jobs.feature_store import FeatureStore
from strikeline.jobs.history import BarHistory, DownloadValidator
from strikeline.jobs.signal_run import run_signals
from strikeline.models.splits import feature_vector
from strikeline.operators.bars import newest_time
from strikeline.operators.features import build_features
from strikeline.operators.ticks import to_bars
from strikeline.plans.sql import load_sql
from strikeline.plans.streams import stream_closed_bars
from strikeline.sources.inputs import Market, read_table
from strikeline.sources.schemas import TABLE_SCHEMAS
from strikeline.sources.versions import VersionedTable
from strikeline.streaming.bars import ClosedBars
from strikeline.streaming.runner import StreamJob
from strikeline.streaming.signals import BoardStatus, SignalRefresh
from tests.support import (
    MARKET_OPEN,
    add_file,
    make_arrow_table,
    assert_same_rows,
    make_bars,
    read_input,
    count_rows_by_file,
    run_sql,
    table,
    generate_trending_closes,
)

ARRIVAL_ORDER_COLUMNS = {
    "bars": "ts",
    "raw_bars": "fetched_at",
    "scores": "ts",
    "signal_snapshots": "snapshot_id",
}


def split_into_batches(data_dir: str, table_name: str) -> list[pa.Table]:
    """Split a table into two roughly chronological batches, with some out-of-order and duplicate rows."""
    rows = read_input(data_dir, table_name).sort_by(
        ARRIVAL_ORDER_COLUMNS.get(table_name, "ts")
    )
    random_values = np.random.default_rng(0).random(rows.num_rows)
    in_first_batch = (np.arange(rows.num_rows) < 0.7 * rows.num_rows) != (
        random_values < 0.02
    )
    return [
        rows.filter(in_first_batch),
        rows.filter(~in_first_batch | (random_values > 0.99)),
    ]


def replay_stream(
    spark,
    job_cls: type[StreamJob],
    table_names: list[str],
    data_dir: str,
    work_dir: Path,
) -> DataFrame:
    feed_dir = work_dir / "feed"

    def create_job() -> StreamJob:
        return job_cls.over(spark, data_dir, str(work_dir / "output"))

    def write_input_batch(batch_index: int) -> None:
        for table_name in table_names:
            add_file(
                feed_dir,
                table_name,
                split_into_batches(data_dir, table_name)[batch_index],
            )

    write_input_batch(0)
    job = create_job()
    job.catch_up(job.source(str(feed_dir)))

    def apply_and_fail(batch: DataFrame) -> None:
        job_cls.apply(job, batch)
        raise InterruptedError("stopped before the batch was committed")

    write_input_batch(1)
    job.apply = apply_and_fail
    with pytest.raises(StreamingQueryException, match="stopped before"):
        job.catch_up(job.source(str(feed_dir)))
    return create_job().catch_up(job.source(str(feed_dir)))


def build_final_market_data(spark, data_dir: str) -> Market:
    merged = run_sql(data_dir, load_sql("bar_history_upsert")).drop_columns("outcome")
    return Market.read(spark, data_dir)._replace(
        bars=spark.createDataFrame(merged, TABLE_SCHEMAS["bars"])
    )


def test_signal_refresh_matches_batch_run_on_final_history(
    spark, awkward_dir, tmp_path
):
    refreshed = replay_stream(spark, SignalRefresh, ["raw_bars"], awkward_dir, tmp_path)
    batch_run = run_signals(
        build_final_market_data(spark, awkward_dir), str(tmp_path / "batch")
    )
    decisions = batch_run.decisions().drop("as_of")
    assert sorted(refreshed.select(decisions.columns).collect()) == sorted(
        decisions.collect()
    )
    assert (tmp_path / "output/signals.json").read_bytes() == (
        tmp_path / "batch/signals.json"
    ).read_bytes()
    assert (
        refreshed.where("signal_rank IS NOT NULL").count()
        == batch_run.signals().count()
        > 0
    )


def test_watermarked_bars_are_emitted_once_closed(spark, tiny_dir, tmp_path):
    ticks = read_input(tiny_dir, "ticks").sort_by("ts")
    for batch in (ticks[:2500], ticks[2490:]):
        add_file(tmp_path, "ticks", batch)
        bars = stream_closed_bars(spark, str(tmp_path), str(tmp_path / "output"))
    assert_same_rows(bars, run_sql(tiny_dir, load_sql("stream_closed_bars")))


@pytest.mark.parametrize(
    "memory_minutes", [10 * 24 * 60, 10], ids=["from the state store", "from the log"]
)
def test_long_running_stream_corrects_bars_for_late_ticks(
    spark, tiny_dir, tmp_path, caplog, memory_minutes
):
    job = ClosedBars(spark, str(tmp_path / "output"), memory_minutes=memory_minutes)
    batches = split_into_batches(tiny_dir, "ticks")
    (tmp_path / "ticks.parquet").mkdir()
    query = job.start(job.source(str(tmp_path)), every="0 seconds")
    try:
        for index, batch in enumerate([batches[0][::2], batches[1], batches[0][1::2]]):
            pq.write_table(batch, tmp_path / "download")
            (tmp_path / "download").rename(
                tmp_path / "ticks.parquet" / f"part-{index}.parquet"
            )
            query.processAllAvailable()
        assert query.isActive
        assert_same_rows(job.bars(), to_bars(read_table(spark, tiny_dir, "ticks")))
    finally:
        query.stop()
    assert ("too late for the state store" in caplog.text) == (memory_minutes == 10)


def test_state_store_correction_does_not_read_tick_log(spark, tmp_path):
    job = ClosedBars(spark, str(tmp_path / "output"))
    for ticks in ([(1, 0, 10.0), (2, 90, 11.0)], [(3, 1, 12.0)]):
        rows = [
            (seq, "A", MARKET_OPEN + timedelta(minutes=minute), price, 1, MARKET_OPEN)
            for seq, minute, price in ticks
        ]
        add_file(tmp_path, "ticks", make_arrow_table("ticks", rows))
        closed_bars = job.catch_up(job.source(str(tmp_path)))
        for file in (tmp_path / "output/ticks").rglob("*.parquet"):
            file.write_text("spoilt for this test")
    assert closed_bars.select("ts", "open", "close", "n_ticks").collect() == [
        (MARKET_OPEN, 10.0, 12.0, 2)
    ]


def test_corrections_include_only_changes_to_closed_bars(spark, tmp_path):
    def to_ts(minute: int) -> datetime:
        return MARKET_OPEN + timedelta(minutes=minute)

    job = ClosedBars(spark, str(tmp_path / "output"))
    assert job.corrections().isEmpty()

    def apply_twice(batch: DataFrame) -> None:
        for checkpointed_batch in [checkpoint(batch)] * 2:
            ClosedBars.apply(job, checkpointed_batch)

    job.apply = apply_twice
    on_time_ticks = [(1, "A", 1, 10.0), (2, "A", 6, 11.0), (3, "A", 16, 12.0)]
    late_ticks = [
        on_time_ticks[0],
        (4, "A", 0, 9.0),
        (5, "B", 2, 5.0),
        (6, "A", 7, 13.0),
        (7, "A", 60, 14.0),
    ]
    for ticks in (on_time_ticks, late_ticks):
        rows = [
            (seq, symbol, to_ts(minute), price, 1, to_ts(minute))
            for seq, symbol, minute, price in ticks
        ]
        add_file(tmp_path, "ticks", make_arrow_table("ticks", rows))
        job.catch_up(job.source(str(tmp_path)))
    assert job.corrections().orderBy("symbol").collect() == [
        (
            "A",
            MARKET_OPEN,
            to_ts(15),
            2,
            1,
            9.0,
            10.0,
            9.0,
            10.0,
            2,
            10.0,
            10.0,
            10.0,
            10.0,
            1,
        ),
        (
            "B",
            MARKET_OPEN,
            to_ts(15),
            1,
            1,
            5.0,
            5.0,
            5.0,
            5.0,
            1,
            None,
            None,
            None,
            None,
            None,
        ),
    ]


def test_rows_written_per_batch_do_not_depend_on_status_table_size(spark, tmp_path):
    def count_rows_written(n_desks: int) -> int:
        job = BoardStatus(spark, str(tmp_path / str(n_desks)))
        job.apply(
            table(
                spark,
                "signal_snapshots",
                [(desk, desk, '{"meta": {}}') for desk in range(n_desks)],
            )
        )
        files_before = count_rows_by_file(job.output_dir)
        job.apply(
            table(
                spark,
                "signal_snapshots",
                [(n_desks + desk, desk, "oops") for desk in (1, 2)],
            )
        )
        assert (
            job.result()
            .where("n_snapshots = 2 AND n_errors = 1 AND last_good_id = desk_id")
            .count()
            == 2
        )
        return sum(
            n_rows
            for file, n_rows in count_rows_by_file(job.output_dir).items()
            if file not in files_before
        )

    assert count_rows_written(8_000) == count_rows_written(800) == 4


def test_failure_between_status_and_seen_id_writes_does_not_double_count(
    spark, tmp_path, monkeypatch
):
    job = BoardStatus(spark, str(tmp_path))
    original_upsert = VersionedTable.upsert
    job.apply(table(spark, "signal_snapshots", [(5, 1, '{"meta": {}}')]))
    late_batch = table(
        spark, "signal_snapshots", [(3, 1, "oops"), (5, 1, '{"meta": {}}')]
    )

    def upsert_status_only(stored, *args, **kwargs):
        if stored.path.endswith("status"):
            original_upsert(stored, *args, **kwargs)

    with monkeypatch.context() as patcher:
        patcher.setattr(VersionedTable, "upsert", upsert_status_only)
        job.apply(late_batch)
    job.apply(late_batch)
    assert job.result().collect() == [(1, 2, 1, "empty", 5, None, 0, None)]


def test_feature_refresh_skips_old_rows_of_symbols_without_backfill(
    spark, small_dir, tmp_path, monkeypatch
):
    """Seed the history with the liquid symbols' closing hour. One symbol's daily downloads backfill to its start."""
    bars, vol_index, _ = Market.read(spark, small_dir)
    liquid_symbols = bars.groupBy("symbol").count().where("count > 3000")
    bars = bars.where("hour(ts) = 15").join(liquid_symbols, "symbol", "left_semi")
    history = BarHistory(spark, str(tmp_path))
    store = FeatureStore(str(tmp_path), vol_index)
    history.seed(bars)
    store.build(bars)
    downloads = DownloadValidator(spark, str(tmp_path)).screen(
        read_table(spark, small_dir, "raw_bars")
    )
    history.merge(downloads)
    expected = build_features(history.bars(), vol_index).toArrow()

    backfill = downloads.where("ts < '2025-11-01'")
    assert not backfill.where("ts < '2025-09-04'").isEmpty()

    files_before = count_rows_by_file(store.table.path)
    original_onwards = history.onwards
    reads = []
    monkeypatch.setattr(
        history,
        "onwards",
        lambda starts: reads.append(original_onwards(starts)) or reads[-1],
    )
    store.refresh(history, downloads)
    for df in (*reads, store.table.versions().where("revision > 1")):
        assert (
            df.where("ts < '2025-10-01'")
            .join(backfill, "symbol", "left_anti")
            .isEmpty()
        )
    assert reads and files_before.items() < count_rows_by_file(store.table.path).items()
    assert_same_rows(store.table.read(), expected)


def test_feature_refresh_applies_late_vol_index_correction(spark, tmp_path):
    bars = table(spark, "bars", make_bars("A", generate_trending_closes(400, 1)))
    vol_index_rows = [(1, MARKET_OPEN, 14.0)]
    history = BarHistory(spark, str(tmp_path))
    history.seed(bars)
    FeatureStore(str(tmp_path), table(spark, "vol_index", vol_index_rows)).build(bars)

    corrected_vol_index = table(
        spark,
        "vol_index",
        [*vol_index_rows, (2, MARKET_OPEN + timedelta(days=3), 19.0)],
    )
    store = FeatureStore(str(tmp_path), corrected_vol_index)
    store.refresh(history, bars.limit(0))
    assert_same_rows(store.table.read(), build_features(bars, corrected_vol_index))


def test_feature_refresh_resumes_without_full_history(spark, tmp_path):
    series = [
        *make_bars("BUSY", generate_trending_closes(750, 1)),
        *make_bars("THIN", generate_trending_closes(750, 2))[::9],
    ]
    cutoff = MARKET_OPEN + timedelta(days=9)
    history_start = MARKET_OPEN + timedelta(days=4)
    vol_index = table(
        spark,
        "vol_index",
        [
            (1, MARKET_OPEN, 14.0),
            (2, history_start, None),
            (3, cutoff + timedelta(hours=1), 15.0),
        ],
    )
    history = BarHistory(spark, str(tmp_path))
    store = FeatureStore(str(tmp_path), vol_index)
    store.build(table(spark, "bars", [bar for bar in series if bar[1] < cutoff]))
    history.seed(
        table(
            spark, "bars", [bar for bar in series if history_start <= bar[1] < cutoff]
        )
    )

    raw_rows = [
        (row_id, bar[0], str(bar[1]), None, *bar[2:], cutoff)
        for row_id, bar in enumerate(series)
        if bar[1] >= cutoff
    ]
    downloads = DownloadValidator(spark, str(tmp_path)).screen(
        table(spark, "raw_bars", raw_rows)
    )
    history.merge(downloads)
    expected = build_features(table(spark, "bars", series), vol_index).toArrow()
    for _ in range(2):
        store.refresh(history, downloads)
        assert_same_rows(store.table.read(), expected)
