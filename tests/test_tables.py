"""Tests for safely overwriting stored tables, and for the ingestion and bar history built on them."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from strikeline.jobs.history import BarHistory, DownloadValidator
from strikeline.sources.schemas import INTEGER, TEXT, TIME, make_struct
from strikeline.sources.tables import PartitionedTable, StoredTable, save_table
from tests.support import (
    MARKET_OPEN,
    make_bars,
    count_rows_by_file,
    count_shuffled_rows,
    table,
)

SCHEMA = make_struct(symbol=TEXT, ts=TIME, version=INTEGER)
KEY = ["symbol", "ts"]


def rows(spark, *entries: tuple[str, int, int]):
    """Build a DataFrame from (symbol, day offset, version) tuples."""
    return spark.createDataFrame(
        [
            (symbol, MARKET_OPEN + timedelta(days=day), version)
            for symbol, day, version in entries
        ],
        SCHEMA,
    )


def read_sorted_rows(stored: PartitionedTable) -> list[tuple[str, int, int]]:
    return sorted(
        (row.symbol, (row.ts - MARKET_OPEN).days, row.version)
        for row in stored.read().collect()
    )


def test_adding_bars_does_not_rewrite_existing_rows(spark, tmp_path):
    history = BarHistory(spark, str(tmp_path))
    all_series = [make_bars(symbol, [5.0] * 47) for symbol in "ABCD"]
    history.seed(
        table(spark, "bars", [bar for series in all_series for bar in series[:-1]])
    )
    files_before = count_rows_by_file(history.table.path)
    history.add(table(spark, "bars", [series[-1] for series in all_series]))
    assert (
        sum(
            n
            for file, n in count_rows_by_file(history.table.path).items()
            if file not in files_before
        )
        == 4
    )
    assert history.bars().count() == 4 * 47


def test_history_is_shuffled_once_with_broadcast_disabled(spark, tmp_path, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    history = BarHistory(spark, str(tmp_path))
    all_series = [make_bars(symbol, [5.0] * 150) for symbol in "ABCDEFGH"]
    bars = table(
        spark,
        "bars",
        [bar for series in all_series for bar in series] + all_series[0][:3],
    )
    assert count_shuffled_rows(spark, lambda: history.seed(bars)) < 1300

    downloads = table(
        spark, "bars", [all_series[0][0], *(series[-1] for series in all_series[1:])]
    )
    history.merge(
        downloads.withColumns(
            {"close": F.lit(6.0), "fetched_at": F.col("ts"), "row_id": F.xxhash64("ts")}
        )
    )
    outcomes = []
    assert (
        count_shuffled_rows(
            spark, lambda: outcomes.extend(history.outcomes(bars).collect())
        )
        < 300
    )
    assert (
        sorted((bar.outcome, bar.close) for bar in outcomes)
        == [("kept", 5.0)] * 1192 + [("revised", 6.0)] * 8
    )


def test_replace_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    stored = StoredTable(spark, str(tmp_path / "table"), SCHEMA).replace(
        rows(spark, ("A", 0, 5))
    )
    notes = tmp_path / "table" / "notes.txt"
    notes.write_text("keep me")
    with pytest.raises(
        ValueError, match="not a table partitioned by session: it has notes.txt"
    ):
        stored.replace(rows(spark, ("A", 0, 6)))
    assert notes.read_text() == "keep me" and read_sorted_rows(stored) == [("A", 0, 5)]


def test_save_table_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    notes = tmp_path / "notes.txt"
    notes.write_text("keep me")
    for path in (tmp_path, notes):
        with pytest.raises(ValueError, match="it has notes.txt"):
            save_table(rows(spark, ("A", 0, 5)), str(path))
    assert notes.read_text() == "keep me"


@pytest.mark.parametrize("kind", [None, StoredTable])
def test_table_survives_failed_write_and_is_backed_up_on_replace(spark, tmp_path, kind):
    path = str(tmp_path / "table")
    write = (
        kind(spark, path, SCHEMA).replace if kind else lambda df: save_table(df, path)
    )

    def read_versions(table_dir: object) -> list[int]:
        return [row.version for row in spark.read.parquet(str(table_dir)).collect()]

    write(rows(spark, ("A", 0, 1)))
    with pytest.raises(Exception, match="lost"):
        write(
            rows(spark, ("A", 0, 2)).withColumn(
                "version", F.raise_error("lost").cast("long")
            )
        )
    assert read_versions(path) == [1]
    write(spark.read.parquet(path).withColumn("version", F.col("version") + 2))
    assert read_versions(path) == [3]
    assert [
        read_versions(backup_dir)
        for backup_dir in (tmp_path / "table.earlier").iterdir()
    ] == [[1]]


def make_download(
    row_id: int, minute: int, close: float, datetime_text: str = "2025-11-03T03:45:00Z"
) -> tuple:
    return (
        row_id,
        "A",
        datetime_text,
        None,
        9.0,
        9.0,
        9.0,
        close,
        1,
        MARKET_OPEN + timedelta(minutes=minute),
    )


def test_ingest_is_idempotent_and_quarantine_keeps_raw_text(spark, tmp_path):
    validator = DownloadValidator(spark, str(tmp_path))
    validator.ingest(
        table(
            spark,
            "raw_bars",
            [make_download(1, 0, 9.0), make_download(2, 0, 9.0, "soon")],
        )
    )
    validator.ingest(
        table(
            spark,
            "raw_bars",
            [
                make_download(1, 0, 9.0),
                make_download(2, 0, 9.0, "soon"),
                make_download(3, 0, 8.0),
            ]
            * 2,
        )
    )
    assert sorted(row.row_id for row in validator.accepted.read().collect()) == [1, 3]
    assert [
        (row.status, row.datetime_text) for row in validator.quarantine.read().collect()
    ] == [("bad_time", "soon")]


def test_history_ignores_late_arriving_stale_and_invalid_versions(spark, tmp_path):
    history = BarHistory(spark, str(tmp_path))
    validator = DownloadValidator(spark, str(tmp_path))
    for raw_rows in (
        [make_download(1, 9, 7.0)],
        [make_download(2, 5, 6.0), make_download(3, 20, float("nan"))],
    ):
        history.seed(table(spark, "bars", make_bars("A", [5.0, 5.5])))
        history.merge(validator.screen(table(spark, "raw_bars", raw_rows)))
        assert [row.close for row in history.bars().orderBy("ts").collect()] == [
            7.0,
            5.5,
        ]
