"""Tests for versioned tables and compaction, using a dict as a reference model and injecting failures at each step."""

from __future__ import annotations

import random
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from strikeline.cli import main
from strikeline.jobs.compaction import compact_history
from strikeline.jobs.history import BarHistory, DownloadValidator
from strikeline.sources import versions
from strikeline.sources.tables import StoredTable
from strikeline.sources.versions import VersionedTable
from tests.support import MARKET_OPEN, count_rows_by_file, table
from tests.test_tables import KEY, SCHEMA, read_sorted_rows, rows


@pytest.fixture
def stored(spark, tmp_path) -> VersionedTable:
    empty_table = VersionedTable(
        spark, str(tmp_path / "table"), SCHEMA, KEY, newest_by=["version"]
    )
    return empty_table.replace(rows(spark, ("A", 0, 5), ("B", 0, 5), ("A", 1, 5)))


def inject_write_failure(patcher: pytest.MonkeyPatch, n_finished: int = 0) -> None:
    """Let `n_finished` writes succeed, then fail the next one, leaving its data files without a _SUCCESS marker."""
    original_parquet = DataFrameWriter.parquet
    remaining_writes = iter(range(n_finished))

    def write_or_fail(writer: DataFrameWriter, path: str) -> None:
        original_parquet(writer, path)
        if next(remaining_writes, None) is None:
            Path(path, "_SUCCESS").unlink()
            raise InterruptedError

    patcher.setattr(DataFrameWriter, "parquet", write_or_fail)


def test_unwritten_table_is_empty(spark, tmp_path):
    unwritten = VersionedTable(spark, str(tmp_path / "nothing"), SCHEMA, KEY)
    unwritten.compact()
    assert (
        unwritten.read().schema == SCHEMA
        and unwritten.read().isEmpty()
        and unwritten.newest_time() is None
    )


def test_upsert_keeps_latest_version_and_writes_only_incoming_rows(spark, stored):
    snapshot = stored.read()
    files_before = count_rows_by_file(stored.path)
    for n_upserts in (1, 2):
        stored.upsert(rows(spark, ("A", 0, 6), ("B", 0, 4), ("C", 2, 1)))
        assert read_sorted_rows(stored) == [
            ("A", 0, 6),
            ("A", 1, 5),
            ("B", 0, 5),
            ("C", 2, 1),
        ]
        assert (
            sum(
                n
                for file, n in count_rows_by_file(stored.path).items()
                if file not in files_before
            )
            == 3 * n_upserts
        )
    assert files_before.items() <= count_rows_by_file(stored.path).items()
    assert [row.version for row in snapshot.collect()] == [5, 5, 5]


def test_merge_writes_only_changed_rows(spark, stored):
    for _ in range(2):
        stored.merge(rows(spark, ("A", 0, 6), ("B", 0, 4), ("A", 1, 5)))
        assert (
            read_sorted_rows(stored) == [("A", 0, 6), ("A", 1, 5), ("B", 0, 5)]
            and stored.versions().count() == 4
        )


def test_random_upserts_deletes_and_compactions_match_reference_dict(spark, tmp_path):
    stored, expected, rng = (
        VersionedTable(spark, str(tmp_path), SCHEMA, KEY),
        {},
        random.Random(3),
    )
    keys = [(symbol, day) for symbol in "ABC" for day in range(3)]
    for step in range(7):
        upserts, deletes = rng.sample(keys, 3), rng.sample(keys, 4)
        stored.upsert(
            *(
                rows(spark, *((*key, -step) for key in batch_keys))
                for batch_keys in (upserts, deletes)
            )
        )
        expected = {
            key: n for key, n in expected.items() if key not in deletes
        } | dict.fromkeys(upserts, -step)
        if step % 3 == 2:
            VersionedTable.open(spark, stored.path).compact()
            assert (
                stored.versions().count() == len(expected)
                and len(stored.retired()) == step
            )
        assert read_sorted_rows(stored) == sorted(
            (*key, n) for key, n in expected.items()
        )


def test_changes_between_revisions_match_reference_dict_diff(spark, tmp_path):
    stored = VersionedTable(spark, str(tmp_path), SCHEMA, KEY)
    states = [{}]
    rng = random.Random(5)
    keys = [(symbol, day) for symbol in "ABC" for day in range(2)]
    for step in range(5):
        upserts, deletes = {
            key: rng.randrange(2) for key in rng.sample(keys, 3)
        }, rng.sample(keys, 2)
        upserts_df = rows(spark, *((*key, n) for key, n in upserts.items()))
        stored.upsert(upserts_df, rows(spark, *((*key, 0) for key in deletes)))
        states.append(
            {key: n for key, n in states[-1].items() if key not in deletes} | upserts
        )
        if step == 2:
            stored.compact()
    assert stored.revision() == 5
    for since, until in [(0, 2), (1, 2), (2, 4), (3, 5), (5, 5)]:
        actual = (
            stored.changes(since, until)
            .select(*KEY, "before.version", "after.version")
            .collect()
        )
        pairs = [(*key, states[since].get(key), states[until].get(key)) for key in keys]
        expected = [pair for pair in pairs if pair[2] != pair[3]]
        assert (
            sorted(
                (symbol, (ts - MARKET_OPEN).days, *values)
                for symbol, ts, *values in actual
            )
            == expected
        )


def test_changes_prune_unmodified_partitions_and_ignore_stale_versions(spark, stored):
    stored.upsert(rows(spark, ("A", 0, 6), ("B", 0, 4)))
    for file in Path(stored.path).glob("*/*/session=2025-11-04/*.parquet"):
        file.write_text("spoilt for this test")
    assert stored.changes(1, 2).select(
        "symbol", "before.version", "after.version"
    ).collect() == [("A", 5, 6)]


def test_changes_since_expired_revision_raise_error(spark, stored, monkeypatch):
    stored.upsert(rows(spark, ("A", 0, 6)))
    stored.compact()
    monkeypatch.setattr(stored, "_revisions", lambda: [2])
    assert stored.changes(2, 2).isEmpty()
    with pytest.raises(ValueError, match="lacks revision 1"):
        stored.changes(1, 2)


def test_newest_time_skips_fully_deleted_partition(spark, stored):
    stored.upsert(rows(spark), withdrawn=rows(spark, ("A", 1, 5)))
    assert stored.newest_time() == MARKET_OPEN


@pytest.mark.parametrize("step", ["upsert", "replace", "compact"])
def test_interrupted_write_leaves_table_unchanged(spark, stored, monkeypatch, step):
    stored.upsert(rows(spark, ("A", 0, 6)))
    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        inject_write_failure(patcher)
        getattr(stored, step)(
            (lambda df: df.limit(1)) if step == "compact" else rows(spark, ("A", 1, 7))
        )
    assert read_sorted_rows(stored) == [("A", 0, 6), ("A", 1, 5), ("B", 0, 5)]
    stored.compact()
    stored.upsert(rows(spark, ("C", 1, 1)))
    assert read_sorted_rows(stored) == [
        ("A", 0, 6),
        ("A", 1, 5),
        ("B", 0, 5),
        ("C", 1, 1),
    ]


def test_upsert_during_compaction_is_preserved(spark, stored):
    stored.compact(lambda df: stored.upsert(rows(spark, ("B", 0, 6))) or df)
    assert read_sorted_rows(stored) == [("A", 0, 5), ("A", 1, 5), ("B", 0, 6)]


def test_unchanged_partitions_skip_shuffle_and_old_ones_return_only_lagging_symbols(
    spark, stored, capsys, monkeypatch
):
    stored.upsert(rows(spark, ("B", 1, 6), ("C", 1, 6), ("C", 2, 6)))
    stored.read(["2025-11-03"]).explain()
    assert "Exchange" not in capsys.readouterr().out

    monkeypatch.setattr(versions, "_STRAGGLERS", 2)
    actual = stored.onwards(
        rows(spark, ("A", 0, 0), ("B", 1, 0), ("C", 2, 0))
    ).collect()
    assert sorted(f"{row.symbol}{(row.ts - MARKET_OPEN).days}" for row in actual) == [
        "A0",
        "A1",
        "B1",
        "C1",
        "C2",
    ]


def test_upsert_rejects_directory_with_unrelated_files(spark, tmp_path):
    StoredTable(spark, str(tmp_path), SCHEMA).append(rows(spark, ("A", 0, 5)))
    with pytest.raises(ValueError, match="not a versioned table: it has session="):
        VersionedTable(spark, str(tmp_path), SCHEMA, KEY).upsert(
            rows(spark, ("A", 1, 6))
        )
    assert spark.read.parquet(str(tmp_path)).count() == 1


def append_downloads(
    spark, base_dir: Path, *downloads: tuple[int, int, float]
) -> BarHistory:
    """Merge downloads for one symbol into the history, given as (day offset, row ID, close) tuples."""
    raw_rows = [
        (
            row_id,
            "A",
            str(MARKET_OPEN + timedelta(days=day)),
            None,
            *[close] * 4,
            10,
            MARKET_OPEN,
        )
        for day, row_id, close in downloads
    ]
    history = BarHistory(spark, str(base_dir))
    history.merge(
        DownloadValidator(spark, str(base_dir)).screen(
            table(spark, "raw_bars", raw_rows)
        )
    )
    return history


def collect_closes(history: BarHistory) -> tuple[list[float], ...]:
    """Return the live and archived close prices, each ordered by timestamp."""
    tables = history.table.read(), history.archive.read()
    return tuple([row.close for row in bars.orderBy("ts").collect()] for bars in tables)


DOWNLOADS = [(0, 5, 1.0), (1, 6, 2.0), (2, 7, 3.0), (2, 8, 3.5), (3, 9, 4.0)]


@pytest.mark.parametrize("n_finished", [0, 1])
def test_interrupted_compaction_does_not_lose_or_duplicate_bars(
    spark, tmp_path, monkeypatch, n_finished
):
    history = append_downloads(spark, tmp_path, *DOWNLOADS)
    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        inject_write_failure(patcher, n_finished)
        compact_history(history, lookback_days=2)
    assert sorted(row.close for row in history.bars().collect()) == [1, 2, 3.5, 4]
    compact_history(history, lookback_days=2)
    assert collect_closes(history) == ([3.5, 4], [1, 2])
    assert history.table.versions().count() == history.archive.versions().count() == 2


def test_archived_bars_accept_updates_and_are_restored_by_longer_lookback(
    spark, tmp_path, capsys
):
    compact_history(append_downloads(spark, tmp_path, *DOWNLOADS), lookback_days=2)
    history = append_downloads(
        spark, tmp_path, *DOWNLOADS[::-1], (0, 1, 0.5), (1, 10, 2.5)
    )
    report = (
        compact_history(history, lookback_days=2).orderBy("session").drop("session")
    )
    assert collect_closes(history) == ([3.5, 4], [1, 2.5])
    assert report.collect() == [
        (3, 0, 1, 2, 1, 10),
        (3, 0, 1, 2, 1, 25),
        (3, 1, 0, 2, 1, 35),
        (2, 1, 0, 1, 1, 40),
    ]

    main(["compact", "--input", str(tmp_path)], spark)
    assert collect_closes(history) == ([1, 2.5, 3.5, 4], [])
    assert f"{tmp_path}/history/revision=1\n" in capsys.readouterr().out
    assert history.table.versions().where(F.col("withdrawn")).isEmpty()
