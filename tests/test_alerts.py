"""Tests for live signal alerts: hand-computed results and exactly-once output across job failures."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strikeline.jobs.compaction import compact_folder
from strikeline.sources.files import HadoopFileSystem
from strikeline.streaming.alerts import SignalAlerts
from strikeline.streaming.signals import LiveSignals
from tests.support import (
    MARKET_OPEN,
    add_file,
    make_arrow_table,
    make_bars,
    count_rows_by_file,
    generate_trending_closes,
)
from tests.test_versions import inject_write_failure


def make_signals_df(
    job: SignalAlerts, **signals: tuple[str, float, int] | None
) -> DataFrame:
    """Build one desk's signals from symbol=(contract, entry, rank) arguments. None marks a rejected forecast."""
    rows = [
        (symbol, *(signal or (None,) * 3), MARKET_OPEN)
        for symbol, signal in signals.items()
    ]
    ddl = "symbol string, contract string, option_entry double, signal_rank long, ts timestamp_ntz"
    direction = F.when(F.col("contract").endswith("CE"), "BULLISH").otherwise("BEARISH")
    signals_df = job.spark.createDataFrame(rows, ddl).withColumn("direction", direction)
    missing_fields = [
        field for field in job._live.schema if field.name not in signals_df.columns
    ]
    return signals_df.withColumns(
        {field.name: F.lit(1).cast(field.dataType) for field in missing_fields}
    )


def collect_alerts(job: SignalAlerts, *extra_cols: str) -> list[tuple]:
    return sorted(
        map(
            tuple,
            job.result().select("sequence", "symbol", "alert", *extra_cols).collect(),
        )
    )


@pytest.fixture
def job(spark, tmp_path, monkeypatch) -> SignalAlerts:
    """Return an alerts job patched to accept evaluated signals instead of forecasts."""

    def upsert_signals(job: LiveSignals, evaluated_df: DataFrame) -> None:
        job._live.upsert(
            evaluated_df.where("contract IS NOT NULL"), withdrawn=evaluated_df
        )

    monkeypatch.setattr(LiveSignals, "apply", upsert_signals)
    return SignalAlerts(spark, str(tmp_path), str(tmp_path))


def test_alerts_on_signal_changes_but_ignores_rank_changes(job):
    assert collect_alerts(job) == []
    job.apply(make_signals_df(job, **dict.fromkeys("ABCDE", ("100 CE", 5.0, 1))))
    updates = {
        "B": ("100 PE", 4.0, 1),
        "C": ("110 CE", 3.0, 1),
        "D": ("100 CE", 6.0, 1),
        "E": ("100 CE", 5.0, 2),
    }
    job.apply(make_signals_df(job, A=None, **updates, F=("90 PE", 2.0, 1), G=None))
    assert collect_alerts(job, "option_entry_before", "option_entry") == [
        *((1, symbol, "opened", None, 5.0) for symbol in "ABCDE"),
        (2, "A", "withdrawn", 5.0, None),
        (2, "B", "reversed", 5.0, 4.0),
        (2, "C", "rolled", 5.0, 3.0),
        (2, "D", "repriced", 5.0, 6.0),
        (2, "F", "opened", None, 2.0),
    ]


def test_alerts_are_emitted_exactly_once_across_failures_and_compaction(
    spark, job, monkeypatch
):
    def raise_interrupted(*_: object) -> None:
        raise InterruptedError

    job.apply(make_signals_df(job, A=("100 CE", 5.0, 1)))
    batch_df = make_signals_df(job, A=None, B=("100 PE", 4.0, 1))
    for n_successful_writes in range(3):
        with monkeypatch.context() as patched, pytest.raises(InterruptedError):
            inject_write_failure(patched, n_successful_writes)
            patched.setattr(HadoopFileSystem, "write_note", raise_interrupted)
            job.apply(batch_df)
    compact_folder(spark, job.output_dir)
    job.apply(batch_df)
    assert collect_alerts(job) == [
        (1, "A", "opened"),
        (4, "A", "withdrawn"),
        (4, "B", "opened"),
    ]


def test_restart_recomputes_market_states_only_if_input_changed(spark, tmp_path):
    def restart_and_count_states() -> dict:
        SignalAlerts(spark, str(tmp_path), str(tmp_path / "output")).prepare()
        return count_rows_by_file(tmp_path / "output" / "market_states")

    bars = make_bars("A", generate_trending_closes(60, 0))
    add_file(tmp_path, "bars", make_arrow_table("bars", bars[:50]))
    add_file(
        tmp_path, "vol_index", make_arrow_table("vol_index", [(1, MARKET_OPEN, 14.0)])
    )
    initial_counts = restart_and_count_states()
    assert initial_counts and restart_and_count_states() == initial_counts
    add_file(tmp_path, "bars", make_arrow_table("bars", bars[50:]))
    assert sum(restart_and_count_states().values()) == sum(initial_counts.values()) + 10
