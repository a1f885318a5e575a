"""Tests for read and shuffle volume in the direction model jobs, using synthetic prices."""

from __future__ import annotations

from unittest.mock import Mock

import pytest
from strikeline.config import ModelConfig, RunConfig
from strikeline.jobs.history import BarHistory
from strikeline.jobs.importing import ImportedData
from strikeline.models.storage import load_models
from strikeline.operators import features
from strikeline.operators.signals import evaluate_scores, market_states, filter_passed
from strikeline.sources.inputs import Market
from strikeline.sources.provider import read_raw_fields
from strikeline.streaming.indicators import BarScoring
from strikeline.streaming.signals import SignalRefresh
from tests.support import (
    add_file,
    make_arrow_table,
    bar_times,
    make_bars,
    count_shuffled_rows,
    table,
    generate_trending_closes,
)

N_BARS, N_SYMBOLS = 400, 20
N_ROWS = N_BARS * N_SYMBOLS
FAST_RUN_CONFIG = RunConfig(model=ModelConfig(n_trees=10, learning_rate=0.3))


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("market")
    bars = [
        bar
        for seed in range(N_SYMBOLS)
        for bar in make_bars(f"WALK{seed}", generate_trending_closes(N_BARS, seed))
    ]
    vol_index_rows = [
        (seq, ts, 14 + seq % 11 / 10) for seq, ts in enumerate(bar_times(N_BARS)[::20])
    ]
    for name, rows in {"bars": bars, "vol_index": vol_index_rows}.items():
        add_file(folder, name, make_arrow_table(name, rows))
    return str(folder)


def test_import_does_not_shuffle_file_paths(spark, tmp_path):
    lines = [
        "Symbol,Datetime,Open,High,Low,Close,Volume",
        *(f"A,{ts},5,6,4,5,10" for ts in bar_times(N_BARS)),
    ]
    (folder := tmp_path / "files").mkdir()
    (folder / "bars.csv").write_text("\n".join(lines))
    data = ImportedData(spark, str(tmp_path / "data"))
    data.bars.merge = merge_spy = Mock(wraps=data.bars.merge)
    data.add_files(str(folder))
    assert data.bars.read().count() == N_BARS
    assert merge_spy.call_args.args[0].columns == data.bars.schema.names
    assert "string" not in dict(read_raw_fields(spark, str(folder)).dtypes)["place"]


def test_scoring_shuffles_initial_bars_once_each_for_history_features_and_models(
    spark, data_dir, tmp_path
):
    assert (
        count_shuffled_rows(
            spark, BarScoring(spark, data_dir, str(tmp_path), FAST_RUN_CONFIG).prepare
        )
        < 3.2 * N_ROWS
    )
    assert load_models(spark, f"{tmp_path}/models").count() == N_SYMBOLS


def test_refresh_deduplicates_bars_only_once(spark, data_dir, tmp_path):
    bars, vol_index, _ = Market.read(spark, data_dir)
    instrument_rows = [
        (f"WALK{seed}", seed, 500, None, None) for seed in range(N_SYMBOLS)
    ]
    job = SignalRefresh(spark, data_dir, str(tmp_path), FAST_RUN_CONFIG)
    history = BarHistory(spark, str(tmp_path))
    job.market = lambda: Market(
        bars, vol_index, table(spark, "instruments", instrument_rows)
    )
    history.seed(bars)
    history.add(bars)
    shuffled_rows_per_read = count_shuffled_rows(spark, history.bars().collect)
    # Besides that read, the run shuffles the bars by symbol and looks up the latest timestamp in the last session.
    assert (
        count_shuffled_rows(spark, job._publish) < 1.5 * shuffled_rows_per_read + N_ROWS
    )
    assert [row.n_bars for row in job.result().collect()] == [N_BARS] * N_SYMBOLS
