"""End-to-end tests for the signal run and backfill CLI commands."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from strikeline.cli import main
from strikeline.cluster import MAX_GROUP_ROWS
from strikeline.config import ModelConfig, RunConfig
from strikeline.jobs import signal_run
from strikeline.jobs.signal_run import RunOutput, compute_decisions
from strikeline.sources.inputs import Market
from strikeline.sources.schemas import PLAN_FIELDS, SIGNAL_FIELDS
from tests.support import (
    MARKET_OPEN,
    add_file,
    make_arrow_table,
    assert_same_rows,
    bar_times,
    make_bars,
    generate_trending_closes,
)

N_BARS = 400
BAR_TIMES = bar_times(N_BARS)
RANDOM_WALK_SYMBOLS = [f"WALK{seed}.NS" for seed in range(12)]


@pytest.fixture(scope="module")
def tables() -> dict[str, list[tuple]]:
    random_walks = [
        make_bars(symbol, generate_trending_closes(N_BARS, seed))
        for seed, symbol in enumerate([*RANDOM_WALK_SYMBOLS, "UNLISTED"])
    ]
    bars = [bar for symbol_bars in random_walks for bar in symbol_bars]
    bars += [
        *make_bars("FLAT", [269.5] * 100),
        *make_bars("SILENT", generate_trending_closes(100, 1), volume=0),
    ]
    symbols = [*RANDOM_WALK_SYMBOLS, "FLAT", "SILENT", "STALE", "ABSENT"]
    return {
        "bars": bars + bars[::9],
        "vol_index": [
            (seq, ts, 14 + seq % 11 / 10) for seq, ts in enumerate(BAR_TIMES)
        ],
        "instruments": [
            (symbol, order, 500, None, None) for order, symbol in enumerate(symbols)
        ],
    }


@pytest.fixture(scope="module")
def data_dir(tables, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("market")
    for name, rows in tables.items():
        add_file(folder, name, make_arrow_table(name, rows))
    stale_start = BAR_TIMES[-1] - timedelta(days=60, minutes=5 * 49)
    add_file(
        folder,
        "bars",
        make_arrow_table(
            "bars",
            [
                *make_bars("STALE", [9] * 50, 1, stale_start),
                *make_bars(RANDOM_WALK_SYMBOLS[0], [9] * 50, 1, stale_start),
            ],
        ),
    )
    return str(folder)


@pytest.fixture(scope="module")
def output(spark, data_dir, tmp_path_factory) -> RunOutput:
    folder = str(tmp_path_factory.mktemp("run"))
    main(["run", "--input", data_dir, "--output", folder], spark)
    return RunOutput(spark, folder)


def test_every_instrument_gets_a_decision(output):
    decisions = {row.symbol: tuple(row)[2:] for row in output.decisions().collect()}
    assert (
        decisions.pop("ABSENT")
        == decisions.pop("STALE")
        == (0, 0, 0, None, None, "no_data")
    )
    assert decisions.pop("SILENT") == (100, 0, 0, None, None, "no_clean_rows")
    assert decisions.pop("FLAT") == (100, 78, 66, BAR_TIMES[96], None, "single_class")
    assert sorted(decisions) == sorted(RANDOM_WALK_SYMBOLS)
    for *counts, prob_up, status in decisions.values():
        assert counts == [N_BARS, N_BARS - 22, 321, BAR_TIMES[-4]]
        assert (status == "noise_band") == (0.46 < prob_up < 0.54)


def test_published_json_contains_ranked_signals(output):
    with open(f"{output.folder}/signals.json", encoding="utf-8") as json_file:
        document = json.load(json_file)
    assert document["meta"] == {"timestamp_ist": f"{BAR_TIMES[-1]:%Y-%m-%d %H:%M} IST"}
    assert document["signals"] == [
        {name: row[name] for name in SIGNAL_FIELDS}
        | {"execution_plan": {name: row[name] for name in PLAN_FIELDS}}
        for row in output.signals().orderBy("signal_rank").collect()
    ]


def test_fit_failure_is_isolated_and_other_symbols_score_latest_bar(
    spark, data_dir, monkeypatch
):
    corrupted_vector = F.when(
        F.col("symbol") == RANDOM_WALK_SYMBOLS[0], F.lit([float("nan")] * 9)
    ).otherwise(signal_run.feature_vector())
    monkeypatch.setattr(signal_run, "feature_vector", lambda _: corrupted_vector)
    decisions = compute_decisions(
        Market.read(spark, data_dir), BAR_TIMES[-1], RunConfig(score_newest=True)
    )
    failed, *others = (
        decisions.where(F.col("symbol").isin(RANDOM_WALK_SYMBOLS))
        .orderBy("symbol")
        .collect()
    )
    assert (failed.status, failed.prob_up) == ("model_error", None)
    assert all(0 < row.prob_up < 1 and row.ts == BAR_TIMES[-1] for row in others)


def test_backfill_has_no_lookahead_and_skips_completed_runs(
    spark, data_dir, output, tmp_path
):
    def run_backfill(*as_of_times: datetime) -> list[RunOutput]:
        main(
            [
                "backfill",
                "--input",
                data_dir,
                "--output",
                str(tmp_path),
                "--as-of",
                *map(str, as_of_times),
            ],
            spark,
        )
        return [
            RunOutput(spark, f"{tmp_path}/{as_of:%Y-%m-%dT%H%M%S}")
            for as_of in as_of_times
        ]

    run_backfill(BAR_TIMES[-1])
    original_mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}
    no_data_run, midpoint_run, latest_run = run_backfill(
        MARKET_OPEN - timedelta(days=1), BAR_TIMES[199], BAR_TIMES[-1]
    )

    assert {
        path: path.stat().st_mtime_ns for path in original_mtimes
    } == original_mtimes
    assert sorted(latest_run.decisions().collect()) == sorted(
        output.decisions().collect()
    )
    assert {row.status for row in no_data_run.decisions().collect()} == {"no_data"}
    assert no_data_run.signals().isEmpty()
    [decision] = (
        midpoint_run.decisions()
        .where(F.col("symbol") == RANDOM_WALK_SYMBOLS[1])
        .collect()
    )
    assert (decision.as_of, decision.n_bars, decision.ts) == (
        BAR_TIMES[199],
        200,
        BAR_TIMES[196],
    )


@pytest.mark.parametrize("score_newest, max_train_rows", [(False, None), (True, 100)])
def test_short_series_forecast_skips_count_window_and_matches_long_series_path(
    spark, data_dir, set_conf, capsys, score_newest, max_train_rows
):
    bars, vol_index, _ = Market.read(spark, data_dir)
    config = RunConfig(
        score_newest=score_newest,
        model=ModelConfig(n_trees=5, max_train_rows=max_train_rows),
    )
    short_series_forecasts = signal_run.forecast(bars, vol_index, config)
    short_series_forecasts.explain()
    assert "unboundedfollowing" not in capsys.readouterr().out
    set_conf(MAX_GROUP_ROWS, N_BARS)
    assert_same_rows(
        signal_run.forecast(bars, vol_index, config), short_series_forecasts.toArrow()
    )
