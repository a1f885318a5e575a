"""Tests for CLI arguments, config files and the smaller subcommands."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from strikeline.cli import QUERIES, main
from strikeline.config import FeeSchedule, RunConfig, with_overrides
from strikeline.jobs.importing import ImportedData
from strikeline.jobs.signal_run import RunOutput
from strikeline.sources.inputs import STANDARD_UNIVERSE, read_table
from strikeline.sources.versions import VersionedTable
from tests.support import bar_times, make_bars, generate_trending_closes


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in QUERIES if f"`{name}`" not in query_docs] == []


def test_nested_overrides_preserve_other_defaults():
    config = with_overrides(
        RunConfig(),
        {
            "trade": {"target_move": 0.25, "fees": {"brokerage": 0}},
            "model": {"features": ["rsi_14"]},
        },
    )
    assert (
        config.trade.target_move,
        config.trade.stop_move,
        config.model.features,
    ) == (0.25, 0.15, ("rsi_14",))
    assert config.trade.fees == FeeSchedule(brokerage=0)


@pytest.mark.parametrize(
    ("settings", "complaint"),
    [
        ("[trade]\ntarget = 1", "no setting target"),
        ("[trade]\nbearish_at = 0.9", "noise band"),
        ("[model]\nl2 = 0", "l2"),
    ],
)
def test_invalid_config_is_rejected_before_spark_starts(
    tmp_path, capsys, settings, complaint
):
    (tmp_path / "settings.toml").write_text(settings)
    with pytest.raises(SystemExit):
        main(
            [
                "run",
                "--input",
                "in",
                "--output",
                "out",
                "--config",
                str(tmp_path / "settings.toml"),
            ]
        )
    assert complaint in capsys.readouterr().err


def test_missing_input_error_includes_table_name(spark, tmp_path):
    with pytest.raises(SystemExit, match="missing input .*bars.parquet"):
        main(
            ["run", "--input", str(tmp_path), "--output", str(tmp_path / "out")], spark
        )


def test_imported_files_can_be_queried_and_streamed(spark, tmp_path):
    lines = [
        "Symbol,Datetime,Open,High,Low,Close,Volume",
        "A,2025-11-03 09:15:00,1,1,1,1,5",
        "A,2025-11-04 09:15:00,2,2,2,2,7",
    ]
    (tmp_path / "bars.csv").write_text("\n".join(lines))
    data_dir = str(tmp_path / "data")
    for _ in range(2):
        main(
            ["import", "--input", str(tmp_path / "bars.csv"), "--output", data_dir],
            spark,
        )
    assert read_table(spark, data_dir, "bars").count() == 2

    main(
        ["query", "on_balance_volume", "--input", data_dir, "--output", str(tmp_path)],
        spark,
    )
    assert sorted(
        row.obv
        for row in spark.read.parquet(str(tmp_path / "on_balance_volume")).collect()
    ) == [0, 7]

    config_path = tmp_path / "settings.toml"
    config_path.write_text("[features]\nfast_span = 3")
    main(
        [
            "query",
            "ema_trend",
            "--input",
            data_dir,
            "--output",
            str(tmp_path),
            "--config",
            str(config_path),
        ],
        spark,
    )
    assert sorted(
        row.ema_fast
        for row in spark.read.parquet(str(tmp_path / "ema_trend")).collect()
    ) == [1, 1.5]

    def run_stream_once() -> list[tuple]:
        output_dir = str(tmp_path / "live")
        main(
            [
                "stream",
                "indicators",
                "--once",
                "--input",
                data_dir,
                "--output",
                output_dir,
                "--config",
                str(config_path),
            ],
            spark,
        )
        return (
            VersionedTable.open(spark, f"{output_dir}/indicators")
            .read()
            .select("obv", "ema_fast")
            .collect()
        )

    assert run_stream_once() == [(7, 1.5)]
    (tmp_path / "more.csv").write_text(f"{lines[0]}\nA,2025-11-04 09:20:00,9,9,9,9,9")
    main(["import", "--input", str(tmp_path / "more.csv"), "--output", data_dir], spark)
    (tmp_path / "revised.csv").write_text(
        f"{lines[0]}\nA,2025-11-04 09:20:00,3,3,3,3,1"
    )
    main(
        ["import", "--input", str(tmp_path / "revised.csv"), "--output", data_dir],
        spark,
    )
    main(["compact", "--input", data_dir], spark)
    assert run_stream_once() == [(8, 2.25)]


def test_import_and_run_publishes_signals_from_provider_files(spark, tmp_path):
    """Run end to end on synthetic prices and deliberately malformed rows."""
    symbols = [symbol for symbol, *_ in STANDARD_UNIVERSE[2:]]
    times = bar_times(300)
    bars = [
        bar
        for seed, symbol in enumerate(symbols)
        for bar in make_bars(symbol, generate_trending_closes(300, seed))
    ]
    revised = (symbols[0], times[5], 901, 902, 900, 901.5, 7)
    bad_price = (symbols[0], times[6], 1, 1, 1, "NaN", 7)
    bad_timestamp = (symbols[1], "soon", 1, 1, 1, 1, 7)
    source_dir = tmp_path / "files"
    data_dir = str(tmp_path / "data")
    source_dir.mkdir()
    lines = [
        ",".join(map(str, row)) for row in (*bars, revised, bad_price, bad_timestamp)
    ]
    (source_dir / "bars.csv").write_text(
        "\n".join(["Symbol,Date,Open,High,Low,Close,Volume", *lines])
    )
    readings = [
        json.dumps({"Symbol": "FEAR", "Datetime": str(ts), "Close": 14 + n % 7})
        for n, ts in enumerate(times)
    ]
    (source_dir / "index.json").write_text("\n".join(readings))

    args = [
        "import",
        "--input",
        str(source_dir),
        "--output",
        data_dir,
        "--index-symbol",
        "FEAR",
    ]
    main(args, spark)
    main([*args, "--run"], spark)

    assert sorted(read_table(spark, data_dir, "bars").collect()) == sorted(
        [*bars[:5], revised, *bars[6:]]
    )
    assert read_table(spark, data_dir, "vol_index").count() == 300
    rejected_df = (
        ImportedData(spark, data_dir).quarantine.read().select("status", "time_text")
    )
    assert sorted(rejected_df.collect()) == [
        ("bad_price", str(times[6])),
        ("bad_time", "soon"),
    ]
    statuses = [row.status for row in RunOutput(spark, data_dir).decisions().collect()]
    assert len(statuses) == 9 and statuses.count("no_data") == 2
    assert (
        len(json.loads(Path(data_dir, "signals.json").read_text())["signals"])
        == statuses.count("signal")
        > 0
    )
