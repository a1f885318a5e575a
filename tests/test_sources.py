"""Tests for provider file ingestion, history scans and the published signal document. All file contents are synthetic."""

from __future__ import annotations

import gzip
import json
import random
import re
import zlib
from datetime import UTC, datetime, timedelta
from itertools import islice, permutations

import pytest
from pyspark.sql import functions as F

from strikeline.config import ModelConfig, RunConfig
from strikeline.functions.labels import format_rupees
from strikeline.jobs.signal_run import run_on_folder
from strikeline.operators.bars import trailing
from strikeline.operators.snapshots import flatten
from strikeline.plans.market_data import lookback_scan
from strikeline.sources.documents import parse_documents, read_snapshots, write_snapshot
from strikeline.sources.inputs import (
    VOL_INDEX_SYMBOL,
    Market,
    scan_bars,
    vol_index_from_bars,
)
from strikeline.sources.provider import find_column_positions, read_provider_files
from strikeline.sources.schemas import (
    BAR_KEY,
    INTEGER,
    PLAN_FIELDS,
    SIGNAL_FIELDS,
    TABLE_SCHEMAS,
    make_struct,
)
from strikeline.sources.tables import StoredTable
from strikeline.sources.versions import VersionedTable
from tests.awkward import signal
from tests.support import (
    MARKET_OPEN,
    add_file,
    make_arrow_table,
    make_bars,
    count_rows_by_file,
    table,
    generate_trending_closes,
)


def test_reads_three_file_layouts_into_one_table(spark, tmp_path):
    contents = {
        "flat_csv": (
            "Symbol,Datetime,Open,High,Low,Close,Volume\r\n"
            '" a,""Ω"" ",2025-11-03 09:15:00+05:30,1,4,0.5,2,10\r\n'
            "B,2025-11-03T03:50:00.25Z,NaN,inf,,oops,-1\r\n"
        ),
        "two_level_csv": (
            "Symbol,Date,Close,High,Low,Open,Volume\n"
            "Ticker,Ticker,Ticker,Ticker,Ticker,Ticker,Ticker\n"
            "Ticker,2025-11-04,2,4,0.5,1,9007199254740993\n"
        ),
        "json": '{"Symbol": "C", "Date": "2025-11-05", "Open": 1, "High": "Infinity", "Close": 0.1, "Volume": 3}\n',
    }
    for layout, text in contents.items():
        (tmp_path / layout).write_bytes(text.encode())
    bars = read_provider_files(
        spark, {layout: str(tmp_path / layout) for layout in contents}
    )
    assert [tuple(row) for row in bars.orderBy("ts").collect()] == [
        (' a,"Ω" ', MARKET_OPEN, 1.0, 4.0, 0.5, 2.0, 10, "flat_csv"),
        (
            "B",
            MARKET_OPEN + timedelta(minutes=5, milliseconds=250),
            None,
            None,
            None,
            None,
            -1,
            "flat_csv",
        ),
        (
            "Ticker",
            datetime(2025, 11, 4),
            1.0,
            4.0,
            0.5,
            2.0,
            9007199254740993,
            "two_level_csv",
        ),
        ("C", datetime(2025, 11, 5), 1.0, None, None, 0.1, 3, "json"),
    ]


def test_resolves_columns_from_each_file_header(spark, tmp_path):
    (tmp_path / "a [1].csv").write_text(
        "Symbol,Date,Close,High,Low,Open,Volume\nA,2025-11-04,2,4,0.5,1,9\n"
    )
    (tmp_path / "b.csv").write_text(
        "\ufeffvolume,Adj Close, close,low,high,open,Datetime,Symbol\n9,7,2,0.5,4,1,2025-11-04,B"
    )
    (tmp_path / "c.csv").write_text(
        'Symbol,Open,High,Low,Close,Volume,Date\n"C\nD",1,4,0.5,2,9,2025-11-04\n'
    )
    bars = read_provider_files(spark, {"any": str(tmp_path)}, multi_line=True)
    assert sorted(bars.collect()) == [
        (symbol, datetime(2025, 11, 4), 1, 4, 0.5, 2, 9, "any")
        for symbol in ("A", "B", "C\nD")
    ]


def test_reads_300_distinct_headers_in_one_scan(spark, tmp_path, capsys):
    values = {
        "Date": "2025-11-04",
        "Open": "1",
        "High": "4",
        "Low": "0.5",
        "Close": "2",
        "Volume": "9",
    }
    for index, columns in enumerate(islice(permutations(values), 300)):
        padding = ",other" * (index % 5)
        text = f"\n{','.join(columns)}{padding},Symbol\n{','.join(map(values.get, columns))}{padding},S{index:03}\n"
        (tmp_path / f"{index}.{'json' if index == 7 else 'csv'}").write_text(text)
    (tmp_path / "misnamed.csv").write_text(json.dumps(values | {"Symbol": "S300"}))
    (tmp_path / "empty.csv").write_text("")
    bars = read_provider_files(spark, {"any": str(tmp_path)})
    bars.explain()
    assert capsys.readouterr().out.count("FileScan csv") == 1
    assert sorted(bars.collect()) == [
        (f"S{n:03}", datetime(2025, 11, 4), 1, 4, 0.5, 2, 9, "any") for n in range(301)
    ]


def test_header_detection_reads_only_start_of_file(spark, tmp_path):
    """The gzip file is deliberately truncated at 200 KB, so reading it to the end would fail."""
    text = 'Close,"Low, adjusted",Symbol\n' + random.Random(0).randbytes(1_000_000).hex(
        "\n", 20
    )
    (tmp_path / "large 100%.csv.gz").write_bytes(
        gzip.compress(text.encode(), 1)[:200_000]
    )
    assert find_column_positions(spark, str(tmp_path)).select(
        "Symbol", "Close", "Low"
    ).collect() == [(3, 1, None)]


def test_header_detection_falls_back_to_spark_scan(spark, tmp_path):
    (tmp_path / "bars.csv.deflate").write_bytes(zlib.compress(b"Close,Symbol\n2,A\n"))
    assert read_provider_files(spark, {"any": str(tmp_path)}).select(
        "symbol", "close"
    ).collect() == [("A", 2.0)]


@pytest.mark.parametrize("versioned", [False, True])
def test_lookback_prunes_session_partitions(
    spark, tmp_path, capsys, set_conf, versioned
):
    """Files outside the lookback are deliberately corrupted, so reading any of them would fail."""
    series = make_bars("A", generate_trending_closes(46 * 75, 1))
    path = str(tmp_path / "bars.parquet")
    schema = TABLE_SCHEMAS["bars"]
    stored = (
        VersionedTable(spark, path, schema, BAR_KEY)
        if versioned
        else StoredTable(spark, path, schema)
    )
    stored.replace(table(spark, "bars", series[:-100]))
    stored.append(table(spark, "bars", series[-100:-10]))
    add_file(
        tmp_path,
        "vol_index",
        make_arrow_table("vol_index", [(1, series[-150][1], 14.0)]),
    )
    add_file(
        tmp_path,
        "instruments",
        make_arrow_table("instruments", [("A", 1, 500, None, None)]),
    )
    for file in count_rows_by_file(path):
        if file.parent.name.removeprefix("session=") not in stored.partitions()[-3:]:
            file.write_bytes(b"unreadable")

    config = RunConfig(lookback_days=2, model=ModelConfig(n_trees=2))
    scans = (
        lookback_scan(spark, str(tmp_path), config=config),
        Market.read(spark, str(tmp_path)).bars,
    )
    set_conf("spark.sql.maxMetadataStringLength", 2000)
    for scan in (scans[0], trailing(scans[1], series[-11][1], 2)):
        scan.explain()
        assert re.search(
            r"PartitionFilters: \[[^]]*session#\d+ >= ", capsys.readouterr().out
        )
        assert sorted(row[:7] for row in scan.collect()) == series[-160:-10]
    run = run_on_folder(spark, str(tmp_path), str(tmp_path / "run"), config=config)
    assert [row.n_bars for row in run.decisions().collect()] == [150]


def test_document_is_complete_iff_single_json_object(spark):
    valid = json.dumps(
        {
            "meta": {"timestamp_ist": "now"},
            "signals": [signal("A")],
            "seal": [1],
            "note": "]}",
        }
    )
    suffixes = [
        '],"x":[1',
        '],"closed":true}',
        "]",
        "}",
        ",",
        ",{}",
        ',{"seal":"0"}]',
        "][",
        " \n",
        "x",
        "//",
        valid,
    ]
    bodies = [valid[:end] for end in range(len(valid) + 1)] + [
        valid[start:] for start in range(1, 60)
    ]
    bodies += [valid + suffix for suffix in suffixes] + [
        f"[{valid}]",
        f"{{}},{valid}",
        "null",
        "1",
        '"a"',
        '{"a":[',
        '{"a":"',
    ]
    bodies += [
        valid[:i] + valid[i + 1 :] for i, char in enumerate(valid) if char in '{}[]",:'
    ]

    def is_json_object(body: str) -> bool:
        try:
            return isinstance(json.loads(body), dict)
        except ValueError:
            return False

    parsed = parse_documents(
        spark.createDataFrame(
            [(body, body) for body in bodies], "text string, body string"
        )
    )
    assert dict(parsed.select("text", "complete").collect()) == {
        body: is_json_object(body) for body in bodies
    }
    assert {row.text for row in flatten(parsed).collect()} == set(
        filter(is_json_object, bodies)
    )


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_scan_filters_symbols_and_excludes_lookback_start(spark, tmp_path, file_format):
    path = str(tmp_path / "bars")
    history = [
        *make_bars("A", [5, 6, 7, 8]),
        *make_bars(VOL_INDEX_SYMBOL, [11, 12, 13, 14]),
    ]
    table(spark, "bars", history).write.format(file_format).save(path)
    bars = scan_bars(
        spark,
        path,
        MARKET_OPEN + timedelta(days=60),
        file_format=file_format,
        symbols=[VOL_INDEX_SYMBOL],
    )
    assert bars.count() == 3
    assert sorted(row.vix_close for row in vol_index_from_bars(bars).collect()) == [
        12,
        13,
        14,
    ]


def test_snapshot_round_trips_and_is_overwritten_by_empty_snapshot(spark, tmp_path):
    published = [signal(f'T"{rank}Ω', confidence=90.0 - rank) for rank in range(1, 30)]
    flat_rows = [
        entry | entry["execution_plan"] | {"signal_rank": rank}
        for rank, entry in enumerate(published, 1)
    ]
    signals = spark.createDataFrame(
        flat_rows[::-1],
        make_struct(signal_rank=INTEGER, **SIGNAL_FIELDS, **PLAN_FIELDS),
    )
    path = tmp_path / "signals.json"

    write_snapshot(signals, str(path), datetime(2025, 11, 3, 3, 45, 59, tzinfo=UTC))
    assert json.loads(path.read_bytes()) == {
        "meta": {"timestamp_ist": "2025-11-03 09:15 IST"},
        "signals": published,
    }
    reloaded = flatten(
        parse_documents(read_snapshots(spark, str(path)))
    ).withColumnRenamed("position", "signal_rank")
    expected = sorted((*row, MARKET_OPEN) for row in signals.collect())
    assert sorted(reloaded.select(*signals.columns, "run_ts").collect()) == expected

    write_snapshot(
        signals.where("false"), str(path), MARKET_OPEN + timedelta(minutes=5)
    )
    [empty_snapshot] = read_snapshots(spark, str(path)).collect()
    assert json.loads(empty_snapshot.body) == {
        "meta": {"timestamp_ist": "2025-11-03 09:20 IST"},
        "signals": [],
    }


def test_format_rupees_uses_indian_digit_grouping(spark):
    expected = {
        0.0: "₹0",
        100.0: "₹100",
        1000.0: "₹1,000",
        1234567.5: "₹12,34,567.5",
        1e7: "₹1,00,00,000",
    }
    expected |= {
        99999.9999: "₹1,00,000",
        -2096.125: "₹-2,096.125",
        0.0104: "₹0.01",
        None: None,
    }
    amounts = spark.createDataFrame([(amount,) for amount in expected], "amount double")
    assert (
        dict(amounts.select("amount", format_rupees(F.col("amount"))).collect())
        == expected
    )
