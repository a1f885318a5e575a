"""Edge-case rows for every input table.

Names, prices and malformed strings are synthetic, except for the figures of one sample signal.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

from tests.support import (
    MARKET_OPEN,
    add_file,
    make_arrow_table,
    bar_times,
    make_bars,
    read_input,
    generate_trending_closes,
)

# The test session's time zone skips from 02:00 to 03:00 for DST on this date; the exchange's time zone does not.
BEFORE_DST_GAP = datetime(2025, 3, 9, 1, 30)
SYMBOL_WITH_QUOTES = ' a,"b" Ω.NS.NS '
BAR_TIMES = bar_times(300)


def _make_instruments() -> list[tuple]:
    return [
        (SYMBOL_WITH_QUOTES, 1000, None, 0, None),
        ("FLAT.NS", 1001, 700, -5, None),
        ("PENNY.NS", 1002, 0, None, None),
        ("WALK.NS", 1003, 350, None, None),
        ("WALK", 1003, 50, 25, None),
        ("^MUTE", 1004, 15, 100, "MUTE Ω"),
        ("NOBARS.NS", 1005, 10, None, "MUTE Ω"),
    ]


def _bars() -> list[tuple]:
    closes_with_outlier = generate_trending_closes(300, 2)
    closes_with_outlier[40] *= 1e6
    bad_ohlcv = [
        (nan, 2.0, 1.0, 1.0, 1),
        (1.0, inf, 1.0, 1.0, 1),
        (1.0, 2.0, 0.0, 1.0, 1),
        (1.0, 2.0, 1.0, None, 1),
    ]
    bad_ohlcv += [
        (1.0, 2.0, 1.0, 1.0, None),
        (1.0, 2.0, 1.0, 1.0, -1),
        (-inf, None, None, -3.0, 0),
    ]
    trending_bars = make_bars("WALK.NS", generate_trending_closes(300, 1), 2**33)
    return [
        *trending_bars,
        *[trending_bars[100]] * 400,
        (
            "WALK.NS",
            BAR_TIMES[120] + timedelta(microseconds=1),
            905.0,
            890.0,
            910.0,
            901.0,
            0,
        ),
        ("WALK.NS", datetime(2025, 11, 4, 23, 59, 59), 905.0, 910.0, 890.0, 902.0, 7),
        ("WALK.NS", datetime(2025, 11, 5), 905.0, 910.0, 890.0, 903.0, 0),
        *make_bars(SYMBOL_WITH_QUOTES, closes_with_outlier),
        *make_bars("FLAT.NS", [269.3] * 120),
        *make_bars("PENNY.NS", generate_trending_closes(90, 3, level=4.0)),
        *make_bars("^MUTE", generate_trending_closes(90, 4), volume=0),
        *make_bars("", generate_trending_closes(230, 5))[::3],
        *make_bars("NIGHT", generate_trending_closes(30, 6), opening=BEFORE_DST_GAP),
        *[("BROKEN", ts, *values) for ts, values in zip(BAR_TIMES, bad_ohlcv)] * 2,
    ]


def _make_raw_bars() -> list[tuple]:
    ts_strings = [
        "2025-11-04 09:20:00+05:30",
        "2025-11-04T03:50:00Z",
        "2025-11-03 23:20:00-04:30",
        "2025-11-04 03:20:00-00:30",
        "2025-11-04T09:20:00",
        "2025-03-09 02:15:00",
        "2025-03-08 20:50:00+00:00",
        "2025-11-04",
        "2024-02-29 00:00:00",
        "2025-02-29 00:00:00",
        "2025-11-04 24:00:00",
        "2025-11-04 09:20:60",
        "2025-11-04 09:20",
        "2025-11-04 09:20:00.5",
        "2025-11-04Z",
        "2025-11-04 09:20:00+0530",
        " 2025-11-04 09:20:00",
        "2025-11-04 09:20:00\n",
        "2025-1-4",
        "",
        None,
    ]
    fetched_at = datetime(2025, 11, 10, 10)
    rows = [
        ("WALK.NS", ts, None, 900.0, 915.0, 880.0, 900.0 + i % 2, 5, fetched_at)
        for i, ts in enumerate(ts_strings)
    ]
    rows += [
        (
            "WALK.NS",
            ts_strings[0],
            None,
            900.0,
            nan,
            880.0,
            900.0,
            5,
            fetched_at + timedelta(hours=1),
        ),
        ("WALK.NS", "junk", "2025-11-04", 900.0, 915.0, 880.0, 900.0, 5, fetched_at),
        ("NEW", None, "2025-11-04", 9.0, 9.0, 9.0, 9.0, 0, fetched_at),
        ("NEW", None, "2025-11-05", 9.0, 9.0, 9.0, 9.0, None, fetched_at),
        (None, "junk", None, None, None, None, None, None, fetched_at),
        # The first bar of a session produces no feature row when its volume is zero.
        (
            SYMBOL_WITH_QUOTES,
            "2025-11-06 09:15:00",
            None,
            900.0,
            915.0,
            880.0,
            900.0,
            0,
            fetched_at,
        ),
    ]
    return [(row_id, *row) for row_id, row in enumerate(rows)] * 2


def _make_vol_index() -> list[tuple]:
    high_id = 10**15
    return [
        (high_id, BAR_TIMES[50], 0.0),
        (high_id + 1, BAR_TIMES[60], inf),
        (high_id + 2, BAR_TIMES[70], 14.0),
        (high_id + 3, BAR_TIMES[70], None),
        (high_id + 4, BAR_TIMES[90] - timedelta(microseconds=1), -3.0),
        (-1, BAR_TIMES[95], 99.0),
    ]


def _make_ticks() -> list[tuple]:
    ts = datetime(2025, 11, 4, 9, 20)
    microsecond = timedelta(microseconds=1)
    rows = [("WALK.NS", ts, 900.0 + i % 17, i % 5, ts) for i in range(700)]
    rows += [
        ("WALK.NS", ts - microsecond, 890.0, 1, ts + timedelta(minutes=10)),
        (
            "WALK.NS",
            ts - microsecond,
            891.0,
            1,
            ts + timedelta(minutes=10) + microsecond,
        ),
        ("WALK.NS", ts, nan, 1, ts),
        ("WALK.NS", ts, 5.0, None, ts - timedelta(seconds=3)),
        (None, ts, 5.0, 1, ts),
        ("", datetime(2025, 11, 4, 15, 30, 59, 999999), 5.0, 0, ts),
        ("", datetime(2025, 11, 4, 15, 31), 5.0, 0, ts),
        ("", datetime(2025, 11, 4, 9, 14, 59), 5.0, 0, ts),
        (
            "NIGHT",
            BEFORE_DST_GAP + timedelta(minutes=47),
            5.0,
            2,
            BEFORE_DST_GAP + timedelta(minutes=59),
        ),
        ("NIGHT", BEFORE_DST_GAP, 5.0, 2, BEFORE_DST_GAP + timedelta(hours=2)),
    ]
    sequenced_rows = [(seq, *row) for seq, row in enumerate(rows, -300)]
    return sequenced_rows + sequenced_rows[:1] * 400


def _scores() -> list[tuple]:
    edge_case_probs = [
        0.46,
        0.54,
        0.4601,
        0.5399,
        0.0,
        1.0,
        0.55,
        0.5,
        nan,
        None,
        -0.1,
        inf,
        0.61,
        0.39,
    ]
    symbols = [
        "WALK.NS",
        SYMBOL_WITH_QUOTES,
        "FLAT.NS",
        "PENNY.NS",
        "^MUTE",
        "",
        "NOBARS.NS",
    ]
    rows = [
        (desk, symbol, ts, edge_case_probs[(i * desk) % len(edge_case_probs)])
        for desk in (1, 3)
        for symbol in symbols
        for i, ts in enumerate(BAR_TIMES[15:130])
    ]
    rows += [
        (1, "WALK.NS", BAR_TIMES[100], 0.3 + index % 5 / 10) for index in range(150)
    ]
    rows += [
        (2, "WALK.NS", MARKET_OPEN + timedelta(seconds=97 * step), 0.7)
        for step in range(400)
    ]
    return [(score_id, *row) for score_id, row in enumerate(rows)]


def _make_option_contracts() -> list[tuple]:
    valid = {
        "spot": 1013.0,
        "strike": 1000.0,
        "years": 0.1,
        "rate": 0.05,
        "sigma": 0.3,
        "type": "CE",
        "price": 50.0,
    }
    variants = [
        {column: value}
        for column in valid
        if column != "type"
        for value in (None, nan, inf, -inf, 0.0, -2.0)
    ]
    variants += [{"type": option_type} for option_type in ("PE", "ce", "CE ", None)]
    variants += [
        {"sigma": 1e-200, "years": 1e-200},
        {"sigma": 40.0},
        {"spot": 1.0, "type": "PE"},
        {"price": 1e9},
    ]
    variants += [{"spot": -4.0, "sigma": 0.0, "type": "PE"}]
    return [
        (row_id, "WALK.NS", MARKET_OPEN, *{**valid, **variant}.values())
        for row_id, variant in enumerate(variants)
    ]


def _make_trades() -> list[tuple]:
    cases = [
        (2.805, 15, 1),
        (2.8, 15, 2),
        (nan, 15, 1),
        (inf, 15, 1),
        (0.0, 15, 1),
        (9.0, 0, 1),
        (9.0, -5, -5),
    ]
    cases += [
        (9.0, None, None),
        (9.0, None, 3),
        (1e-9, 1, 1),
        (1e9, 1000, 1000),
        (None, None, None),
    ]
    rows = [
        (desk, symbol, datetime(2025, 11, 4, 9, 20), *values)
        for desk, symbol in (
            (None, None),
            (1, "WALK.NS"),
            (1, "walk.ns"),
            (2, "PENNY.NS"),
            (2, SYMBOL_WITH_QUOTES),
        )
        for values in cases
    ]
    return [(trade_id, *row) for trade_id, row in enumerate(rows)] * 2


def signal(ticker: str | None, **changes: object) -> dict:
    """Build a published signal with valid defaults, applying ``changes`` as overrides."""
    plan = {"required_lots": 20, "required_qty": 11000, "capital_required": 22000.0}
    plan |= {"gross_profit": 2200.0, "total_taxes_fees": 103.31, "net_profit": 2096.69}
    defaults = {
        "ticker": ticker,
        "spot": 730.55,
        "direction": "BEARISH",
        "contract": "730 PE",
        "confidence": 58.0,
    }
    defaults |= {
        "option_entry": 2.0,
        "option_target": 2.2,
        "option_stop": 1.7,
        "lot_size": 550,
    }
    return defaults | {"execution_plan": plan | changes.pop("plan", {})} | changes


def _make_signal_snapshots() -> list[tuple]:
    def document(*signals: dict, stamp: str = "2025-11-04 10:02 IST") -> str:
        return json.dumps(
            {"meta": {"timestamp_ist": stamp}, "signals": signals, "note": "Ω}]"},
            indent=1,
        )

    amounts = {
        "capital_required": 12345678901.5,
        "total_taxes_fees": 999.9996,
        "net_profit": -123456.0004,
    }
    doc = document(
        signal("WALK"),
        signal("MUTE Ω", confidence=100, plan=amounts),
        signal("WALK", direction="BULLISH"),
    )
    payloads = [
        doc,
        doc[:-1],
        doc[: len(doc) // 2],
        doc + "}",
        doc + doc,
        f"[{doc}]",
        doc.replace('"', "'"),
    ]
    payloads += [
        doc + '],"x":[1',
        doc + '],"closed":true}',
        doc + "]",
        doc + ',{"seal":"0"}]',
    ]
    payloads += [
        None,
        "",
        " ",
        "null",
        "42",
        "<html></html>",
        "{}",
        '{"meta": null}',
        '{"meta": {}, "signals": null}',
    ]
    payloads += [
        f"\n {doc}\t",
        json.dumps({"signals": [signal("WALK", contract="740 PE")]}),
        document(),
    ]
    payloads += [
        document(
            {},
            signal(None),
            signal("FLAT", direction=None, execution_plan=None),
            signal("UNKNOWN"),
        )
    ]
    ts_strings = [
        "2025-02-30 10:00 IST",
        "2025-11-04 10:02",
        "2025-11-04 10:02 IST\n",
        "2025-03-09 02:15 IST",
    ]
    payloads += [
        document(signal("FLAT", confidence=53.9), stamp=ts)
        for ts in (*ts_strings, "2025-11-04 10:02 IST")
    ]
    rows = [(1, payload) for payload in payloads * 4]
    rows += [(2, "oops"), (3, doc), (3, "{"), (4, doc), (4, "{}"), (5, payloads[23])]
    return [(snapshot_id, *row) for snapshot_id, row in enumerate(rows)] * 2


def write_edge_case_dataset(base_dir: str, output_dir: Path) -> str:
    """Copy the input tables to ``output_dir``, append the edge-case rows, and return the directory path."""
    rows_by_table = {
        "instruments": _make_instruments(),
        "bars": _bars(),
        "raw_bars": _make_raw_bars(),
        "vol_index": _make_vol_index(),
        "ticks": _make_ticks(),
        "scores": _scores(),
        "option_contracts": _make_option_contracts(),
        "trades": _make_trades(),
        "signal_snapshots": _make_signal_snapshots(),
    }
    for table_name, rows in rows_by_table.items():
        add_file(output_dir, table_name, read_input(base_dir, table_name))
        add_file(output_dir, table_name, make_arrow_table(table_name, rows))
    return str(output_dir)
