"""Explicit schemas for the input tables and the published document. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INTEGER = LongType()
NUMBER = DoubleType()
TIME = TimestampNTZType()


def make_struct(**fields: DataType) -> StructType:
    """Build a StructType with nullable fields."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


PRICE_COLUMNS = ("open", "high", "low", "close")
BAR_VALUE_FIELDS = {**dict.fromkeys(PRICE_COLUMNS, NUMBER), "volume": INTEGER}
BAR_KEY = ("symbol", "ts")
BAR_COLUMNS = (*BAR_KEY, *BAR_VALUE_FIELDS)

TABLE_SCHEMAS = {
    "instruments": make_struct(
        symbol=TEXT,
        universe_order=INTEGER,
        lot_size=INTEGER,
        strike_step=INTEGER,
        display_name=TEXT,
    ),
    "bars": make_struct(symbol=TEXT, ts=TIME, **BAR_VALUE_FIELDS),
    "raw_bars": make_struct(
        row_id=INTEGER,
        symbol=TEXT,
        datetime_text=TEXT,
        date_text=TEXT,
        **BAR_VALUE_FIELDS,
        fetched_at=TIME,
    ),
    "vol_index": make_struct(seq=INTEGER, ts=TIME, vix_close=NUMBER),
    "ticks": make_struct(
        seq=INTEGER, symbol=TEXT, ts=TIME, price=NUMBER, size=INTEGER, received_at=TIME
    ),
    "scores": make_struct(
        score_id=INTEGER, desk_id=INTEGER, symbol=TEXT, ts=TIME, prob_up=NUMBER
    ),
    "option_contracts": make_struct(
        contract_id=INTEGER,
        symbol=TEXT,
        ts=TIME,
        spot=NUMBER,
        strike=NUMBER,
        time_to_expiry=NUMBER,
        risk_free_rate=NUMBER,
        sigma=NUMBER,
        option_type=TEXT,
        market_premium=NUMBER,
    ),
    "trades": make_struct(
        trade_id=INTEGER,
        desk_id=INTEGER,
        symbol=TEXT,
        ts=TIME,
        premium=NUMBER,
        lot_size=INTEGER,
        lots=INTEGER,
    ),
    "signal_snapshots": make_struct(snapshot_id=INTEGER, desk_id=INTEGER, body=TEXT),
}

TICK_BAR_SCHEMA = make_struct(symbol=TEXT, ts=TIME, **BAR_VALUE_FIELDS, n_ticks=INTEGER)

# The published document's fields, as dashboards expect them.
SIGNAL_FIELDS = {
    "ticker": TEXT,
    "spot": NUMBER,
    "direction": TEXT,
    "contract": TEXT,
    "confidence": NUMBER,
    "option_entry": NUMBER,
    "option_target": NUMBER,
    "option_stop": NUMBER,
    "lot_size": INTEGER,
}
PLAN_FIELDS = {
    "required_lots": INTEGER,
    "required_qty": INTEGER,
    "capital_required": NUMBER,
    "gross_profit": NUMBER,
    "total_taxes_fees": NUMBER,
    "net_profit": NUMBER,
}
SIGNAL_COLUMNS = (*SIGNAL_FIELDS, *PLAN_FIELDS)
DOCUMENT_SCHEMA = make_struct(
    meta=make_struct(timestamp_ist=TEXT),
    signals=ArrayType(
        make_struct(**SIGNAL_FIELDS, execution_plan=make_struct(**PLAN_FIELDS))
    ),
)
