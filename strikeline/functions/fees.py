"""Transaction costs for round-trip option trades."""

from __future__ import annotations

from typing import TypeVar

from pyspark.sql import Column

from strikeline.config import TradeConfig

Amount = TypeVar("Amount", Column, float)


def round_trip(
    bought: Amount, config: TradeConfig = TradeConfig(), sold: Amount | None = None
) -> dict[str, Amount | float]:
    """Itemise fees and profit for a trade that buys for ``bought`` and sells for ``sold`` (default: at the target).

    Accepts both columns and scalars, so position sizing can derive its constants from the same formulas.
    """
    fees = config.fees
    sold = bought * (1.0 + config.target_move) if sold is None else sold
    turnover = bought + sold
    exchange_fee = turnover * fees.exchange_rate
    regulator_fee = turnover * fees.regulator_rate
    charges = {
        "brokerage": float(fees.brokerage),
        "stt": sold * fees.stt_rate,
        "exchange_fee": exchange_fee,
        "regulator_fee": regulator_fee,
        "stamp_duty": bought * fees.stamp_rate,
        "gst": (exchange_fee + regulator_fee + fees.brokerage) * fees.gst_rate,
    }
    total_fees = sum(charges.values())
    return {
        "buy_turnover": bought,
        "sell_turnover": sold,
        **charges,
        "total_fees": total_fees,
        "gross_profit": sold - bought,
        "net_profit": sold - bought - total_fees,
    }


def fee_coefficients(config: TradeConfig = TradeConfig()) -> tuple[float, float]:
    """Return the fixed fee and the variable rate on buy turnover for a trade that reaches its target."""
    sample_turnover = 1e6
    fixed_fee = round_trip(0.0, config)["total_fees"]
    return (
        fixed_fee,
        (round_trip(sample_turnover, config)["total_fees"] - fixed_fee)
        / sample_turnover,
    )
