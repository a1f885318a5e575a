"""Display formatting for tickers, numbers and currency amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The provider's suffix on equity symbols.
EXCHANGE_SUFFIX = ".NS"


def display_ticker(
    symbol: Column | str = "symbol", display_name: Column | str = "display_name"
) -> Column:
    """Return an instrument's display name, falling back to its symbol without the exchange suffix."""
    return F.coalesce(display_name, F.replace(symbol, F.lit(EXCHANGE_SUFFIX)))


def format_number(value: Column) -> Column:
    """Format a number with at most three decimal places and no trailing zeros."""
    return F.when(
        value.isNotNull(),
        F.regexp_replace(F.format_string("%.3f", value), r"\.?0{1,3}$", ""),
    )


def format_rupees(amount: Column) -> Column:
    """An amount grouped the Indian way, the last three digits and then pairs: ``₹12,34,567.5``."""
    grouped = F.regexp_replace(
        format_number(amount), r"(\d)(?=(?:\d\d)*\d{3}(?:\.|$))", "$1,"
    )
    return F.concat(F.lit("₹"), grouped)
