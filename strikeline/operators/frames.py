"""Window expressions with explicit lookback and lookahead row bounds."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Frame:
    """A window expression that reads at most ``before`` preceding rows and ``after`` following rows."""

    over: Callable[[WindowSpec], Column]
    before: int = 0
    after: int = 0


def lag(value: Column | str, offset: int = 1) -> Frame:
    """Return a frame for the value ``offset`` rows before the current row."""
    return Frame(lambda window: F.lag(value, offset).over(window), before=offset)


def lead(value: Column | str, offset: int = 1) -> Frame:
    """Return a frame for the value ``offset`` rows after the current row."""
    return Frame(lambda window: F.lead(value, offset).over(window), after=offset)


def rolling(aggregate: Column, start: int, end: int = 0) -> Frame:
    """Return a frame that aggregates over row offsets ``start`` to ``end``, inclusive."""
    return Frame(
        lambda window: aggregate.over(window.rowsBetween(start, end)),
        max(-start, 0),
        max(end, 0),
    )
