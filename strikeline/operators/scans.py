"""Cumulative computations (prefix scans) over the full history of a series.

Each scan defines how to compute results within a chunk, how to summarize a chunk, and how to combine other
chunks' summaries into a chunk's initial value (its carry). This two-level prefix scan (Blelloch 1990)
lets ``Series`` distribute one long series across many tasks without changing the result.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

_ROW = "_row"
_BLOCK = "_block"
_IN_BLOCK = "_in_block"
_CARRY = "_carried"
_FURTHER = "_further"


class OrderingSpec(NamedTuple):
    """A window's partition columns, sort columns and, if known, an upper bound on rows per partition."""

    groups: tuple[str, ...]
    order: tuple[str, ...]
    most_rows: float = math.inf

    def window(self, *extra_keys: str) -> WindowSpec:
        order = [column for column in self.order if column not in extra_keys]
        return Window.partitionBy(*self.groups, *extra_keys).orderBy(*order)

    def so_far(self, *extra_keys: str) -> WindowSpec:
        return self.window(*extra_keys).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )

    def earlier(self) -> WindowSpec:
        return self.window().rowsBetween(Window.unboundedPreceding, -1)

    def whole(self) -> WindowSpec:
        return self.window().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )


@dataclass(frozen=True, eq=False)
class Scan(ABC):
    """A cumulative computation over ``value``."""

    value: Column

    @abstractmethod
    def running(
        self, name: str, ordering: OrderingSpec, carry: Column | None
    ) -> Column:
        """Compute the result ``name`` for each row of a chunk. ``carry`` is null or None if there is no prior state."""

    @abstractmethod
    def summary(self, name: str, sort_key: Column) -> Column:
        """Aggregate a chunk ordered by ``sort_key``, where column ``name`` holds its results without a carry."""

    @abstractmethod
    def carry(self, name: str, chunk_ordering: OrderingSpec) -> Column:
        """Compute each chunk's initial value, using a window over one row per chunk with its summary in ``name``."""

    def resumed(self, saved_state: Column) -> Scan:
        """Return a scan that resumes from ``saved_state``: a previous result on the first row, and null elsewhere."""
        return replace(self, value=F.coalesce(saved_state, self.value))


class RunningSum(Scan):
    """Cumulative sum of a non-null value, including the current row."""

    def running(
        self, name: str, ordering: OrderingSpec, carry: Column | None
    ) -> Column:
        total = F.sum(self.value).over(ordering.so_far())
        return total if carry is None else total + F.coalesce(carry, F.lit(0))

    def summary(self, name: str, sort_key: Column) -> Column:
        return F.sum(self.value)

    def carry(self, name: str, chunk_ordering: OrderingSpec) -> Column:
        return F.sum(name).over(chunk_ordering.earlier())


class SlidingSum(RunningSum):
    """Sliding-window sum of integers, with a per-row cost independent of the window size."""

    @classmethod
    def of(cls, entering: Column, leaving: Column) -> SlidingSum:
        return cls(entering - leaving)

    def resumed(self, saved_state: Column) -> Scan:
        """Ignore the saved state, since the window is rebuilt from the input rows."""
        return self


class SeriesSum(Scan):
    """Sum of a value over the entire series, repeated on every row."""

    def running(
        self, name: str, ordering: OrderingSpec, carry: Column | None
    ) -> Column:
        total = F.sum(self.value).over(ordering.whole())
        return total if carry is None else F.coalesce(carry, total)

    def summary(self, name: str, sort_key: Column) -> Column:
        return F.sum(self.value)

    def carry(self, name: str, chunk_ordering: OrderingSpec) -> Column:
        return F.sum(name).over(chunk_ordering.whole())


@dataclass(frozen=True, eq=False)
class PeriodSum(Scan):
    """Cumulative sum that resets for each ``period``, a column that must be non-decreasing within the series."""

    period: str

    def running(
        self, name: str, ordering: OrderingSpec, carry: Column | None
    ) -> Column:
        total = F.sum(self.value).over(ordering.so_far(self.period))
        return (
            total
            if carry is None
            else total + F.coalesce(carry[F.col(self.period)], F.lit(0))
        )

    def summary(self, name: str, sort_key: Column) -> Column:
        return F.max_by(
            F.struct(F.col(self.period).alias("period"), F.col(name).alias("total")),
            sort_key,
        )

    def carry(self, name: str, chunk_ordering: OrderingSpec) -> Column:
        period_total = F.sum(f"{name}.total").over(
            chunk_ordering.so_far(f"{name}.period")
        )
        return F.lag(F.create_map(f"{name}.period", period_total)).over(
            chunk_ordering.window()
        )


class LastBefore(Scan):
    """Last non-null value before the current row."""

    def running(
        self, name: str, ordering: OrderingSpec, carry: Column | None
    ) -> Column:
        last = F.last(self.value, ignorenulls=True).over(ordering.earlier())
        return last if carry is None else F.coalesce(last, carry)

    def summary(self, name: str, sort_key: Column) -> Column:
        return F.max_by(self.value, F.when(self.value.isNotNull(), sort_key))

    def carry(self, name: str, chunk_ordering: OrderingSpec) -> Column:
        return F.last(name, ignorenulls=True).over(chunk_ordering.earlier())

    def resumed(self, saved_state: Column) -> Scan:
        return replace(self, value=F.coalesce(self.value, saved_state))


@dataclass(frozen=True, eq=False)
class Ewma(Scan):
    """Exponentially weighted moving average of a finite value, with smoothing factor ``alpha``.

    The average is seeded with the first value. Window functions cannot be recursive, so within a block of rows
    it is computed as a cumulative sum of geometrically weighted values divided by the current weight. Blocks
    are sized so that the weights do not underflow a double. Each block adds the decayed contribution of all
    preceding blocks, so the full history is included.

    ``clamped`` restricts the average to the running min/max of the input. This removes floating-point error,
    so a constant series equals its average exactly.
    """

    alpha: float
    clamped: bool = False
    # Each row's decayed total. Set by ``apply_scans`` so that all EWMAs share their blocks and weights.
    total: Column | None = field(default=None, kw_only=True)

    def __post_init__(self) -> None:
        if not 0 < self.alpha < 1:
            raise ValueError(
                f"alpha must lie strictly between 0 and 1, not {self.alpha}"
            )

    @property
    def decay(self) -> float:
        return 1.0 - self.alpha

    @property
    def block_rows(self) -> int:
        """The number of rows over which a weight decays to 1e-290."""
        return min(int(math.log(1e-290) / math.log1p(-self.alpha)), 2**30)

    def term(self, carry: Column | None) -> Column:
        """Return each row's contribution to the decayed total. A chunk's first row includes the carry."""
        first_term = self.value
        if carry is not None:
            first_term = F.coalesce(
                self.value * self.alpha + carry * self.decay, self.value
            )
        return F.when(F.col(_ROW) == 0, first_term).otherwise(self.value * self.alpha)

    def running(
        self, name: str, ordering: OrderingSpec, carry: Column | None
    ) -> Column:
        if not self.clamped:
            return self.total
        window = ordering.so_far()
        running_min = F.min(self.value).over(window)
        running_max = F.max(self.value).over(window)
        if carry is not None:
            running_min = F.least(running_min, carry)
            running_max = F.greatest(running_max, carry)
        return F.least(F.greatest(self.total, running_min), running_max)

    def summary(self, name: str, sort_key: Column) -> Column:
        return F.struct(
            F.min_by(self.value, sort_key).alias("first"),
            F.max_by(name, sort_key).alias("mean"),
            F.pow(self.decay, F.count("*")).alias("kept"),
        )

    def carry(self, name: str, chunk_ordering: OrderingSpec) -> Column:
        def merge_chunk(acc: Column, chunk: Column) -> Column:
            """Correct a chunk's EWMA, which was seeded with its own first value, to continue from ``acc``."""
            return chunk["mean"] + chunk["kept"] * (
                F.coalesce(acc, chunk["first"]) - chunk["first"]
            )

        return F.aggregate(
            F.collect_list(name).over(chunk_ordering.earlier()),
            F.lit(None).cast("double"),
            merge_chunk,
        )


def _decayed_totals(
    df: DataFrame,
    ordering: OrderingSpec,
    terms: Mapping[str, tuple[Column, float]],
    block_size: int,
) -> tuple[DataFrame, dict[str, Column]]:
    """Compute ``total = decay * previous total + term`` for each named (term, decay), in shared blocks of rows.

    The totals are expressions over the returned DataFrame, so Spark can compute them in one pass with other windows.
    """
    weight_cols = {
        decay: f"_weight_{index}" for index, (_, decay) in enumerate(terms.values())
    }
    offset = F.col(_ROW) % block_size
    weight_exprs = {
        name: F.pow(decay, block_size - 1 - offset)
        for decay, name in weight_cols.items()
    }
    df = df.withColumn(_ROW, F.row_number().over(ordering.window()) - 1)
    df = df.withColumns({_BLOCK: F.col(_ROW) - offset, **weight_exprs})

    def sum_over(window: WindowSpec) -> dict[str, Column]:
        return {
            name: F.sum(term * F.col(weight_cols[decay])).over(window)
            / F.col(weight_cols[decay])
            for name, (term, decay) in terms.items()
        }

    if ordering.most_rows <= block_size:
        return df, sum_over(ordering.so_far())
    # Ordering by block first gives the same row order and avoids an extra sort.
    block_ordering = OrderingSpec(ordering.groups, (_BLOCK, *ordering.order))
    decays = {name: decay for name, (_, decay) in terms.items()}
    prev_block_totals = F.last(
        F.when(offset == block_size - 1, F.col(_IN_BLOCK)), ignorenulls=True
    ).over(block_ordering.earlier())
    block_totals = F.struct(
        *(
            total.alias(name)
            for name, total in sum_over(ordering.so_far(_BLOCK)).items()
        )
    )
    df = df.withColumn(_IN_BLOCK, block_totals).withColumn(_CARRY, prev_block_totals)

    # Each block has one carry. Double its lookback until it covers all preceding rows or the weights underflow to zero.
    lookback = block_size
    while (
        lookback + block_size < min(ordering.most_rows, 2**31)
        and max(decays.values()) ** lookback > 0
    ):
        extended_carries = [
            (
                F.col(_CARRY)[name]
                + F.coalesce(F.col(_FURTHER)[name] * decay**lookback, F.lit(0.0))
            ).alias(name)
            for name, decay in decays.items()
        ]
        df = df.withColumn(
            _FURTHER, F.lag(_CARRY, lookback).over(block_ordering.window())
        ).withColumn(_CARRY, F.struct(*extended_carries))
        lookback *= 2

    def add_carry(name: str, decay: float) -> Column:
        decayed_carry = F.coalesce(F.col(_CARRY)[name], F.lit(0.0)) * (
            decay**block_size / F.col(weight_cols[decay])
        )
        return F.col(_IN_BLOCK)[name] + decayed_carry

    return df, {name: add_carry(name, decay) for name, decay in decays.items()}


def apply_scans(
    df: DataFrame,
    ordering: OrderingSpec,
    scans: Mapping[str, Scan],
    carry_col: str | None = None,
) -> DataFrame:
    """Add one column per scan. ``carry_col`` names a struct column with each scan's initial value."""
    passthrough_cols = [
        column for column in df.columns if column not in scans and column != carry_col
    ]
    carries = {name: F.col(carry_col)[name] if carry_col else None for name in scans}
    ewmas = {name: scan for name, scan in scans.items() if isinstance(scan, Ewma)}
    if ewmas:
        terms = {
            name: (ewma.term(carries[name]), ewma.decay) for name, ewma in ewmas.items()
        }
        df, totals = _decayed_totals(
            df, ordering, terms, min(ewma.block_rows for ewma in ewmas.values())
        )
        scans = {
            **scans,
            **{name: replace(ewma, total=totals[name]) for name, ewma in ewmas.items()},
        }
    return df.select(
        *passthrough_cols,
        *(
            scan.running(name, ordering, carries[name]).alias(name)
            for name, scan in scans.items()
        ),
    )
