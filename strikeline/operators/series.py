"""Skew-tolerant window functions over ordered series.

``Window.partitionBy(symbol)`` sends all rows of a symbol to one task. ``Series`` first counts the rows per key.
Series that fit in one task use regular windows after a single shuffle. Only oversized series are split
into chunks (see ``chunks``). Both paths produce the same result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strikeline.cluster import (
    GroupStats,
    checkpoint,
    join_null_safe,
    max_group_rows,
    compute_group_stats,
    find_skewed_keys,
    task_count,
)
from strikeline.functions.numeric import all_of, is_false_or_null
from strikeline.operators.chunks import ChunkedRows
from strikeline.operators.frames import Frame
from strikeline.operators.scans import (
    OrderingSpec,
    RunningSum,
    Scan,
    SeriesSum,
    apply_scans,
)

_CONSTANT_KEY = "_only_key"
# Chunk sizes vary, so target a fraction of the per-task row limit.
_CHUNKS_PER_TASK = 8


@dataclass(frozen=True)
class _UnchunkedRows:
    """Rows of series that each fit in a single task."""

    rows: DataFrame
    series: OrderingSpec
    own_columns: tuple[str, ...] = ()

    def with_frames(self, frames: Mapping[str, Frame]) -> _UnchunkedRows:
        window = self.series.window()
        return replace(
            self,
            rows=self.rows.withColumns(
                {name: frame.over(window) for name, frame in frames.items()}
            ),
        )

    def with_scans(self, scans: Mapping[str, Scan]) -> _UnchunkedRows:
        return replace(self, rows=apply_scans(self.rows, self.series, scans))

    def without_copies(self) -> _UnchunkedRows:
        """Drop duplicate rows. They are adjacent once a series is sorted, so no extra shuffle is needed."""
        window = self.series.window()
        is_duplicate = all_of(
            *(
                F.lag(column).over(window) == F.col(column)
                for column in self.series.order
            )
        )
        return replace(
            self,
            rows=self.rows.withColumn("_copy", is_duplicate)
            .where(is_false_or_null(F.col("_copy")))
            .drop("_copy"),
        )


_Part = _UnchunkedRows | ChunkedRows


def _window_task_count(spark: SparkSession, extent: GroupStats) -> int:
    return task_count(spark, extent.total, fewest_rows=10_000, most_rows=2_000_000)


@dataclass(frozen=True)
class Series:
    """Rows partitioned into series by key and ordered within each. Create one with ``Series.of``."""

    parts: tuple[_Part, ...]
    extent: GroupStats

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str] = ("symbol",),
        order: Sequence[str] = ("ts",),
        *,
        distinct: bool = False,
        sized_by: DataFrame | None = None,
        condense: Callable[[DataFrame], DataFrame] | None = None,
        tasks_for: Callable[[SparkSession, GroupStats], int] = _window_task_count,
    ) -> Series:
        """Build a ``Series`` from ``df``, chunking any series that exceeds both a task's fair share and its row limit.

        :param keys: partition columns; empty to treat the whole table as a single series.
        :param order: ascending sort columns that are unique within a series.
        :param distinct: drop exact duplicates first.
        :param sized_by: a table for size estimates that is cheaper to count and has at least as many rows per key.
        :param condense: removes redundant rows from oversized series before they are chunked.
        :param tasks_for: computes the task count; override when work costlier than windows follows in the same stage.
        """
        if not keys:
            df, keys, sized_by = (
                checkpoint(df.withColumn(_CONSTANT_KEY, F.lit(0))),
                [_CONSTANT_KEY],
                None,
            )
        sized_by = df if sized_by is None else sized_by
        stats = compute_group_stats(sized_by, keys)
        n_tasks = tasks_for(df.sparkSession, stats)
        row_limit = max_group_rows(
            df.sparkSession, fair_share=stats.total // max(n_tasks, _CHUNKS_PER_TASK)
        )
        ordering = OrderingSpec(tuple(keys), tuple(order), stats.largest)

        chunked = []
        if stats.largest > row_limit:
            skewed_keys = find_skewed_keys(sized_by, keys, row_limit)
            skewed_df, df = (
                join_null_safe(df, skewed_keys, keys, how)
                for how in ("inner", "left_anti")
            )
            # Duplicates cannot be split across chunks, but partial aggregation removes them before the shuffle.
            skewed_df = skewed_df.distinct() if distinct else skewed_df
            skewed_df = condense(skewed_df) if condense else skewed_df
            chunked.append(
                ChunkedRows.cut(
                    skewed_df,
                    ordering,
                    math.ceil(row_limit / _CHUNKS_PER_TASK),
                    n_tasks,
                )
            )
        unchunked = _UnchunkedRows(df.repartition(n_tasks, *keys), ordering)
        return cls(
            (unchunked.without_copies() if distinct else unchunked, *chunked), stats
        )

    @property
    def df(self) -> DataFrame:
        """All rows as one DataFrame, with the added columns and without the internal ones."""
        return reduce(
            DataFrame.unionByName,
            (part.rows.drop(_CONSTANT_KEY, *part.own_columns) for part in self.parts),
        )

    @property
    def columns(self) -> list[str]:
        """The current column names."""
        return self.parts[0].rows.columns

    def select(self, *columns: Column | str) -> DataFrame:
        """Return the given columns as a plain DataFrame."""
        return self.df.select(*columns)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Series:
        """Apply a row-level transformation, which must preserve the keys, sort columns and any unknown columns."""
        return self._each(lambda part: replace(part, rows=func(part.rows)))

    def with_columns(self, columns: Mapping[str, Column]) -> Series:
        """Add columns from row-level expressions."""
        return (
            self.transform(lambda df: df.withColumns(dict(columns)))
            if columns
            else self
        )

    def drop(self, *columns: str) -> Series:
        """Drop the given columns, which must not be keys or sort columns."""
        return self.transform(lambda df: df.drop(*columns))

    def only(self, *columns: str) -> Series:
        """Keep only the given columns, plus the keys and sort columns."""
        keys, order, _ = self.parts[0].series
        return self.drop(
            *(
                column
                for column in self.columns
                if column not in (*columns, *keys, *order)
            )
        )

    def where(self, condition: Column) -> Series:
        """Filter rows. Subsequent frames and scans see only the remaining rows."""
        return self.transform(lambda df: df.where(condition))

    def with_frames(self, **frames: Frame) -> Series:
        """Add columns computed over bounded window frames."""
        return self._each(lambda part: part.with_frames(frames)) if frames else self

    def with_scans(self, **scans: Scan) -> Series:
        """Add columns computed by scans over the entire series."""
        return self._each(lambda part: part.with_scans(scans)) if scans else self

    def numbered(self) -> Series:
        """Add each row's zero-based ``position`` and the row count of its series, ``series_rows``."""
        counted = self.with_scans(
            position=RunningSum(F.lit(1)), series_rows=SeriesSum(F.lit(1))
        )
        return counted.with_columns({"position": F.col("position") - 1})

    def _each(self, func: Callable[[_Part], _Part]) -> Series:
        return replace(self, parts=tuple(map(func, self.parts)))


def with_rank(
    df: DataFrame,
    name: str,
    order: Sequence[Column],
    keys: Sequence[str] = (),
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add a one-based row number, per key or globally, sorted ascending by ``order``, which must have no ties."""
    sort_keys = {f"_sort_{index}": column for index, column in enumerate(order)}
    series = Series.of(
        df.withColumns(sort_keys), keys, list(sort_keys), sized_by=sized_by
    )
    return series.with_scans(**{name: RunningSum(F.lit(1))}).df.drop(*sort_keys)


def tail(series: Series, n_rows: int) -> DataFrame:
    """Return the last ``n_rows`` of each series, with ``position`` and the number of later rows as ``bars_back``."""
    bars_back = F.col("series_rows") - F.col("position") - 1
    return (
        series.numbered()
        .df.where(bars_back < n_rows)
        .withColumn("bars_back", bars_back.cast("int"))
    )
