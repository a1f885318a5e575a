"""Column expression helpers that Spark's built-in functions do not provide."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Used directly in a lambda, it would be evaluated per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division."""
    return F.call_function("div", dividend, F.lit(divisor))


def merge_runs(
    items: Column,
    is_same_run: Callable[[Column, Column], Column],
    merge: Callable[[Column, Column], Column],
) -> Column:
    """Reduce each run in an array to ``merge(first, last)``. A run continues while ``is_same_run(previous, next)``."""

    def reduce_runs(array: Column) -> Column:
        starts = F.filter(
            array, lambda item, i: (i == 0) | ~is_same_run(F.get(array, i - 1), item)
        )
        ends = F.filter(
            array,
            lambda item, i: (i == F.size(array) - 1)
            | ~is_same_run(item, F.get(array, i + 1)),
        )
        return F.zip_with(starts, ends, merge)

    return bind(items, reduce_runs)
