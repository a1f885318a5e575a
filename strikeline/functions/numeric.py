"""Guards against NaN and infinity, which Spark orders above every number."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Added to divisors that may be zero.
EPSILON = 1e-8


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning Column inputs unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite. Returns false for NaN and infinities, and null for null input."""
    return F.abs(value) < math.inf


def is_positive(value: Column | str) -> Column:
    """Check whether a value is finite and positive (null for null input). Both predicates push down to Parquet."""
    value = as_column(value)
    return (value > 0.0) & (value < math.inf)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinities with null."""
    return F.when(is_finite(value), as_column(value))


def all_of(*conditions: Column) -> Column:
    """Combine one or more conditions with AND."""
    first, *rest = conditions
    return first & all_of(*rest) if rest else first


def is_false_or_null(condition: Column) -> Column:
    """Check whether a condition is false or null."""
    return ~condition.eqNullSafe(True)


def log_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Compute the log return from ``denominator`` to ``numerator``, or null where it is undefined."""
    return F.log(F.try_divide(numerator, denominator))
