"""Numeric column helpers that treat NaN as missing and never raise on division by zero."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnan,
    isnotnull,
    least,
    lit,
    log2,
    nanvl,
    pmod,
    rint,
    signum,
    try_divide,
    when,
)

_DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
_DENOMINATOR_EPSILON = 1e-10
_OCTAVES_BELOW_ONE = 1075


def as_column(column: Column | str) -> Column:
    """Convert a column name to a ``Column``, returning a ``Column`` unchanged."""
    return col(column) if isinstance(column, str) else column


def nan_to_null(column: Column | str) -> Column:
    """Replace NaN with null."""
    return nanvl(column, lit(None))


def is_not_null_or_nan(column: Column | str) -> Column:
    """Check that the value is neither null nor NaN, in a form that allows Parquet predicate pushdown."""
    return isnotnull(column) & ~isnan(column)


def parse_number(text: Column | str) -> Column:
    """Parse a decimal string as a double. Anything else, such as ``n/a`` or ``12,5``, becomes null."""
    text = as_column(text)
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def to_int_if_whole(number: Column) -> Column:
    """Cast to int, or return null if the number has a fractional part."""
    return when(number == rint(number), number.try_cast("int"))


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return try_divide(100 * as_column(part), total)


def percent_or_zero(part: Column | str, total: Column | str) -> Column:
    """Like :func:`percent`, but add an epsilon to the denominator so that 0 / 0 is 0 rather than null."""
    return percent(part, as_column(total) + _DENOMINATOR_EPSILON)


def percent_change(new: Column | str, old: Column | str) -> Column:
    """Return the percentage change from ``old`` to ``new``, or null if ``old`` is zero."""
    return percent(as_column(new) - as_column(old), old)


def positive(column: Column | str) -> Column:
    """Return the value if it is greater than zero, otherwise null."""
    column = as_column(column)
    return when(column > 0, column)


def sum_columns(*columns: Column) -> Column:
    """Sum the columns row-wise, left to right."""
    return reduce(operator.add, columns)


def sum_ignore_nulls(*columns: Column | str) -> Column:
    """Sum the columns row-wise, skipping nulls. The result is null only if every operand is null."""
    total = sum_columns(*(coalesce(column, lit(0.0)) for column in columns))
    return when(coalesce(*columns).isNotNull(), total)


def clamp(column: Column, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``. Null and NaN become ``low``."""
    return least(greatest(nan_to_null(column), lit(low)), lit(high))


def round_for_comparison(column: Column | str) -> Column:
    """Round to six decimals so that floating-point summation order does not affect tie-breaking."""
    return F.round(column, 6)


def log_bucket(column: Column | str, buckets_per_octave: int) -> Column:
    """Map any double to a fixed log-scale bucket. The mapping is monotonically non-decreasing."""
    shifted_log2 = coalesce(log2(F.abs(column)) + _OCTAVES_BELOW_ONE, lit(0.0))
    return signum(column) * rint(shifted_log2 * buckets_per_octave)


def decade(year: Column | str) -> Column:
    """Round the year down to the start of its decade."""
    return as_column(year) - pmod(year, lit(10))
