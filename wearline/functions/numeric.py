"""Arithmetic that follows floating-point semantics at zero instead of failing the job."""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    isnotnull,
    ln,
    rint,
    signum,
    try_mod,
    when,
)

from wearline.functions.missing import ColumnOrName, as_column, fill_null


def divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Perform true division. ``x / 0`` is infinity with the sign of ``x``; ``0 / 0`` is null."""
    dividend = as_column(dividend)
    divisor = as_column(divisor)
    return when(divisor != 0, dividend / divisor).when(
        (divisor == 0) & (dividend != 0), signum(dividend) * math.inf
    )


def floor_mod(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the remainder with the sign of the divisor, or null if the divisor is zero."""
    divisor = as_column(divisor)
    remainder = try_mod(dividend, divisor)
    return when(
        _have_opposite_signs(remainder, divisor), remainder + divisor
    ).otherwise(remainder)


def floor_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Perform exact integer floor division, returning null if the divisor is zero."""
    dividend = as_column(dividend)
    divisor = as_column(divisor)
    correction = _have_opposite_signs(try_mod(dividend, divisor), divisor).cast(
        "bigint"
    )
    return when(divisor != 0, call_function("div", dividend, divisor) - correction)


def _have_opposite_signs(left: Column, right: Column) -> Column:
    return signum(left) * signum(right) < 0


def with_fill(
    operation: Callable[[Column, Column], Column],
    left: ColumnOrName,
    right: ColumnOrName,
    fill_value: float,
) -> Column:
    """Apply a binary operation, substituting ``fill_value`` when exactly one operand is null."""
    has_value = isnotnull(left) | isnotnull(right)
    return when(
        has_value, operation(fill_null(left, fill_value), fill_null(right, fill_value))
    )


def holds(condition: ColumnOrName) -> Column:
    """Evaluate a condition, treating null as false."""
    return fill_null(condition, False)


def log(value: ColumnOrName) -> Column:
    """Return the natural logarithm: negative infinity for zero, null for negative input."""
    value = as_column(value)
    return when(value == 0, -math.inf).otherwise(ln(value))


def sqrt(value: ColumnOrName) -> Column:
    """Return the square root, or null for negative input."""
    value = as_column(value)
    return when(value >= 0, F.sqrt(value))


def floor(value: ColumnOrName) -> Column:
    """Round down, returning a double so large values are not clamped to the bigint range."""
    value = as_column(value)
    rounded = rint(value)
    return rounded - (rounded > value).cast("int")


def ceil(value: ColumnOrName) -> Column:
    """Round up, returning a double so large values are not clamped to the bigint range."""
    value = as_column(value)
    rounded = rint(value)
    return rounded + (rounded < value).cast("int")


def interpolate_between_points(
    x: Column, x0: Column, y0: Column, x1: Column, y1: Column
) -> Column:
    """Evaluate the line through two points at ``x``, returning ``y0`` if ``x0 == x1``."""
    return when(x0 == x1, y0).otherwise(y0 + (y1 - y0) * ((x - x0) / (x1 - x0)))
