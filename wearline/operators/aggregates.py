"""Aggregate expressions for ``groupBy(...).agg(...)``.

All of them support partial aggregation, so a hot key costs one small row per input partition.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    count_distinct,
    isnotnull,
    isnull,
    max_by,
    min_by,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from wearline.functions import moments
from wearline.functions.missing import ColumnOrName, as_column, fill_null
from wearline.operators.sort_keys import SortOrder, to_sortable_struct


def total(value: ColumnOrName, min_count: int = 0) -> Column:
    """Return the sum: 0 for no values, null for fewer than ``min_count`` non-null values."""
    return _apply_min_count(min_count, value, fill_null(F.sum(value), 0))


def product(value: ColumnOrName, min_count: int = 0) -> Column:
    """Return the product: 1 for no values, null for fewer than ``min_count`` non-null values."""
    return _apply_min_count(min_count, value, fill_null(F.product(value), 1))


def _apply_min_count(min_count: int, value: ColumnOrName, result: Column) -> Column:
    return when(F.count(value) >= min_count, result) if min_count else result


def any_true(flag: ColumnOrName) -> Column:
    """Return whether any non-null flag is true; false if there are none."""
    return fill_null(bool_or(flag), False)


def all_true(flag: ColumnOrName) -> Column:
    """Return whether every non-null flag is true; true if there are none."""
    return fill_null(bool_and(flag), True)


def first(value: ColumnOrName, order: SortOrder) -> Column:
    """Return the first non-null value in ascending ``order``."""
    return min_by(value, when(isnotnull(value), to_sortable_struct(order)))


def last(value: ColumnOrName, order: SortOrder) -> Column:
    """Return the last non-null value in ascending ``order``."""
    return max_by(value, when(isnotnull(value), to_sortable_struct(order)))


def ohlc(value: ColumnOrName, order: SortOrder, suffix: str = "") -> list[Column]:
    """Return the ``open``, ``high``, ``low`` and ``close`` of the non-null values."""
    aggregates = {
        "open": first(value, order),
        "high": F.max(value),
        "low": F.min(value),
        "close": last(value, order),
    }
    return [expr.alias(name + suffix) for name, expr in aggregates.items()]


def arg_min(label: ColumnOrName, value: ColumnOrName, tie_break: SortOrder) -> Column:
    """Return the label of the minimum value, taking the first row by ``tie_break`` on ties."""
    return min_by(
        label, when(isnotnull(value), struct(value, to_sortable_struct(tie_break)))
    )


def arg_max(label: ColumnOrName, value: ColumnOrName, tie_break: SortOrder) -> Column:
    """Return the label of the maximum number, taking the first row by ``tie_break`` on ties."""
    return arg_min(label, -as_column(value), tie_break)


def distinct_count(value: ColumnOrName, count_null: bool = False) -> Column:
    """Return the exact distinct count, optionally counting null as a value."""
    distinct = count_distinct(value)
    return distinct + any_true(isnull(value)).cast("int") if count_null else distinct


def variance(value: ColumnOrName, ddof: int = 1) -> Column:
    """Return the variance with divisor ``n - ddof``; exactly 0 if all values are equal."""
    count = F.count(value)
    return moments.variance(
        _zero_if_constant(value, var_pop(value)) * count, count, ddof
    )


def std(value: ColumnOrName, ddof: int = 1) -> Column:
    """Return the standard deviation with divisor ``n - ddof``."""
    return sqrt(variance(value, ddof))


def standard_error(value: ColumnOrName, ddof: int = 1) -> Column:
    """Return the standard error of the mean."""
    return try_divide(std(value, ddof), sqrt(F.count(value)))


def skewness(value: ColumnOrName) -> Column:
    """Return bias-corrected skewness: null for fewer than three values, 0 if constant."""
    return moments.sample_skewness(
        _zero_if_constant(value, F.skewness(value)), F.count(value)
    )


def kurtosis(value: ColumnOrName) -> Column:
    """Return bias-corrected excess kurtosis: null for fewer than four values, 0 if constant."""
    corrected = moments.sample_kurtosis(F.kurtosis(value), F.count(value))
    return _apply_min_count(4, value, _zero_if_constant(value, corrected))


def _zero_if_constant(value: ColumnOrName, statistic: Column) -> Column:
    # Merging partial moments leaves floating-point noise even when all values are equal.
    return when(F.min(value) == F.max(value), 0.0).otherwise(statistic)
