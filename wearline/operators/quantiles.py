"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all of a group's distinct values in one task's memory. This module
instead counts each value, computes cumulative counts over the sorted values in blocks, and reads
each quantile from the row whose rank range contains it.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    call_function,
    col,
    get,
    isnotnull,
    lit,
    sqrt,
    try_divide,
    when,
)

from wearline.errors import check_choice
from wearline.functions.missing import fill_null, column_without_nan
from wearline.functions.moments import variance
from wearline.operators.blocks import BLOCK_COLUMN, Blocks, ScanFrame, total

INTERPOLATIONS = ("linear", "lower", "higher", "midpoint", "nearest")


@dataclass(frozen=True)
class Quantile:
    """A quantile at zero-based sorted index ``(n - 1) * q``, with its interpolation method.

    ``nearest`` rounds ties to the even index.
    """

    q: float
    interpolation: str = "linear"

    def __post_init__(self) -> None:
        check_choice("interpolation", self.interpolation, INTERPOLATIONS)
        if not 0 <= self.q <= 1:
            raise ValueError(f"A quantile lies from 0 to 1, not at {self.q}")

    @property
    def ratio(self) -> Fraction:
        """``q`` as a fraction for exact arithmetic; in floating point, 0.29 * 100 is just below 29."""
        return Fraction(self.q).limit_denominator(1_000_000)

    def place(self, count: Column) -> tuple[Column, Column]:
        """Return the integer and fractional parts of the quantile's index in ``count`` values."""
        numerator = (count.cast("bigint") - 1) * self.ratio.numerator
        denominator = lit(self.ratio.denominator)
        return (
            call_function("div", numerator, denominator),
            numerator % denominator / denominator,
        )

    def between(self, lower: Column, upper: Column, count: Column) -> Column:
        """Interpolate between the values at the floor of the quantile's index and the next index."""
        index, fraction = self.place(count)
        if self.interpolation == "lower":
            return lower
        if self.interpolation == "linear":
            interpolated = lower + (upper - lower) * fraction
        elif self.interpolation == "midpoint":
            interpolated = (lower + upper) / 2
        elif self.interpolation == "nearest":
            rounds_down = (fraction < 0.5) | ((fraction == 0.5) & (index % 2 == 0))
            interpolated = when(rounds_down, lower).otherwise(upper)
        else:
            interpolated = upper
        return when(fraction == 0, lower).otherwise(interpolated)

    def of_sorted(self, values: Column) -> Column:
        """Return the quantile of a sorted array without nulls, or null if the array is empty."""
        count = array_size(values)
        index = self.place(count)[0].cast("int")
        return self.between(get(values, index), get(values, index + 1), count)


def quantiles(
    df: DataFrame, keys: Sequence[str], column: str, specs: Mapping[str, Quantile]
) -> DataFrame:
    """Return one row per group, with its ``value_count`` and one column per requested quantile."""
    return (
        _with_cumulative_counts(df, keys, column)
        .groupBy(*keys)
        .agg(
            _count().alias("value_count"),
            *[_quantile_expression(q).alias(name) for name, q in specs.items()],
        )
    )


def describe(
    df: DataFrame, keys: Sequence[str], column: str, prefix: str = ""
) -> DataFrame:
    """Compute per-group ``count``, ``mean``, ``std``, ``min``, ``p25``, ``p50``, ``p75`` and ``max``."""
    sum_of_squares = F.expr("sum(_weight * pow(_value - try_divide(_sum, _count), 2))")
    statistics = {
        "count": _count(),
        "mean": try_divide(F.max("_sum"), _count()),
        "std": sqrt(variance(sum_of_squares, _count())),
        "min": F.min("_value"),
        **{
            f"p{pct}": _quantile_expression(Quantile(pct / 100)) for pct in (25, 50, 75)
        },
        "max": F.max("_value"),
    }
    return (
        _with_cumulative_counts(df, keys, column)
        .groupBy(*keys)
        .agg(*[expr.alias(prefix + name) for name, expr in statistics.items()])
    )


def _with_cumulative_counts(
    df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Return each distinct value with its frequency (``_weight``) and running count (``_through``)."""
    values = df.select(
        *keys, column_without_nan(df, column).cast("double").alias("_value")
    )
    blocks = Blocks.of(values, keys, ["_value"]).with_columns(
        {"_weight": isnotnull("_value").cast("int")}
    )
    value_counts = blocks.rows.groupBy(*keys, BLOCK_COLUMN, "_value").agg(
        F.sum("_weight").alias("_weight")
    )
    scans = {
        "_through": total("_weight"),
        "_count": total("_weight", ScanFrame.ALL),
        "_sum": total(F.expr("_weight * _value"), ScanFrame.ALL),
    }
    return blocks.with_rows(value_counts).scan(scans, summarising=blocks).rows


def _count() -> Column:
    return fill_null(F.max("_count"), 0)


def _quantile_expression(quantile: Quantile) -> Column:
    index, _ = quantile.place(col("_count"))
    cumulative_count = col("_through")
    value = col("_value")
    lower, upper = (
        F.min(when(cumulative_count > i, value)) for i in (index, index + 1)
    )
    return quantile.between(lower, upper, _count())
