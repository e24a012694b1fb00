"""Expanding window statistics, from the start of each group to the current row."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, sqrt, try_divide, when

from wearline.errors import check_choice
from wearline.functions import moments
from wearline.functions.missing import column_without_nan
from wearline.operators.blocks import (
    Blocks,
    count,
    first_non_null,
    greatest,
    least,
    total,
)
from wearline.operators.quantiles import Quantile
from wearline.operators.running_quantiles import (
    with_earlier_values,
    with_running_quantiles,
)
from wearline.operators.sort_keys import SortOrder

STATISTICS = (
    "count",
    "sum",
    "mean",
    "min",
    "max",
    "var",
    "std",
    "skew",
    "kurt",
    "cov",
    "corr",
)


def expanding(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    column: str,
    statistics: Mapping[str, str | Quantile],
    other: str | None = None,
    min_values: int = 1,
) -> DataFrame:
    """Add expanding window statistics of a column, including on rows where it is missing.

    ``statistics`` maps an output column to one of ``STATISTICS`` or to an exact ``Quantile``.
    ``cov`` and ``corr`` use only rows that also have a value in ``other``. All statistics except
    ``count`` are null with fewer than ``min_values`` observations.
    """
    value = column_without_nan(df, column).cast("double")
    other_value = column_without_nan(df, other or column).cast("double")
    input_cols = {"_value": value, "_other": other_value, "_sign": lit(1)}
    blocks = Blocks.of(df, keys, order).with_columns(input_cols)
    stats_blocks, output_cols = summarise(
        blocks, _with_power_sums, statistics, min_values
    )
    return stats_blocks.result(df, output_cols)


def summarise(
    blocks: Blocks,
    with_sums: Callable[[Blocks], Blocks],
    statistics: Mapping[str, str | Quantile],
    min_values: int,
) -> tuple[Blocks, dict[str, Column]]:
    """Return the blocks with intermediate columns, and an expression over them per statistic.

    Quantiles cover every ``_value`` up to the current row; a ``_sign`` of -1 retracts a value. The
    other statistics are derived from the counts and power sums added by ``with_sums``.
    """
    quantiles = {name: q for name, q in statistics.items() if isinstance(q, Quantile)}
    if quantiles:
        blocks = with_earlier_values(blocks, quantiles)

    # Every column is serialised to the Python worker, so reduce the sums to their results first.
    stat_cols = {
        name: _statistic_from_sums(stat)
        for name, stat in statistics.items()
        if name not in quantiles
    }
    count_cols = {"_n": "_n", "_pairs": "_pairs"}
    stats_blocks = blocks.with_rows(
        with_sums(blocks).result(blocks.rows, count_cols | stat_cols)
    )
    if quantiles:
        stats_blocks = with_running_quantiles(stats_blocks, quantiles)

    def apply_min_values(name: str, statistic: str | Quantile) -> Column:
        observation_count = col("_pairs" if statistic in ("cov", "corr") else "_n")
        return when(
            observation_count >= (0 if statistic == "count" else min_values), col(name)
        )

    return stats_blocks, {
        name: apply_min_values(name, stat) for name, stat in statistics.items()
    }


def _with_power_sums(blocks: Blocks) -> Blocks:
    """Add running power sums of the values, shifted by the group's first non-null value.

    That value is in every window, so the sums stay small relative to the spread and subtracting
    them avoids catastrophic cancellation. Constant values give exact zeros.
    """
    x = expr("nvl2(_other, _value, NULL)")
    y = expr("nvl2(_value, _other, NULL)")
    with_first_values = blocks.scan(
        {
            "_first": first_non_null("_value"),
            "_first_x": first_non_null(x),
            "_first_y": first_non_null(y),
        }
    )
    d = expr("_value - _first")
    dx = x - col("_first_x")
    dy = y - col("_first_y")
    terms = {"_s1": d, "_s2": d * d, "_s3": d * d * d, "_s4": d * d * d * d}
    terms |= {"_sx": dx, "_sy": dy, "_sxx": dx * dx, "_syy": dy * dy, "_sxy": dx * dy}
    return with_first_values.scan(
        {
            "_n": count("_value"),
            "_pairs": count(x),
            "_sum": total("_value"),
            "_min": least("_value"),
            "_max": greatest("_value"),
            **{name: total(term) for name, term in terms.items()},
        }
    )


def _statistic_from_sums(statistic: str) -> Column:
    check_choice("statistic", statistic, STATISTICS)
    if statistic == "count":
        return col("_n")
    if statistic in ("sum", "min", "max"):
        return col(f"_{statistic}")
    if statistic == "mean":
        return try_divide("_sum", "_n")

    if statistic in ("cov", "corr"):
        xy, xx, yy = (
            expr(f"_s{a}{b} - try_divide(_s{a} * _s{b}, _pairs)")
            for a, b in ("xy", "xx", "yy")
        )
        if statistic == "cov":
            return moments.variance(xy, col("_pairs"))
        return moments.pearson(xy, xx, yy)

    n, s1, s2, s3, s4 = (col(name) for name in ("_n", "_s1", "_s2", "_s3", "_s4"))
    mean = try_divide(s1, n)
    m2 = F.abs(s2 - mean * s1)
    if statistic == "skew":
        m3 = s3 - 3 * mean * s2 + 2 * n * mean**3
        return moments.sample_skewness(try_divide(sqrt(n) * m3, m2**1.5), n)
    if statistic == "kurt":
        m4 = s4 - 4 * mean * s3 + 6 * mean**2 * s2 - 3 * n * mean**4
        return moments.sample_kurtosis(try_divide(n * m4, m2 * m2) - 3, n)
    variance = moments.variance(m2, n)
    return variance if statistic == "var" else sqrt(variance)
