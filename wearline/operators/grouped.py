"""Operators that combine rows or value counts with group-level aggregates."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from wearline.functions.missing import column_without_nan
from wearline.operators import aggregates
from wearline.operators.blocks import Blocks, ScanFrame, greatest, total
from wearline.operators.ranking import rank
from wearline.operators.skew import lookup_join
from wearline.operators.sort_keys import descending
from wearline.session import materialize


def group_by(
    df: DataFrame, keys: Sequence[str], drop_missing: bool = True
) -> GroupedData:
    """Group by ``keys``, dropping rows with a missing key by default."""
    return (df.dropna(subset=list(keys)) if drop_missing else df).groupBy(*keys)


def with_group_statistics(
    df: DataFrame, keys: Sequence[str], statistics: Mapping[str, Column]
) -> DataFrame:
    """Join each group's aggregates back onto its rows."""
    group_stats = df.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in statistics.items()]
    )
    return lookup_join(df, group_stats, keys, "inner")


def filter_groups(df: DataFrame, keys: Sequence[str], condition: Column) -> DataFrame:
    """Keep all rows of the groups that satisfy an aggregate condition."""
    matching_groups = (
        df.groupBy(*keys).agg(condition.alias("_passes")).filter("_passes")
    )
    return lookup_join(df, matching_groups, keys, "left_semi")


def compute_dispersion(
    df: DataFrame, keys: Sequence[str], column: str, prefix: str = ""
) -> DataFrame:
    """Compute ``count``, ``var``, ``std``, ``sem``, ``mad``, ``skew`` and ``kurt`` per group.

    ``mad`` is the mean absolute deviation from the mean; the others are sample statistics.
    """
    values = df.select(*keys, column_without_nan(df, column).alias("_value"))
    statistics = {
        "count": count("_value"),
        "var": aggregates.variance("_value"),
        "std": aggregates.std("_value"),
        "sem": aggregates.standard_error("_value"),
        "mad": F.expr("avg(abs(_value - _mean))"),
        "skew": aggregates.skewness("_value"),
        "kurt": aggregates.kurtosis("_value"),
    }
    return (
        with_group_statistics(values, keys, {"_mean": avg("_value")})
        .groupBy(*keys)
        .agg(*[expr.alias(prefix + name) for name, expr in statistics.items()])
    )


def value_counts(
    df: DataFrame, keys: Sequence[str], column: str, drop_missing: bool = True
) -> DataFrame:
    """Return each value's ``row_count``, ``share`` and ``frequency_rank`` within its group."""
    counts = _count_values(df, keys, column, drop_missing)
    with_totals = Blocks.of(counts, keys, [column]).scan(
        {"_total": total("row_count", ScanFrame.ALL)}
    )
    shares = with_totals.result(counts, {"share": F.expr("row_count / _total")})
    by_count = descending("row_count")
    return rank(
        materialize(shares), keys, by_count, [column], {"frequency_rank": "min"}
    )


def compute_modes(
    df: DataFrame, keys: Sequence[str], column: str, drop_missing: bool = True
) -> DataFrame:
    """Return each group's most frequent values, including ties, with their ``row_count``."""
    counts = _count_values(df, keys, column, drop_missing)
    with_max = Blocks.of(counts, keys, [column]).scan(
        {"_most": greatest("row_count", ScanFrame.ALL)}
    )
    return with_max.rows.filter("row_count = _most").select(*counts.columns)


def _count_values(
    df: DataFrame, keys: Sequence[str], column: str, drop_missing: bool
) -> DataFrame:
    values = df.select(*keys, column_without_nan(df, column).alias(column))
    grouped = group_by(values, [*keys, column], drop_missing)
    return materialize(grouped.agg(count("*").alias("row_count")))
