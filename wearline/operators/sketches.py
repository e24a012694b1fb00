"""Approximate aggregations using mergeable sketches, avoiding the shuffle cost of exact results."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    date_add,
    explode,
    inline,
    lit,
    percentile_approx,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from wearline.functions.missing import column_without_nan

# A theta sketch retains the 2**14 smallest hashes. It is exact up to that many distinct values and
# has a 0.8% standard error beyond that. Unlike HyperLogLog, it does not depend on row order.
_SKETCH_BITS = 14


def approximate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    fractions: Sequence[float],
    rank_error: float = 0.001,
) -> DataFrame:
    """Return ``value_count`` and a quantile ``estimate`` per group and ``fraction``.

    The estimate is always an input value, and its rank is off by at most ``rank_error`` times the
    count (Greenwald-Khanna algorithm).
    """
    estimates = percentile_approx(column, list(fractions), math.ceil(1 / rank_error))
    return (
        df.filter(column_without_nan(df, column).isNotNull())
        .groupBy(*keys)
        .agg(count("*").alias("value_count"), estimates.alias("_estimates"))
        .select(
            *keys,
            "value_count",
            inline(arrays_zip(lit(list(fractions)), "_estimates")).alias(
                "fraction", "estimate"
            ),
        )
    )


def trailing_distinct(
    df: DataFrame, date_column: str, column: str, days: int
) -> DataFrame:
    """Return ``row_count`` and approximate distinct counts of ``column`` for each date in the data.

    ``day_distinct`` covers that date; ``trailing_distinct`` covers the ``days`` days ending on it.
    The input is scanned once, and only the daily sketches are replicated across windows.
    """
    daily_df = df.groupBy(date_column).agg(
        count("*").alias("_rows"),
        theta_sketch_agg(column, _SKETCH_BITS).alias("_sketch"),
    )
    is_same_day = col("_age") == 0

    def estimate_distinct(sketch):
        return theta_sketch_estimate(theta_union_agg(sketch, _SKETCH_BITS))

    return (
        daily_df.withColumn("_age", explode(sequence(lit(0), lit(days - 1))))
        .groupBy(date_add(date_column, "_age").alias(date_column))
        .agg(
            F.sum(when(is_same_day, col("_rows"))).alias("row_count"),
            estimate_distinct(when(is_same_day, col("_sketch"))).alias("day_distinct"),
            estimate_distinct("_sketch").alias("trailing_distinct"),
        )
        .filter("row_count IS NOT NULL")
    )
