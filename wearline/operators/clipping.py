"""Sigma clipping: iterative outlier removal until convergence."""

from functools import reduce
from math import inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    nanvl,
)

from wearline.functions.missing import is_finite
from wearline.operators import aggregates
from wearline.operators.skew import lookup_join
from wearline.session import materialize

# Broadcast the bounds for up to this many groups; above it, fall back to a lookup join.
MAX_BROADCAST_GROUPS = 100_000


def sigma_clip(df: DataFrame, key: str, column: str, sigmas: float = 3.0) -> DataFrame:
    """Iteratively remove values more than ``sigmas`` standard deviations from their group's mean.

    Returns ``row_count``, ``kept_count``, ``pass_count`` (passes that removed values) and the
    ``mean`` and ``std`` of the retained values. These always form a contiguous range, so each pass
    is a single aggregation and only two bounds per unconverged group carry over to the next.
    """
    valid_df = df.filter(is_finite(column) & isnotnull(key))
    values_df = materialize(
        valid_df.select(key, col(column).cast("double").alias("_value"))
    )
    bounded_df = values_df.withColumns({"_low": lit(-inf), "_high": lit(inf)})
    converged_dfs = []
    while True:
        stats_df = materialize(_run_clipping_pass(bounded_df, key, sigmas))
        converged_dfs.append(
            stats_df.filter("NOT _loses").withColumn(
                "pass_count", lit(len(converged_dfs))
            )
        )
        bounds_df = stats_df.filter("_loses").select(key, "_low", "_high")
        if not (unconverged_count := bounds_df.count()):
            break
        if unconverged_count <= MAX_BROADCAST_GROUPS:
            bounded_df = values_df.join(broadcast(bounds_df), key)
        else:
            bounded_df = lookup_join(values_df, bounds_df, [key], "inner")
    output_cols = ("row_count", "kept_count", "pass_count", "mean", "std")
    return reduce(DataFrame.union, converged_dfs).select(key, *output_cols)


def _run_clipping_pass(bounded_df: DataFrame, key: str, sigmas: float) -> DataFrame:
    """Compute each group's in-bounds statistics, its next bounds and whether outliers remain."""
    inlier = expr("IF(_value BETWEEN _low AND _high, _value, NULL)")
    mean, std = avg(inlier), aggregates.std(inlier)
    lower = nanvl(mean - sigmas * std, lit(-inf))
    upper = mean + sigmas * std
    has_outliers = (F.min(inlier) < F.max(inlier)) & (
        (F.min(inlier) < lower) | (F.max(inlier) > upper)
    )
    return bounded_df.groupBy(key).agg(
        count("*").alias("row_count"),
        count(inlier).alias("kept_count"),
        mean.alias("mean"),
        std.alias("std"),
        greatest(F.min(inlier), lower).alias("_low"),
        least(F.max(inlier), upper).alias("_high"),
        has_outliers.eqNullSafe(True).alias("_loses"),
    )
