"""Sample statistics derived from population moments, and standard prediction error metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, sqrt, when


def variance(sum_squares: Column, count: Column, ddof: int = 1) -> Column:
    """Divide the sum of squared deviations by ``count - ddof``; null if ``count <= ddof``."""
    return when(count > ddof, sum_squares / (count - ddof))


def sample_skewness(pop_skewness: Column, count: Column) -> Column:
    """Compute bias-corrected skewness (G1) from Spark's ``skewness``; null if count < 3."""
    n = count.cast("double")
    return when(n > 2, pop_skewness * sqrt(n * (n - 1)) / (n - 2))


def sample_kurtosis(pop_kurtosis: Column, count: Column) -> Column:
    """Compute bias-corrected excess kurtosis (G2) from Spark's ``kurtosis``; null if count < 4."""
    n = count.cast("double")
    return when(n > 3, ((n + 1) * pop_kurtosis + 6) * (n - 1) / ((n - 2) * (n - 3)))


def pearson(sum_xy: Column, sum_xx: Column, sum_yy: Column) -> Column:
    """Compute Pearson correlation from centered sums or moments; null if x or y is constant."""
    return when((sum_xx > 0) & (sum_yy > 0), sum_xy / sqrt(sum_xx * sum_yy))


def error_measures(error: Column) -> list[Column]:
    """Return the ``mae``, ``rmse`` and ``bias`` aggregates over non-null prediction errors."""
    return [
        avg(F.abs(error)).alias("mae"),
        sqrt(avg(error * error)).alias("rmse"),
        avg(error).alias("bias"),
    ]
