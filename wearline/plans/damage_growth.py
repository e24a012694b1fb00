"""Fit a fleet-wide model of damage growth over distance.

Damage follows a power law in mileage, with an exponent that depends on the damage type: creep
accelerates, while corrosion slows down. A dozen points are too few to estimate an exponent, so it
is fitted per damage type across all series, and each series supplies only its own scale factor.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    expr,
    greatest,
    ifnull,
    lit,
    ln,
    percentile_approx,
    struct,
    transform,
)

from wearline.functions.curves import fit_line, evaluate_line
from wearline.functions.missing import finite, is_finite, fill_null
from wearline.operators.skew import lookup_join
from wearline.plans.prognosis import with_linear_fit
from wearline.schemas import SERIES_KEY
from wearline.session import materialize

# Weight of the linear-growth prior, as a number of series. Regularizes rare damage types.
_PRIOR_SERIES = 2


def train(curves: DataFrame) -> DataFrame:
    """Per series with two distinct mileages: its ``line``, ``farthest`` point and ``exponent``."""
    series = materialize(
        with_linear_fit(curves).select(
            *SERIES_KEY,
            "line",
            array_max("points").alias("farthest"),
            finite(fit_line(_log_transform_points(col("points")))["slope"]).alias(
                "own_exponent"
            ),
        )
    )
    # The median is robust to outliers caused by stuck or reset odometers.
    median = percentile_approx("own_exponent", 0.5)
    count = F.count("own_exponent")
    exponent = (fill_null(median, 1.0) * count + _PRIOR_SERIES) / (
        count + _PRIOR_SERIES
    )
    type_exponents = series.groupBy("damage_type_id").agg(exponent.alias("exponent"))
    return lookup_join(
        series.drop("own_exponent"), type_exponents, ["damage_type_id"], "inner"
    )


def extrapolate(model: DataFrame, df: DataFrame) -> DataFrame:
    """Return rows beyond the fitted mileage range with ``predicted_damage`` and ``line_damage``."""
    km = col("mileage")
    linear_estimate = evaluate_line("line", km)
    power_law_estimate = expr(
        "IF(farthest.km > 0, farthest.damage * pow(mileage / farthest.km, exponent), NULL)"
    )
    predicted = greatest(
        ifnull(finite(power_law_estimate), finite(linear_estimate)), lit(0.0)
    )
    return (
        lookup_join(df.filter(is_finite(km)), model, SERIES_KEY, "inner")
        .filter(km > col("farthest.km"))
        .select(
            *df.columns,
            linear_estimate.alias("line_damage"),
            predicted.alias("predicted_damage"),
        )
    )


def errors(predictions: DataFrame, actual_column: str) -> DataFrame:
    """Compute the median absolute errors of ``model`` and ``line`` against ``actual_column``."""
    estimates = {"model": "predicted_damage", "line": "line_damage"}
    median_errors = [
        percentile_approx(F.abs(col(column) - col(actual_column)), 0.5).alias(name)
        for name, column in estimates.items()
    ]
    return predictions.agg(*median_errors)


def _log_transform_points(points: Column) -> Column:
    positive = F.filter(points, lambda point: (point["km"] > 0) & (point["damage"] > 0))
    return transform(
        positive,
        lambda point: struct(*[ln(point[n]).alias(n) for n in ("km", "damage")]),
    )
