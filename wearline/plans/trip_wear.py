"""Model wear from usage features to estimate it for trips without a wear measurement.

Road type, load, cold, braking and towing have multiplicative effects on wear per kilometre, so the
model is a linear regression on the log wear rate. The log transform also dampens sensor outliers,
and the back-transformed prediction is a median, which keeps the absolute error low. Training
accumulates the normal equations in a single pass.
"""

import sys
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    exp,
    expr,
    greatest,
    isnull,
    least,
    lit,
    ln,
    log1p,
    when,
)

from wearline.functions.missing import finite, fill_null
from wearline.plans.trips import ROAD_TYPES, driven_km, normalize_road_type

# A small ridge penalty keeps the normal equations solvable when a feature is constant.
_RIDGE_PENALTY = 1e-6


@dataclass(frozen=True)
class TripWearModel:
    """A trained wear model, with the fleet's mean wear per km as an evaluation baseline."""

    intercept: float
    effects: dict[str, float]
    baseline_rate: float

    def predicted_wear(self) -> Column:
        """Return the predicted wear for a trip, which is always finite and non-negative."""
        features = _build_features()
        log_rate = sum(
            (features[n] * e for n, e in self.effects.items()), lit(self.intercept)
        )
        return least(
            fill_null(driven_km() * exp(log_rate), 0.0), lit(sys.float_info.max)
        )

    def baseline_wear(self) -> Column:
        """Return the baseline prediction, based on distance only."""
        return driven_km() * self.baseline_rate

    def errors(self, trips: DataFrame) -> DataFrame:
        """Compute the mean absolute error of the ``model`` and ``baseline`` on labelled trips."""
        predictions = {"model": self.predicted_wear(), "baseline": self.baseline_wear()}
        mae_cols = [
            avg(F.abs(pred - finite("wear"))).alias(n)
            for n, pred in predictions.items()
        ]
        return trips.filter(driven_km().isNotNull()).agg(*mae_cols)


def train(trips: DataFrame) -> TripWearModel:
    """Fit the model on trips with a valid distance and a finite wear measurement."""
    labelled_trips = trips.filter(driven_km().isNotNull() & finite("wear").isNotNull())
    log_rate = finite(ln(col("wear") / driven_km()))
    baseline_rate, mean, has_variance = labelled_trips.agg(
        F.sum("wear") / F.sum("distance_km"),
        avg(log_rate),
        F.min(log_rate) < F.max(log_rate),
    ).first()
    if not has_variance:
        return TripWearModel(
            float("-inf") if mean is None else mean, {}, baseline_rate or 0.0
        )

    features = _build_features()
    training_data = labelled_trips.filter(log_rate.isNotNull()).select(
        log_rate.alias("label"),
        array_to_vector(array(*features.values())).alias("features"),
    )
    model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(
        training_data
    )
    coefficients = dict(zip(features, model.coefficients.toArray().tolist()))
    return TripWearModel(model.intercept, coefficients, baseline_rate)


def _build_features() -> dict[str, Column]:
    """Build the feature columns. Null and out-of-range values set a missing-value indicator."""
    tonnes = expr("IF(load_kg BETWEEN 0 AND 50000, load_kg / 1000, NULL)")
    celsius = expr("IF(temp_c BETWEEN -60 AND 60, temp_c, NULL)")
    brakes = expr("IF(harsh_brakes >= 0, harsh_brakes, NULL)")
    brakes_per_km = brakes / greatest(driven_km(), lit(1.0))
    road = normalize_road_type()
    features = {
        **{f"road {name}": road == name for name in ROAD_TYPES},
        "load": log1p(tonnes),
        "load squared": log1p(tonnes) ** 2,
        "no load": tonnes.isNull(),
        **{f"below {t} C": when(celsius < t, (t - celsius) / 10) for t in (-5, 5, 15)},
        "above 25 C": when(celsius > 25, (celsius - 25) / 10),
        "no temperature": celsius.isNull(),
        "braking": log1p(brakes_per_km),
        "light braking": log1p(5 * brakes_per_km),
        "no braking count": brakes.isNull(),
        "towing": col("towing"),
        "no towing flag": isnull("towing"),
    }
    return {
        name: fill_null(value.cast("double"), 0.0) for name, value in features.items()
    }
