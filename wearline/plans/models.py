"""Score all series with models selected by name.

A model maps a series' points to a damage rate per kilometre. It is either a Spark expression or a
user-defined Python function. In both cases, a failure on one series does not affect the others.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, inline, lit, struct, when

from wearline.errors import check_choice
from wearline.functions.curves import fit_line, last_point
from wearline.functions.missing import nan_to_null, fill_null
from wearline.schemas import SERIES_KEY

RateFunction = Callable[[np.ndarray, np.ndarray], float]


class ModelRegistry:
    """A registry of named models. ``mean_rate`` and ``line_slope`` are built in."""

    def __init__(self) -> None:
        self._scorers: dict[str, Callable[[Column], Column]] = {}
        self.register_expression(
            "mean_rate", _mean_rate, "no last point with a positive mileage"
        )
        self.register_expression(
            "line_slope",
            lambda points: fit_line(points)["slope"],
            "under two distinct mileages",
        )

    def names(self) -> list[str]:
        """Return the registered model names."""
        return list(self._scorers)

    def register_expression(
        self, name: str, rate_fn: Callable[[Column], Column], error: str
    ) -> None:
        """Register a Spark expression over the points. Null results are reported as ``error``."""
        self._scorers[name] = lambda points: struct(
            rate_fn(points).alias("rate"), lit(error).alias("error")
        )

    def register(self, name: str, rate_fn: RateFunction) -> None:
        """Register a Python function of mileages and damages. Exceptions are recorded as errors."""
        self._scorers[name] = lambda points: _make_safe_scorer(rate_fn)(
            points["km"], points["damage"]
        )

    def score(
        self, curves: DataFrame, names: Sequence[str], ahead_km: float = 1000.0
    ) -> DataFrame:
        """Return the damage ``ahead_km`` past the last point, or an error, per series and model."""
        for name in names:
            check_choice("model", name, self._scorers)
        results = [
            struct(
                lit(name).alias("algorithm"),
                self._scorers[name](col("points")).alias("of"),
            )
            for name in names
        ]
        rate = nan_to_null("of.rate")
        return curves.select(
            *SERIES_KEY, last_point("points").alias("last"), inline(array(*results))
        ).select(
            *SERIES_KEY,
            "algorithm",
            rate.isNotNull().alias("success"),
            (col("last.damage") + ahead_km * rate).alias("prediction"),
            when(rate.isNull(), fill_null("of.error", "the model gave no rate")).alias(
                "error"
            ),
        )


def _mean_rate(points: Column) -> Column:
    last = last_point(points)
    return when(last["km"] > 0, last["damage"] / last["km"])


def _make_safe_scorer(rate_fn: RateFunction) -> Callable[[Column, Column], Column]:
    result_type = pa.struct([("rate", pa.float64()), ("error", pa.string())])

    def try_score(
        km: np.ndarray, damage: np.ndarray
    ) -> tuple[float | None, str | None]:
        try:
            return float(rate_fn(km, damage)), None
        except Exception as error:
            return None, f"{type(error).__name__}: {error}"

    def to_ndarrays(list_array: pa.Array) -> list[np.ndarray]:
        end_offsets = np.cumsum(list_array.value_lengths().fill_null(0).to_numpy())
        return np.split(list_array.flatten().to_numpy().copy(), end_offsets)[:-1]

    @arrow_udf("rate double, error string")
    def score(mileages: pa.Array, damages: pa.Array) -> pa.Array:
        return pa.array(
            list(map(try_score, to_ndarrays(mileages), to_ndarrays(damages))),
            result_type,
        )

    return score
