"""Linear damage prognosis: damage grows in proportion to distance (Miner, 1945).

The functions take the output of ``series.extract_damage_curves`` and work row by row, without a
shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_size,
    ceil,
    col,
    explode,
    ifnull,
    lit,
    sequence,
    sqrt,
    struct,
    transform,
    when,
)

from wearline.functions.curves import fit_line, last_point, evaluate_line
from wearline.functions.missing import ColumnOrName, as_column
from wearline.schemas import SERIES_KEY

STEP_KM = 1000.0
STEP_COUNT = 10


def with_linear_fit(curves: DataFrame, points: ColumnOrName = "points") -> DataFrame:
    """Keep the series with two distinct mileages and add their least-squares ``line``."""
    # A filter would be pushed below the projection and fit every line twice.
    return curves.withColumn("line", explode(array_compact(array(fit_line(points)))))


def project_curve(
    line: ColumnOrName,
    from_km: ColumnOrName,
    step_km: float = STEP_KM,
    steps: int = STEP_COUNT,
) -> Column:
    """Extrapolate a line from ``from_km`` into a prognosis's ``mileage`` and ``damage`` arrays."""
    mileages = array(
        *[as_column(from_km) + step * step_km for step in range(steps + 1)]
    )
    damage = transform(mileages, lambda km: evaluate_line(line, km))
    return struct(mileages.alias("mileage"), damage.alias("damage"))


def predict(
    curves: DataFrame, step_km: float = STEP_KM, steps: int = STEP_COUNT
) -> DataFrame:
    """Predict damage at each series' last mileage (``step_no`` 0) and at fixed steps after it."""
    mileage = col("from_km") + col("step_no") * step_km
    return (
        with_linear_fit(curves)
        .select(*SERIES_KEY, "line", last_point("points")["km"].alias("from_km"))
        .withColumn("step_no", explode(sequence(lit(0), lit(steps))))
        .select(
            *SERIES_KEY,
            "step_no",
            mileage.alias("mileage"),
            evaluate_line("line", mileage).alias("damage"),
        )
    )


def evaluate(curves: DataFrame, holdout_divisor: int = 5) -> DataFrame:
    """Hold out each series' last points, fit the rest and return ``mae``, ``rmse`` and ``bias``."""
    size = array_size("points")
    test_size = ceil(size / holdout_divisor).cast("int")
    split = curves.withColumns(
        {"train_points": size - test_size, "test_points": test_size}
    )
    errors = transform(
        F.slice("points", col("train_points") + 1, "test_points"),
        lambda point: evaluate_line("line", point["km"]) - point["damage"],
    )

    def mean_error(error_fn) -> Column:
        total = aggregate("errors", lit(0.0), lambda acc, error: acc + error_fn(error))
        return total / col("test_points")

    return (
        with_linear_fit(split, F.slice("points", 1, "train_points"))
        .withColumn("errors", errors)
        .select(
            *SERIES_KEY,
            "train_points",
            "test_points",
            mean_error(F.abs).alias("mae"),
            sqrt(mean_error(lambda error: error * error)).alias("rmse"),
            mean_error(lambda error: error).alias("bias"),
        )
    )


def backtest(curves: DataFrame, thresholds_km: Sequence[int]) -> DataFrame:
    """Backtest the distance-based refresh rule on each series, for each threshold.

    Returns the ``refresh_count``, the mileage of the last refresh (``final_mark_km``) and the
    ``mae`` of scaling each refresh's damage up to the mileage of the next. The ``mae`` measures the
    accuracy lost by refreshing less often.
    """

    def make_state(
        count: Column, km: Column, damage: Column, error_sum: Column
    ) -> Column:
        fields = {"count": count, "km": km, "damage": damage, "errors": error_sum}
        return struct(*[value.alias(name) for name, value in fields.items()])

    def update_state(acc: Column, point: Column) -> Column:
        abs_error = F.abs(acc["damage"] * point["km"] / acc["km"] - point["damage"])
        error_sum = acc["errors"] + when(acc["count"] > 0, abs_error).otherwise(0.0)
        refreshed = make_state(
            acc["count"] + 1, point["km"], point["damage"], error_sum
        )
        return when(point["km"] - acc["km"] > col("threshold_km"), refreshed).otherwise(
            acc
        )

    initial = make_state(lit(0), *[lit(0.0)] * 3)
    return (
        curves.withColumn("threshold_km", explode(lit(list(thresholds_km))))
        .withColumn("mark", ifnull(aggregate("points", initial, update_state), initial))
        .selectExpr(
            *SERIES_KEY,
            "threshold_km",
            "mark.count AS refresh_count",
            "mark.km AS final_mark_km",
            "IF(mark.count > 1, mark.errors / (mark.count - 1), NULL) AS mae",
        )
    )
