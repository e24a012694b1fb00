"""Validation, prediction and scoring of damage series."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from wearline import schemas
from wearline.plans import prognosis, series, validation
from wearline.plans.fleet import FleetSources
from wearline.plans.models import ModelRegistry
from wearline.queries.shared_sql import CURVES_CTES
from wearline.schemas import SERIES_KEY
from wearline.sources.files import next_export_path, read_table


def _read_damage_curves(spark: SparkSession, folder: str) -> DataFrame:
    documents_df = FleetSources.in_folder(folder).documents.load(
        spark, schemas.DOCUMENT_CURVES
    )
    return series.extract_damage_curves(documents_df)


def series_points(spark: SparkSession, folder: str) -> DataFrame:
    """Explode the parallel arrays of each damage document into one row per data point."""
    return series.explode_points(read_table(spark, folder, "component_damages"))


SERIES_POINTS_SQL = f"""
WITH {CURVES_CTES}
SELECT damage_id, damage_type_id, i::INT AS point_no,
       if(isnan(mileages[i + 1]), NULL, mileages[i + 1]) AS mileage,
       if(isnan(lists.damage[i + 1]), NULL, lists.damage[i + 1]) AS damage,
       if(isnan(lists.lower_damage[i + 1]), NULL, lists.lower_damage[i + 1]) AS lower_damage,
       if(isnan(lists.upper_damage[i + 1]), NULL, lists.upper_damage[i + 1]) AS upper_damage
FROM (SELECT *, unnest(range(greatest(len(mileages), len(lists.damage), 0))) AS i FROM curves)
"""


def validate_inputs(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each series against the model's input rules and quarantine invalid series."""
    validated_df = validation.validate_series(
        FleetSources.in_folder(folder).load(spark),
        read_table(spark, folder, "damage_types"),
    )
    results_df = validation.write_validation_results(
        validated_df, next_export_path(spark, output_dir, "series")
    )
    return results_df.select(
        *SERIES_KEY,
        (col("verdict") == "valid").alias("is_valid"),
        array_join("reasons", ",").alias("reasons"),
    )


VALIDATE_INPUTS_SQL = """
WITH typed AS (
    SELECT *, unnest(if(list_count(damages_types) > 0, list_distinct(damages_types), [0])) AS kind,
           list_transform(mileages, lambda x: if(isfinite(x), x, NULL)) AS km
    FROM component_damages),
checked AS (
    SELECT _id AS damage_id, kind AS damage_type_id, concat_ws(',',
        if(NOT regexp_full_match(_id, '[0-9a-f]{24}'), 'bad_id', NULL),
        if(NOT EXISTS (
            FROM component_type_vehicle c JOIN vehicles USING (vehicle_id)
            WHERE c.component_type_vehicle_id = t.component_type_vehicle_id), 'no_vehicle', NULL),
        if(kind NOT IN (SELECT damage_type_id FROM damage_types), 'unknown_type', NULL),
        if(curve IS NULL, 'no_curve', NULL),
        if(coalesce(list_unique(km), 0) < 2, 'too_short', NULL),
        if(len(mileages) <> len(curve), 'length_mismatch', NULL),
        if(len(list_filter(list_concat(mileages, curve),
            lambda x: x IS NULL OR NOT isfinite(x) OR x < 0)) > 0, 'bad_value', NULL),
        if(len(list_filter(range(1, len(km)), lambda i: km[i + 1] < km[i])) > 0,
            'mileage_drop', NULL)) AS reasons
    FROM (SELECT *, damages[kind::VARCHAR].damage AS curve FROM typed) t)
SELECT damage_id, damage_type_id, reasons = '' AS is_valid, reasons FROM checked
"""


def predict_damage(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each series' damage over the next 10,000 km using a linear least-squares fit."""
    return prognosis.predict(_read_damage_curves(spark, folder))


PREDICT_DAMAGE_SQL = f"""
WITH {CURVES_CTES}
SELECT damage_id, damage_type_id, step::INT AS step_no, end_km + 1000 * step AS mileage,
       mean_damage + slope * (mileage - mean_km) AS damage
FROM (SELECT *, unnest(range(11)) AS step FROM lines)
"""


def _median_wear_rate(km: np.ndarray, damage: np.ndarray) -> float:
    is_increasing = np.diff(km) > 0
    if not is_increasing.any():
        raise ValueError("the mileage never rises")
    return np.median(np.diff(damage)[is_increasing] / np.diff(km)[is_increasing])


def score_series(spark: SparkSession, folder: str) -> DataFrame:
    """Score all series with a built-in and a custom model, recording errors instead of raising."""
    registry = ModelRegistry()
    registry.register("median_rate", _median_wear_rate)
    return registry.score(
        _read_damage_curves(spark, folder), ["mean_rate", "median_rate"]
    )


SCORE_SERIES_SQL = f"""
WITH {CURVES_CTES},
steps AS (
    SELECT *, km - lag(km) OVER w AS km_step, damage - lag(damage) OVER w AS damage_step
    FROM points WINDOW w AS (PARTITION BY damage_id, damage_type_id ORDER BY place)),
rates AS (
    SELECT damage_id, damage_type_id, arg_max(damage, place) AS end_damage,
           if(arg_max(km, place) > 0, end_damage / arg_max(km, place), NULL) AS mean_rate,
           median(if(km_step > 0, damage_step / km_step, NULL)) AS median_rate
    FROM curves LEFT JOIN steps USING (damage_id, damage_type_id)
    GROUP BY damage_id, damage_type_id)
SELECT damage_id, damage_type_id, algorithm, rate IS NOT NULL AS success,
       end_damage + 1000 * rate AS prediction, if(rate IS NULL, failure, NULL) AS error
FROM (SELECT *, unnest(['mean_rate', 'median_rate']) AS algorithm,
             unnest([mean_rate, median_rate]) AS rate,
             unnest(['no last point with a positive mileage',
                     'ValueError: the mileage never rises']) AS failure
      FROM rates)
"""


def evaluate_prognoses(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the linear model using the last 20% of each series as a holdout set."""
    return prognosis.evaluate(_read_damage_curves(spark, folder))


EVALUATE_PROGNOSES_SQL = f"""
WITH {CURVES_CTES},
marked AS (SELECT *, point_no > n - (n + 4) // 5 AS held FROM points),
fits AS (
    SELECT damage_id, damage_type_id, count(*)::INT AS train_points,
           regr_slope(damage, km) AS slope, avg(km) AS mean_km, avg(damage) AS mean_damage
    FROM marked WHERE NOT held GROUP BY ALL HAVING min(km) < max(km))
SELECT damage_id, damage_type_id, train_points, count(*)::INT AS test_points,
       avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse, avg(miss) AS bias
FROM (SELECT *, mean_damage + slope * (km - mean_km) - damage AS miss
      FROM marked JOIN fits USING (damage_id, damage_type_id) WHERE held)
GROUP BY ALL
"""


def backtest_refresh_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest thresholds of 500 to 2,000 km, comparing refresh count and prediction error."""
    return prognosis.backtest(_read_damage_curves(spark, folder), [500, 1000, 2000])


BACKTEST_REFRESH_RULE_SQL = f"""
WITH RECURSIVE {CURVES_CTES},
marks AS (
    SELECT damage_id, damage_type_id, unnest([500, 1000, 2000]) AS threshold_km, 0 AS refreshes,
           0::BIGINT AS place, 0::DOUBLE AS km, NULL::DOUBLE AS damage, NULL::DOUBLE AS miss
    FROM curves
    UNION ALL
    SELECT damage_id, damage_type_id, threshold_km, refreshes + 1, p.place, p.km, p.damage,
           m.damage * p.km / nullif(m.km, 0) - p.damage
    FROM marks m JOIN points p USING (damage_id, damage_type_id)
    WHERE p.place > m.place AND p.km - m.km > threshold_km
    QUALIFY row_number() OVER (
        PARTITION BY damage_id, damage_type_id, threshold_km ORDER BY p.place) = 1)
SELECT damage_id, damage_type_id, threshold_km, max(refreshes) AS refresh_count,
       max(km) AS final_mark_km, avg(abs(miss)) AS mae
FROM marks GROUP BY ALL
"""
