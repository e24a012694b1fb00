"""Wear reports and models trained on fleet data."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wearline.functions.missing import finite
from wearline.functions.times import time_literal
from wearline.operators.clipping import sigma_clip
from wearline.operators.survival import estimate_survival_curves
from wearline.plans import damage_growth, reports, trip_wear
from wearline.plans.fleet import FleetSources
from wearline.plans.lifetimes import compute_component_lifetimes
from wearline.plans.series import extract_damage_curves
from wearline.plans.trips import driven_km, normalize_road_type
from wearline.queries.shared_sql import (
    CURVES_CTES,
    CLEAN_TRIPS_SUBQUERY,
    PARSED_PROGNOSIS_TIME,
)
from wearline.schemas import SERIES_KEY
from wearline.session import materialize, new_work_path
from wearline.sources.files import read_table
from wearline.sources.stored import StoredTable

log = logging.getLogger(__name__)


def remaining_life(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each vehicle's first component to wear out and its remaining life in kilometres."""
    fleet = FleetSources.in_folder(folder).load(spark)
    return reports.remaining_life(
        fleet, read_table(spark, folder, "damage_types")
    ).select(
        "vehicle_id",
        "series_count",
        "component_type_vehicle_id",
        *SERIES_KEY,
        "km_left",
    )


REMAINING_LIFE_SQL = f"""
WITH {CURVES_CTES}
SELECT vehicle_id, count(*) OVER (PARTITION BY vehicle_id) AS series_count,
       component_type_vehicle_id, damage_id, damage_type_id,
       greatest((damage_limit - end_damage) / slope, 0) AS km_left
FROM lines
JOIN damage_types USING (damage_type_id)
JOIN component_type_vehicle USING (component_type_vehicle_id)
JOIN vehicles USING (vehicle_id)
WHERE isfinite(damage_limit) AND slope > 1e-12
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY km_left, damage_id, damage_type_id) = 1
"""


def prognosis_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compare stored prognoses with subsequent damage readings, by damage type and month."""
    return reports.prognosis_accuracy(
        read_table(spark, folder, "damage_readings"),
        read_table(spark, folder, "prognosis_history"),
    )


PROGNOSIS_ACCURACY_SQL = f"""
WITH prognoses AS (SELECT *, {PARSED_PROGNOSIS_TIME} AS made_at FROM prognosis_history),
paired AS (
    SELECT r.*, results.mileage AS x, results.damage AS y
    FROM damage_readings r LEFT JOIN prognoses p
      ON r.damage_id = p.damage_id AND r.damage_type_id = p.damage_type_id AND made_at <= read_at
    WHERE isfinite(mileage) AND isfinite(damage)
    QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY made_at DESC, _id DESC) = 1),
placed AS (
    SELECT *, list_filter(range(1, len(x)), lambda i: isfinite(x[i] + x[i + 1] + y[i] + y[i + 1])
        AND x[i] < x[i + 1] AND mileage BETWEEN x[i] AND x[i + 1])[1] AS j
    FROM paired)
SELECT damage_type_id, date_trunc('month', read_at)::DATE AS month_start, count(*) AS reading_count,
       count(miss) AS scored_count, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
       avg(miss) AS bias
FROM (SELECT *, y[j] + (y[j + 1] - y[j]) * (mileage - x[j]) / (x[j + 1] - x[j]) - damage AS miss
      FROM placed)
GROUP BY ALL
"""


def peer_wear_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Flag components that wear much faster than others of the same component and damage type."""
    fleet = FleetSources.in_folder(folder).load(spark)
    comparison_df = reports.find_peer_outliers(fleet.documents, fleet.components)
    return comparison_df.select(*SERIES_KEY, *comparison_df.drop(*SERIES_KEY).columns)


PEER_WEAR_OUTLIERS_SQL = f"""
WITH {CURVES_CTES}
SELECT damage_id, damage_type_id, component_type_id, damage / km AS wear_rate,
       count(*) OVER peers AS peer_count, median(wear_rate) OVER peers AS peer_median,
       2.5 * quantile_cont(wear_rate, 0.75) OVER peers
           - 1.5 * quantile_cont(wear_rate, 0.25) OVER peers AS upper_fence,
       wear_rate - upper_fence > 1e-15 AS is_outlier
FROM points JOIN component_type_vehicle USING (component_type_vehicle_id)
WHERE point_no = n AND km > 0 AND component_type_id IS NOT NULL
WINDOW peers AS (PARTITION BY component_type_id, damage_type_id)
"""


def wear_between_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each vehicle's distance and wear between consecutive service visits."""
    return reports.wear_between_visits(
        read_table(spark, folder, "trips"), read_table(spark, folder, "service_visits")
    )


WEAR_BETWEEN_VISITS_SQL = f"""
WITH kept AS (
    FROM {CLEAN_TRIPS_SUBQUERY} QUALIFY row_number() OVER (
        PARTITION BY vehicle_id, started_at, ended_at ORDER BY received_at DESC, trip_id DESC) = 1),
closings AS (
    SELECT vehicle_id, closed_at, max(visit_id) AS visit_id
    FROM service_visits WHERE closed_at IS NOT NULL GROUP BY ALL)
SELECT t.vehicle_id, visit_id, count(*) AS trip_count, min(started_at) AS first_start,
       max(started_at) AS last_start, coalesce(sum(km) FILTER (km > 0), 0) AS km_sum,
       sum(gauged) FILTER (km > 0) / sum(km) FILTER (km > 0 AND gauged IS NOT NULL) AS wear_per_km
FROM kept t ASOF LEFT JOIN closings c ON t.vehicle_id = c.vehicle_id AND started_at >= closed_at
GROUP BY ALL
"""


def clipped_wear_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean wear per km by road type, removing outliers with iterative sigma clipping."""
    rates_df = read_table(spark, folder, "trips").select(
        normalize_road_type().alias("road"),
        (finite("wear") / driven_km()).alias("rate"),
    )
    return sigma_clip(rates_df, "road", "rate").toDF(
        "road", "trip_count", "kept_count", "round_count", "mean_rate", "std_rate"
    )


CLIPPED_WEAR_RATE_SQL = f"""
WITH RECURSIVE passes AS (
    SELECT lower(trim(road, ' ')) AS label, count(*) AS used, 0 AS n, list(gauged / km) AS rates
    FROM {CLEAN_TRIPS_SUBQUERY}
    WHERE gauged IS NOT NULL AND km > 0
      AND label IN ('urban', 'rural', 'highway', 'gravel', 'offroad')
    GROUP BY label
    UNION ALL
    SELECT label, used, n + 1, list_filter(rates, lambda x: abs(x - mean) <= 3 * spread) AS kept
    FROM (SELECT *, list_avg(rates) AS mean, list_stddev_samp(rates) AS spread FROM passes)
    WHERE len(rates) > 1 AND len(kept) < len(rates))
SELECT label AS road, used AS trip_count, len(rates) AS kept_count, n AS round_count,
       list_avg(rates) AS mean_rate, list_stddev_samp(rates) AS std_rate
FROM passes QUALIFY n = max(n) OVER (PARTITION BY label)
"""


def _log_model_errors(
    errors_df: DataFrame, output_dir: str | None, table_name: str
) -> None:
    """Log a model's holdout error metrics and append them to its training history table."""
    spark = errors_df.sparkSession
    table = StoredTable(
        spark,
        f"{output_dir or new_work_path(spark, 'learning')}/{table_name}",
        errors_df.schema,
    )
    log.info("Held-out %s: %s", table_name, table.append(errors_df).first().asDict())


def component_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate a Kaplan-Meier survival curve over mileage for each component type."""
    table_names = ("component_type_vehicle", "damage_readings", "damage_types")
    components_df, readings_df, damage_types_df = (
        read_table(spark, folder, name) for name in table_names
    )
    documents_df = FleetSources.in_folder(folder).load(spark).documents
    lifetimes_df = compute_component_lifetimes(
        components_df, documents_df, readings_df, damage_types_df
    )
    survival_df = estimate_survival_curves(
        lifetimes_df, ["component_type_id"], "end_km", "is_worn_out"
    )
    return survival_df.withColumnRenamed("failed", "worn_out")


COMPONENT_SURVIVAL_SQL = f"""
WITH {CURVES_CTES},
measured AS (
    SELECT component_type_vehicle_id, damage_type_id, km, damage FROM points
    UNION ALL
    SELECT component_type_vehicle_id, damage_type_id, mileage, damage
    FROM curves JOIN damage_readings USING (damage_id, damage_type_id)),
ends AS (
    SELECT component_type_id, min(km) FILTER (damage >= damage_limit) AS worn_km,
           coalesce(worn_km, max(km)) AS end_km
    FROM measured JOIN damage_types USING (damage_type_id)
    JOIN component_type_vehicle USING (component_type_vehicle_id)
    WHERE isfinite(km) AND km > 0 AND isfinite(damage) AND isfinite(damage_limit)
      AND component_type_id IS NOT NULL
    GROUP BY component_type_vehicle_id, component_type_id),
counted AS (
    SELECT component_type_id, end_km,
           sum(count(*)) OVER (PARTITION BY component_type_id ORDER BY end_km DESC)::BIGINT
               AS at_risk,
           count(worn_km) AS worn_out, count(*) - count(worn_km) AS censored
    FROM ends GROUP BY component_type_id, end_km)
SELECT *, product(1 - worn_out / at_risk) OVER (PARTITION BY component_type_id ORDER BY end_km)
    AS survival
FROM counted
"""


def learn_trip_wear(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    split_date: date | str = "2024-03-01",
) -> DataFrame:
    """Train a wear model on trips before ``split_date`` and score trips on or after it.

    Appends mean absolute errors for the model and a distance-only baseline to ``trip_wear_errors``.
    """
    trips_df = read_table(spark, folder, "trips").filter(driven_km().isNotNull())
    is_holdout = col("started_at") >= time_literal(split_date)
    model = trip_wear.train(trips_df.filter(~is_holdout))
    holdout_df = trips_df.filter(is_holdout)
    _log_model_errors(model.errors(holdout_df), output_dir, "trip_wear_errors")
    return holdout_df.select(
        "trip_id",
        finite("wear").alias("actual_wear"),
        model.predicted_wear().alias("predicted_wear"),
    )


def learn_damage_curves(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Train a damage growth model on all historical curves and predict subsequent readings.

    Appends median absolute errors for the model and a per-series linear fit to ``damage_errors``.
    """
    documents_df = FleetSources.in_folder(folder).load(spark).documents
    readings_df = read_table(spark, folder, "damage_readings").select(
        "reading_id", *SERIES_KEY, "mileage", finite("damage").alias("actual_damage")
    )
    model = damage_growth.train(extract_damage_curves(documents_df))
    predictions_df = materialize(
        damage_growth.extrapolate(model, readings_df).drop("mileage").distinct()
    )
    _log_model_errors(
        damage_growth.errors(predictions_df, "actual_damage"),
        output_dir,
        "damage_errors",
    )
    return predictions_df
