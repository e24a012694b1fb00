"""Data quality monitoring: validation rules, field profiling, drift and baselines."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    col,
    count,
    inline,
    to_date,
    trunc,
    try_divide,
)

from wearline.functions.missing import finite
from wearline.operators import aggregates, binning, reshape
from wearline.operators.census import profile_fields
from wearline.operators.quantiles import Quantile
from wearline.operators.rules import (
    Choice,
    Length,
    Pattern,
    Range,
    Required,
    split_by_rules,
)
from wearline.operators.time_windows import add_time_window_statistics
from wearline.plans.trips import VEHICLE_KEY, driven_km
from wearline.queries.shared_sql import CLEAN_TRIPS_SUBQUERY
from wearline.sources.files import next_export_path, read_table

log = logging.getLogger(__name__)

_VALIDATION_RULES = {
    "vehicles": {
        "user_id": [Required()],
        "plate": [Required(), Length(9, 11), Pattern("[A-Z]{3}-[A-Z]{2}-[0-9]+")],
        "powertrain": [Choice(["diesel", "petrol", "electric", "hybrid"])],
    },
    "trips": {
        "ended_at": [Required()],
        "distance_km": [Range(0, 500, include_low=False)],
        "temp_c": [Range(-40, 60)],
    },
    "component_damages": {"mileages": [Required(), Length(2)]},
}

_DRIFT_BINS = {
    "distance_km": [0, 10, 50, 200, 500],
    "temp_c": [-20, 0, 10, 20, 40],
    "load_kg": 5,
}


def check_declared_rules(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Validate tables against per-field rules, export the valid rows and return the violations."""

    def validate_table(name: str) -> DataFrame:
        df = read_table(spark, folder, name)
        export_path = next_export_path(spark, out, name)
        rejected_df = split_by_rules(df, _VALIDATION_RULES[name], export_path).rejected
        record_id = rejected_df[0].cast("string").alias("record_id")
        return rejected_df.select(record_id, inline("violations"))

    return reshape.concat(
        {name: validate_table(name) for name in _VALIDATION_RULES}, "origin"
    )


CHECK_DECLARED_RULES_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS origin, #1::VARCHAR AS record_id, '{field_name}' AS field_name,
        '{rule}' AS rule, '{field_name} must {requirement}' AS message FROM {table} WHERE NOT ({predicate})"""
    for table, field_name, rule, requirement, predicate in [
        ("vehicles", "user_id", "required", "be given", "user_id IS NOT NULL"),
        ("vehicles", "plate", "required", "be given", "plate IS NOT NULL"),
        (
            "vehicles",
            "plate",
            "length",
            "be at least 9 and at most 11 long",
            "length(plate) BETWEEN 9 AND 11",
        ),
        (
            "vehicles",
            "plate",
            "pattern",
            "match [A-Z]{3}-[A-Z]{2}-[0-9]+",
            "regexp_matches(plate, '^[A-Z]{3}-[A-Z]{2}-[0-9]')",
        ),
        (
            "vehicles",
            "powertrain",
            "choice",
            "be one of diesel, petrol, electric, hybrid",
            "powertrain IN ('diesel', 'petrol', 'electric', 'hybrid')",
        ),
        ("trips", "ended_at", "required", "be given", "ended_at IS NOT NULL"),
        (
            "trips",
            "distance_km",
            "range",
            "be above 0 and at most 500",
            "isfinite(distance_km) AND distance_km > 0 AND distance_km <= 500",
        ),
        (
            "trips",
            "temp_c",
            "range",
            "be at least -40 and at most 60",
            "isfinite(temp_c) AND temp_c BETWEEN -40 AND 60",
        ),
        (
            "component_damages",
            "mileages",
            "required",
            "be given",
            "mileages IS NOT NULL",
        ),
        (
            "component_damages",
            "mileages",
            "length",
            "be at least 2 long",
            "len(mileages) >= 2",
        ),
    ]
)


def export_field_census(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the field names, frequencies and types in a schemaless JSON export."""
    profile = profile_fields(
        read_table(spark, folder, "damage_exports"), "line_id", "body"
    )
    log.info(
        "%d lines hold no complete JSON object and were not used", profile.unused_rows
    )
    return profile.fields.toDF(
        *[name.replace("row", "line") for name in profile.fields.columns]
    )


def wear_baseline(spark: SparkSession, folder: str, days: float = 30) -> DataFrame:
    """Compute per-vehicle rolling wear statistics over ``days`` and score trips against them."""
    trips = read_table(spark, folder, "trips").select(
        "trip_id",
        *VEHICLE_KEY,
        "started_at",
        *[finite(c).alias(c) for c in ("wear", "distance_km")],
    )
    statistics = {
        "wear_count": "count",
        "wear_median": Quantile(0.5),
        "wear_p90": Quantile(0.9),
        **{f"wear_{name}": name for name in ("var", "std", "skew", "kurt")},
        "km_cov": "cov",
    }
    window_size = timedelta(days)
    baseline_df = add_time_window_statistics(
        trips,
        VEHICLE_KEY,
        "started_at",
        ["trip_id"],
        "wear",
        window_size,
        statistics,
        other="distance_km",
    )
    score = try_divide(col("wear") - col("wear_median"), "wear_std")
    return baseline_df.select(
        "trip_id", "vehicle_id", *statistics, score.alias("wear_score")
    )


WEAR_BASELINE_SQL = f"""
WITH pairs AS (
    SELECT t.trip_id, vehicle_id, t.gauged AS own, w.gauged, w.km,
           w.gauged - avg(w.gauged) OVER (PARTITION BY t.trip_id) AS centred
    FROM {CLEAN_TRIPS_SUBQUERY} t JOIN {CLEAN_TRIPS_SUBQUERY} w USING (vehicle_id)
    WHERE (w.started_at, w.trip_id) <= (t.started_at, t.trip_id)
      AND w.started_at > t.started_at - INTERVAL 720 HOUR)
SELECT trip_id, vehicle_id, count(gauged) AS wear_count, quantile_cont(gauged, 0.5) AS wear_median,
       quantile_cont(gauged, 0.9) AS wear_p90, var_samp(gauged) AS wear_var,
       sqrt(wear_var) AS wear_std, if(wear_var > 0, skewness(centred), NULL) AS wear_skew,
       if(wear_var > 0, kurtosis(centred), NULL) AS wear_kurt, covar_samp(gauged, km) AS km_cov,
       (own - wear_median) / nullif(wear_std, 0) AS wear_score
FROM pairs GROUP BY trip_id, vehicle_id, own
"""


def monthly_drift(
    spark: SparkSession, folder: str, bins: dict | None = None
) -> DataFrame:
    """Measure drift between monthly and overall distributions of distance, temperature and load.

    ``bins`` maps each measurement to its bin edges or a number of equal-width bins.
    """
    trips = read_table(spark, folder, "trips")
    trips_with_month = trips.withColumn(
        "month_start", trunc(to_date("started_at"), "month")
    )
    counts_df = binning.bin_counts(
        trips_with_month, ["month_start"], bins or _DRIFT_BINS
    )
    bin_window = Window.partitionBy("column", "bin_no")
    overall_share = F.sum("row_count").over(bin_window) / F.sum("group_rows").over(
        bin_window
    )
    shares_df = counts_df.select(
        col("column").alias("measurement"),
        "month_start",
        "bin_no",
        col("row_count").alias("trip_count"),
        col("share").alias("month_share"),
        overall_share.alias("overall_share"),
    )
    drift = F.sum(F.abs(col("month_share") - col("overall_share")))
    return shares_df.withColumn(
        "drift", drift.over(Window.partitionBy("measurement", "month_start"))
    )


MONTHLY_DRIFT_SQL = """
WITH binned AS (
    SELECT date_trunc('month', started_at)::DATE AS month_start,
           unnest(['distance_km', 'temp_c', 'load_kg']) AS measurement, unnest([
        if(distance_km BETWEEN 0 AND 500, len([e FOR e IN [10, 50, 200] IF e < distance_km]), NULL),
        if(temp_c BETWEEN -20 AND 40, len([e FOR e IN [0, 10, 20] IF e < temp_c]), NULL),
        CASE WHEN load_kg IS NULL THEN NULL WHEN low = high THEN 2
             ELSE len([e FOR e IN [1, 2, 3, 4] IF e * (high - low) < 5 * (load_kg - low)]) END
    ]) AS bin
    FROM (SELECT *, min(load_kg::BIGINT) OVER () AS low, max(load_kg) OVER () AS high FROM trips)),
shares AS (
    SELECT measurement, month_start, bin_no, count(*) FILTER (bin = bin_no) AS trip_count,
           trip_count / count(*) AS month_share,
           sum(trip_count) OVER months / sum(count(*)) OVER months AS overall_share
    FROM (SELECT *, unnest(range(if(measurement = 'load_kg', 5, 4)))::INT AS bin_no FROM binned)
    GROUP BY measurement, month_start, bin_no WINDOW months AS (PARTITION BY measurement, bin_no))
SELECT *,
       sum(abs(month_share - overall_share)) OVER (PARTITION BY measurement, month_start) AS drift
FROM shares
"""


def vehicle_overview(spark: SparkSession, folder: str, how: str = "outer") -> DataFrame:
    """Join vehicle master data with component, trip and service visit aggregates.

    With ``how="inner"``, only vehicles present in all four tables are kept.
    """

    def read_with_vehicle_id(table_name: str) -> DataFrame:
        return read_table(spark, folder, table_name).dropna(subset="vehicle_id")

    tables = {
        "vehicles": read_with_vehicle_id("vehicles").select(
            "vehicle_id", "user_id", "model"
        ),
        "components": read_with_vehicle_id("component_type_vehicle")
        .groupBy("vehicle_id")
        .agg(count("*").alias("component_count")),
        "trips": read_with_vehicle_id("trips")
        .groupBy("vehicle_id")
        .agg(
            count("*").alias("trip_count"),
            aggregates.total(driven_km()).alias("km_sum"),
            F.max("started_at").alias("last_trip_at"),
        ),
        "visits": read_with_vehicle_id("service_visits")
        .groupBy("vehicle_id")
        .agg(
            count("*").alias("visit_count"), F.max("opened_at").alias("last_visit_at")
        ),
    }
    flags = {
        "registered": array_contains("sides", "vehicles"),
        "in_all": array_size("sides") == len(tables),
    }
    return (
        reshape.align_tables(tables, VEHICLE_KEY, "sides", how)
        .withColumns(flags)
        .drop("sides")
    )


VEHICLE_OVERVIEW_SQL = f"""
SELECT * EXCLUDE (listed), listed IS NOT NULL AS registered,
       listed + component_count + trip_count + visit_count IS NOT NULL AS in_all
FROM (SELECT vehicle_id, user_id, model, 1 AS listed FROM vehicles)
FULL JOIN (SELECT vehicle_id, count(*) AS component_count FROM component_type_vehicle GROUP BY 1)
    USING (vehicle_id)
FULL JOIN (SELECT vehicle_id, count(*) AS trip_count,
                  coalesce(sum(km) FILTER (km > 0), 0) AS km_sum,
                  max(started_at) AS last_trip_at FROM {CLEAN_TRIPS_SUBQUERY} GROUP BY 1) USING (vehicle_id)
FULL JOIN (SELECT vehicle_id, count(*) AS visit_count, max(opened_at) AS last_visit_at
           FROM service_visits GROUP BY 1) USING (vehicle_id)
WHERE vehicle_id IS NOT NULL
"""
