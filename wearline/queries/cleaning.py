"""Filtering and cleaning queries for the trip feed."""

from datetime import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_size, col, regexp_replace

from wearline.errors import check_choice
from wearline.functions.missing import nan_to_null
from wearline.operators import filters, projections, sets
from wearline.plans.trips import ARRIVAL_ORDER, TRIP_DEDUP_KEY, TEMPERATURE_ERROR_CODE
from wearline.session import materialize
from wearline.sources.files import next_export_path, read_table, write_parquet


def filter_membership(spark: SparkSession, folder: str) -> DataFrame:
    """Select trips on gravel, offroad or null road types for vehicles that have components.

    ``never_serviced`` flags vehicles with no service visits.
    """
    trips = read_table(spark, folder, "trips").select("trip_id", "vehicle_id", "road")
    flagged_df = filters.flag_members(
        trips.filter(filters.is_in("road", ["gravel", "offroad", None])),
        {
            "fitted": read_table(spark, folder, "component_type_vehicle"),
            "serviced": read_table(spark, folder, "service_visits"),
        },
        ["vehicle_id"],
    )
    return flagged_df.filter("fitted").selectExpr(
        *trips.columns, "NOT serviced AS never_serviced"
    )


FILTER_MEMBERSHIP_SQL = """
SELECT trip_id, vehicle_id, road,
       NOT EXISTS (FROM service_visits s WHERE s.vehicle_id = t.vehicle_id) AS never_serviced
FROM trips t
WHERE (road IS NULL OR road IN ('gravel', 'offroad'))
  AND vehicle_id IN (SELECT vehicle_id FROM component_type_vehicle)
"""

_MEASUREMENT_COLUMNS = (
    "ended_at",
    "mileage",
    "distance_km",
    "load_kg",
    "temp_c",
    "road",
)


def filter_missing(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write complete trips to ``complete_trips`` and report the missing columns of the rest."""
    complete_df, incomplete_df = filters.split_missing(
        read_table(spark, folder, "trips"), _MEASUREMENT_COLUMNS
    )
    write_parquet(complete_df, next_export_path(spark, out, "complete_trips"))
    return incomplete_df.select(
        "trip_id",
        "vehicle_id",
        array_size("missing").alias("missing_count"),
        array_join("missing", ",").alias("missing_columns"),
    )


FILTER_MISSING_SQL = """
SELECT trip_id, vehicle_id, len(string_split(lacks, ','))::INT AS missing_count,
       lacks AS missing_columns
FROM (SELECT *, concat_ws(',',
          if(ended_at IS NULL, 'ended_at', NULL),
          if(isnan(mileage) IS NOT false, 'mileage', NULL),
          if(isnan(distance_km) IS NOT false, 'distance_km', NULL),
          if(load_kg IS NULL, 'load_kg', NULL),
          if(isnan(temp_c) IS NOT false, 'temp_c', NULL),
          if(road IS NULL, 'road', NULL)) AS lacks
      FROM trips)
WHERE lacks <> ''
"""

_ROAD_LABELS = {"n/a": None, "": None, "gravel": "unpaved", "offroad": "unpaved"}
_MAX_LOAD_KG = 3000


def replace_values(spark: SparkSession, folder: str) -> DataFrame:
    """Normalise road labels, null out logger error codes and negative distances, and cap loads."""
    trips = read_table(spark, folder, "trips")
    temp_c = nan_to_null("temp_c")
    distance = nan_to_null("distance_km")
    load = col("load_kg")
    return trips.withColumn("road", regexp_replace("road", r" +\z", "")).select(
        "trip_id",
        projections.replace_values("road", _ROAD_LABELS).alias("road"),
        projections.replace_values(temp_c, {TEMPERATURE_ERROR_CODE: None}).alias(
            "temp_c"
        ),
        projections.keep_where(distance, distance >= 0).alias("distance_km"),
        projections.replace_where(load, load > _MAX_LOAD_KG, _MAX_LOAD_KG).alias(
            "load_kg"
        ),
    )


REPLACE_VALUES_SQL = """
SELECT trip_id,
       CASE WHEN rtrim(road, ' ') IN ('gravel', 'offroad') THEN 'unpaved'
            WHEN rtrim(road, ' ') NOT IN ('n/a', '') THEN rtrim(road, ' ') END AS road,
       nullif(if(isnan(temp_c), NULL, temp_c), -999) AS temp_c,
       if(distance_km >= 0, if(isnan(distance_km), NULL, distance_km), NULL) AS distance_km,
       if(load_kg > 3000, 3000, load_kg) AS load_kg
FROM trips
"""


def filter_time_of_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return trips that start between 22:00 and 06:00, inclusive."""
    return (
        read_table(spark, folder, "trips")
        .filter(filters.between_times("started_at", time(22), time(6)))
        .select("trip_id", "vehicle_id", "started_at")
        .withColumn("at_six", filters.at_time("started_at", time(6)))
    )


FILTER_TIME_OF_DAY_SQL = """
SELECT trip_id, vehicle_id, started_at, started_at::TIME = TIME '06:00:00' AS at_six
FROM trips WHERE started_at::TIME >= TIME '22:00:00' OR started_at::TIME <= TIME '06:00:00'
"""


def deduplicate(
    spark: SparkSession, folder: str, out: str | None = None, keep: str = "first"
) -> DataFrame:
    """Mark trips that were sent more than once, and write the survivors to ``unique_trips``."""
    check_choice("keep", keep, ("first", "last", "none"))
    trips = read_table(spark, folder, "trips")
    flagged_df = materialize(sets.mark_duplicates(trips, TRIP_DEDUP_KEY, ARRIVAL_ORDER))
    deduplicated_df = flagged_df.filter(f"keep_{keep}").select(trips.columns)
    write_parquet(deduplicated_df, next_export_path(spark, out, "unique_trips"))
    return flagged_df.select(
        "trip_id", "copies", "keep_first", "keep_last", "keep_none"
    )


DEDUPLICATE_SQL = """
SELECT trip_id, count(*) OVER same AS copies,
       row_number() OVER (same ORDER BY received_at, trip_id) = 1 AS keep_first,
       row_number() OVER (same ORDER BY received_at DESC, trip_id DESC) = 1 AS keep_last,
       copies = 1 AS keep_none
FROM trips WINDOW same AS (PARTITION BY vehicle_id, started_at, ended_at)
"""
