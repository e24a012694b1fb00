"""Joins, unions and set operations on the fleet tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least, max_by, posexplode, to_date

from wearline.functions.curves import adjacent_pairs
from wearline.functions.missing import is_finite
from wearline.functions.times import micros_between
from wearline.operators import asof, intervals, joins, reshape, sets
from wearline.operators.intervals import Interval
from wearline.plans.trips import VEHICLE_KEY
from wearline.schemas import SERIES_KEY
from wearline.session import materialize
from wearline.sources.files import read_table


def merge_with_indicator(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile requests with task events, indicating whether each job is in one table or both."""

    def aggregate_by_job(table_name: str, time_column: str) -> DataFrame:
        grouped = read_table(spark, folder, table_name).groupBy("job_id")
        return grouped.agg(
            count("*").alias("row_count"), F.min(time_column).alias("first_at")
        )

    request_stats = aggregate_by_job("requests", "created_at")
    event_stats = aggregate_by_job("task_events", "event_time")
    return joins.merge(
        request_stats, event_stats, ["job_id"], "outer", indicator="merge_side"
    )


MERGE_WITH_INDICATOR_SQL = """
SELECT coalesce(x.job_id, y.job_id) AS job_id, x.n AS row_count_x, x.since AS first_at_x,
       y.n AS row_count_y, y.since AS first_at_y,
       CASE WHEN y.n IS NULL THEN 'left_only' WHEN x.n IS NULL THEN 'right_only' ELSE 'both' END
           AS merge_side
FROM (SELECT job_id, count(*) AS n, min(created_at) AS since FROM requests GROUP BY ALL) x
FULL JOIN (SELECT job_id, count(*) AS n, min(event_time) AS since FROM task_events GROUP BY ALL) y
  ON x.job_id IS NOT DISTINCT FROM y.job_id
"""

# Join name -> (left table, right table, join key, expected cardinality).
_FLEET_JOINS = {
    "vehicle_components": ("vehicles", "component_type_vehicle", "vehicle_id", "1:m"),
    "component_documents": (
        "component_type_vehicle",
        "component_damages",
        "component_type_vehicle_id",
        "1:1",
    ),
    "event_requests": ("task_events", "requests", "job_id", "m:1"),
}


def validate_cardinality(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Validate the cardinality of each fleet join and report its row count."""
    reports = {
        name: joins.check_cardinality(
            read_table(spark, folder, left),
            read_table(spark, folder, right),
            [key],
            expected,
            strict,
        )
        for name, (left, right, key, expected) in _FLEET_JOINS.items()
    }
    return reshape.concat(reports, "join_name")


VALIDATE_CARDINALITY_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS join_name, '{expected}' AS expected,
       if(l > 0, 'm', '1') || ':' || if(r > 0, 'm', '1') AS observed,
       l AS left_repeated, r AS right_repeated,
       observed LIKE replace(expected, 'm', '_') AS passed, pairs AS joined_rows
FROM (SELECT
    (SELECT count(*) FROM (SELECT 1 FROM {left} GROUP BY {key} HAVING count(*) > 1)) AS l,
    (SELECT count(*) FROM (SELECT 1 FROM {right} GROUP BY {key} HAVING count(*) > 1)) AS r,
    (SELECT count(*) FROM {left} a JOIN {right} b ON a.{key} IS NOT DISTINCT FROM b.{key}) AS pairs)
""" for name, (left, right, key, expected) in _FLEET_JOINS.items())


def join_asof(spark: SparkSession, folder: str) -> DataFrame:
    """As-of join each trip to its vehicle's previous, next and nearest visit within 30 days."""
    visits = read_table(spark, folder, "service_visits")
    matched_df = asof.add_asof_matches(
        read_table(spark, folder, "trips").select(
            "trip_id", "vehicle_id", "started_at"
        ),
        visits.select("vehicle_id", "closed_at", "visit_id", "workshop"),
        "started_at",
        "closed_at",
        by=VEHICLE_KEY,
        directions=asof.DIRECTIONS,
        tie_break=["visit_id"],
        tolerance=timedelta(days=30),
    )
    return matched_df.selectExpr(
        "trip_id",
        "vehicle_id",
        *[
            f"{direction}.visit_id AS {direction}_visit_id"
            for direction in asof.DIRECTIONS
        ],
        "nearest.workshop AS nearest_workshop",
    )


JOIN_ASOF_SQL = """
WITH candidates AS (
    SELECT trip_id, visit_id, workshop, epoch_us(closed_at) - epoch_us(started_at) AS gap
    FROM trips JOIN service_visits USING (vehicle_id) WHERE abs(gap) <= 720 * 3600e6),
b AS (FROM candidates WHERE gap <= 0
      QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY gap DESC, visit_id DESC) = 1),
f AS (FROM candidates WHERE gap >= 0
      QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY gap, visit_id) = 1)
SELECT trip_id, vehicle_id, b.visit_id AS backward_visit_id, f.visit_id AS forward_visit_id,
       if(f.gap IS NULL OR -b.gap <= f.gap, b.visit_id, f.visit_id) AS nearest_visit_id,
       if(f.gap IS NULL OR -b.gap <= f.gap, b.workshop, f.workshop) AS nearest_workshop
FROM trips LEFT JOIN b USING (trip_id) LEFT JOIN f USING (trip_id)
"""


def join_ordered(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each vehicle's daily trip and service visit aggregates, forward-filling both sides."""
    daily_trips = (
        read_table(spark, folder, "trips")
        .groupBy("vehicle_id", to_date("started_at").alias("on_date"))
        .agg(count("*").alias("trip_count"), F.max("load_kg").alias("max_load_kg"))
    )
    daily_visits = (
        read_table(spark, folder, "service_visits")
        .dropna(subset=["vehicle_id", "opened_at"])
        .groupBy("vehicle_id", to_date("opened_at").alias("on_date"))
        .agg(
            F.max("visit_id").alias("visit_id"),
            max_by("workshop", "visit_id").alias("workshop"),
        )
    )
    return joins.merge_ordered(daily_trips, daily_visits, "on_date", by=VEHICLE_KEY)


JOIN_ORDERED_SQL = """
WITH driving AS (
    SELECT vehicle_id, started_at::DATE AS on_date, count(*) AS trip_count,
           max(load_kg) AS max_load_kg
    FROM trips GROUP BY ALL),
servicing AS (
    SELECT vehicle_id, opened_at::DATE AS on_date, visit_id, workshop
    FROM service_visits WHERE vehicle_id IS NOT NULL AND opened_at IS NOT NULL
    QUALIFY visit_id = max(visit_id) OVER (PARTITION BY vehicle_id, on_date))
SELECT vehicle_id, d.on_date, trip_count, max_load_kg, visit_id, workshop
FROM (SELECT vehicle_id, on_date FROM driving UNION SELECT vehicle_id, on_date FROM servicing) d
ASOF LEFT JOIN driving USING (vehicle_id, on_date)
ASOF LEFT JOIN servicing USING (vehicle_id, on_date)
"""


def join_point_in_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Left join each reading to the prognosis segments whose interval contains its mileage."""
    readings = read_table(spark, folder, "damage_readings")
    readings = materialize(
        readings.select("reading_id", *SERIES_KEY, "mileage").distinct()
    )
    segments = (
        read_table(spark, folder, "prognosis_history")
        .select(
            "*", posexplode(adjacent_pairs("results.mileage")).alias("segment_no", "km")
        )
        .selectExpr(
            *SERIES_KEY,
            "_id AS prognosis_id",
            "segment_no",
            "km.start AS from_km",
            "km.end AS to_km",
        )
        .filter(is_finite("from_km") & is_finite("to_km"))
    )
    matched_df = intervals.join_containing(
        readings, segments, "mileage", Interval("from_km", "to_km"), by=SERIES_KEY
    )
    return readings.select("reading_id").join(
        matched_df.drop(*SERIES_KEY, "mileage"), "reading_id", "left"
    )


JOIN_POINT_IN_INTERVAL_SQL = """
WITH segments AS (
    SELECT _id, damage_id, damage_type_id, (i - 1)::INT AS segment_no,
           results.mileage[i] AS from_km, results.mileage[i + 1] AS to_km
    FROM (SELECT *, generate_subscripts(results.mileage, 1) AS i FROM prognosis_history)
    WHERE isfinite(from_km) AND isfinite(to_km))
SELECT reading_id, _id AS prognosis_id, segment_no, from_km, to_km
FROM (SELECT DISTINCT * FROM damage_readings) r LEFT JOIN segments s
  ON r.damage_id = s.damage_id AND r.damage_type_id = s.damage_type_id
 AND from_km < mileage AND mileage <= to_km
"""


def join_interval_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Join trips to overlapping service visits by vehicle and compute the overlap duration."""
    overlaps_df = intervals.join_overlapping(
        read_table(spark, folder, "trips"),
        read_table(spark, folder, "service_visits"),
        Interval("started_at", "ended_at"),
        Interval("opened_at", "closed_at"),
        by=VEHICLE_KEY,
    )
    return overlaps_df.select(
        "trip_id",
        "visit_id",
        "vehicle_id",
        greatest("started_at", "opened_at").alias("overlap_start"),
        least("ended_at", "closed_at").alias("overlap_end"),
    ).withColumn("overlap_micros", micros_between("overlap_start", "overlap_end"))


JOIN_INTERVAL_OVERLAP_SQL = """
SELECT trip_id, visit_id, vehicle_id, greatest(started_at, opened_at) AS overlap_start,
       least(ended_at, closed_at) AS overlap_end,
       epoch_us(overlap_end) - epoch_us(overlap_start) AS overlap_micros
FROM trips JOIN service_visits USING (vehicle_id)
WHERE started_at < ended_at AND opened_at < closed_at AND overlap_start < overlap_end
"""


def concat_tables(
    spark: SparkSession, folder: str, shared_only: bool = False
) -> DataFrame:
    """Union trips, readings and visits into one activity log, tagging each row with its source."""
    columns_by_table = {
        "trips": ("trip_id", "started_at", "vehicle_id", "mileage"),
        "damage_readings": ("reading_id", "read_at", "damage_id", "mileage"),
        "service_visits": ("visit_id", "opened_at", "vehicle_id", "workshop"),
    }
    tables = {
        name: read_table(spark, folder, name)
        .select(id_column, time_column, *other_columns)
        .toDF("record_id", "happened_at", *other_columns)
        for name, (id_column, time_column, *other_columns) in columns_by_table.items()
    }
    activity_df = reshape.concat(tables, "origin", shared_only)
    detail_columns = (
        [] if shared_only else ["vehicle_id", "damage_id", "mileage", "workshop"]
    )
    return activity_df.select("origin", "record_id", "happened_at", *detail_columns)


CONCAT_TABLES_SQL = """
SELECT 'trips' AS origin, trip_id AS record_id, started_at AS happened_at, vehicle_id,
       NULL AS damage_id, if(isnan(mileage), NULL, mileage) AS mileage, NULL AS workshop
FROM trips
UNION ALL
SELECT 'damage_readings', reading_id, read_at, NULL, damage_id,
       if(isnan(mileage), NULL, mileage), NULL
FROM damage_readings
UNION ALL
SELECT 'service_visits', visit_id, opened_at, vehicle_id, NULL, NULL, workshop FROM service_visits
"""


def set_operations(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the series keys of prognoses and new readings using set operations."""
    prognosis_keys = read_table(spark, folder, "prognosis_history").select(*SERIES_KEY)
    reading_keys = read_table(spark, folder, "damage_readings").select(*SERIES_KEY)
    return sets.set_operations(prognosis_keys, reading_keys)


SET_OPERATIONS_SQL = """
WITH a AS (SELECT damage_id, damage_type_id FROM prognosis_history),
b AS (SELECT damage_id, damage_type_id FROM damage_readings)
SELECT 'union' AS operation, * FROM (FROM a UNION FROM b)
UNION ALL SELECT 'intersection', * FROM (FROM a INTERSECT FROM b)
UNION ALL SELECT 'difference', * FROM (FROM a EXCEPT FROM b)
UNION ALL SELECT 'symmetric', * FROM ((FROM a EXCEPT FROM b) UNION (FROM b EXCEPT FROM a))
"""
