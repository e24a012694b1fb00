"""Jobs that process incoming damage readings."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from wearline import schemas
from wearline.plans import readings
from wearline.plans.fleet import FleetSources
from wearline.queries.shared_sql import CURVES_CTES, CLEAN_TRIPS_SUBQUERY
from wearline.session import new_work_path
from wearline.sources.files import read_table, get_table_source
from wearline.sources.stored import StoredTable


def append_readings(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Append new readings to the stored damage documents, keeping their arrays aligned."""
    output_dir = output_dir or new_work_path(spark, "growth")
    documents_table = StoredTable(
        spark, f"{output_dir}/component_damages", schemas.DOCUMENTS
    )
    return readings.append_readings(
        documents_table.take_in(get_table_source(folder, "component_damages"), "_id"),
        read_table(spark, folder, "damage_readings"),
        StoredTable(
            spark, f"{output_dir}/unusable_readings", readings.REJECTED_READINGS_SCHEMA
        ),
    )


APPEND_READINGS_SQL = f"""
WITH {CURVES_CTES},
growing AS (FROM curves WHERE len(mileages) = len(lists.damage)),
winners AS (
    SELECT r.* FROM damage_readings r JOIN growing USING (damage_id, damage_type_id)
    WHERE isfinite(mileage) AND isfinite(damage)
      AND len([m FOR m IN mileages IF isfinite(m) AND m >= mileage]) = 0
    QUALIFY row_number() OVER (
        PARTITION BY damage_id, damage_type_id, mileage
        ORDER BY read_at DESC, reading_id DESC) = 1),
appended AS (
    SELECT DISTINCT damage_id, mileage,
           dense_rank() OVER (PARTITION BY damage_id ORDER BY mileage) AS place
    FROM winners)
SELECT damage_id, damage_type_id, (len(mileages) + place - 1)::INT AS point_no, mileage, damage,
       reading_id
FROM growing JOIN appended USING (damage_id)
LEFT JOIN winners USING (damage_id, damage_type_id, mileage)
"""


def damage_usage_panel(
    spark: SparkSession, folder: str, step_hours: float = 36, fill_limit: int | None = 2
) -> DataFrame:
    """Resample each series' readings to fixed intervals and join vehicle usage per interval."""
    return readings.build_usage_panel(
        FleetSources.in_folder(folder).load(spark),
        read_table(spark, folder, "damage_readings"),
        read_table(spark, folder, "trips"),
        timedelta(hours=step_hours),
        fill_limit,
    )


DAMAGE_USAGE_PANEL_SQL = f"""
WITH used AS (
    SELECT damage_id, damage_type_id, read_at, arg_max(damage, reading_id) AS damage
    FROM damage_readings WHERE isfinite(damage) GROUP BY ALL),
steps AS (
    SELECT damage_id, damage_type_id,
           unnest(generate_series(min(read_at)::DATE::TIMESTAMP, max(read_at), INTERVAL 36 HOUR))
               AS s
    FROM used GROUP BY damage_id, damage_type_id),
filled AS (
    SELECT damage_id, damage_type_id, s AS step_start,
           count(*) FILTER (read_at >= s AND read_at < s + INTERVAL 36 HOUR) AS reading_count,
           max(damage) FILTER (read_at = s) AS damage_exact,
           arg_max(damage, read_at) FILTER (read_at BETWEEN s - INTERVAL 72 HOUR AND s)
               AS damage_pad,
           arg_min(damage, read_at) FILTER (read_at BETWEEN s AND s + INTERVAL 72 HOUR)
               AS damage_backfill
    FROM steps JOIN used USING (damage_id, damage_type_id) GROUP BY damage_id, damage_type_id, s)
SELECT f.*, c.vehicle_id, count(trip_id) AS trip_count,
       coalesce(sum(km) FILTER (km > 0), 0) AS km_sum
FROM filled f LEFT JOIN component_damages d ON d._id = f.damage_id
LEFT JOIN component_type_vehicle c USING (component_type_vehicle_id)
LEFT JOIN {CLEAN_TRIPS_SUBQUERY} t ON t.vehicle_id = c.vehicle_id AND started_at >= step_start
                    AND started_at < step_start + INTERVAL 36 HOUR
GROUP BY ALL
"""
