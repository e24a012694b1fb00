"""Operational reports for the prognosis refresh job."""

from pyspark.sql import DataFrame, SparkSession

from wearline.plans import planning
from wearline.plans.fleet import FleetSources
from wearline.queries.shared_sql import (
    CLEAN_TRIPS_SUBQUERY,
    FLEET_CTES,
    PARSED_PROGNOSIS_TIME,
)
from wearline.sources.files import read_table

# Maps (child table, foreign key column) to (parent table, referenced key).
_FOREIGN_KEYS = {
    ("component_type_vehicle", "vehicle_id"): ("vehicles", "vehicle_id"),
    ("component_damages", "component_type_vehicle_id"): (
        "component_type_vehicle",
        "component_type_vehicle_id",
    ),
    ("prognosis_history", "damage_id"): ("component_damages", "_id"),
    ("damage_readings", "damage_id"): ("component_damages", "_id"),
    ("task_events", "job_id"): ("requests", "job_id"),
    ("trips", "vehicle_id"): ("vehicles", "vehicle_id"),
    ("service_visits", "vehicle_id"): ("vehicles", "vehicle_id"),
}


def orphan_records(spark: SparkSession, folder: str) -> DataFrame:
    """Count orphan rows per foreign key. These have no parent row, so inner joins drop them."""
    foreign_keys = {
        f"{child}.{column}": planning.ForeignKey(
            read_table(spark, folder, child),
            column,
            read_table(spark, folder, parent),
            key,
        )
        for (child, column), (parent, key) in _FOREIGN_KEYS.items()
    }
    return planning.check_referential_integrity(foreign_keys)


ORPHAN_RECORDS_SQL = " UNION ALL ".join(f"""
SELECT '{child}.{column}' AS link, count(*) AS row_count, count(*) - count(named) AS null_rows,
       count(named) FILTER (lost) AS orphan_rows, count(DISTINCT named) FILTER (lost) AS orphan_keys
FROM (SELECT {column} AS named, NOT EXISTS (FROM {parent} p WHERE p.{key} = c.{column}) AS lost
      FROM {child} c)
""" for (child, column), (parent, key) in _FOREIGN_KEYS.items())


def prognosis_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Report the damage correction, elapsed time and distance between consecutive prognoses."""
    return planning.prognosis_revisions(read_table(spark, folder, "prognosis_history"))


PROGNOSIS_REVISIONS_SQL = f"""
WITH paired AS (
    SELECT *, lag(_id) OVER w AS previous_id, lag(made_at) OVER w AS previous_at,
           lag(results.mileage) OVER w AS x, lag(results.damage) OVER w AS y,
           results.mileage[1] AS km, results.damage[1] AS level
    FROM (SELECT *, {PARSED_PROGNOSIS_TIME} AS made_at FROM prognosis_history)
    WHERE damage_id IS NOT NULL AND damage_type_id IS NOT NULL AND made_at IS NOT NULL
    WINDOW w AS (PARTITION BY damage_id, damage_type_id ORDER BY made_at, _id)),
placed AS (
    SELECT *, list_filter(range(1, len(x)), lambda i: isfinite(x[i] + x[i + 1] + y[i] + y[i + 1])
        AND x[i] < x[i + 1] AND km BETWEEN x[i] AND x[i + 1])[1] AS j
    FROM paired WHERE previous_id IS NOT NULL)
SELECT damage_id, damage_type_id, _id AS prognosis_id, previous_id,
       (epoch_us(made_at) - epoch_us(previous_at)) / 3600e6 AS hours_since,
       if(isfinite(km - x[1]), km - x[1], NULL) AS km_since,
       if(isfinite(level), level - y[j] - (y[j + 1] - y[j]) * (km - x[j]) / (x[j + 1] - x[j]), NULL)
           AS correction
FROM placed
"""


def refresh_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate from recent trips when each up-to-date series will be due for a refresh."""
    fleet = FleetSources.in_folder(folder).load(spark)
    return planning.refresh_outlook(fleet, read_table(spark, folder, "trips"))


REFRESH_OUTLOOK_SQL = f"""
WITH {FLEET_CTES},
recent AS (
    FROM {CLEAN_TRIPS_SUBQUERY} WHERE started_at::DATE > (SELECT max(started_at)::DATE - 28 FROM trips)
    QUALIFY row_number() OVER (
        PARTITION BY vehicle_id, started_at, ended_at ORDER BY received_at DESC, trip_id DESC) = 1),
paces AS (SELECT vehicle_id, sum(km) / 28 AS pace FROM recent WHERE km > 0 GROUP BY ALL)
SELECT damage_id, damage_type_id, vehicle_id, coalesce(user_id, 0) AS user_id,
       greatest(1000 - gap, 0) AS km_to_go, coalesce(pace, 0) AS daily_km,
       km_to_go / pace AS days_to_go
FROM status LEFT JOIN paces USING (vehicle_id) WHERE NOT due AND isfinite(gap)
"""
