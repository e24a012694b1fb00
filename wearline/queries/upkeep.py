"""Incremental table maintenance jobs whose cost scales with the amount of changed data."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wearline import schemas
from wearline.functions.times import time_literal
from wearline.plans.accounts import USER_TABLES, close_account
from wearline.plans.archive import TripArchive
from wearline.plans.due_list import DueList
from wearline.plans.fleet import FleetSources
from wearline.plans.selection import parse_prognosis_time
from wearline.queries.shared_sql import FLEET_CTES
from wearline.session import new_work_path
from wearline.sources.files import read_table, get_table_source
from wearline.sources.stored import StoredTable


def update_due_list(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Update the list of due series from newly arrived files and return it."""
    due_list = DueList(spark, out or new_work_path(spark, "due-list"))
    due_list.catch_up(
        FleetSources.in_folder(folder), get_table_source(folder, "damage_readings")
    )
    return due_list.due()


UPDATE_DUE_LIST_SQL = f"""
WITH {FLEET_CTES},
read AS (
    SELECT damage_id, damage_type_id, last(mileage ORDER BY read_at, reading_id) AS km
    FROM damage_readings WHERE isfinite(mileage) GROUP BY ALL),
compared AS (
    SELECT damage_id, damage_type_id, coalesce(user_id, 0) AS user_id,
           coalesce(km, last_km) AS last_km, coalesce(prior_km, 0) AS prior_km
    FROM series LEFT JOIN read USING (damage_id, damage_type_id)
    LEFT JOIN newest USING (damage_id, damage_type_id)
    WHERE updated_at > coalesce(prior_at, TIMESTAMP '1900-01-01'))
FROM compared WHERE last_km - prior_km > 1000 AND NOT isnan(last_km - prior_km)
"""


def maintain_due_list(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    run_times: Sequence[str] = ("2024-03-01", "2024-03-02"),
) -> DataFrame:
    """Build the list of due series incrementally, logging a request whenever one becomes due.

    Runs once per cutoff in ``run_times`` and once for the remaining data. Each run processes only
    data that is new since the previous run. Returns every series that entered or left the list.
    """
    due_list = DueList(spark, out or new_work_path(spark, "due-list"))
    fleet = FleetSources.in_folder(folder).load(spark)
    readings = read_table(spark, folder, "damage_readings")
    for run_no, period in enumerate(pairwise([None, *run_times, None]), 1):
        due_list.run(
            run_no,
            readings.filter(_within(col("received_at"), *period)),
            fleet.history.filter(
                _within(parse_prognosis_time("update_date_at"), *period)
            ),
            fleet if run_no == 1 else None,
        )
    return due_list.transitions.read()


def _within(timestamp: Column, start: str | None, end: str | None) -> Column:
    start_condition = timestamp >= time_literal(start) if start else lit(True)
    return start_condition & (timestamp < time_literal(end)) if end else start_condition


MAINTAIN_DUE_LIST_SQL = f"""
WITH {FLEET_CTES},
runs(run_no, until) AS (
    VALUES (1, TIMESTAMP '2024-03-01'), (2, TIMESTAMP '2024-03-02'), (3, TIMESTAMP 'infinity')),
read AS (
    SELECT run_no, damage_id, damage_type_id, last(mileage ORDER BY read_at, reading_id) AS km
    FROM runs JOIN damage_readings ON received_at < until WHERE isfinite(mileage) GROUP BY ALL),
known AS (
    FROM runs JOIN priors ON prior_at < until
    QUALIFY row_number() OVER (PARTITION BY run_no, damage_id, damage_type_id
                               ORDER BY prior_at DESC, prognosis_id DESC) = 1),
judged AS (
    SELECT run_no, damage_id, damage_type_id, coalesce(km, s.last_km) AS now_km,
           coalesce(prior_km, 0) AS then_km,
           coalesce(now_km - then_km > 1000 AND NOT isnan(now_km - then_km)
               AND updated_at > coalesce(prior_at, TIMESTAMP '1900-01-01'), false) AS due
    FROM (FROM series, runs) s LEFT JOIN read USING (run_no, damage_id, damage_type_id)
    LEFT JOIN known USING (run_no, damage_id, damage_type_id))
SELECT run_no, damage_id, damage_type_id, if(due, 'entered', 'left') AS transition,
       now_km AS last_km, then_km AS prior_km
FROM judged
QUALIFY due != lag(due, 1, false) OVER (PARTITION BY damage_id, damage_type_id ORDER BY run_no)
"""


def archive_trips(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Load new uploads into the trip archive, rewriting only the changed monthly partitions."""
    archive = TripArchive(
        spark, f"{out or new_work_path(spark, 'archive')}/trip_archive"
    )
    return archive.report(archive.load(get_table_source(folder, "trips")))


ARCHIVE_TRIPS_SQL = """
SELECT strftime(started_at, '%Y-%m') AS start_month, count(*) AS trip_count,
       coalesce(sum(distance_km) FILTER (isfinite(distance_km) AND distance_km > 0), 0) AS km_sum,
       max(received_at) AS last_received, trip_count AS inserted_count, 0::BIGINT AS replaced_count,
       true AS rewritten
FROM (FROM trips QUALIFY row_number() OVER (
    PARTITION BY vehicle_id, started_at, ended_at ORDER BY received_at DESC, trip_id DESC) = 1)
GROUP BY 1
"""


def remove_user_data(
    spark: SparkSession, folder: str, out: str | None = None, user_id: int = 5
) -> DataFrame:
    """Close a user's account: export their fleet's rows and delete them from the stored tables.

    The stored tables are initialised as copies of the source tables, which are never modified.
    """
    out = out or new_work_path(spark, "accounts")
    tables = {
        n: StoredTable(spark, f"{out}/tables/{n}", schemas.TABLES[n])
        for n in USER_TABLES
    }
    for name, table in tables.items():
        table.append(read_table(spark, folder, name), label="copy")
    return close_account(user_id, tables, f"{out}/hand_over/user-{user_id}")


REMOVE_USER_DATA_SQL = r"""
WITH v AS (SELECT vehicle_id FROM vehicles WHERE user_id = 5),
c AS (SELECT component_type_vehicle_id FROM component_type_vehicle WHERE vehicle_id IN (FROM v)),
d AS (SELECT _id FROM component_damages WHERE component_type_vehicle_id IN (FROM c)),
j AS (SELECT job_id FROM requests WHERE user_id = 5
      UNION SELECT job_id FROM submissions WHERE damage_id IN (FROM d)),
exported AS (
    SELECT TRY_CAST(body AS JSON) -> '$.component_type_vehicle_id' AS id FROM damage_exports),
events AS (SELECT job_id, TRY_CAST(callback_param AS JSON) -> '$.damage_id' AS id FROM task_events),
marked(origin, own) AS (
    SELECT 'vehicles', user_id = 5 FROM vehicles
    UNION ALL SELECT 'requests', user_id = 5 FROM requests
    UNION ALL SELECT 'component_type_vehicle', vehicle_id IN (FROM v) FROM component_type_vehicle
    UNION ALL SELECT 'trips', vehicle_id IN (FROM v) FROM trips
    UNION ALL SELECT 'service_visits', vehicle_id IN (FROM v) FROM service_visits
    UNION ALL SELECT 'component_damages', _id IN (FROM d) FROM component_damages
    UNION ALL SELECT 'damage_exports', TRY_CAST(regexp_extract(coalesce(id ->> '$."$numberInt"',
        id ->> '$."$numberLong"', id::VARCHAR), '^[+-]?\d+$') AS BIGINT) IN (FROM c) FROM exported
    UNION ALL SELECT 'prognosis_history', damage_id IN (FROM d) FROM prognosis_history
    UNION ALL SELECT 'damage_readings', damage_id IN (FROM d) FROM damage_readings
    UNION ALL SELECT 'submissions', damage_id IN (FROM d) FROM submissions
    UNION ALL SELECT 'task_events', job_id IN (FROM j)
        OR json_type(id) = 'VARCHAR' AND (id ->> '$') IN (FROM d) FROM events)
SELECT name AS origin, count(*) FILTER (own) AS removed_rows,
       count(marked.origin) - removed_rows AS kept_rows
FROM unnest({names}) tables(name) LEFT JOIN marked ON name = marked.origin GROUP BY name
""".format(names=list(USER_TABLES))
