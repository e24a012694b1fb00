"""Streaming jobs that process all available data in the fleet tables and then stop.

Rerunning a job with the same ``out`` reads only the files added since the previous run. For
``max_files``, see ``Feed``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from wearline import schemas
from wearline.functions.arrays import first_number
from wearline.plans.fleet import FleetSources
from wearline.queries.shared_sql import CALLBACKS_CTES, CLEAN_TRIPS_SUBQUERY, FLEET_CTES
from wearline.session import new_work_path
from wearline.sources.files import table_path
from wearline.streaming.completion import TaskCompletion
from wearline.streaming.daily_totals import DailyTotals
from wearline.streaming.feeds import Feed
from wearline.streaming.refresh import RefreshStream
from wearline.streaming.results import ResultStream
from wearline.streaming.triggers import DistanceTrigger


def stream_refresh(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Check damage documents as they arrive and log a request for each due series."""
    job = RefreshStream(spark, out or new_work_path(spark, "refresh-stream"))
    documents = Feed(table_path(folder, "component_damages"), schemas.DOCUMENT_CURVES)
    job.run(documents, FleetSources.in_folder(folder))
    return job.requests.read().select(
        *schemas.SERIES_KEY, "vehicle_id", "user_id", "last_km", "prior_km", "status"
    )


STREAM_REFRESH_SQL = f"""
WITH {FLEET_CTES}
SELECT damage_id, damage_type_id, vehicle_id, coalesce(user_id, 0) AS user_id, last_km, prior_km,
       'Pending' AS status
FROM status WHERE due
"""


def stream_distance_trigger(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Fire a trigger whenever a series has advanced in distance and time since it last fired."""
    job = DistanceTrigger(spark, out or new_work_path(spark, "triggers"))
    job.run(Feed.of_table(folder, "damage_readings", max_files))
    return job.triggers.read()


STREAM_DISTANCE_TRIGGER_SQL = """
WITH RECURSIVE feed AS (
    SELECT *, row_number() OVER (ORDER BY received_at, reading_id) AS place
    FROM damage_readings WHERE isfinite(mileage)),
fired AS (
    SELECT DISTINCT 0::BIGINT AS reading_id, damage_id, damage_type_id, 0::DOUBLE AS mileage,
           TIMESTAMP '1900-01-01' AS read_at, 0::DOUBLE AS prior_km, 0 AS trigger_no,
           0::BIGINT AS place
    FROM feed
    UNION ALL
    SELECT r.reading_id, damage_id, damage_type_id, r.mileage, r.read_at, f.mileage, trigger_no + 1,
           r.place
    FROM fired f JOIN feed r USING (damage_id, damage_type_id)
    WHERE r.place > f.place AND r.mileage - f.mileage > 1000 AND r.read_at > f.read_at
    QUALIFY row_number() OVER (PARTITION BY damage_id, damage_type_id ORDER BY r.place) = 1)
SELECT * EXCLUDE (place) FROM fired WHERE trigger_no > 0
"""


def stream_task_completion(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Join requests to task events and classify each as succeeded, failed or timed out."""
    job = TaskCompletion(spark, out or new_work_path(spark, "completion"))
    job.run(
        *[
            Feed.of_table(folder, name, max_files)
            for name in ("requests", "task_events")
        ]
    )
    return job.close()


STREAM_TASK_COMPLETION_SQL = """
SELECT r.job_id, created_at,
       CASE WHEN event_id IS NULL THEN 'timed_out' WHEN e.success THEN 'succeeded' ELSE 'failed' END
           AS outcome,
       event_id, event_time AS finished_at
FROM requests r LEFT JOIN task_events e
  ON r.job_id = e.job_id AND e.status = 'Finished' AND received_at <= event_time + INTERVAL 24 HOUR
 AND event_time BETWEEN created_at AND created_at + INTERVAL 1 HOUR
WHERE r.job_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY r.job_id, created_at ORDER BY event_time, event_id) = 1
"""


def stream_resample(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Maintain daily trip totals per vehicle, dropping uploads beyond the allowed lateness."""
    job = DailyTotals(spark, out or new_work_path(spark, "daily"))
    job.run(Feed.of_table(folder, "trips", max_files))
    return job.totals.read()


STREAM_RESAMPLE_SQL = f"""
SELECT vehicle_id, started_at::DATE::TIMESTAMP AS window_start,
       started_at::DATE + INTERVAL 1 DAY AS window_end, count(*) AS trip_count,
       coalesce(sum(km), 0) AS km_sum, max(load_kg) AS max_load_kg
FROM {CLEAN_TRIPS_SUBQUERY} WHERE received_at BETWEEN started_at AND started_at + INTERVAL 48 HOUR GROUP BY ALL
"""


def stream_merge_results(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Consume a stream of result callbacks and upsert the latest prognosis for each series."""
    job = ResultStream(spark, out or new_work_path(spark, "result-stream"))
    job.run(Feed.of_table(folder, "task_events"))
    return job.prognoses.read().select(
        *schemas.SERIES_KEY,
        "event_id",
        "job_id",
        col("made_at").alias("update_date_at"),
        array_size("results.mileage").alias("km_points"),
        first_number("results.mileage").alias("first_km"),
    )


STREAM_MERGE_RESULTS_SQL = f"""
WITH {CALLBACKS_CTES}
SELECT damage_id, damage_type_id, event_id, job_id, made_at AS update_date_at,
       len(km)::INT AS km_points, km[1] AS first_km
FROM callbacks
QUALIFY row_number() OVER (
    PARTITION BY damage_id, damage_type_id ORDER BY made_at DESC, event_id DESC) = 1
"""
