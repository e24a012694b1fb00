"""Queries that track scoring service requests and results."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from wearline import schemas
from wearline.functions.arrays import array_length, first_number
from wearline.operators.quantiles import Quantile
from wearline.plans import results, retries, tasks
from wearline.plans.fleet import FleetSources
from wearline.plans.refresh import RefreshStore
from wearline.queries.shared_sql import CALLBACKS_CTES, FLEET_CTES, PROGNOSIS_TIME
from wearline.session import new_work_path
from wearline.sources.files import read_table, get_table_source
from wearline.sources.stored import StoredTable


def task_status(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Update the request log with each job's latest reported status."""
    store = RefreshStore.at(spark, out or new_work_path(spark, "status"))
    request_log = store.requests.take_in(get_table_source(folder, "requests"))
    events = get_table_source(folder, "task_events")
    return tasks.update_request_log(request_log, store.job_states, events)


TASK_STATUS_SQL = """
WITH jobs AS (
    SELECT job_id, min(created_at) AS created_at FROM requests WHERE job_id IS NOT NULL GROUP BY 1),
latest AS (
    FROM task_events WHERE coalesce(status_code, 0) NOT BETWEEN 400 AND 599
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY event_time DESC, event_id DESC) = 1)
SELECT job_id, created_at, event_id, coalesce(e.status, 'Pending') AS status,
       if(event_id IS NULL, false, e.success) AS success, error,
       if(e.status = 'Finished' AND e.success, predictions, NULL) AS predictions,
       if(e.status = 'Finished' AND e.success, evaluations, NULL) AS evaluations
FROM jobs LEFT JOIN latest e USING (job_id)
"""


def failure_report(
    spark: SparkSession, folder: str, out: str | None = None, strict: bool = False
) -> DataFrame:
    """List the scoring service's client (4xx) and server (5xx) errors with the affected user."""
    rejects = StoredTable(
        spark,
        f"{out or new_work_path(spark, 'failures')}/rejects",
        tasks.FAILURES_SCHEMA,
    )
    events, requests = (
        read_table(spark, folder, name) for name in ("task_events", "requests")
    )
    return tasks.record_failures(events, requests, rejects, strict)


FAILURE_REPORT_SQL = """
SELECT DISTINCT event_id, job_id,
       (SELECT min(user_id) FROM requests r WHERE r.job_id = e.job_id) AS user_id, status_code,
       if(status_code < 500, 'client', 'server') AS failure_kind,
       coalesce(error, list_aggregate(errors, 'string_agg', ' '), if(errors IS NULL, NULL, ''))
           AS message,
       event_time
FROM task_events e WHERE status_code BETWEEN 400 AND 599
"""


def retry_failed_jobs(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    now: str = "2024-05-01 00:00",
    timeout_hours: float = 1,
    max_attempts: int = 3,
) -> DataFrame:
    """Requeue series whose latest job hit a server error or timed out, up to ``max_attempts``."""
    return retries.retry_failed_series(
        FleetSources.in_folder(folder).load(spark),
        get_table_source(folder, "submissions"),
        read_table(spark, folder, "task_events"),
        retries.RetryStore.at(spark, out or new_work_path(spark, "retries")),
        datetime.fromisoformat(now),
        timedelta(hours=timeout_hours),
        max_attempts,
    )


RETRY_FAILED_JOBS_SQL = f"""
WITH {FLEET_CTES},
replies AS (
    SELECT job_id, bool_or(status = 'Finished') AS finished,
           last(status_code ORDER BY event_time, event_id) // 100 AS class
    FROM task_events GROUP BY ALL),
judged AS (
    SELECT *, CASE WHEN finished OR class = 4 THEN NULL WHEN class = 5 THEN 'server_error'
                   WHEN submitted_at < TIMESTAMP '2024-04-30 23:00' THEN 'timed_out' END AS outcome,
           row_number() OVER (PARTITION BY damage_id, damage_type_id
                              ORDER BY submitted_at DESC, submission_id DESC) AS back
    FROM submissions LEFT JOIN replies USING (job_id)
    WHERE damage_id IS NOT NULL AND damage_type_id IS NOT NULL)
SELECT damage_id, damage_type_id, submission_id, job_id, outcome,
       coalesce(min(back - 1) FILTER (outcome IS NULL) OVER own, count(*) OVER own) AS attempts,
       CASE WHEN attempts >= 3 THEN 'give_up'
            WHEN len(mileages) > 0 AND len(damages[damage_type_id::VARCHAR].damage) > 0 THEN 'retry'
            ELSE 'no_data' END AS action
FROM judged LEFT JOIN fitted USING (damage_id)
WINDOW own AS (PARTITION BY damage_id, damage_type_id) QUALIFY back = 1 AND outcome IS NOT NULL
"""


def merge_results(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Upsert the results of finished jobs into the history, keeping the latest per series."""
    out = out or new_work_path(spark, "results")
    history = RefreshStore.at(spark, out).history
    latest_prognoses = results.merge_callbacks(
        history.take_in(get_table_source(folder, "prognosis_history"), "_id"),
        get_table_source(folder, "task_events"),
        StoredTable(
            spark, f"{out}/unusable_callbacks", results.INVALID_CALLBACKS_SCHEMA
        ),
    )
    return latest_prognoses.select(
        *schemas.SERIES_KEY,
        col("made_at").alias("update_date_at"),
        when(isnull("event_id"), col("_id")).alias("prognosis_id"),
        "event_id",
        array_length("results.mileage").alias("km_points"),
        first_number("results.mileage").alias("first_km"),
    )


MERGE_RESULTS_SQL = f"""
WITH {CALLBACKS_CTES},
candidates AS (
    SELECT damage_id, damage_type_id, {PROGNOSIS_TIME} AS made_at, _id, results.mileage AS km
    FROM prognosis_history WHERE damage_id IS NOT NULL AND damage_type_id IS NOT NULL
    UNION ALL BY NAME FROM callbacks)
SELECT damage_id, damage_type_id, made_at AS update_date_at, _id AS prognosis_id, event_id,
       coalesce(len(km), 0)::INT AS km_points, if(isnan(km[1]), NULL, km[1]) AS first_km
FROM candidates
QUALIFY row_number() OVER (PARTITION BY damage_id, damage_type_id
    ORDER BY made_at DESC, event_id DESC NULLS LAST, _id DESC) = 1
"""


def request_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily counts of submitted, finished and successful jobs, with latency quantiles."""
    latency_quantiles = {"median_seconds": 0.5, "p95_seconds": 0.95, "max_seconds": 1}
    return tasks.compute_daily_latency(
        read_table(spark, folder, "requests"),
        read_table(spark, folder, "task_events"),
        {name: Quantile(q) for name, q in latency_quantiles.items()},
    )


REQUEST_LATENCY_SQL = """
WITH jobs AS (
    SELECT job_id, min(created_at) AS created_at FROM requests WHERE job_id IS NOT NULL GROUP BY 1),
waits AS (
    SELECT created_at, success, (epoch_us(event_time) - epoch_us(created_at)) / 1e6 AS waited
    FROM jobs j LEFT JOIN task_events e
      ON j.job_id = e.job_id AND status = 'Finished' AND event_time >= created_at
    QUALIFY row_number() OVER (PARTITION BY j.job_id ORDER BY event_time, event_id) = 1)
SELECT created_at::DATE AS request_date, count(*) AS job_count, count(waited) AS finished_count,
       count(*) FILTER (success) AS success_count, quantile_cont(waited, 0.5) AS median_seconds,
       quantile_cont(waited, 0.95) AS p95_seconds, max(waited) AS max_seconds
FROM waits GROUP BY ALL
"""
