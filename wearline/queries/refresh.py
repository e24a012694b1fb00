"""Jobs that select, submit and score the series due for a new prognosis."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from wearline.functions.arrays import last_number
from wearline.operators.skew import lookup_join
from wearline.plans import refresh, selection, series, submissions
from wearline.plans.fleet import FleetSources
from wearline.plans.refresh import RefreshStore
from wearline.queries.shared_sql import CURVES_CTES, FLEET_CTES
from wearline.schemas import HISTORY, REQUESTS, SERIES_KEY
from wearline.session import new_work_path
from wearline.sources.files import create_empty_df
from wearline.sources.stored import StoredTable


def component_series(
    spark: SparkSession, folder: str, user_id: int | None = None
) -> DataFrame:
    """Join vehicles, components and documents into one row per listed damage type."""
    return series.component_series(
        FleetSources.in_folder(folder).load(spark, user_id)
    ).select(
        "vehicle_id",
        "slug",
        "user_id",
        "updated_at",
        "component_type_vehicle_id",
        "component_type_id",
        *SERIES_KEY,
        array_size("mileages").alias("km_points"),
        last_number("mileages").alias("last_km"),
        array_size("damage").alias("damage_points"),
        last_number("damage").alias("last_damage"),
    )


COMPONENT_SERIES_SQL = f"""
WITH {FLEET_CTES}
SELECT vehicle_id, slug, user_id, updated_at, component_type_vehicle_id, component_type_id,
       damage_id, damage_type_id, len(mileages)::INT AS km_points,
       if(isnan(mileages[-1]), NULL, mileages[-1]) AS last_km, len(damage)::INT AS damage_points,
       if(isnan(damage[-1]), NULL, damage[-1]) AS last_damage
FROM (SELECT *, damages[damage_type_id::VARCHAR].damage AS damage FROM listed)
"""


def due_for_prognosis(
    spark: SparkSession,
    folder: str,
    user_id: int | None = None,
    threshold_km: float = selection.THRESHOLD_KM,
) -> DataFrame:
    """Rank series updated and driven over ``threshold_km`` since a prior prognosis by recency."""
    due_df = selection.due_pairs(
        FleetSources.in_folder(folder).load(spark, user_id), threshold_km
    )
    return selection.rank_by_recency(
        due_df.select(
            "vehicle_id",
            "user_id",
            "component_type_vehicle_id",
            *SERIES_KEY,
            "prognosis_id",
            "last_km",
            "prior_km",
            "updated_at",
            "prior_at",
        )
    )


DUE_FOR_PROGNOSIS_SQL = f"""
WITH {FLEET_CTES}
SELECT vehicle_id, coalesce(user_id, 0) AS user_id, component_type_vehicle_id, damage_id,
       coalesce(damage_type_id, 0) AS damage_type_id, prognosis_id, last_km, prior_km, updated_at,
       prior_at, rank() OVER (ORDER BY updated_at DESC NULLS LAST) AS recency_rank
FROM pairs
WHERE last_km - prior_km > 1000 AND NOT isnan(last_km - prior_km) AND updated_at > prior_at
   OR NOT EXISTS (FROM prognosis_history)
"""


def due_from_catalog(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    prefix: str | None = None,
    num_buckets: int | None = None,
) -> DataFrame:
    """Publish the fleet data as bucketed catalog tables and query them for due series.

    Tables are named ``<prefix>_vehicles`` and so on. A unique prefix is generated by default.
    """
    sources = FleetSources.in_folder(folder).publish(
        spark,
        prefix or f"fleet_{uuid.uuid4().hex}",
        output_dir or new_work_path(spark, "catalog"),
        num_buckets,
    )
    due_df = selection.due_series(sources.load(spark))
    return due_df.select(*SERIES_KEY, "vehicle_id", "user_id", "last_km", "prior_km")


DUE_FROM_CATALOG_SQL = f"""
WITH {FLEET_CTES}
SELECT damage_id, damage_type_id, vehicle_id, coalesce(user_id, 0) AS user_id, last_km, prior_km
FROM status WHERE due
"""


def due_cold_start(spark: SparkSession, folder: str) -> DataFrame:
    """Return the series an initial run would submit. With no history, every series is due."""
    fleet = FleetSources.in_folder(folder).load(spark)
    return selection.due_pairs(
        fleet.reading(history=create_empty_df(spark, HISTORY))
    ).select(
        "vehicle_id",
        "user_id",
        "component_type_vehicle_id",
        "component_type_id",
        *SERIES_KEY,
        "updated_at",
    )


DUE_COLD_START_SQL = f"""
WITH {FLEET_CTES}
SELECT vehicle_id, coalesce(user_id, 0) AS user_id, component_type_vehicle_id,
       coalesce(component_type_id, 0) AS component_type_id, damage_id,
       coalesce(damage_type_id, 0) AS damage_type_id, updated_at
FROM listed
"""


def run_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the refresh workload per user and flag users with no due series."""
    return selection.summarize_workload_by_user(
        FleetSources.in_folder(folder).load(spark)
    )


RUN_COUNTERS_SQL = f"""
WITH {FLEET_CTES},
owners AS (SELECT coalesce(user_id, 0) AS owner, count(*) AS owned FROM vehicles GROUP BY ALL)
SELECT owner AS user_id, owned AS vehicle_count, count(damage_id) AS series_count,
       count(*) FILTER (prognoses = 0) AS never_predicted, count(*) FILTER (due) AS due_count,
       count(*) FILTER (due AND len(mileages) > 0 AND len(damage) > 0) AS sendable,
       count(*) FILTER (due) = 0 AS nothing_due
FROM owners LEFT JOIN status ON owner = coalesce(user_id, 0)
GROUP BY owner, owned
"""


def build_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Build the scoring service's JSON request body and callback fields for each series."""
    return submissions.build_all_payloads(
        FleetSources.in_folder(folder).load(spark)
    ).select(
        *SERIES_KEY,
        "update_date_at",
        array_size("damage").alias("damage_points"),
        array_size("mileages").alias("distance_points"),
        "payload",
        "callback_param",
    )


def refresh_cycle(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    user_id: int | None = 5,
    threshold_km: float = selection.THRESHOLD_KM,
) -> DataFrame:
    """Run the scheduled refresh for one user: select due series, submit them and log the requests.

    Pass ``user_id=None`` to process all users. Returns the requests added by this run.
    """
    store = RefreshStore.at(spark, output_dir or new_work_path(spark, "refresh"))
    report = refresh.submit_due_series(
        spark, FleetSources.in_folder(folder), store, user_id, threshold_km
    )
    return report.rows.select(
        "job_id",
        *SERIES_KEY,
        "prognosis_id",
        "status",
        "success",
        "notify",
        "user_id",
        "created_at",
        "algorithm",
    )


def refresh_resume(
    spark: SparkSession, folder: str, output_dir: str | None = None, budget: int = 2
) -> DataFrame:
    """Log up to ``budget`` due series, newest first, then resume until the queue is empty."""
    output_dir = output_dir or new_work_path(spark, "queue")

    def process_batch(limit: int | None) -> DataFrame:
        fleet = FleetSources.in_folder(folder).load(spark)
        return refresh.process_due_queue(
            fleet, RefreshStore.at(spark, output_dir), limit
        )

    process_batch(budget)
    while not process_batch(None).isEmpty():
        pass
    queue_log_df = RefreshStore.at(spark, output_dir).queue_log.read()
    return queue_log_df.select(*SERIES_KEY, "user_id", "queue_no", "run_no")


REFRESH_RESUME_SQL = f"""
WITH {FLEET_CTES}
SELECT damage_id, damage_type_id, coalesce(user_id, 0) AS user_id,
       row_number() OVER (ORDER BY updated_at DESC, damage_id, damage_type_id) AS queue_no,
       if(queue_no <= 2, 1, 2) AS run_no
FROM status WHERE due
"""


def dispatch_requests(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    budgets: Sequence[int | None] = (2, None),
) -> DataFrame:
    """Submit due series newest first, one run per budget, and log each in a request table.

    The table is initialized from ``requests`` and returned joined to the outbox on ``job_id``.
    """
    output_dir = output_dir or new_work_path(spark, "dispatch")
    sources = FleetSources.in_folder(folder)
    store = RefreshStore.at(spark, output_dir)
    request_table = StoredTable(spark, f"{output_dir}/request_table", REQUESTS)
    request_table.take_in(sources.requests)
    for budget in budgets:
        refresh.submit_due_series(
            spark,
            sources,
            store,
            budget=budget,
            request_log=request_table,
            select=selection.due_series,
        )
    outbox_df = store.outbox.read().select("job_id", *SERIES_KEY, "send_no", "run_no")
    return lookup_join(request_table.read(), outbox_df, ["job_id"])


def refresh_score_merge(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Score all due series and replace their prognoses so they are not due on the next run."""
    store = RefreshStore.at(spark, output_dir or new_work_path(spark, "rescore"))
    return refresh.score_due_series(
        spark, FleetSources.in_folder(folder), store
    ).rows.select(
        *SERIES_KEY,
        "from_km",
        last_number("results.damage").alias("damage_ahead"),
        col("updated_at").alias("update_date_at"),
        col("prognosis_count").alias("replaced"),
    )


REFRESH_SCORE_MERGE_SQL = f"""
WITH {FLEET_CTES}, {CURVES_CTES}
SELECT damage_id, damage_type_id, mileages[-1] AS from_km,
       mean_damage + slope * (from_km + 10000 - mean_km) AS damage_ahead,
       updated_at AS update_date_at, prognoses AS replaced
FROM status JOIN lines USING (damage_id, damage_type_id)
WHERE due AND isfinite(mileages[-1])
"""
