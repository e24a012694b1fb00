"""Retry series whose latest job ended in a server error or timed out."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    ifnull,
    isnull,
    max_by,
    sha2,
    struct,
    substring,
    when,
)

from wearline import schemas
from wearline.functions.json_values import encode_json
from wearline.functions.times import time_literal
from wearline.operators.ranking import number_rows
from wearline.operators.skew import lookup_join
from wearline.plans.fleet import Fleet
from wearline.plans.outbox import Outbox
from wearline.plans.series import get_damage_curve
from wearline.plans.submissions import FINISHED, has_curve_data, with_payloads
from wearline.schemas import SERIES_KEY
from wearline.session import materialize
from wearline.sources.inputs import Source
from wearline.sources.stored import StoredTable

# Retry submission ids start here to avoid colliding with ids assigned by the original sender.
FIRST_RETRY_ID = 1 << 62

_RETRY_OUTBOX_SCHEMA = f"{schemas.SUBMISSIONS}, payload string, callback_param string"
_SKIPPED_RETRIES_SCHEMA = (
    "damage_id string, damage_type_id bigint, submission_id bigint, reason string"
)


@dataclass(frozen=True)
class RetryStore:
    """State tables for the retry job, stored under one directory."""

    outbox: Outbox
    submissions: StoredTable
    set_aside: StoredTable

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "RetryStore":
        """Open the store at ``path``, which need not exist yet."""
        return cls(
            outbox=Outbox(spark, f"{path}/retry_outbox", _RETRY_OUTBOX_SCHEMA),
            submissions=StoredTable(spark, f"{path}/submissions", schemas.SUBMISSIONS),
            set_aside=StoredTable(
                spark, f"{path}/not_retried", _SKIPPED_RETRIES_SCHEMA
            ),
        )


def retry_failed_series(
    fleet: Fleet,
    submissions: Source,
    events: DataFrame,
    store: RetryStore,
    now: datetime,
    timeout: timedelta = timedelta(hours=1),
    max_attempts: int = 3,
) -> DataFrame:
    """Requeue the series from ``find_failed_series`` and return them with the ``action`` taken.

    The action is ``retry``, ``give_up`` or ``no_data``; the last two record the series as skipped.
    A retry is recorded as a new attempt. Its job id is derived deterministically from the failed
    attempt, so no failure is retried twice.
    """
    store.outbox.complete_log(
        store.submissions.take_in(submissions), schemas.SUBMISSIONS
    )
    failed = find_failed_series(store.submissions.read(), events, now - timeout)

    components = fleet.fitted_components().select(
        "component_type_vehicle_id", "updated_at"
    )
    documents = fleet.documents.join(components, "component_type_vehicle_id")
    action = when(col("attempts") >= max_attempts, "give_up").when(
        has_curve_data(), "retry"
    )
    decisions = materialize(
        failed.join(
            documents.withColumnRenamed("_id", "damage_id"), "damage_id", "left"
        )
        .withColumn("damage", get_damage_curve())
        .withColumn("action", action.otherwise("no_data"))
        .select(*failed.columns, "action", "mileages", "damage", "updated_at")
    )
    store.set_aside.append_new(
        decisions.filter("action != 'retry'").withColumnRenamed("action", "reason"),
        "submission_id",
    )

    retry_key = encode_json(
        **{name: col(name) for name in (*SERIES_KEY, "submission_id")}
    )
    retries = decisions.filter("action = 'retry'").withColumns(
        {
            "job_id": substring(sha2(retry_key, 256), 1, 32),
            "submitted_at": time_literal(now),
        }
    )
    first_id = FIRST_RETRY_ID + store.outbox.row_count()
    unsent = store.outbox.lacking(retries, "job_id")
    new_submissions = number_rows(unsent, [], SERIES_KEY, "submission_id", first_id)
    store.outbox.send(
        with_payloads(new_submissions), store.submissions, schemas.SUBMISSIONS
    )
    return decisions.select(*failed.columns, "action")


def find_failed_series(
    submissions: DataFrame, events: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return series whose latest submission's ``outcome`` is ``server_error`` or ``timed_out``.

    A job times out if it was submitted before ``cutoff`` and has neither finished nor ended in a
    4xx or 5xx status. ``attempts`` counts the series' most recent consecutive failures.
    """
    latest_code = max_by("status_code", struct("event_time", "event_id"))
    outcome = (
        when(bool_or(col("status") == FINISHED), "finished")
        .when(latest_code.between(400, 499), "client_error")
        .when(latest_code.between(500, 599), "server_error")
    )
    job_outcomes = (
        events.dropna(subset="job_id").groupBy("job_id").agg(outcome.alias("outcome"))
    )
    fallback = when(col("submitted_at") < time_literal(cutoff), "timed_out").otherwise(
        "open"
    )
    attempts = materialize(
        lookup_join(
            submissions.dropna(subset=SERIES_KEY), job_outcomes, ["job_id"]
        ).withColumn("outcome", ifnull("outcome", fallback))
    )

    sort_key = struct("submitted_at", "submission_id")
    has_failed = col("outcome").isin("server_error", "timed_out")
    last_resets = (
        attempts.filter(~has_failed)
        .groupBy(*SERIES_KEY)
        .agg(F.max(sort_key).alias("break"))
    )
    return (
        lookup_join(attempts.filter(has_failed), last_resets, SERIES_KEY)
        .filter(isnull("break") | (sort_key > col("break")))
        .groupBy(*SERIES_KEY)
        .agg(
            max_by(struct("submission_id", "job_id", "outcome"), sort_key).alias(
                "last"
            ),
            count("*").alias("attempts"),
        )
        .select(*SERIES_KEY, "last.*", "attempts")
    )
