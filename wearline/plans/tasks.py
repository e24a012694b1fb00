"""Track the status of submitted jobs from scoring service events."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_if,
    expr,
    ifnull,
    isnotnull,
    lit,
    struct,
    to_date,
    when,
)

from wearline import schemas
from wearline.errors import ClientError, ServerError
from wearline.functions.missing import fill_null
from wearline.functions.numeric import holds
from wearline.functions.times import SECOND, micros_between
from wearline.operators.asof import join_asof
from wearline.operators.quantiles import Quantile, quantiles
from wearline.operators.skew import lookup_join
from wearline.plans.submissions import FINISHED, PENDING
from wearline.session import materialize
from wearline.sources.inputs import Source
from wearline.sources.stored import StoredTable

# Per-job state. Replies sort by (event_time, event_id) and may arrive before the request is logged.
JOB_STATES_SCHEMA = """
    job_id string, is_logged boolean, created_at timestamp_ntz,
    reply struct<event_time: timestamp_ntz, event_id: bigint, status: string, success: boolean,
        error: string, predictions: string, evaluations: string>
"""

FAILURES_SCHEMA = """
    event_id bigint, job_id string, user_id bigint, status_code int, failure_kind string,
    message string, event_time timestamp_ntz
"""


def get_submitted_jobs(requests: DataFrame) -> DataFrame:
    """Return one row per logged ``job_id`` with its earliest ``created_at``."""
    min_created_at = F.min("created_at").alias("created_at")
    return requests.dropna(subset="job_id").groupBy("job_id").agg(min_created_at)


def update_request_log(
    request_log: StoredTable, job_states: StoredTable, events: Source
) -> DataFrame:
    """Update ``status`` and ``success`` in the request log and return every logged job's state.

    A job takes its state from its latest event, excluding HTTP errors, and defaults to pending.
    Predictions and evaluations are returned only for jobs that finished successfully.

    ``job_states`` (see ``JOB_STATES_SCHEMA``) persists state from earlier events, so ``events`` may
    contain only new events, in any order. An append-only folder is read incrementally. Each call
    processes the jobs with new events or new requests and is safe to retry if interrupted.
    """
    backlog = request_log.backlog("status", events, schemas.TASK_EVENTS)
    is_first_run = backlog.written is None
    new_requests = request_log.read() if is_first_run else backlog.written
    logged_jobs = new_requests.select(
        "job_id", lit(True).alias("is_logged"), "created_at"
    )
    reply = struct(*job_states.schema["reply"].dataType.names).alias("reply")
    replies = backlog.news.filter(~holds(_is_http_error())).select("job_id", reply)
    states = _aggregate_by_job(
        logged_jobs.unionByName(replies, allowMissingColumns=True)
    )
    if job_states.write_count():
        states = materialize(states)
        states = _aggregate_by_job(
            states.union(job_states.look_up(states.select("job_id")))
        )
    status = _status(job_states.replace_groups(states, ["job_id"]))

    requests = (
        request_log.read()
        if is_first_run
        else request_log.look_up(status.select("job_id"))
    )
    state = struct("status", "success")
    changed_jobs = status.select("job_id", state.alias("new")).join(
        requests.select("job_id", state.alias("new"))
        .distinct()
        .toDF("logged_id", "old"),
        expr("job_id = logged_id AND new != old"),
        "left_semi",
    )
    updated = lookup_join(
        requests.drop("status", "success"), changed_jobs, ["job_id"], "inner"
    )
    request_log.replace_groups(updated.select("*", "new.*"), ["job_id"], backlog.label)
    return _status(job_states.read())


def record_failures(
    events: DataFrame,
    requests: DataFrame,
    failure_log: StoredTable,
    strict: bool = False,
) -> DataFrame:
    """Append new HTTP errors to ``failure_log`` (``FAILURES_SCHEMA``) and return the full table.

    With ``strict``, raise the earliest error as a ``ClientError`` or ``ServerError`` instead.
    """
    failures = events.filter(_is_http_error()).select(
        "event_id",
        "job_id",
        "status_code",
        when(col("status_code") < 500, "client")
        .otherwise("server")
        .alias("failure_kind"),
        ifnull("error", array_join("errors", " ")).alias("message"),
        "event_time",
    )
    if strict and (first := failures.orderBy("event_time", "event_id").first()):
        error_cls = ClientError if first.failure_kind == "client" else ServerError
        raise error_cls(
            f"Job {first.job_id} was refused with {first.status_code}: {first.message}"
        )

    user_id = F.min("user_id").alias("user_id")
    job_owners = requests.dropna(subset="job_id").groupBy("job_id").agg(user_id)
    failure_log.append_new(
        lookup_join(failures, job_owners, ["job_id"]).distinct(), "event_id"
    )
    return failure_log.read()


def compute_daily_latency(
    requests: DataFrame, events: DataFrame, quantile_specs: Mapping[str, Quantile]
) -> DataFrame:
    """Compute submitted, finished and successful counts and latency quantiles per request date."""
    finish_events = events.filter(col("status") == FINISHED).dropna(subset="job_id")
    jobs = join_asof(
        materialize(get_submitted_jobs(requests)),
        materialize(
            finish_events.select(
                "job_id", "event_time", "event_id", "success"
            ).distinct()
        ),
        "created_at",
        "event_time",
        by=["job_id"],
        direction="forward",
        tie_break=["event_id"],
    )
    latencies = materialize(
        jobs.select(
            to_date("created_at").alias("request_date"),
            (micros_between("created_at", "event_time") / SECOND).alias("seconds"),
            "success",
        )
    )
    counts = latencies.groupBy("request_date").agg(
        count("*").alias("job_count"),
        count("seconds").alias("finished_count"),
        count_if("success").alias("success_count"),
    )
    stats = quantiles(latencies, ["request_date"], "seconds", quantile_specs).drop(
        "value_count"
    )
    return counts.join(stats, "request_date")


def _aggregate_by_job(states: DataFrame) -> DataFrame:
    agg_funcs = {"is_logged": F.max, "created_at": F.min, "reply": F.max}
    jobs = states.dropna(subset="job_id").groupBy("job_id")
    return jobs.agg(
        *[agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    )


def _status(states: DataFrame) -> DataFrame:
    is_successful = (col("status") == FINISHED) & col("success")
    return (
        states.filter("is_logged")
        .select("job_id", "created_at", "reply.*")
        .select(
            "job_id",
            "created_at",
            "event_id",
            fill_null("status", PENDING).alias("status"),
            (isnotnull("event_id") & col("success")).alias("success"),
            "error",
            *[
                when(is_successful, col(c)).alias(c)
                for c in ("predictions", "evaluations")
            ],
        )
    )


def _is_http_error() -> Column:
    return col("status_code").between(400, 599)
