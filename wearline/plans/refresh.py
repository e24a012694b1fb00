"""Scheduled refresh jobs.

Each job persists its state in tables under a ``store`` directory and can be interrupted at any
point. A rerun resumes from those tables, so no request is lost or logged twice.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit, substring, when

from wearline import schemas
from wearline.functions.arrays import last_number
from wearline.functions.curves import finite_points, fit_line
from wearline.functions.missing import finite
from wearline.functions.times import quote_time
from wearline.operators.ranking import number_rows
from wearline.operators.skew import MAX_BLOCK_ROWS
from wearline.operators.sort_keys import to_sort_columns
from wearline.plans.fleet import Fleet, FleetSources
from wearline.plans.outbox import AppendableTable, Outbox
from wearline.plans.prognosis import project_curve
from wearline.plans.selection import NEWEST_FIRST, THRESHOLD_KM, due_pairs, due_series
from wearline.plans.submissions import (
    FINISHED,
    with_request_columns,
    with_curve_arrays,
    with_payloads,
)
from wearline.plans.tasks import JOB_STATES_SCHEMA
from wearline.schemas import HISTORY, SERIES_KEY
from wearline.session import materialize
from wearline.sources.partitioned import BucketedTable
from wearline.sources.stored import StoredTable

log = logging.getLogger(__name__)

_SERIES_KEY_SCHEMA = "damage_id string, damage_type_id bigint"
OUTBOX_SCHEMA = f"""{schemas.REQUESTS}, {_SERIES_KEY_SCHEMA},
    prognosis_id string, payload string, callback_param string, send_no bigint, run_no int"""
SKIPPED_SERIES_SCHEMA = (
    f"job_id string, {_SERIES_KEY_SCHEMA}, created_at timestamp_ntz, reason string"
)
QUEUE_LOG_SCHEMA = (
    f"{schemas.REQUESTS}, {_SERIES_KEY_SCHEMA}, queue_no bigint, run_no int"
)


@dataclass(frozen=True)
class RefreshStore:
    """State tables for the refresh jobs, stored under one directory."""

    outbox: Outbox
    requests: BucketedTable
    job_states: BucketedTable
    set_aside: StoredTable
    queue_log: StoredTable
    history: BucketedTable

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "RefreshStore":
        """Open the store at ``path``, which need not exist yet."""
        return cls(
            outbox=Outbox(spark, f"{path}/outbox", OUTBOX_SCHEMA),
            requests=BucketedTable(
                spark, f"{path}/requests", schemas.REQUESTS, ["job_id"]
            ),
            job_states=BucketedTable(
                spark, f"{path}/job_states", JOB_STATES_SCHEMA, ["job_id"]
            ),
            set_aside=StoredTable(spark, f"{path}/set_aside", SKIPPED_SERIES_SCHEMA),
            queue_log=StoredTable(spark, f"{path}/queue_log", QUEUE_LOG_SCHEMA),
            history=BucketedTable(
                spark, f"{path}/prognosis_history", HISTORY, SERIES_KEY
            ),
        )

    def with_own_history(self, fleet: Fleet) -> Fleet:
        """Return the fleet with this store's prognoses, plus any new ones from its source."""
        if not self.history.write_count():
            return fleet
        return fleet.reading(
            history=self.history.take_in(fleet.sources.history, "_id").read()
        )


@dataclass(frozen=True)
class RefreshReport:
    """Metrics collected during one run's writes. ``rows`` has one row per submitted series."""

    rows: DataFrame
    submitted: int
    logged: int
    set_aside: int

    def __str__(self) -> str:
        if not (self.submitted or self.logged or self.set_aside):
            return "Nothing was due"
        return f"Submitted {self.submitted}, logged {self.logged}, set aside {self.set_aside}"


def submit_due_series(
    spark: SparkSession,
    sources: FleetSources,
    store: RefreshStore,
    user_id: int | None = None,
    threshold_km: float = THRESHOLD_KM,
    now: datetime | None = None,
    budget: int | None = None,
    request_log: AppendableTable | None = None,
    select: Callable[[Fleet, float], DataFrame] = due_pairs,
) -> RefreshReport:
    """Write unsent requests for due series to the outbox, newest first, and log them.

    Due series without data are recorded as skipped and do not count against the budget.

    Args:
        budget: the maximum number of requests to send in this run; unlimited by default.
        request_log: a caller-owned table, treated as append-only. Defaults to the store's copy of
            the fleet's request table.
        select: ``due_pairs`` or ``due_series``.
    """
    fleet = store.with_own_history(sources.load(spark, user_id))
    if request_log is None:
        request_log = store.requests.take_in(fleet.sources.requests)
    backfilled_count = store.outbox.complete_log(request_log, schemas.REQUESTS)
    due = materialize(
        store.outbox.lacking(
            with_request_columns(select(fleet, threshold_km), now), "job_id"
        )
    )

    skipped = due.filter("NOT has_data").withColumn(
        "reason", lit("no mileages or no damage")
    )
    skipped_count = _insert_new_jobs(store.set_aside, skipped)
    batch = _select_next_batch(due.filter("has_data"), store.outbox, "send_no", budget)
    messages = with_payloads(with_curve_arrays(batch, fleet.documents))
    sent = store.outbox.send(messages, request_log, schemas.REQUESTS)
    return _build_report(
        sent.rows, sent.total, backfilled_count + sent.total, skipped_count
    )


def process_due_queue(
    fleet: Fleet,
    store: RefreshStore,
    budget: int | None = None,
    threshold_km: float = THRESHOLD_KM,
) -> DataFrame:
    """Log up to ``budget`` due series that are not yet in the queue log, newest first.

    ``queue_no`` and ``run_no`` continue from the stored log. Returns the rows appended by this run.
    """
    due = with_request_columns(due_series(store.with_own_history(fleet), threshold_km))
    pending = materialize(store.queue_log.lacking(due, "job_id"))
    return store.queue_log.append(
        _select_next_batch(pending, store.queue_log, "queue_no", budget)
    )


def score_due_series(
    spark: SparkSession,
    sources: FleetSources,
    store: RefreshStore,
    user_id: int | None = None,
    threshold_km: float = THRESHOLD_KM,
    now: datetime | None = None,
) -> RefreshReport:
    """Score each due series with a linear fit in Spark and replace its stored prognoses.

    The history is written last, because that write is what stops a series from being due. The write
    contains only the new prognoses.
    """
    fleet = sources.load(spark, user_id)
    store.requests.take_in(fleet.sources.requests)
    fleet = fleet.reading(
        history=store.history.take_in(fleet.sources.history, "_id").read()
    )
    due = with_curve_arrays(
        with_request_columns(due_series(fleet, threshold_km), now), fleet.documents
    )
    metrics = Observation()
    scored = materialize(
        _with_prognosis(due).observe(metrics, expr("count_if(reason IS NULL) n"))
    )

    refreshed = scored.filter("reason IS NULL")
    skipped_count = _insert_new_jobs(
        store.set_aside, scored.filter("reason IS NOT NULL")
    )
    report = _build_report(
        refreshed,
        metrics.get["n"],
        _insert_new_jobs(store.requests, refreshed),
        skipped_count,
    )
    if report.submitted:
        store.history.replace_groups(refreshed, SERIES_KEY)
    return report


def _select_next_batch(
    pending: DataFrame, target: StoredTable, sequence_col: str, budget: int | None
) -> DataFrame:
    """Select the newest pending rows, continuing the sequence and ``run_no`` from ``target``."""
    offset = target.row_count()
    order_by = [NEWEST_FIRST, *SERIES_KEY, "job_id"]
    if budget is not None and budget <= MAX_BLOCK_ROWS:
        pending = materialize(pending.orderBy(*to_sort_columns(order_by)).limit(budget))
    batch = number_rows(pending, [], order_by, sequence_col, start=offset + 1)
    if budget is not None:
        batch = batch.filter(col(sequence_col) <= offset + budget)
    return batch.withColumn("run_no", lit(target.write_count() + 1))


def _insert_new_jobs(table: StoredTable, jobs: DataFrame) -> int:
    """Insert the jobs that are not already in the table and return the number inserted."""
    return table.append_counted(table.lacking(jobs, "job_id")).total


def _with_prognosis(due: DataFrame) -> DataFrame:
    """Replace the curve arrays with a prognosis in the history schema, or a skip ``reason``."""
    fitted = due.withColumns(
        {
            "line": fit_line(finite_points("mileages", "damage")),
            "from_km": finite(last_number("mileages")),
        }
    )
    reason = when(isnull("line"), "fewer than two distinct mileages").when(
        isnull("from_km"), "the last mileage is not finite"
    )
    return fitted.withColumns(
        {
            "_id": substring("job_id", 1, 24),
            "update_date_at": quote_time("updated_at"),
            "results": project_curve("line", "from_km"),
            "status": lit(FINISHED),
            "success": lit(True),
            "reason": reason,
        }
    ).drop("mileages", "damage", "line")


def _build_report(
    df: DataFrame, submitted: int, logged: int, skipped: int
) -> RefreshReport:
    report = RefreshReport(df, submitted, logged, skipped)
    log.info("%s", report)
    return report
