"""Submit series to an external scoring service from the executors and poll for the results.

Each task submits a whole batch before polling, so the service processes the jobs concurrently. The
wire protocol is service-specific: supply a client that implements ``ScoringClient``.
"""

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from wearline.functions.arrays import array_length
from wearline.functions.missing import fill_null
from wearline.plans.fleet import Fleet
from wearline.plans.results import parse_predicted_curve
from wearline.plans.selection import due_series
from wearline.plans.submissions import (
    with_request_columns,
    with_curve_arrays,
    with_payloads,
)
from wearline.schemas import SERIES_KEY
from wearline.session import REPEATED_JSON_KEYS, materialize, switched_on


class ScoringClient(Protocol):
    """Client for a scoring service. Both methods signal a failed job by raising an exception."""

    def submit(self, job_id: str, payload: str, callback_param: str) -> str:
        """Start a job and return its task id. Spark task retries resubmit the same ``job_id``."""

    def poll(self, task_id: str) -> str | None:
        """Return the task's predictions as JSON, or ``None`` if it is still running."""


@dataclass(frozen=True)
class ScoringLimits:
    """Concurrency limits, poll interval and timeout for the scoring service."""

    connections: int = 16
    jobs_in_flight: int = 500
    poll_seconds: float = 15.0
    timeout_seconds: float = 3600.0


def score_due_remotely(
    fleet: Fleet,
    client_factory: Callable[[], ScoringClient],
    limits: ScoringLimits = ScoringLimits(),
) -> DataFrame:
    """Submit every due series that has data to the service; see ``score_remotely``."""
    due = with_request_columns(due_series(fleet).filter("has_data"))
    return score_remotely(
        with_payloads(with_curve_arrays(due, fleet.documents)), client_factory, limits
    )


def score_remotely(
    messages: DataFrame,
    client_factory: Callable[[], ScoringClient],
    limits: ScoringLimits = ScoringLimits(),
) -> DataFrame:
    """Submit each outbox row and return its ``success`` flag with ``results`` or an ``error``.

    The responses are materialized before returning, so downstream actions never resubmit jobs.
    """
    key_cols = ["job_id", *SERIES_KEY]

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = client_factory()
        for batch in batches:
            for start in range(0, batch.num_rows, limits.jobs_in_flight):
                jobs = batch.slice(start, limits.jobs_in_flight)
                results, errors = _run_jobs(client, jobs.to_pylist(), limits)
                output = jobs.select(key_cols).append_column(
                    "answer", pa.array(results, pa.string())
                )
                yield output.append_column("error", pa.array(errors, pa.string()))

    requests = messages.select(*key_cols, "payload", "callback_param")
    schema = (
        requests.select(*key_cols).schema.add("answer", "string").add("error", "string")
    )
    responses = requests.repartition(limits.connections, "job_id").mapInArrow(
        score_partition, schema
    )
    with switched_on(messages.sparkSession, REPEATED_JSON_KEYS):
        parsed = materialize(
            responses.withColumn("results", parse_predicted_curve("answer"))
        )
    success = array_length("results.mileage") > 0
    return parsed.select(
        *key_cols,
        success.alias("success"),
        when(success, col("results")).alias("results"),
        when(~success, fill_null("error", "unreadable predictions")).alias("error"),
    )


def _run_jobs(
    client: ScoringClient, jobs: list[dict], limits: ScoringLimits
) -> tuple[list, list]:
    """Submit and poll the jobs. Return their results and errors; for each job, one is ``None``."""
    results = [None] * len(jobs)
    errors = [None] * len(jobs)

    def try_call(index: int, func: Callable, *args: str) -> str | None:
        try:
            return func(*args)
        except Exception as error:
            errors[index] = f"{type(error).__name__}: {error}"
            return None

    def get_pending_indices() -> list[int]:
        outcomes = enumerate(zip(results, errors))
        return [index for index, outcome in outcomes if outcome == (None, None)]

    task_ids = [
        try_call(
            index, client.submit, job["job_id"], job["payload"], job["callback_param"]
        )
        for index, job in enumerate(jobs)
    ]
    deadline = time.monotonic() + limits.timeout_seconds
    while True:
        for index in get_pending_indices():
            results[index] = try_call(index, client.poll, task_ids[index])
        if not get_pending_indices() or time.monotonic() >= deadline:
            break
        time.sleep(limits.poll_seconds)
    for index in get_pending_indices():
        errors[index] = "timed out"
    return results, errors
