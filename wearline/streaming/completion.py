"""Matching the request stream to the service's event stream."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from wearline.functions.times import (
    epoch_micros,
    from_epoch_micros,
    micros,
    micros_between,
)
from wearline.operators.asof import join_asof
from wearline.plans.submissions import FINISHED
from wearline.session import materialize
from wearline.sources.stored import StoredTable
from wearline.streaming.feeds import Feed, foreach_batch_idempotent, run_available_now

OUTCOMES_SCHEMA = """
    job_id string, created_at timestamp_ntz, outcome string, event_id bigint,
    finished_at timestamp_ntz
"""

# Common schema for both streams. Times are epoch microseconds; ``arrived`` tracks stream progress.
_STATE_SCHEMA = "kind string, job_id string, at bigint, arrived bigint, event_id bigint, success boolean"


class TaskCompletion:
    """Reports each request once, as ``succeeded``, ``failed`` or ``timed_out``.

    The earliest finish event within ``timeout`` determines the outcome, provided it arrives within
    ``max_delay``. A request stays pending in a state table until both streams have advanced past
    the last time that could change its outcome. A stream-stream join would pair every request of a
    job with every one of its events in a single task, so each batch uses an as-of join instead.

    ``close`` resolves pending requests as if the input had ended. These outcomes are provisional:
    if more data arrives, they are discarded and the requests are resolved again.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        timeout: timedelta = timedelta(hours=1),
        max_delay: timedelta = timedelta(hours=24),
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.timeout = micros(timeout)
        self.max_delay = micros(max_delay)
        self.outcomes = StoredTable(spark, f"{folder}/outcomes", OUTCOMES_SCHEMA)
        self.closing = StoredTable(spark, f"{folder}/closing_outcomes", OUTCOMES_SCHEMA)
        self.waiting = StoredTable(spark, f"{folder}/waiting", _STATE_SCHEMA)

    def run(self, requests: Feed, events: Feed) -> None:
        """Process all available data and record the outcomes that are now final."""
        stream = self._arrivals(requests.stream(self.spark), events.stream(self.spark))
        run_available_now(
            foreach_batch_idempotent(stream, self._advance, self.waiting), self.folder
        )

    def close(self) -> DataFrame:
        """Resolve all pending requests and return the outcome of every request."""
        label = f"after-{self.waiting.write_count()}"
        state = self.waiting.read()
        provisional_outcomes = self._settle(state.filter("kind = 'request'"), state)
        return self.outcomes.read().union(
            self.closing.replace(provisional_outcomes, label)
        )

    def _arrivals(self, requests: DataFrame, events: DataFrame) -> DataFrame:
        created = epoch_micros("created_at")
        request_rows = requests.dropna(subset="job_id").select(
            lit("request").alias("kind"),
            "job_id",
            created.alias("at"),
            created.alias("arrived"),
        )
        is_on_time = micros_between("event_time", "received_at") <= self.max_delay
        is_finish = isnotnull("job_id") & (col("status") == FINISHED) & is_on_time
        event_rows = events.select(
            when(is_finish, "finish").otherwise("other").alias("kind"),
            "job_id",
            epoch_micros("event_time").alias("at"),
            epoch_micros("received_at").alias("arrived"),
            "event_id",
            "success",
        )
        return request_rows.unionByName(event_rows, allowMissingColumns=True)

    def _advance(self, batch: DataFrame, label: str) -> None:
        state = materialize(batch.unionByName(self.waiting.read()).distinct())
        is_request = col("kind") == "request"
        request_progress, event_progress = state.agg(
            *[F.max(when(side, col("arrived"))) for side in (is_request, ~is_request)]
        ).first()

        is_final = lit(False)
        if request_progress is not None and event_progress is not None:
            is_final = col("at") < min(
                request_progress, event_progress - self.timeout - self.max_delay
            )
        self.outcomes.append(
            self._settle(state.filter(is_request & is_final), state), label
        )

        # Retain the latest event regardless of kind, as it records the event stream's progress.
        is_latest_event = ~is_request & col("arrived").eqNullSafe(event_progress)
        is_pending = ~is_final & (col("kind") != "other")
        self.waiting.replace(state.filter(is_pending | is_latest_event), label)

    def _settle(self, requests: DataFrame, state: DataFrame) -> DataFrame:
        finish_events = state.filter("kind = 'finish'").withColumnRenamed(
            "at", "finished"
        )
        matched = join_asof(
            requests.select("job_id", "at"),
            finish_events.select("job_id", "finished", "event_id", "success"),
            "at",
            "finished",
            by=["job_id"],
            direction="forward",
            tie_break=["event_id"],
            tolerance=self.timeout,
        )
        outcome = when(isnull("event_id"), "timed_out").when(
            col("success"), "succeeded"
        )
        return matched.withColumns(
            {
                "created_at": from_epoch_micros("at"),
                "outcome": outcome.otherwise("failed"),
                "finished_at": from_epoch_micros("finished"),
            }
        )
