"""Incrementally maintain the list of due series from new readings and prognoses."""

import logging
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, ifnull, isnotnull, lit, struct, when

from wearline import schemas
from wearline.functions.missing import is_finite
from wearline.operators.projections import fill_defaults
from wearline.plans import selection
from wearline.plans.fleet import Fleet, FleetSources
from wearline.plans.submissions import with_request_columns
from wearline.schemas import SERIES_KEY
from wearline.session import materialize
from wearline.sources.inputs import Source, digest, read_incremental
from wearline.sources.partitioned import BucketedTable
from wearline.sources.stored import StoredTable

log = logging.getLogger(__name__)

TRANSITIONS_SCHEMA = """
    run_no int, damage_id string, damage_type_id bigint, transition string, last_km double,
    prior_km double
"""

# Each struct sorts by recency, so taking the max of each gives the latest state of a series.
_STATE_SCHEMA = """
    damage_id string, damage_type_id bigint,
    listing struct<run_no: int, user_id: bigint, updated_at: timestamp_ntz, last_km: double>,
    reading struct<read_at: timestamp_ntz, reading_id: bigint, mileage: double>,
    prognosis struct<prior_at: timestamp_ntz, prognosis_id: string, prior_km: double>,
    is_due boolean, transition string, run_no int
"""

# Inputs to the due rule. A series is rewritten only if these or its due status change.
_FACT_COLUMNS = [
    "listing.user_id",
    "listing.updated_at",
    "listing.last_km",
    "reading",
    "prognosis",
]

_MIN_BUCKETS = 64


class RunReport(NamedTuple):
    """Row counts for one run, collected during its writes."""

    run_no: int
    entered: int
    left: int
    logged: int


class DueList:
    """Tracks series state and due-status transitions, and logs a request when a series becomes due.

    A run reads the buckets of the series that have updates and writes only the series that change.
    The transitions and requests tables are never read. The state is written first and includes the
    run's transitions, so log entries missed by an interrupted run are recovered exactly once.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        threshold_km: float = selection.THRESHOLD_KM,
        buckets: int | None = None,
    ) -> None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        buckets = buckets or max(_MIN_BUCKETS, partitions)
        self.threshold_km = threshold_km
        self.state = BucketedTable(
            spark, f"{folder}/series", _STATE_SCHEMA, SERIES_KEY, buckets
        )
        self.transitions = StoredTable(
            spark, f"{folder}/transitions", TRANSITIONS_SCHEMA
        )
        self.requests = StoredTable(spark, f"{folder}/due_requests", schemas.REQUESTS)

    def due(self) -> DataFrame:
        """Return the currently due series with ``user_id``, ``last_km`` and ``prior_km``."""
        due = _with_comparison_values(self.state.read().filter("is_due"))
        return due.select(*SERIES_KEY, "user_id", "last_km", "prior_km")

    def run(
        self,
        run_no: int,
        readings: DataFrame,
        prognoses: DataFrame,
        fleet: Fleet | None = None,
        now: datetime | None = None,
    ) -> RunReport:
        """Apply a batch of updates, tolerating out-of-order and duplicate rows.

        Args:
            run_no: increases with each run. If the run's state is already stored, only its
                pending log writes are completed.
            fleet: the series that are new or whose document or vehicle has changed; all series
                on the first run. Updates are retained even for series not yet listed in a fleet.
        """
        return self._apply(
            run_no,
            f"run-{run_no}",
            _build_state_updates(run_no, readings, prognoses, fleet),
            now,
        )

    def catch_up(
        self, sources: FleetSources, readings: Source, now: datetime | None = None
    ) -> RunReport:
        """Process newly added reading and prognosis files as the next run.

        If the threshold or the vehicle, component or document files have changed, all series are
        compared with their stored state. Changed series are written, and deleted series are
        removed from the list.
        """
        spark = self.state.spark
        labels = self.state.labels()
        run_no = int(labels[-1].split("-")[1]) + 1 if labels else 1
        new_readings = read_incremental(spark, readings, schemas.READINGS, labels)
        new_prognoses = read_incremental(
            spark, sources.history, schemas.HISTORY, labels
        )
        fingerprints = [
            read_incremental(spark, sources.vehicles, schemas.VEHICLES, []).mark,
            read_incremental(spark, sources.components, schemas.COMPONENTS, []).mark,
            read_incremental(
                spark, sources.documents, schemas.DOCUMENT_CURVES, []
            ).mark,
        ]
        input_digest = digest([*fingerprints, float(self.threshold_km)])
        full_refresh = not (
            all(fingerprints) and labels and labels[-1].endswith(input_digest)
        )
        fleet = sources.load(spark) if full_refresh else None
        updates = _build_state_updates(
            run_no, new_readings.rows, new_prognoses.rows, fleet
        )
        label = f"run-{run_no}-{new_readings.mark}-{new_prognoses.mark}-{input_digest}"
        return self._apply(run_no, label, updates, now, full_refresh)

    def _apply(
        self,
        run_no: int,
        label: str,
        updates: DataFrame,
        now: datetime | None,
        full_refresh: bool = False,
    ) -> RunReport:
        for previous_label in self.state.labels()[-1:]:
            if previous_label != label and not self.requests.has(previous_label):
                self._publish(
                    previous_label, self.state.written_as(previous_label), now
                )

        if self.state.has(label):
            changed = self.state.written_as(label)
        else:
            changes = self._changes(self._with_stored(updates, full_refresh), run_no)
            changed = self.state.replace_groups(changes, SERIES_KEY, label)
        report = RunReport(run_no, *self._publish(label, changed, now))
        log.info("Run %d: %d series entered, %d left, %d requests logged", *report)
        return report

    def _with_stored(self, updates: DataFrame, full_refresh: bool) -> DataFrame:
        """Merge updates with existing state, keeping the previous rule inputs in ``stored``."""
        if not self.state.write_count():
            return updates.withColumn("stored", lit(None))
        snapshot = {"stored": struct(*_FACT_COLUMNS)}
        if full_refresh:
            return _latest(
                [updates, self.state.read().withColumns(snapshot).drop("listing")]
            )
        updates = materialize(updates)
        return _latest(
            [
                updates,
                self.state.look_up(updates.select(SERIES_KEY)).withColumns(snapshot),
            ]
        )

    def _changes(self, series: DataFrame, run_no: int) -> DataFrame:
        is_due = (
            selection.exceeds_distance_threshold(self.threshold_km)
            & selection.has_new_data()
        )
        transition = when(
            is_due != col("is_due"), when(is_due, "entered").otherwise("left")
        )
        return (
            _with_comparison_values(series)
            .withColumn("transition", transition)
            .filter(
                isnotnull("transition")
                | ~struct(*_FACT_COLUMNS).eqNullSafe(col("stored"))
            )
            .withColumns({"is_due": is_due, "run_no": lit(run_no)})
        )

    def _publish(
        self, label: str, changed: DataFrame, now: datetime | None
    ) -> tuple[int, ...]:
        transitions = _with_comparison_values(changed.filter("transition IS NOT NULL"))
        has_entered = col("transition") == "entered"
        written = self.transitions.append_counted(
            transitions, label, entered=has_entered
        )
        requests = self.requests.append_counted(
            with_request_columns(transitions.filter(has_entered), now), label
        )
        return (
            written.counts["entered"],
            written.total - written.counts["entered"],
            requests.total,
        )


def _build_state_updates(
    run_no: int, readings: DataFrame, prognoses: DataFrame, fleet: Fleet | None
) -> DataFrame:
    reading = struct("read_at", "reading_id", "mileage").alias("reading")
    prognosis = struct("prior_at", "prognosis_id", "prior_km").alias("prognosis")
    updates = [
        readings.filter(is_finite("mileage")).select(*SERIES_KEY, reading),
        selection.get_prior_prognoses(prognoses).select(*SERIES_KEY, prognosis),
    ]
    if fleet is not None:
        listing = struct(
            lit(run_no).alias("run_no"), "user_id", "updated_at", "last_km"
        )
        updates.append(
            selection.get_listed_series(fleet).select(
                *SERIES_KEY, listing.alias("listing")
            )
        )
    else:
        updates[0] = updates[0].withColumn("listing", lit(None))
    return _latest([df.withColumn("is_due", lit(False)) for df in updates])


def _latest(dfs: list[DataFrame]) -> DataFrame:
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    latest = [F.max(name).alias(name) for name in combined.drop(*SERIES_KEY).columns]
    return combined.dropna(subset=SERIES_KEY).groupBy(*SERIES_KEY).agg(*latest)


def _with_comparison_values(state: DataFrame) -> DataFrame:
    flattened = state.select(
        "*",
        "listing.user_id",
        "listing.updated_at",
        ifnull("reading.mileage", "listing.last_km").alias("last_km"),
        "prognosis.*",
    )
    defaults = {
        "user_id": 0,
        "last_km": 0,
        "prior_km": 0,
        "prior_at": selection.DEFAULT_PROGNOSIS_DATE,
    }
    return fill_defaults(flattened, defaults)
