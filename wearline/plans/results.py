"""Parse the scoring service's callbacks and merge them into the prognosis history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    isnull,
    lit,
    max_by,
    struct,
    substring_index,
    when,
)

from wearline import schemas
from wearline.functions import json_values
from wearline.functions.arrays import bind, array_length
from wearline.functions.missing import ColumnOrName
from wearline.operators.filters import SplitResult
from wearline.operators.sets import drop_duplicates
from wearline.operators.sort_keys import SortKey
from wearline.plans.selection import parse_prognosis_time
from wearline.plans.submissions import FINISHED
from wearline.session import REPEATED_JSON_KEYS, materialize, switched_on
from wearline.sources.inputs import Source
from wearline.sources.stored import StoredTable

INVALID_CALLBACKS_SCHEMA = """
    event_id bigint, job_id string, callback_param string, predictions string, reason string
"""

# A prognosis with its source event and parsed timestamp.
DELIVERED_PROGNOSES_SCHEMA = (
    f"{schemas.HISTORY}, event_id bigint, job_id string, made_at timestamp_ntz"
)

# Oldest first. On a tie, a callback takes precedence over a stored prognosis (null event_id).
PRECEDENCE_ORDER = ("made_at", SortKey("event_id", nulls_first=True), "_id")

# The id of a callback prognosis is this prefix plus its event id, so later merges can trace it.
_CALLBACK_ID_PREFIX = "callback:"


def parse_predicted_curve(predictions: ColumnOrName) -> Column:
    """Parse the service's JSON into ``mileage`` and ``damage`` arrays, each null if malformed."""

    def extract_arrays(parsed: Column) -> Column:
        fields = {n: json_values.field(parsed, n) for n in ("mileage", "damage")}
        return struct(
            *[json_values.as_number_list(v).alias(n) for n, v in fields.items()]
        )

    return bind(json_values.parse_json_strict(predictions), extract_arrays)


def parse_callbacks(events: DataFrame) -> SplitResult:
    """Split successful callbacks into prognoses and invalid callbacks.

    See ``DELIVERED_PROGNOSES_SCHEMA`` and ``INVALID_CALLBACKS_SCHEMA``, respectively.
    """
    with switched_on(events.sparkSession, REPEATED_JSON_KEYS):
        validated = materialize(_validate_callbacks(events))
    accepted = validated.filter("reason IS NULL").withColumns(
        {
            "_id": concat(lit(_CALLBACK_ID_PREFIX), col("event_id").cast("string")),
            "made_at": parse_prognosis_time("update_date_at"),
        }
    )
    return SplitResult(
        accepted.drop("reason", "callback_param", "predictions"),
        validated.filter("reason IS NOT NULL").dropDuplicates(["event_id"]),
    )


def _validate_callbacks(events: DataFrame) -> DataFrame:
    """Parse successful callbacks, adding a ``reason`` and the raw JSON to invalid ones."""

    def extract_series(parsed: Column) -> Column:
        parsers = {
            "damage_id": json_values.as_text,
            "damage_type_id": json_values.as_integer,
            "update_date_at": json_values.as_text,
        }
        return struct(
            *[
                parse(json_values.field(parsed, n)).alias(n)
                for n, parse in parsers.items()
            ]
        )

    parsed = events.filter((col("status") == FINISHED) & col("success")).withColumns(
        {
            "series": bind(
                json_values.parse_json_strict("callback_param"), extract_series
            ),
            "results": parse_predicted_curve("predictions"),
        }
    )
    has_null_key = isnull("series.damage_id") | isnull("series.damage_type_id")
    reason = when(has_null_key, "callback_param names no series").when(
        array_length("results.mileage") == 0, "predictions hold no mileages"
    )
    raw = [
        when(reason.isNotNull(), col(n)).alias(n)
        for n in ("callback_param", "predictions")
    ]
    return parsed.select(
        "event_id", "job_id", "series.*", "results", reason.alias("reason"), *raw
    )


def get_latest_prognoses(prognoses: DataFrame) -> DataFrame:
    """Return the latest prognosis for each series, according to ``PRECEDENCE_ORDER``."""
    return drop_duplicates(prognoses, schemas.SERIES_KEY, PRECEDENCE_ORDER, keep="last")


def merge_callbacks(
    history: StoredTable, events: Source, quarantine: StoredTable
) -> DataFrame:
    """Upsert callbacks into the history, keeping and returning the latest prognosis per series.

    ``events`` may contain only the new events; an append-only directory is read incrementally.
    After the first call, only series with new callbacks or newly stored prognoses are processed,
    and only those that change are written. Stored prognoses with a null series key are left
    unchanged.
    """
    backlog = history.backlog("merge", events, schemas.TASK_EVENTS)
    callbacks = parse_callbacks(backlog.news)
    quarantine.append_new(callbacks.rejected, "event_id")

    keys = schemas.SERIES_KEY
    if backlog.written is None:
        stored = history.read()
        latest = _resolve_merge_candidates(stored, callbacks.accepted).select(
            "winner.*"
        )
        null_key_rows = stored.filter(isnull("damage_id") | isnull("damage_type_id"))
        history.replace(latest.union(null_key_rows), backlog.label)
    else:
        affected_keys = callbacks.accepted.select(keys).union(
            backlog.written.select(keys)
        )
        resolved = _resolve_merge_candidates(
            history.look_up(affected_keys), callbacks.accepted
        )
        changed = resolved.filter("NOT winner._id <=> only_id").select("winner.*")
        history.replace_groups(changed, keys, backlog.label)
    return _with_origin(history.read())


def _resolve_merge_candidates(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Select the latest stored or incoming prognosis for each series as ``winner``.

    ``only_id`` is the id of the stored prognosis if the series has exactly one, otherwise null.
    """
    candidates = _with_origin(stored).withColumn("stored_id", col("_id"))
    latest = max_by(struct(*stored.columns), struct("made_at", "event_id", "_id"))
    only_id = when(count("stored_id") == 1, F.max("stored_id"))
    return (
        candidates.unionByName(incoming, allowMissingColumns=True)
        .groupBy(*schemas.SERIES_KEY)
        .agg(latest.alias("winner"), only_id.alias("only_id"))
    )


def _with_origin(stored: DataFrame) -> DataFrame:
    """Add ``made_at`` and the source ``event_id``, dropping prognoses with a null series key."""
    event_id = when(
        col("_id").startswith(_CALLBACK_ID_PREFIX), substring_index("_id", ":", -1)
    )
    return stored.dropna(subset=schemas.SERIES_KEY).withColumns(
        {
            "made_at": parse_prognosis_time("update_date_at"),
            "event_id": event_id.try_cast("bigint"),
        }
    )
