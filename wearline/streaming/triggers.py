"""Stateful detection of due series from the reading feed."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from wearline.functions.missing import finite
from wearline.operators.blocks import BLOCK_COLUMN, Blocks, ScanFrame, greatest
from wearline.operators.projections import fill_defaults
from wearline.plans.selection import DEFAULT_PROGNOSIS_DATE, THRESHOLD_KM
from wearline.schemas import SERIES_KEY
from wearline.session import materialize
from wearline.sources.partitioned import BucketedTable
from wearline.sources.stored import KeyedTable, StoredTable
from wearline.streaming.feeds import Feed, foreach_batch_idempotent, run_available_now
from wearline.streaming.jumps import STATE, with_entry_states

TRIGGERS_SCHEMA = """
    reading_id bigint, damage_id string, damage_type_id bigint, mileage double,
    read_at timestamp_ntz, prior_km double, trigger_no int
"""

_LAST_TRIGGER_SCHEMA = """
    damage_id string, damage_type_id bigint, mileage double, read_at timestamp_ntz, trigger_no int
"""
_INITIAL_STATE = dict(zip(STATE, (0, DEFAULT_PROGNOSIS_DATE, 0)))
_BLOCK_KEY = [*SERIES_KEY, BLOCK_COLUMN]
_READING_COLUMNS = ["reading_id", *SERIES_KEY, "mileage", "read_at"]
_ARRIVAL_ORDER = ("received_at", "reading_id")


class DistanceTrigger:
    """Emits a trigger when a series has advanced in both distance and time since its last trigger.

    State is stored as one row per series, and each micro-batch reads only the buckets for its keys.
    A trigger only increases the state's mileage and timestamp, so readings that fail the trigger
    condition against the stored state are filtered out early. The remaining readings are sorted and
    scanned one trigger at a time. Skewed (hot) series are first pruned and split into blocks, and
    ``jumps`` computes each block's entry state so the blocks can be processed independently.
    """

    def __init__(
        self, spark: SparkSession, folder: str, threshold_km: float = THRESHOLD_KM
    ) -> None:
        if threshold_km < 0:
            raise ValueError("The threshold must not be negative")
        self.spark = spark
        self.folder = folder
        self.threshold_km = threshold_km
        self.triggers = StoredTable(spark, f"{folder}/triggers", TRIGGERS_SCHEMA)
        state_table = BucketedTable(
            spark, f"{folder}/last_firings", _LAST_TRIGGER_SCHEMA, SERIES_KEY
        )
        self.last_firings = KeyedTable(state_table, SERIES_KEY, ["trigger_no"])

    def run(self, reading_feed: Feed) -> None:
        """Process all available readings and append the resulting triggers."""
        stream_df = reading_feed.stream(self.spark).select(
            *_READING_COLUMNS, "received_at"
        )
        run_available_now(
            foreach_batch_idempotent(stream_df, self._advance, self.last_firings.table),
            self.folder,
        )

    def _advance(self, batch_df: DataFrame, batch_label: str) -> None:
        triggers_df = (
            self.candidates(batch_df)
            .repartition(*_BLOCK_KEY)
            .sortWithinPartitions(*_BLOCK_KEY, *_ARRIVAL_ORDER)
            .select(*_READING_COLUMNS, BLOCK_COLUMN, *STATE)
            .mapInArrow(partial(_detect_triggers, self.threshold_km), TRIGGERS_SCHEMA)
        )
        self.last_firings.upsert(
            self.triggers.append(triggers_df, batch_label), batch_label
        )

    def candidates(self, readings_df: DataFrame) -> DataFrame:
        """Return the readings that could trigger, each with the entry state of its block."""
        blocks = Blocks.of(readings_df, SERIES_KEY, _ARRIVAL_ORDER)
        state_df = self.last_firings.look_up(readings_df.select(SERIES_KEY)).toDF(
            *SERIES_KEY, *STATE
        )
        candidates_df = fill_defaults(
            blocks.rows.join(state_df, SERIES_KEY, "left"), _INITIAL_STATE
        ).filter(
            (finite("mileage") - col("fired_km") > self.threshold_km)
            & (col("read_at") > col("fired_at"))
        )
        if not blocks.has_cuts:
            return candidates_df
        pruned_df = materialize(
            _filter_trigger_candidates(blocks.with_rows(candidates_df))
        )
        return with_entry_states(blocks.with_rows(pruned_df), self.threshold_km)


def _filter_trigger_candidates(readings: Blocks) -> DataFrame:
    """Drop readings in split series that cannot trigger, regardless of the prior state.

    A reading that is newer than all earlier arrivals satisfies the timestamp condition. It either
    triggers or its mileage is too low. In both cases, no later arrival with the same or lower
    mileage can trigger.
    """
    hot_blocks = readings.cut_groups()
    in_order_km = expr("IF(read_at <= _newest, NULL, mileage)")
    with_cutoff = (
        hot_blocks.with_rows(hot_blocks.rows.distinct())
        .scan(
            {"_newest": greatest("read_at", ScanFrame.BEFORE)}, summarising=hot_blocks
        )
        .scan({"_bar": greatest(in_order_km, ScanFrame.BEFORE)})
    )
    unsplit_df = readings.rows.filter(~readings.in_cut_group)
    return unsplit_df.union(
        with_cutoff.rows.filter("_bar IS NULL OR mileage > _bar").select(
            *unsplit_df.columns
        )
    )


def _detect_triggers(
    threshold_km: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Scan sorted readings, finding the next trigger for every series in a batch on each pass."""
    previous_key = previous_state = None
    for batch in batches:
        keys = batch.select(_BLOCK_KEY)
        key_changes = [
            np.asarray(pc.not_equal(key[1:], key[:-1])) for key in keys.columns
        ]
        is_group_start = np.append(True, np.any(key_changes, axis=0))
        group_ids = np.cumsum(is_group_start) - 1
        fired_km, fired_at, trigger_counts = (
            batch[name].to_numpy()[is_group_start] for name in STATE
        )
        if keys[:1].to_pylist() == previous_key:
            fired_km[0], fired_at[0], trigger_counts[0] = previous_state

        mileage = batch["mileage"].to_numpy()
        read_at = batch["read_at"].to_numpy()
        prior_km = np.zeros(len(batch))
        trigger_no = np.zeros(len(batch), np.int32)
        indices = np.arange(len(batch))
        while len(indices):
            groups = group_ids[indices]
            indices = indices[
                (mileage[indices] - fired_km[groups] > threshold_km)
                & (read_at[indices] > fired_at[groups])
            ]
            triggered = indices[np.diff(group_ids[indices], prepend=-1) != 0]
            groups = group_ids[triggered]
            prior_km[triggered], trigger_no[triggered] = (
                fired_km[groups],
                trigger_counts[groups] + 1,
            )
            fired_km[groups], fired_at[groups], trigger_counts[groups] = (
                mileage[triggered],
                read_at[triggered],
                trigger_no[triggered],
            )

        previous_key = keys[-1:].to_pylist()
        previous_state = (fired_km[-1], fired_at[-1], trigger_counts[-1])
        columns = [*batch.select(_READING_COLUMNS).columns, prior_km, trigger_no]
        yield pa.record_batch(
            columns, [*_READING_COLUMNS, "prior_km", "trigger_no"]
        ).filter(trigger_no > 0)
