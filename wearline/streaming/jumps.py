"""Parallel trigger detection for skewed (hot) series.

Each trigger depends on the previous one, but the first trigger in a block of readings determines
all the others in that block. Each block therefore builds a jump table independently, mapping every
possible first trigger to the resulting last trigger and trigger count. A single task then
propagates the series state through these tables with one lookup per block. This gives each block
its entry state, so all blocks can be processed in parallel.

An entry state never exceeds the maximum mileage and timestamp before its block, so a table ends at
the first reading that satisfies the trigger condition against both maxima. For increasing mileage,
this limits the table to the readings within one threshold distance.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ifnull, struct
from pyspark.sql.types import StructType

from wearline.operators.blocks import BLOCK_COLUMN, Blocks, ScanFrame, greatest
from wearline.schemas import SERIES_KEY

# Per-series state: the mileage and timestamp of the last trigger, and the running trigger count.
STATE = ["fired_km", "fired_at", "firings"]

_ENTERED = f"""damage_id string, damage_type_id bigint, {BLOCK_COLUMN} int,
    fired_km double, fired_at timestamp_ntz, firings int"""
_TABLES = f"""{_ENTERED}, jumps array<struct<
    km: double, at: timestamp_ntz, last_km: double, last_at: timestamp_ntz, firings: bigint>>"""


def with_entry_states(readings: Blocks, threshold_km: float) -> DataFrame:
    """Return the readings with each split series' ``STATE`` advanced to the start of each block."""
    entry_states_df = (
        jump_tables(readings.cut_groups(), threshold_km)
        .repartition(*SERIES_KEY)
        .sortWithinPartitions(*SERIES_KEY, BLOCK_COLUMN)
        .mapInArrow(partial(_propagate_entry_states, threshold_km), _ENTERED)
        .select(*SERIES_KEY, BLOCK_COLUMN, struct(*STATE).alias("_entry"))
    )
    state_updates = {name: ifnull(f"_entry.{name}", name) for name in STATE}
    return (
        readings.with_block_values(entry_states_df)
        .with_columns(state_updates)
        .rows.drop("_entry")
    )


def jump_tables(hot: Blocks, threshold_km: float) -> DataFrame:
    """Return one row per block with the series' initial state and the block's ``jumps`` table."""
    max_km = greatest("mileage", ScanFrame.BEFORE)
    max_at = greatest("read_at", ScanFrame.BEFORE)
    with_maxima = hot.scan({"_top_km": max_km, "_top_at": max_at}).with_columns(
        {
            "_top_km": F.greatest("_top_km", "fired_km"),
            "_top_at": F.greatest("_top_at", "fired_at"),
        }
    )
    return with_maxima.map_sorted(
        partial(_build_jump_tables, threshold_km), StructType.fromDDL(_TABLES)
    )


def find_next_trigger_indices(
    km: np.ndarray, at: np.ndarray, threshold_km: float
) -> np.ndarray:
    """Return, for each reading, the index of the first reading that would trigger relative to it.

    A match has a later timestamp and a mileage more than ``threshold_km`` higher. If there is no
    match, the index is ``len(km)``.

    Later readings form a prefix in descending timestamp order. Each prefix decomposes into segments
    with power-of-two lengths. Within a segment sorted by descending mileage, the readings that
    exceed the threshold again form a prefix.
    """
    count = len(km)
    km_desc_order = np.argsort(km)[::-1]
    time_desc_order = np.argsort(at)[::-1]
    num_later = count - np.searchsorted(at[time_desc_order[::-1]], at, side="right")
    # Binary search using the same subtraction as the trigger condition; a sum rounds differently.
    num_exceeding = np.zeros(count, int)
    km_desc = np.append(km[km_desc_order], -np.inf)
    for bit in reversed(range(count.bit_length())):
        probe = np.minimum(num_exceeding + (1 << bit) - 1, count)
        num_exceeding += (km_desc[probe] - km > threshold_km) << bit

    km_ranks = np.argsort(km_desc_order)[time_desc_order]
    next_indices = np.full(count, count)
    for bit in range(count.bit_length()):
        offsets = (np.arange(count) >> bit) * count
        sorted_keys = np.sort(offsets + km_ranks)
        prefix_min = (
            np.minimum.accumulate(km_desc_order[sorted_keys - offsets] - offsets)
            + offsets
        )
        query_indices = np.flatnonzero(num_later >> bit & 1)
        segment = (num_later[query_indices] >> bit) - 1
        end = np.searchsorted(
            sorted_keys, segment * count + num_exceeding[query_indices]
        )
        matches = np.where(end > segment << bit, prefix_min[end - 1], count)
        next_indices[query_indices] = np.minimum(next_indices[query_indices], matches)
    return next_indices


def _build_jump_tables(
    threshold_km: float, readings: pa.Table, offsets: np.ndarray
) -> pa.Table:
    starts = np.flatnonzero(offsets == 0)
    columns = [
        readings[name].to_numpy()
        for name in ("mileage", "read_at", "_top_km", "_top_at")
    ]
    tables = []
    for start, stop in pairwise([*starts, len(offsets)]):
        km, at, max_km, max_at = (column[start:stop] for column in columns)
        # A reading cannot trigger if an earlier arrival would trigger relative to it, so backward
        # jumps only start from readings whose table entries are never used.
        next_indices = find_next_trigger_indices(km, at, threshold_km)
        steps = (next_indices < len(km)).astype(np.int64)
        last = np.where(steps, next_indices, np.arange(len(km)))
        while (last[last] != last).any():
            steps, last = steps + steps[last], last[last]

        exceeds_maxima = (km - max_km[0] > threshold_km) & (at > max_at[0])
        size = exceeds_maxima.argmax() + 1 if exceeds_maxima.any() else len(km)
        jumps = {
            "km": km,
            "at": at,
            "last_km": km[last],
            "last_at": at[last],
            "firings": steps + 1,
        }
        tables.append(pa.record_batch(jumps).to_struct_array()[:size])
    list_offsets = np.cumsum([0, *map(len, tables)], dtype=np.int32)
    blocks = readings.select([*SERIES_KEY, BLOCK_COLUMN, *STATE]).take(starts)
    return blocks.append_column(
        "jumps", pa.ListArray.from_arrays(list_offsets, pa.concat_arrays(tables))
    )


def _propagate_entry_states(
    threshold_km: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    current_key = state = None
    for batch in batches:
        blocks = batch.drop_columns("jumps")
        entry_states = blocks.to_pylist()
        for block, table in zip(entry_states, batch["jumps"]):
            if current_key != (series_key := [block[key] for key in SERIES_KEY]):
                current_key = series_key
                state = [block[name] for name in STATE]
            block.update(zip(STATE, state))

            fired_km, fired_at, trigger_count = state
            km, at = (table.values.field(name).to_numpy() for name in ("km", "at"))
            can_trigger = (km - fired_km > threshold_km) & (
                at > np.datetime64(fired_at)
            )
            if can_trigger.any():
                jump = table.values[can_trigger.argmax()].as_py()
                state = [
                    jump["last_km"],
                    jump["last_at"],
                    trigger_count + jump["firings"],
                ]
        yield pa.RecordBatch.from_pylist(entry_states, blocks.schema)
