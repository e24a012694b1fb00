"""Bin-pack pieces into as few sequences as possible, with lower bounds as optimality certificates.

Pieces are hashed into partitions of bounded size, and each partition is packed by best-fit
decreasing. Dual feasible functions (Fekete and Schepers, 2001) give a lower bound on the number of
sequences a partition needs. A partition that meets its bound is provably optimal. Underfilled
sequences from the other partitions are repartitioned and repacked. Sequences are never split across
partitions, so each new partition knows its input sequence count and keeps the better of the old and
new packings.

Only ids and lengths are shuffled during packing; the other columns are joined back at the end.
"""

import logging
import math
from bisect import bisect_left, insort
from collections import defaultdict
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count_if,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from wearline.llm.batches import run_bounds
from wearline.llm.exchange import apply_per_bucket
from wearline.llm.tables import join_annotations, checkpoint_table, unpack_row, pack_row

_PLACEMENT_SCHEMA = (
    "item long, length long, sequence_id long, offset long,"
    " partition_sequences long, partition_bound long, loose boolean"
)

# Evaluate the Fekete-Schepers functions u(k) for k from 1 up to this value.
_ROUNDING_STEPS = 10

_log = logging.getLogger(__name__)


def pack(
    pieces: DataFrame,
    capacity: int,
    partition_pieces: int = 50_000,
    max_repack_rounds: int = 3,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, packed contiguously from 0.

    The total length of a sequence never exceeds ``capacity``. The input must have a ``length``
    column; all input columns are preserved. ``partition_sequences`` and ``partition_bound`` are the
    sequence count and its lower bound for the partition in which the piece was last packed.

    Every row is a separate piece, including duplicates. Rows whose length is null, below 1 or above
    the capacity are left unassigned and get nulls. Pieces of equal length are placed in input
    order. Repacking runs at most ``max_repack_rounds`` times and stops early after a round that
    saves no sequences. Empty input produces an empty result.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    indexed_pieces = checkpoint_table(
        pieces.select(monotonically_increasing_id().alias("item"), pack_row(pieces))
    )
    length = col("row.length").cast("long")
    pending = indexed_pieces.filter(length.between(1, capacity)).select(
        "item", length.alias("length"), col("item").alias("sequence_id")
    )
    piece_count = sequence_count = pending.count()

    finalized = []
    for round_index in range(max_repack_rounds + 1):
        num_partitions = max(1, math.ceil(piece_count / partition_pieces))
        bucket = pmod(
            xxhash64("sequence_id", lit(round_index)), lit(num_partitions)
        ).cast("int")
        bucketed = pending.select(
            "item", "length", "sequence_id", bucket.alias("bucket")
        )
        packed = checkpoint_table(
            apply_per_bucket(
                bucketed, partial(_repack, capacity=capacity), _PLACEMENT_SCHEMA
            )
        )
        finalized.append(packed.filter(~col("loose")))
        pending = packed.filter("loose")

        count_before = sequence_count
        is_first_piece = col("offset") == 0
        count_after, piece_count, sequence_count = packed.agg(
            count_if(is_first_piece),
            count_if("loose"),
            count_if(is_first_piece & col("loose")),
        ).first()
        _log.info(
            "%d partitions packed %d sequences into %d",
            num_partitions,
            count_before,
            count_after,
        )
        if (
            num_partitions == 1
            or sequence_count < 2
            or (round_index and count_after == count_before)
        ):
            break

    placements = reduce(DataFrame.union, finalized, pending)
    placement_columns = (
        "sequence_id",
        "offset",
        "partition_sequences",
        "partition_bound",
    )
    return unpack_row(
        join_annotations(indexed_pieces, placements, "item"),
        **{c: col(c) for c in placement_columns},
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.filter(isnotnull("sequence_id"))
        .groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def best_fit(lengths: list[int], capacity: int) -> list[int]:
    """Assign each item, in order, to the fullest bin it fits in.

    Returns each item's bin id, which is the index of the first item in that bin.
    """
    free_capacities = []
    bins_by_free_capacity = defaultdict(list)
    bin_ids = []
    for item, length in enumerate(lengths):
        index = bisect_left(free_capacities, length)
        if index == len(free_capacities):
            bin_id, free_capacity = item, capacity
        else:
            free_capacity = free_capacities[index]
            bin_id = bins_by_free_capacity[free_capacity].pop()
            if not bins_by_free_capacity[free_capacity]:
                del free_capacities[index]
        bin_ids.append(bin_id)
        if free_capacity := free_capacity - length:
            if not bins_by_free_capacity[free_capacity]:
                insort(free_capacities, free_capacity)
            bins_by_free_capacity[free_capacity].append(bin_id)
    return bin_ids


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack these lengths.

    A dual feasible function maps lengths that fit in one bin to values that sum to at most 1, so
    its sum over all lengths is a lower bound. Two families are composed here. The first ignores
    lengths below a threshold and counts a length as a full bin if it leaves less free capacity than
    the threshold. The second is either the identity or rounds a length to a multiple of 1 / k.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    thresholds = np.concatenate([[0], sizes, capacity + 1 - sizes])
    thresholds = thresholds[2 * thresholds <= capacity + 1]
    small_end = np.searchsorted(sizes, thresholds)
    large_start = np.searchsorted(sizes, capacity - thresholds, side="right")
    full_bins = counts.sum() - np.concatenate([[0], np.cumsum(counts)])[large_start]

    def compute_bound(values: np.ndarray, scaled_capacity: int) -> int:
        prefix_sums = np.concatenate([[0], np.cumsum(values * counts)])
        return int(
            (
                full_bins
                - (prefix_sums[small_end] - prefix_sums[large_start]) // scaled_capacity
            ).max()
        )

    bounds = [compute_bound(sizes, capacity)]
    for k in range(1, _ROUNDING_STEPS + 1):
        quotient, remainder = np.divmod((k + 1) * sizes, capacity)
        bounds.append(
            compute_bound(
                np.where(remainder, quotient * capacity, k * sizes), k * capacity
            )
        )
    return max(bounds)


def _repack(partition: pa.Table, capacity: int) -> pa.Table:
    """Repack a partition, compute its lower bound and flag sequences for the next round.

    The existing packing is kept if it uses fewer sequences. Each sequence takes the id of one of
    its items, which keeps sequence ids unique across partitions.
    """
    partition = partition.sort_by([("length", "descending"), ("item", "ascending")])
    items, lengths, current_ids = (
        partition[c].to_numpy() for c in ("item", "length", "sequence_id")
    )
    repacked_ids = items[best_fit(lengths.tolist(), capacity)]
    sequence_ids = (
        repacked_ids
        if len(np.unique(repacked_ids)) <= len(np.unique(current_ids))
        else current_ids
    )

    order = np.argsort(sequence_ids, kind="stable")
    items = items[order]
    lengths = lengths[order]
    sequence_ids = sequence_ids[order]
    boundaries = run_bounds(sequence_ids)
    piece_counts = np.diff(boundaries)
    starts = np.cumsum(lengths) - lengths
    sequence_lengths = np.add.reduceat(lengths, boundaries[:-1])

    partition_bound = lower_bound(lengths, capacity)
    needs_repack = sequence_lengths < capacity
    if len(sequence_lengths) == partition_bound:
        # The bound is rounded up, so the shortest sequence may still be merged in another partition.
        needs_repack &= np.arange(len(sequence_lengths)) == sequence_lengths.argmin()
    return pa.table(
        {
            "item": items,
            "length": lengths,
            "sequence_id": sequence_ids,
            "offset": starts - np.repeat(starts[boundaries[:-1]], piece_counts),
            "partition_sequences": np.full(len(items), len(sequence_lengths)),
            "partition_bound": np.full(len(items), partition_bound),
            "loose": np.repeat(needs_repack, piece_counts),
        }
    )
