"""Pack documents into context windows by best-fit decreasing (Ding et al., 2024).

A document longer than a window is first split into window-sized chunks. All chunks are then placed
longest first, each into the open window with the smallest remaining capacity that fits it. A
segment tree over the remaining capacities finds that window.

Chunks of equal length are interchangeable, as are windows with equal remaining capacity. The plan
therefore depends only on the chunk count per length, and each step places a whole run of chunks.
The number of steps is bounded by the window size, regardless of the corpus. Spark numbers the
chunks of each length and joins them to the plan, so the result equals a single best-fit pass over
the whole corpus: partition boundaries cost no packing efficiency.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    when,
    xxhash64,
)

from wearline.llm.batches import lengths_to_offsets, ranges, slice_text_batches
from wearline.llm.exchange import shuffle_partitions
from wearline.llm.packing import assemble_sequences
from wearline.llm.tables import sanitize_text, checkpoint_table, unpack_row, pack_row
from wearline.llm.tokens import make_shared_encoder

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_ID_BYTES = 4


class PackingStep(NamedTuple):
    """An assignment of consecutive equal-length chunks to consecutive windows, ``per_window`` each.

    It covers the chunks numbered from ``first_turn`` up to, but excluding, ``end_turn``. Each of
    the windows already holds ``filled`` tokens before the step.
    """

    length: int
    first_turn: int
    end_turn: int
    first_window: int
    per_window: int
    filled: int


def tokenize_into_windows(
    docs: DataFrame,
    tokenizer_file: str,
    window_tokens: int,
    eos_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split it into full windows plus any remainder.

    Returns one row per chunk: ``doc_id``, ``start`` (its token offset in the document), ``length``,
    the whole document's ``doc_tokens``, and ``ids`` as little-endian uint32 values. A null or empty
    text yields one chunk containing ``eos_id``. Null ids and duplicate rows are treated as ordinary
    documents, extra columns are ignored, and an empty input yields no chunks. For ``by_word``, see
    ``tokens.tokenize_and_split``.
    """
    _validate_window_size(window_tokens)
    encode = make_shared_encoder(docs.sparkSession, tokenizer_file, by_word)
    eos_bytes = eos_id.to_bytes(_ID_BYTES, "little")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            ids = pc.binary_join_element_wise(encode(batch["text"]), eos_bytes, b"")
            doc_tokens = pc.binary_length(ids).to_numpy().astype(np.int64) // _ID_BYTES
            chunk_counts = -(-doc_tokens // window_tokens)
            doc_indices = np.repeat(np.arange(len(batch)), chunk_counts)
            starts = ranges(np.zeros_like(chunk_counts), chunk_counts) * window_tokens
            lengths = np.minimum(doc_tokens[doc_indices] - starts, window_tokens)
            # The chunks are contiguous in the documents' data buffer, so only the offsets are new.
            offsets = pa.array(
                lengths_to_offsets(lengths) * _ID_BYTES, pa.int32()
            ).buffers()[1]
            chunks = pa.Array.from_buffers(
                pa.binary(), len(doc_indices), [None, offsets, ids.buffers()[2]]
            )
            yield pa.record_batch(
                [
                    batch["doc_id"].take(doc_indices),
                    starts,
                    lengths,
                    doc_tokens[doc_indices],
                    chunks,
                ],
                ["doc_id", "start", "length", "doc_tokens", "ids"],
            )

    return docs.select(col("doc_id").cast("long"), sanitize_text()).mapInArrow(
        tokenize_batches, _PIECE_SCHEMA
    )


def pack_windows(chunks: DataFrame, window_tokens: int) -> DataFrame:
    """Assign each chunk its window's ``sequence_id`` and its ``offset`` there, both zero-based.

    The input needs a ``length`` column. All input columns are kept, except that those two names are
    overwritten. Every row is a separate chunk, including duplicates; equal lengths are placed in
    arbitrary order. A row whose length is null, below 1 or above the window size is left unassigned
    and gets nulls. An empty input yields an empty result.
    """
    _validate_window_size(window_tokens)
    spark = chunks.sparkSession
    # Salt each length into one bucket per task to avoid hot keys when numbering the chunks.
    salt = pmod(xxhash64("item"), lit(shuffle_partitions(spark)))
    salted = checkpoint_table(
        chunks.select(
            monotonically_increasing_id().alias("item"),
            col("length").cast("long"),
            pack_row(chunks),
        ).withColumn("lane", salt)
    )
    valid_chunks = salted.filter(col("length").between(1, window_tokens))
    length_counts = dict(valid_chunks.groupBy("length").count().collect())
    plan = np.array(list(plan_best_fit_steps(length_counts, window_tokens)), np.int64)
    steps = pa.table(
        list(plan.reshape(-1, len(PackingStep._fields)).T), PackingStep._fields
    )

    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    bucket_steps = (
        valid_chunks.groupBy("length", "lane")
        .count()
        .withColumn("before", running_count - col("count"))
        .join(broadcast(spark.createDataFrame(steps)), "length")
        .filter("first_turn < before + count AND before < end_turn")
        .withColumnsRenamed({"length": "step_length", "lane": "step_lane"})
    )
    index_in_bucket = (
        row_number().over(Window.partitionBy("length", "lane").orderBy("item")) - 1
    )
    index_in_step = "(before + in_lane - first_turn)"
    join_condition = expr(
        "length = step_length AND lane = step_lane"
        f" AND {index_in_step} BETWEEN 0 AND end_turn - first_turn - 1"
    )
    assigned = salted.withColumn("in_lane", index_in_bucket).join(
        bucket_steps.hint("shuffle_hash"), join_condition, "left"
    )
    return unpack_row(
        assigned,
        sequence_id=expr(f"first_window + {index_in_step} DIV per_window"),
        offset=expr(f"filled + {index_in_step} % per_window * length"),
    )


def build_padded_windows(
    packed_chunks: DataFrame, window_tokens: int, pad_id: int
) -> DataFrame:
    """Return each window's ``ids``, its chunks' ``doc_ids`` and ``offsets``, and its ``padding``.

    A window is padded to full size unless its length is a power of two, which can be trained on as
    a shorter sequence.
    """
    length = (octet_length("ids") / _ID_BYTES).cast("int")
    padding = when(bit_count(length) == 1, 0).otherwise(window_tokens - length)
    pad_bytes = lit(pad_id.to_bytes(_ID_BYTES, "little"))
    padded = call_function(
        "rpad", col("ids"), (length + padding) * _ID_BYTES, pad_bytes
    )
    return assemble_sequences(packed_chunks).withColumns(
        {"ids": padded, "padding": padding}
    )


def plan_best_fit_steps(
    length_counts: Mapping[int, int], window_tokens: int
) -> Iterator[PackingStep]:
    """Yield the best-fit decreasing steps for the given chunk count per length.

    A window that receives a chunk becomes an even tighter fit, so it keeps receiving chunks of that
    length until no more fit. That more than halves its remaining capacity. As each length adds at
    most two runs of windows, there are at most about ``2 * window_tokens * log2(window_tokens)``
    steps.
    """
    windows = _OpenWindows(window_tokens)
    num_opened = 0
    for length, count in sorted(length_counts.items(), reverse=True):
        start = 0
        while remaining := count - start:
            new_windows = window_tokens, range(num_opened, num_opened + remaining)
            capacity, run = windows.take_tightest(length) or new_windows
            per_window = min(capacity // length, remaining)
            used = run[: remaining // per_window]
            stop = start + len(used) * per_window
            yield PackingStep(
                length, start, stop, used.start, per_window, window_tokens - capacity
            )

            if capacity == window_tokens:
                num_opened = used.stop
            else:
                windows.add(capacity, run[len(used) :])
            windows.add(capacity - per_window * length, used)
            start = stop


class _OpenWindows:
    """Runs of windows grouped by remaining capacity and indexed by a max segment tree."""

    def __init__(self, window_tokens: int) -> None:
        self._leaves = 1 << window_tokens.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._runs: dict[int, list[range]] = {}

    def add(self, capacity: int, run: range) -> None:
        if capacity and run:
            self._runs.setdefault(capacity, []).append(run)
            self._update(capacity)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop a run with the smallest capacity that fits ``length``; return ``(capacity, run)``."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        capacity = node - self._leaves
        run = self._runs[capacity].pop()
        self._update(capacity)
        return capacity, run

    def _update(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._most_room[node] = capacity if self._runs[capacity] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )


def _validate_window_size(window_tokens: int) -> None:
    if window_tokens < 1:
        raise ValueError("window_tokens must be at least 1")
