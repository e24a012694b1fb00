"""Remove repeated passages using a sparse suffix array built by a distributed merge sort.

Each task sorts the suffixes at the anchors of its texts (see ``anchors``) and shuffles them as
front-coded runs, bucketed by the suffix's seed. A suffix is truncated after its last window and
carries a *lead*: the bytes from the start of its first window to the anchor. Each bucket merges its
runs with a loser tree, producing its partition of the suffix array along with the longest common
prefix (LCP) lengths of adjacent suffixes.

A window that starts ``o`` bytes before its anchor is repeated if and only if another suffix matches
``width - o`` bytes of its suffix and ``o`` bytes of its lead. Hashes are only used to select
anchors and buckets; matching always compares the actual bytes.

Bucket skew is mitigated in two ways. Segments that repeat within a task are resolved locally and
shuffled only once. For a hot seed that would fill a bucket on its own, the windows are sorted
individually and bucketed by a hash of their full content.
"""

import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    col,
    collect_list,
    ifnull,
    lag,
    lit,
    octet_length,
    sort_array,
    substr,
    when,
    zip_with,
)

from wearline.functions.arrays import bind
from wearline.llm import anchors
from wearline.llm.anchors import Segments
from wearline.llm.batches import lookup, lengths_to_offsets, slice_text_batches
from wearline.llm.exchange import Buckets, group_indices_by_bucket, hot_items
from wearline.llm.sorted_runs import (
    common_prefix_lengths,
    front_encode,
    front_decode,
    merge_runs,
)
from wearline.llm.tables import join_annotations, add_document_key, checkpoint_table

BUCKET_SUFFIXES = 300_000

_RUN_SUFFIXES = 100_000
_REMEMBERED_SEGMENTS = 100_000
_MAX_WIDTH = 65_535

# Each shuffle row holds either a sorted run or a list of spans that its task resolved locally.
_RUNS = "bucket int, entries binary, tails binary, leads binary, settled binary"
_RUN_SCHEMA = pa.schema(
    {"bucket": pa.int32()}
    | dict.fromkeys(["entries", "tails", "leads", "settled"], pa.binary())
)
_ENTRY = np.dtype(
    [("key", "<i8"), ("anchor", "<i4"), ("bucket", "<i4")]
    + [(name, "<u2") for name in ("lead", "length", "shared")]
)


def remove_repeated_passages(docs: DataFrame, width: int = 200) -> DataFrame:
    """Remove every byte covered by a substring of ``width`` bytes that occurs more than once.

    Texts are treated as UTF-8 bytes of any length, and null as empty. Substrings never cross
    document boundaries, but may repeat within a document and may overlap. Repeats are detected on
    the original input and all occurrences are removed, so duplicate rows end up empty unless they
    are shorter than ``width``.

    Returns one row per input row with ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as a
    list of ``start`` and exclusive ``end``, and the ``kept`` bytes. A span may start or end inside
    a multi-byte character. Empty input produces an empty result.
    """
    if not anchors.WORD_BYTES <= width <= _MAX_WIDTH:
        raise ValueError(f"width must be from {anchors.WORD_BYTES} to {_MAX_WIDTH}")
    text_bytes = ifnull(col("text").cast("binary"), lit(b"")).alias("text")
    docs = add_document_key(docs.select("doc_id", "text")).select(
        "key", "row.doc_id", text_bytes
    )

    spans_df = checkpoint_table(
        _merge_spans_by_key(_find_repeated_spans(docs.select("key", "text"), width))
    )
    spans = ifnull("spans", array())
    return join_annotations(docs, spans_df, "key").select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        spans.alias("spans"),
        bind(col("text"), lambda text: _remove_spans(text, spans)).alias("kept"),
    )


def _find_repeated_spans(texts: DataFrame, width: int) -> DataFrame:
    """Return spans (``key``, ``start``, ``end``) that cover exactly the repeated windows."""
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    suffix_count = total_bytes / anchors.mean_spacing(width)
    buckets = Buckets.enough_for(texts.sparkSession, suffix_count, BUCKET_SUFFIXES)

    def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            chunk = _TextChunk(batch, width)
            for segments in anchors.find_segments(chunk.buffer, chunk.offsets, width):
                yield pa.record_batch({"item": chunk.seeds(segments).view(np.int64)})

    hot_seeds = texts.sparkSession.sparkContext.broadcast(
        hot_items(texts, extract_seeds, suffix_count / buckets.count)[0]
    )

    def build_sorted_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        known_duplicates = set()
        for batch in slice_text_batches(batches):
            chunk = _TextChunk(batch, width)
            for segments, bucket_hashes in chunk.routed_segments(hot_seeds.value):
                rows = chunk.runs(segments, bucket_hashes, buckets, known_duplicates)
                yield pa.RecordBatch.from_pylist(list(rows), _RUN_SCHEMA)

    # Sort first: local deduplication depends on row order, and a retry must emit the same rows.
    return buckets.gather(
        texts.sortWithinPartitions("key").mapInArrow(build_sorted_runs, _RUNS),
        _merge_and_split_runs,
        lambda bucket: _find_bucket_spans(bucket, width),
        "key long, start long, end long",
    )


class _TextChunk:
    """A batch of texts concatenated into a single buffer."""

    def __init__(self, batch: pa.RecordBatch, width: int) -> None:
        self.batch = batch
        self.width = width
        self.buffer = b"".join(batch["text"].to_pylist())
        self.offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        return [
            self.buffer[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]

    def seeds(self, segments: Segments) -> np.ndarray:
        return anchors.fingerprints(
            self.buffer, segments.anchors, anchors.seed_bytes(self.width)
        )

    def routed_segments(
        self, hot_seeds: np.ndarray
    ) -> Iterator[tuple[Segments, np.ndarray]]:
        """Yield bounded batches of segments, with the hashes that determine their buckets."""
        parts, count = [], 0
        for segments in anchors.find_segments(self.buffer, self.offsets, self.width):
            seeds = self.seeds(segments)
            is_hot = lookup(hot_seeds, seeds) >= 0
            windows = segments.take(is_hot).windows(self.width)
            parts.append((*segments.take(~is_hot), seeds[~is_hot]))
            parts.append(
                (
                    *windows,
                    anchors.fingerprints(self.buffer, windows.starts, self.width),
                )
            )
            count += len(seeds) + len(windows.starts)
            if count >= _RUN_SUFFIXES:
                yield _concat_segments(parts)
                parts, count = [], 0
        if count:
            yield _concat_segments(parts)

    def runs(
        self,
        segments: Segments,
        bucket_hashes: np.ndarray,
        buckets: Buckets,
        known_duplicates: set[bytes],
    ) -> Iterator[dict]:
        """Yield the spans of segments known to repeat in this task, then one sorted run per bucket.

        ``known_duplicates`` caches those segments. One occurrence of each is still shuffled so that
        other segments can match it.
        """
        if len(known_duplicates) > _REMEMBERED_SEGMENTS:
            known_duplicates.clear()
        contents = self.cut(segments.starts, segments.ends)
        first_indices = {}
        for i, content in enumerate(contents):
            if (
                content not in known_duplicates
                and first_indices.setdefault(content, i) != i
            ):
                known_duplicates.add(content)

        duplicate_indices = np.flatnonzero(
            [content in known_duplicates for content in contents]
        )
        if len(duplicate_indices):
            keys, starts = self._located(segments.starts[duplicate_indices])
            ends = starts + (segments.ends - segments.starts)[duplicate_indices]
            spans = _merge_overlapping_spans(np.column_stack([keys, starts, ends]))
            yield {
                "bucket": zlib.crc32(spans) % buckets.first_hop,
                "settled": spans.tobytes(),
            }

        unique_indices = np.fromiter(first_indices.values(), np.int64)
        segments = segments.take(unique_indices)
        entries = np.zeros(len(unique_indices), _ENTRY)
        entries["key"], entries["anchor"] = self._located(segments.anchors)
        entries["bucket"] = bucket_hashes[unique_indices] % buckets.count
        entries["lead"] = segments.anchors - segments.starts
        entries["length"] = segments.ends - segments.anchors
        for bucket, indices in group_indices_by_bucket(
            entries["bucket"] % buckets.first_hop
        ):
            suffixes = self.cut(segments.anchors[indices], segments.ends[indices])
            order = sorted(range(len(indices)), key=suffixes.__getitem__)
            indices, suffixes = indices[order], [suffixes[i] for i in order]
            leads = self.cut(segments.starts[indices], segments.anchors[indices])
            yield _run(bucket, entries[indices], suffixes, leads)

    def _located(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map buffer offsets to document keys and offsets within those documents."""
        text_indices = np.searchsorted(self.offsets, places, side="right") - 1
        return (
            self.batch["key"].to_numpy()[text_indices],
            places - self.offsets[text_indices],
        )


def _concat_segments(parts: list[tuple]) -> tuple[Segments, np.ndarray]:
    *columns, bucket_hashes = map(np.concatenate, zip(*parts))
    return Segments(*columns), bucket_hashes


def _run(
    bucket: int, entries: np.ndarray, suffixes: list[bytes], leads: list[bytes]
) -> dict:
    """Serialize sorted suffixes into a compressed shuffle row."""
    entries["shared"], tails = front_encode(suffixes)
    fields = {"entries": entries.tobytes(), "tails": tails, "leads": b"".join(leads)}
    return {"bucket": bucket} | {
        name: zstandard.compress(value) for name, value in fields.items()
    }


class _SortedRuns:
    """The sorted runs in a table of shuffle rows, with ``entries`` indexed across all runs."""

    def __init__(self, rows: pa.Table) -> None:
        self.rows = rows.filter(rows["entries"].is_valid()).to_pylist()
        self.parts = [
            np.frombuffer(buffer, _ENTRY) for buffer in self._unpacked("entries")
        ]
        self.entries = np.concatenate([np.empty(0, _ENTRY), *self.parts])

    def merged(self) -> Iterator[tuple[int, bytes, int]]:
        """Yield (LCP length with the previous suffix, suffix, entry index) in sorted order."""
        run_bounds = pairwise(lengths_to_offsets([len(part) for part in self.parts]))
        runs = []
        for part, tails in zip(self.parts, self._unpacked("tails")):
            lcps = part["shared"].tolist()
            suffixes = front_decode(lcps, part["length"].tolist(), tails)
            runs.append(zip(lcps, suffixes, range(*next(run_bounds))))
        return merge_runs(runs)

    def leads(self, indices: list[int]) -> list[bytes]:
        leads = b"".join(self._unpacked("leads"))
        offsets = lengths_to_offsets(self.entries["lead"]).tolist()
        return [leads[offsets[i] : offsets[i + 1]] for i in indices]

    def _unpacked(self, column: str) -> Iterator[bytes]:
        return (zstandard.decompress(row[column]) for row in self.rows)


def _merge_and_split_runs(rows: pa.Table) -> pa.Table:
    """Merge runs that span several buckets, then split the result into one run per bucket."""
    runs = _SortedRuns(rows)
    suffixes = {index: suffix for _, suffix, index in runs.merged()}
    order, suffixes = list(suffixes), list(suffixes.values())
    entries = runs.entries[order]
    leads = runs.leads(order)
    run_rows = [
        _run(
            bucket,
            entries[indices],
            [suffixes[i] for i in indices],
            [leads[i] for i in indices],
        )
        for bucket, indices in group_indices_by_bucket(entries["bucket"])
    ]
    resolved_rows = rows.filter(rows["settled"].is_valid()).to_pylist()
    return pa.Table.from_pylist(run_rows + resolved_rows, _RUN_SCHEMA)


def _find_bucket_spans(bucket: pa.Table, width: int) -> pa.Table:
    resolved_spans = np.frombuffer(
        b"".join(bucket["settled"].drop_null().to_pylist()), np.int64
    )
    matched_spans = _find_repeated_windows(
        *_find_shared_seed_suffixes(_SortedRuns(bucket), anchors.seed_bytes(width)),
        width,
    )
    spans = _merge_overlapping_spans(
        np.concatenate([resolved_spans.reshape(-1, 3), matched_spans])
    )
    return pa.table(list(spans.T), ["key", "start", "end"])


def _find_shared_seed_suffixes(
    runs: _SortedRuns, seed_bytes: int
) -> tuple[np.ndarray, list[bytes]]:
    """Return the entries and leads of suffixes that share a seed, in sorted order."""
    order, lcps, prev_index = [], [], None
    for lcp, _, index in runs.merged():
        if lcp >= seed_bytes:
            if order[-1:] != [prev_index]:
                order.append(prev_index)
                lcps.append(0)
            order.append(index)
            lcps.append(lcp)
        prev_index = index

    entries = runs.entries[order]
    entries["shared"] = lcps
    return entries, runs.leads(order)


def _find_repeated_windows(
    entries: np.ndarray, leads: list[bytes], width: int
) -> np.ndarray:
    """Return the span covered by each suffix's repeated windows, which overlap at the anchor."""
    reversed_leads = [lead[::-1] for lead in leads]
    lead_order = sorted(range(len(leads)), key=reversed_leads.__getitem__)
    lead_lcps = np.array(
        common_prefix_lengths([reversed_leads[i] for i in lead_order]), int
    )
    lead_rank = np.argsort(lead_order)
    suffix_lcps, lead_lengths, suffix_lengths = (
        entries[name].astype(np.int32) for name in ("shared", "lead", "length")
    )

    bytes_before, bytes_after = np.zeros((2, len(entries)), np.int64)
    for offset in range(width - anchors.seed_bytes(width) + 1):
        candidates = np.flatnonzero(
            (lead_lengths >= offset) & (suffix_lengths >= width - offset)
        )
        suffix_groups = np.cumsum(suffix_lcps < width - offset)[candidates]
        lead_groups = np.cumsum(lead_lcps < offset)[lead_rank[candidates]]
        _, window_ids, counts = np.unique(
            suffix_groups * (len(entries) + 1) + lead_groups,
            return_inverse=True,
            return_counts=True,
        )
        repeated = candidates[counts[window_ids] > 1]
        bytes_before[repeated] = offset
        bytes_after[repeated] = np.maximum(bytes_after[repeated], width - offset)

    anchor = entries["anchor"]
    return np.column_stack(
        [entries["key"], anchor - bytes_before, anchor + bytes_after]
    )[bytes_after > 0]


def _merge_overlapping_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent (key, start, end) spans that have the same key."""
    keys, starts, ends = spans[np.lexsort((spans[:, 1], spans[:, 0]))].T
    key_offsets = np.unique(keys, return_inverse=True)[1] << 32
    running_max_end = np.maximum.accumulate(ends + key_offsets) - key_offsets
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = (keys[1:] != keys[:-1]) | (starts[1:] > running_max_end[:-1])
    return np.column_stack(
        [
            keys[is_boundary[:-1]],
            starts[is_boundary[:-1]],
            running_max_end[is_boundary[1:]],
        ]
    )


def _merge_spans_by_key(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into one sorted ``spans`` array per ``key``."""
    window_spec = Window.partitionBy("key").orderBy("start")
    is_span_start = col("start") > lag("reach", 1, -1).over(window_spec)
    merges_with_next = col("reach") >= F.lead("start").over(window_spec)
    boundaries = spans.withColumn("reach", F.max("end").over(window_spec)).select(
        "key",
        when(is_span_start, col("start")).alias("start"),
        when(merges_with_next, None).otherwise(col("reach")).alias("end"),
    )
    agg_exprs = [
        sort_array(collect_list(name)).alias(name) for name in ("start", "end")
    ]
    merged_spans = arrays_zip("start", "end").alias("spans")
    return boundaries.groupBy("key").agg(*agg_exprs).select("key", merged_spans)


def _remove_spans(data: Column, spans: Column) -> Column:
    retained_slices = zip_with(
        array_prepend(spans["end"], lit(0).cast("long")),
        array_append(spans["start"], octet_length(data).cast("long")),
        lambda start, end: substr(data, start + 1, end - start).cast("string"),
    )
    return array_join(retained_slices, "").cast("binary")
