"""Build word shingle sets and encode them as tokens in a global order, rarest first.

Most shingles in a corpus occur in only one set and cannot contribute to any overlap. Shingles that
occur in exactly the same sets always appear in an overlap together, so they are merged into a
single weighted *token*. Two long near-duplicates therefore reduce to one shared token.

A shingle is a 64-bit hash of its words, and a set is keyed by a 128-bit hash of its shingles. A
token is a hash of its sets with their count encoded in the leading byte, so rare tokens sort first.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from wearline.llm import batches as arrays
from wearline.llm.exchange import Buckets, group_indices_by_bucket, hot_items
from wearline.llm.tables import sanitize_text

BUCKET_SHINGLES = 3_000_000

_POSTINGS = "bucket int, shingles binary, sets binary, counts binary"
_TOKENS = "set_key binary, token long, weight long"
_KEY = pa.binary(16)

# Number of set keys a task caches for deduplication before the cache is cleared.
_REMEMBERED_SETS = 500_000

_HASH_BITS = 56


class _ShingleSets(NamedTuple):
    """A batch of sets: each set's key as two integers, size, and sorted shingles (concatenated)."""

    keys: np.ndarray
    sizes: np.ndarray
    shingles: np.ndarray

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.sizes)), self.sizes)


def fingerprint_shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """Return each document's ``doc_id``, ``set_key`` (shared by equal sets) and ``n_shingles``."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_text_batches(batches):
            sets = _build_shingle_sets(batch["text"], words)
            yield pa.record_batch(
                [batch["doc_id"], _keys_to_binary(sets.keys), sets.sizes],
                ["doc_id", "set_key", "n_shingles"],
            )

    return docs.select(docs["doc_id"].cast("long"), sanitize_text()).mapInArrow(
        fingerprint_batches, "doc_id long, set_key binary, n_shingles long"
    )


def find_shared_tokens(docs: DataFrame, words: int, shingle_count: int) -> DataFrame:
    """Return the tokens each distinct set shares with others: ``set_key``, ``token``, ``weight``.

    A token's weight may be split across rows and must be summed. ``shingle_count``, the total size
    of the distinct sets, determines the number of buckets. To avoid skew, each hot shingle remains
    its own token and is salted with the set key, which spreads it across buckets.
    """
    texts = docs.select(sanitize_text())
    buckets = Buckets.enough_for(docs.sparkSession, shingle_count, BUCKET_SHINGLES)

    def emit_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sets in _iter_distinct_sets(batches, words):
            yield pa.record_batch({"item": sets.shingles.view(np.int64)})

    hot = docs.sparkSession.sparkContext.broadcast(
        hot_items(texts, emit_shingles, shingle_count / buckets.count / 2)
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sets in _iter_distinct_sets(batches, words):
            yield _build_postings(sets, hot.value[0], *buckets)

    def rebucket_postings(postings: pa.Table) -> pa.Table:
        return pa.table(
            _build_postings(
                _unpacked(postings), hot.value[0], buckets.count, buckets.count
            )
        )

    def build_tokens(postings: pa.Table) -> pa.Table:
        return _build_shared_tokens(_unpacked(postings), *hot.value)

    return buckets.gather(
        texts.mapInArrow(emit_postings, _POSTINGS),
        rebucket_postings,
        build_tokens,
        _TOKENS,
    )


def _build_shingle_sets(texts: pa.Array, words_per_shingle: int) -> _ShingleSets:
    words = arrays.split_words(pc.ascii_lower(texts))
    word_counts = np.diff(words.offsets)
    hashes = np.pad(
        arrays.hash_strings(words.vocabulary)[words.codes], (0, words_per_shingle)
    )

    sizes = np.maximum(word_counts - words_per_shingle + 1, word_counts > 0)
    starts = arrays.ranges(words.offsets[:-1], sizes)
    doc_lengths = np.repeat(word_counts, sizes)
    shingles = np.zeros(len(starts), np.uint64)
    for offset in range(words_per_shingle):
        shingles = arrays.mix_hashes(
            shingles + hashes[starts + offset] * (offset < doc_lengths)
        )

    sets = []
    for start, stop in pairwise(arrays.lengths_to_offsets(sizes)):
        sorted_shingles = np.sort(shingles[start:stop])
        sets.append(sorted_shingles[arrays.run_bounds(sorted_shingles)[:-1]])
    keys = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, sets)), np.uint64
    ).reshape(-1, 2)
    return _ShingleSets(
        keys, np.array([len(members) for members in sets]), np.concatenate(sets)
    )


def _iter_distinct_sets(
    batches: Iterator[pa.RecordBatch], words: int
) -> Iterator[_ShingleSets]:
    """Yield a partition's shingle sets, with best-effort deduplication through a bounded cache."""
    seen = set()
    for batch in arrays.slice_text_batches(batches):
        if len(seen) > _REMEMBERED_SETS:
            seen.clear()
        sets = _build_shingle_sets(batch["text"], words)
        is_new = np.zeros(len(sets.keys), bool)
        for index, key in enumerate(map(bytes, sets.keys)):
            is_new[index] = key not in seen
            seen.add(key)
        if sets.sizes[is_new].any():
            shingles = sets.shingles[np.repeat(is_new, sets.sizes)]
            yield _ShingleSets(sets.keys[is_new], sets.sizes[is_new], shingles)


def _build_postings(
    sets: _ShingleSets, hot: np.ndarray, buckets: int, num_groups: int
) -> pa.RecordBatch:
    """Build one row per bucket group with its shingles, their set keys and the count per set."""
    set_ids = sets.owners()
    partition_keys = sets.shingles + sets.keys[set_ids, 0] * (
        arrays.lookup(hot, sets.shingles) >= 0
    )
    rows = []
    for bucket, indices in group_indices_by_bucket(
        partition_keys % buckets % num_groups
    ):
        bounds = arrays.run_bounds(set_ids[indices])
        keys = sets.keys[set_ids[indices[bounds[:-1]]]]
        payload = sets.shingles[indices], keys, np.diff(bounds).astype(np.int32)
        rows.append((np.int32(bucket), *[values.tobytes() for values in payload]))
    columns = [pa.array(column) for column in zip(*rows)]
    return pa.record_batch(columns, ["bucket", "shingles", "sets", "counts"])


def _unpacked(postings: pa.Table) -> _ShingleSets:
    """Deserialize rows from ``_build_postings`` into partial shingle sets."""
    keys, counts, shingles = (
        np.frombuffer(b"".join(postings[name].to_pylist()), dtype)
        for name, dtype in (
            ("sets", np.uint64),
            ("counts", np.int32),
            ("shingles", np.uint64),
        )
    )
    return _ShingleSets(keys.reshape(-1, 2), counts, shingles)


def _build_shared_tokens(
    partial_sets: _ShingleSets, hot: np.ndarray, hot_counts: np.ndarray
) -> pa.Table:
    """Map each shared shingle in a bucket to a token derived from the sum of its sets' keys."""
    encoded_keys = _keys_to_binary(partial_sets.keys).dictionary_encode()
    keys = np.empty(len(encoded_keys.dictionary), np.uint64)
    keys[encoded_keys.indices.to_numpy()] = partial_sets.keys[:, 0]

    order = np.argsort(partial_sets.shingles)
    shingles = partial_sets.shingles[order]
    posting_set_ids = np.repeat(encoded_keys.indices.to_numpy(), partial_sets.sizes)[
        order
    ]
    bounds = arrays.run_bounds(shingles)
    unique_shingles = shingles[bounds[:-1]]
    counts = np.diff(bounds)
    hot_indices = arrays.lookup(hot, unique_shingles)
    candidates = np.flatnonzero((counts > 1) | (hot_indices >= 0))

    # Deduplicate (shingle, set) pairs, since several tasks may have emitted the same set.
    candidate_set_ids = posting_set_ids[
        arrays.ranges(bounds[candidates], counts[candidates])
    ]
    pairs = np.sort(
        np.repeat(candidates, counts[candidates]) * len(keys) + candidate_set_ids
    )
    shingle_ids, set_ids = np.divmod(pairs[arrays.run_bounds(pairs)[:-1]], len(keys))
    bounds = arrays.run_bounds(shingle_ids)
    set_counts = np.diff(bounds)
    frequency = np.repeat(set_counts, set_counts)
    token_hashes = np.repeat(np.add.reduceat(keys[set_ids], bounds[:-1]), set_counts)

    is_hot = hot_indices[shingle_ids] >= 0
    frequency[is_hot] = hot_counts[hot_indices[shingle_ids[is_hot]]]
    token_hashes[is_hot] = unique_shingles[shingle_ids[is_hot]]
    weights = (
        pa.table(
            {"holder": set_ids, "token": _ordered(token_hashes, frequency, is_hot)}
        )
        .filter(frequency > 1)
        .group_by(["holder", "token"], use_threads=False)
        .aggregate([([], "count_all")])
        .sort_by("holder")
    )
    set_keys = encoded_keys.dictionary.take(weights["holder"])
    return pa.table(
        {"set_key": set_keys, "token": weights["token"], "weight": weights[-1]}
    )


def _ordered(
    names: np.ndarray, frequency: np.ndarray, is_hot: np.ndarray
) -> np.ndarray:
    """Prefix token hashes with a log-frequency byte so rare tokens sort first and hot ones last."""
    frequency_bin = (
        np.minimum(6 * np.log2(frequency), 127).astype(np.int64) - 128 * ~is_hot
    )
    return frequency_bin << _HASH_BITS | (names >> np.uint64(64 - _HASH_BITS)).view(
        np.int64
    )


def _keys_to_binary(keys: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(keys.tobytes())]
    return pa.Array.from_buffers(_KEY, len(keys), buffers).cast(pa.binary())
