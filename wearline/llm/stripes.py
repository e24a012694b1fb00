"""Count n-grams using the stripes pattern (Lin and Dyer, 2010).

A prefix's stripe holds the counts of the words that follow it. The end of a text segment also
counts as a word, so a stripe sums to the frequency of its prefix. Each task builds stripes for its
own partition, and stripes with the same prefix are summed elementwise after a shuffle.

The first pass counts unigrams and bigrams. A frequent n-gram cannot contain a rare bigram, so the
second pass, which counts longer n-grams, also splits segments at bigrams that a bitmap identifies
as rare. The bitmap is bounded in size; collisions shuffle more stripes but do not affect counts.

Stripes are shuffled as compressed packets, one per bucket. To avoid skew, the stripe of a hot
prefix is split by the hash of the next word. Hashes are used only to assign buckets; comparisons
always use the words themselves.
"""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    explode,
    ifnull,
    lit,
    octet_length,
    size,
    split,
    url_decode,
    url_encode,
)

from wearline.llm import batches as arrays
from wearline.llm.exchange import Buckets, group_indices_by_bucket, hot_items
from wearline.llm.language import UNDETERMINED
from wearline.llm.tables import sanitize_text, checkpoint_table

# Segment delimiters. N-grams never span these characters.
PIECE_ENDS = ".,;:!?\n\v\f\r"

# The end-of-segment token, and a translation table that maps delimiters to it and lowercases ASCII.
_END = "."
_FOLDED = bytes.maketrans(
    (string.ascii_uppercase + PIECE_ENDS).encode(),
    (string.ascii_lowercase + _END * len(PIECE_ENDS)).encode(),
)

_PACKETS = "bucket int, keys binary, words binary, per_stripe binary, per_entry binary"
_MERGED = "key string, total long, top long, extensions map<string, long>"

# Maximum token positions per chunk when building stripes, regardless of document length.
_PLACES = 1 << 19

# The bitmap uses 16 bits per frequent bigram and is capped at 32 MB.
_PAIRS_PER_CELL = 4
_MAX_CELLS = 1 << 22

# A stripe is split if it could account for this fraction of a bucket.
_HOT_SHARE = 1 / 16
_BYTES_PER_WORD = 6


class _Stripes(NamedTuple):
    """Stripes stored as flat arrays of entries, with each stripe's entries contiguous.

    An entry counts how often ``vocabulary[word]`` follows ``keys[stripe]``. A key is the language
    and the words of the prefix, joined by spaces.
    """

    keys: pa.Array
    is_split: np.ndarray
    vocabulary: pa.Array
    stripes: np.ndarray
    words: np.ndarray
    counts: np.ndarray
    buckets: np.ndarray


class _PrefixLevel(NamedTuple):
    """Prefixes of a single length and their next-word counts."""

    keys: pa.Array
    hashes: np.ndarray
    stripes: np.ndarray
    words: np.ndarray
    counts: np.ndarray


def merged_stripes(
    docs: DataFrame, max_words: int, min_count: int, bucket_bytes: int = 8 << 20
) -> DataFrame:
    """Compute stripes for all prefixes shorter than ``max_words`` words, including the empty one.

    Each row has a ``lang``, a ``prefix`` (an array of words), the stripe's ``total``, a
    word-to-count map of the ``extensions`` that reach ``min_count``, and their ``top`` count (0 if
    there are none). A split stripe spans several rows with disjoint words; other stripes are
    dropped if their total is below ``min_count``. Each bucket receives the stripes for about
    ``bucket_bytes`` of text.
    """
    spark = docs.sparkSession
    lang = url_encode(ifnull(col("lang").cast("string"), lit(UNDETERMINED)))
    texts = docs.select(lang.alias("lang"), sanitize_text())
    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    buckets = Buckets.enough_for(spark, text_bytes, bucket_bytes)

    def emit_prefix_hashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blank_lang_batches = (
            batch.append_column("lang", pa.repeat("", len(batch))) for batch in batches
        )
        for _, _, levels in _count(blank_lang_batches, range(max_words)):
            for level in levels:
                prefix_hashes = np.repeat(level.hashes[level.stripes], level.counts)
                yield pa.record_batch({"item": prefix_hashes.view(np.int64)})

    entries_per_bucket = max_words * text_bytes / _BYTES_PER_WORD / buckets.count
    hot = spark.sparkContext.broadcast(
        hot_items(texts, emit_prefix_hashes, entries_per_bucket * _HOT_SHARE)
    )

    def aggregate_stripes(
        prefix_lengths: range, bitmap: np.ndarray | None = None
    ) -> DataFrame:
        bitmap_broadcast = spark.sparkContext.broadcast(bitmap)

        def emit_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk_counts in _count(batches, prefix_lengths, bitmap_broadcast.value):
                stripes = _partition_stripes(*chunk_counts, *hot.value, buckets.count)
                yield from _pack_stripes(stripes, buckets.first_hop).to_batches()

        merged = buckets.gather(
            texts.mapInArrow(emit_packets, _PACKETS),
            lambda packets: _pack_stripes(_merge_stripes(packets, 1)[0], buckets.count),
            lambda packets: _summarize_stripes(
                *_merge_stripes(packets, min_count), min_count
            ),
            _MERGED,
        )
        key_parts = split("key", " ")
        lang = url_decode(key_parts[0])
        prefix = F.slice(key_parts, 2, max_words)
        return checkpoint_table(
            merged.select(
                lang.alias("lang"), prefix.alias("prefix"), *merged.columns[1:]
            )
        )

    first_pass = aggregate_stripes(range(2))
    if max_words <= 2:
        return first_pass
    return first_pass.union(
        aggregate_stripes(range(2, max_words), _build_frequent_pair_bitmap(first_pass))
    )


def _build_frequent_pair_bitmap(stripes: DataFrame) -> np.ndarray:
    """Build a bitmap with a bit set for each bigram that is frequent in any language."""
    pairs = stripes.filter(size("prefix") == 1).select(
        col("prefix")[0], explode("extensions")
    )
    num_cells = min(pairs.count() // _PAIRS_PER_CELL + 1, _MAX_CELLS)

    def emit_bitmasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, bitmask = _pair_bit_positions(
                *[arrays.hash_strings(batch[n].to_pylist()) for n in (0, 1)], num_cells
            )
            yield pa.record_batch({"cell": cell, "bits": bitmask.view(np.int64)})

    cell_masks = (
        pairs.mapInArrow(emit_bitmasks, "cell long, bits long")
        .groupBy("cell")
        .agg(bit_or("bits"))
    )
    cell, values = (column.to_numpy() for column in cell_masks.toArrow().columns)
    bitmap = np.zeros(num_cells, np.uint64)
    bitmap[cell] = values.view(np.uint64)
    return bitmap


def _pair_bit_positions(
    first: np.ndarray, second: np.ndarray, cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bitmap cell index and bitmask for each bigram, given its word hashes."""
    bit_index = arrays.mix_hashes(arrays.mix_hashes(first) + second) % np.uint64(
        64 * cells
    )
    return (bit_index >> 6).view(np.int64), np.uint64(1) << (bit_index & 63)


def _count(
    batches: Iterable[pa.RecordBatch],
    prefix_lengths: range,
    bitmap: np.ndarray | None = None,
) -> Iterator[tuple[pa.Array, np.ndarray, list[_PrefixLevel]]]:
    """Yield each text chunk's vocabulary, word hashes, and stripes for the given prefix lengths."""
    for batch in arrays.slice_text_batches(batches):
        tokens = _tokenize(batch["text"])
        vocabulary = pa.array(tokens.vocabulary, pa.string())
        word_hashes = arrays.hash_strings(tokens.vocabulary)
        end_id = tokens.codes[-1]
        languages = batch["lang"].dictionary_encode()
        language_ids = languages.indices.to_numpy()[tokens.owners()]
        next_word_ids = tokens.codes[1:]
        if bitmap is not None:
            cell, bitmask = _pair_bit_positions(
                word_hashes[tokens.codes[:-1]], word_hashes[next_word_ids], len(bitmap)
            )
            next_word_ids = np.where(bitmap[cell] & bitmask, next_word_ids, end_id)

        is_long_enough = (next_word_ids != end_id) | (prefix_lengths.start < 2)
        starts = np.flatnonzero((tokens.codes[:-1] != end_id) & is_long_enough)
        for positions in np.array_split(starts, len(starts) // _PLACES + 1):
            keys = languages.dictionary
            hashes = np.zeros(len(languages.dictionary), np.uint64)
            prefix_ids = language_ids[positions].astype(np.int64)
            word_ids = tokens.codes[positions]
            levels = []
            while True:
                entry_keys = prefix_ids * len(vocabulary) + word_ids
                entry_keys, entry_ids, counts = np.unique(
                    entry_keys, return_inverse=True, return_counts=True
                )
                stripes, words = np.divmod(entry_keys, len(vocabulary))
                levels.append(_PrefixLevel(keys, hashes, stripes, words, counts))
                if len(levels) == prefix_lengths.stop:
                    break
                # Each entry becomes a prefix at the next level.
                keys = pc.binary_join_element_wise(
                    keys.take(stripes), vocabulary.take(words), " "
                )
                hashes = arrays.mix_hashes(hashes[stripes] + word_hashes[words])
                positions = positions[word_ids != end_id]
                prefix_ids = entry_ids[word_ids != end_id]
                positions, word_ids = positions + 1, next_word_ids[positions]
            yield vocabulary, word_hashes, levels[prefix_lengths.start :]


def _tokenize(texts: pa.Array) -> arrays.TokenizedTexts:
    """Split texts into lowercase words, with ``_END`` after each segment and each text."""
    terminated = pc.binary_join_element_wise(texts, _END, "")
    _, offsets, content = terminated.buffers()
    buffers = [None, offsets, pa.py_buffer(content.to_pybytes().translate(_FOLDED))]
    normalized = pa.Array.from_buffers(terminated.type, len(terminated), buffers)
    return arrays.split_words(pc.replace_substring(normalized, _END, f" {_END} "))


def _partition_stripes(
    vocabulary: pa.Array,
    word_hashes: np.ndarray,
    levels: list[_PrefixLevel],
    hot_hashes: np.ndarray,
    hot_split_counts: np.ndarray,
    bucket_count: int,
) -> _Stripes:
    """Concatenate all levels and assign each entry to a bucket. Hotter stripes get more splits."""
    keys, hashes, stripes, words, counts = zip(*levels)
    level_offsets = arrays.lengths_to_offsets([len(level_keys) for level_keys in keys])
    stripes = np.concatenate(
        [local_ids + offset for local_ids, offset in zip(stripes, level_offsets)]
    )
    hashes, words, counts = map(np.concatenate, (hashes, words, counts))
    split_counts = np.append(hot_split_counts, 1).astype(np.uint64)[
        arrays.lookup(hot_hashes, hashes)
    ]
    buckets = (
        hashes[stripes] + word_hashes[words] % split_counts[stripes]
    ) % np.uint64(bucket_count)
    entries = stripes, words, counts, buckets.view(np.int64)
    return _Stripes(pa.concat_arrays(keys), split_counts > 1, vocabulary, *entries)


def _pack_stripes(batch: _Stripes, bucket_count: int) -> pa.Table:
    """Serialize stripes into one compressed packet per bucket ID modulo ``bucket_count``."""
    compress = zstandard.ZstdCompressor(level=1).compress

    def encode_strings(texts: pa.Array) -> bytes:
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], texts), "\n")
        return compress(joined[0].as_buffer())

    def encode_ints(*columns: np.ndarray) -> bytes:
        return compress(np.array(columns, np.int64).tobytes())

    packets = []
    for bucket, entries in group_indices_by_bucket(batch.buckets % bucket_count):
        bounds = arrays.run_bounds(batch.stripes[entries])
        stripes = batch.stripes[entries[bounds[:-1]]]
        packets.append(
            {
                "bucket": bucket,
                "keys": encode_strings(batch.keys.take(stripes)),
                "words": encode_strings(batch.vocabulary.take(batch.words[entries])),
                "per_stripe": encode_ints(np.diff(bounds), batch.is_split[stripes]),
                "per_entry": encode_ints(batch.counts[entries], batch.buckets[entries]),
            }
        )
    binary_fields = dict.fromkeys(
        ("keys", "words", "per_stripe", "per_entry"), pa.binary()
    )
    return pa.Table.from_pylist(
        packets, pa.schema({"bucket": pa.int32(), **binary_fields})
    )


def _merge_stripes(packets: pa.Table, min_count: int) -> tuple[_Stripes, np.ndarray]:
    """Sum stripes elementwise by key and return the merged stripes with their totals.

    If a stripe's total is below ``min_count``, none of its entries can reach it and all are pruned.
    """
    decompress = zstandard.ZstdDecompressor().decompress

    def decode_strings(name: str) -> pa.Array:
        joined = pa.array(map(decompress, packets[name].to_pylist()), pa.binary())
        return pc.split_pattern(joined, "\n").flatten().view(pa.string())

    def decode_ints(name: str) -> np.ndarray:
        blobs = map(decompress, packets[name].to_pylist())
        return np.hstack(
            [np.frombuffer(blob, np.int64).reshape(2, -1) for blob in blobs]
        )

    (stripe_sizes, split_flags), (counts, buckets) = decode_ints(
        "per_stripe"
    ), decode_ints("per_entry")
    keys = decode_strings("keys").dictionary_encode()
    is_split = np.zeros(len(keys.dictionary), bool)
    is_split[keys.indices] = split_flags
    stripes = np.repeat(keys.indices.to_numpy().astype(np.int64), stripe_sizes)
    totals = np.zeros(len(keys.dictionary), np.int64)
    np.add.at(totals, stripes, counts)

    candidates = np.flatnonzero(totals[stripes] >= min_count)
    words = decode_strings("words").take(candidates).dictionary_encode()
    entry_keys = stripes[candidates] * len(words.dictionary) + words.indices.to_numpy()
    order = np.argsort(entry_keys)
    group_starts = arrays.run_bounds(entry_keys[order])[:-1]
    unique_indices = order[group_starts]
    merged = _Stripes(
        keys.dictionary,
        is_split,
        words.dictionary,
        stripes[candidates[unique_indices]],
        words.indices.to_numpy()[unique_indices],
        np.add.reduceat(counts[candidates[order]], group_starts),
        buckets[candidates[unique_indices]],
    )
    return merged, totals


def _summarize_stripes(
    merged: _Stripes, totals: np.ndarray, min_count: int
) -> pa.Table:
    output_stripes = np.flatnonzero(merged.is_split | (totals >= min_count))
    is_word = merged.words != pc.index(merged.vocabulary, _END).as_py()
    frequent_entries = np.flatnonzero(is_word & (merged.counts >= min_count))
    stripes = merged.stripes[frequent_entries]
    counts = merged.counts[frequent_entries]
    max_counts = np.zeros(len(totals), np.int64)
    np.maximum.at(max_counts, stripes, counts)
    offsets = np.append(np.searchsorted(stripes, output_stripes), len(stripes)).astype(
        np.int32
    )
    words = merged.vocabulary.take(merged.words[frequent_entries])
    return pa.table(
        {
            "key": merged.keys.take(output_stripes),
            "total": totals[output_stripes],
            "top": max_counts[output_stripes],
            "extensions": pa.MapArray.from_arrays(offsets, words, counts),
        }
    )
