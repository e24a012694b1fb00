"""Arrow and NumPy helpers for executor-side code."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes of text a task processes at a time. Working memory is tens of times larger.
SLICE_BYTES = 4 << 20

# 2^64 divided by the golden ratio: the standard odd multiplier for multiplicative hashing.
HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens: text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the source text index for each entry of ``codes``."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``slice_bytes`` of ``text``."""
    for batch in batches:
        end_offsets = np.cumsum(pc.binary_length(batch["text"]).to_numpy())
        for start, stop in pairwise(run_bounds(end_offsets // slice_bytes)):
            yield batch.slice(start, stop - start)


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by ``len(values)``."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lookup(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in ``sorted_values``, or -1 if not found."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == targets, indices, -1)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix the bits of uint64 values. The mapping is bijective, so it adds no collisions."""
    mixed = (hashes ^ (hashes >> np.uint64(32))) * HASH_FACTOR
    return mixed ^ (mixed >> np.uint64(29))


def hash_strings(strings: Iterable[str | bytes]) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, strings), np.uint64)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize on ASCII whitespace, dropping empty tokens."""
    tokens = pc.ascii_split_whitespace(texts)
    return _dictionary_encode_words(tokens, pc.not_equal(tokens.flatten(), ""))


def extract_letter_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize into lowercase runs of letters and their combining marks.

    The expensive steps, lowercasing and regex matching, run only once per distinct token.
    """
    tokens = split_words(texts)
    subtokens = pc.split_pattern_regex(
        pc.utf8_lower(pa.array(tokens.vocabulary, pa.string())), r"[^\pL\pM]+"
    )
    words = _dictionary_encode_words(
        subtokens, pc.match_substring_regex(subtokens.flatten(), r"\pL")
    )
    counts = np.diff(words.offsets)[tokens.codes]
    codes = words.codes[ranges(words.offsets[tokens.codes], counts)]
    return TokenizedTexts(
        words.vocabulary, codes, lengths_to_offsets(counts)[tokens.offsets]
    )


def _dictionary_encode_words(
    token_lists: pa.ListArray, is_word: pa.BooleanArray
) -> TokenizedTexts:
    words = token_lists.flatten().filter(is_word).dictionary_encode()
    word_offsets = lengths_to_offsets(is_word.to_numpy(zero_copy_only=False))
    return TokenizedTexts(
        words.dictionary.to_numpy(zero_copy_only=False),
        words.indices.to_numpy(),
        word_offsets[lengths_to_offsets(token_lists.value_lengths().to_numpy())],
    )
