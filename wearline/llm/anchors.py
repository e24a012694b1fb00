"""Winnowing: select the few suffixes that must be sorted to find every repeated window of a text.

A window's *anchor* (minimizer) is the position whose next eight bytes have the minimum hash
(Schleimer, Wilkerson and Aiken, 2003). It depends only on the window's content, so identical
windows have the same anchor offset, and adjacent windows usually share an anchor. Anchors are
excluded from the last third of the window, so all occurrences of a window match for that many
bytes from the anchor. These bytes are the *seed*.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from wearline.llm.batches import HASH_FACTOR, ranges, run_bounds, mix_hashes

WORD_BYTES = 8

# Number of windows processed per chunk. Bounds memory usage regardless of text length.
_STEP = 1 << 16
_POSITION_MASK = np.uint64((1 << 24) - 1)


class Segments(NamedTuple):
    """Byte ranges of a buffer, each covering consecutive windows of one text sharing an anchor."""

    starts: np.ndarray
    anchors: np.ndarray
    ends: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> "Segments":
        """Select segments by index array, boolean mask or slice."""
        return Segments(*[values[indexer] for values in self])

    def windows(self, width: int) -> "Segments":
        """Expand into one segment per window, each anchored at its start."""
        starts = ranges(self.starts, self.ends - self.starts - width + 1)
        return Segments(starts, starts, starts + width)


def seed_bytes(width: int) -> int:
    """Return the seed length in bytes for the given window width."""
    return max(WORD_BYTES, width // 3)


def mean_spacing(width: int) -> float:
    """Return the expected distance between anchors."""
    return (width - seed_bytes(width) + 2) / 2


def find_segments(buffer: bytes, offsets: np.ndarray, width: int) -> Iterator[Segments]:
    """Yield segments covering each text window once. Text ``i`` starts at ``offsets[i]``."""
    n_candidates = width - seed_bytes(width) + 1
    for base in range(0, len(buffer) - width + 1, _STEP):
        n_windows = min(_STEP, len(buffer) - width + 1 - base)
        keys = (
            _uint64_view(buffer)[base : base + n_windows + n_candidates - 1]
            * HASH_FACTOR
        )
        keys = (keys & ~_POSITION_MASK) | np.arange(len(keys), dtype=np.uint64)
        min_keys = _sliding_minimum(keys, n_candidates)

        text_starts = offsets[
            slice(*np.searchsorted(offsets, [base, base + n_windows]))
        ]
        bounds = np.union1d(run_bounds(min_keys), text_starts - base)
        starts = base + bounds[:-1]
        anchors = base + (min_keys[bounds[:-1]] & _POSITION_MASK).astype(np.int64)
        text_ends = offsets[np.searchsorted(offsets, starts, side="right")]
        ends = np.minimum(base + bounds[1:] - 1 + width, text_ends)
        yield Segments(starts, anchors, ends).take(ends - starts >= width)


def fingerprints(buffer: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length`` bytes at each start offset."""
    words = _uint64_view(buffer)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in [*range(0, length - WORD_BYTES, WORD_BYTES), length - WORD_BYTES]:
        hashes = mix_hashes(hashes + words[starts + offset])
    return hashes


def _uint64_view(buffer: bytes) -> np.ndarray:
    """Return a zero-copy view of the eight bytes at each byte offset as a uint64."""
    return np.ndarray(len(buffer) - WORD_BYTES + 1, "<u8", buffer, strides=(1,))


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
