"""Trie-based set similarity join within a single tile.

Build-side sets are indexed in a trie by global token order, and probe-side sets traverse it as a
batch. The overlap with a path is computed once for all sets that share that prefix. A probe is
pruned from a subtree as soon as the remaining lengths are too small to reach the threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa

from wearline.llm.batches import lengths_to_offsets, ranges

_NO_CLIQUE_ID = -1


@dataclass
class _Node:
    """A compressed trie node: its path, the sets that end at it, and subtree bounds for pruning."""

    path: np.ndarray
    ending: list[int]
    smallest_size: int
    longest_rest: int
    children: list["_Node"] = field(default_factory=list)


class Tile:
    """A block of sets with their sizes and shared tokens, which are numbered in global order."""

    def __init__(self, members: pa.Table, threshold: Fraction) -> None:
        tokens, weights, owned = (
            members[name].combine_chunks() for name in ("tokens", "weights", "owned")
        )
        lengths = tokens.value_lengths().to_numpy()
        weights = weights.flatten().to_numpy()
        unique_tokens, first_indices, self.tokens = np.unique(
            tokens.flatten(), return_index=True, return_inverse=True
        )
        self.weights = weights[first_indices]
        self.is_owned = np.isin(unique_tokens, owned.flatten())
        self.offsets = lengths_to_offsets(lengths)
        prefix_sums = lengths_to_offsets(weights)
        self.remaining = (
            np.repeat(prefix_sums[self.offsets[1:]], lengths) - prefix_sums[:-1]
        )
        self.sizes = members["n_shingles"].to_numpy()
        self.threshold = threshold
        self.nodes_visited = 0

    def links(
        self, build_ids: np.ndarray, probe_ids: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield build-side sets with their matching probes, if the first common token is owned."""
        lengths = np.diff(self.offsets)[probe_ids]
        entries = ranges(self.offsets[probe_ids], lengths)
        columns = np.repeat(np.arange(len(probe_ids)), lengths)
        has_token = np.zeros((len(self.weights), len(probe_ids)), bool)
        has_token[self.tokens[entries], columns] = True

        # Encode each probe's tokens as ascending keys, ending in a sentinel with no weight left.
        stride = len(self.weights) + 1
        ends = np.cumsum(lengths)
        sentinels = (np.arange(len(probe_ids)) + 1) * stride - 1
        search_keys = np.insert(
            columns * stride + self.tokens[entries], ends, sentinels
        )
        remaining = np.insert(self.remaining[entries], ends, 0)
        sizes = self.sizes[probe_ids]

        initial_state = np.arange(len(probe_ids)), np.zeros(len(probe_ids), np.int64)
        stack = [(node, *initial_state) for node in self._trie(build_ids)]
        while stack:
            node, active, overlap = stack.pop()
            self.nodes_visited += 1
            is_common = has_token[node.path][:, active]
            is_first_overlap = (overlap == 0) & is_common.any(axis=0)
            is_unowned = (
                is_first_overlap & ~self.is_owned[node.path[is_common.argmax(axis=0)]]
            )
            overlap = overlap + self.weights[node.path] @ is_common

            suffix_weights = remaining[
                search_keys.searchsorted(active * stride + node.path[-1], side="right")
            ]
            max_overlap = overlap + np.minimum(suffix_weights, node.longest_rest)
            is_candidate = ~is_unowned & self._suffices(
                max_overlap, sizes[active], node.smallest_size
            )
            active, overlap = active[is_candidate], overlap[is_candidate]
            if len(active):
                for set_id in node.ending:
                    is_match = self._suffices(
                        overlap, sizes[active], self.sizes[set_id]
                    )
                    yield set_id, probe_ids[active[is_match]]
                stack += [(child, active, overlap) for child in node.children]

    def _suffices(
        self, overlap: np.ndarray, sizes: np.ndarray, other_size: int
    ) -> np.ndarray:
        union = sizes + other_size - overlap
        return overlap * self.threshold.denominator >= union * self.threshold.numerator

    def _trie(self, build_ids: np.ndarray) -> list[_Node]:
        """Build the trie and return the children of its root."""
        paths = [self.tokens[start:stop] for start, stop in pairwise(self.offsets)]
        root_children = []
        stack = [
            (
                root_children,
                sorted(build_ids.tolist(), key=lambda set_id: paths[set_id].tolist()),
                0,
            )
        ]
        while stack:
            siblings, set_ids, depth = stack.pop()
            for _, branch in groupby(set_ids, lambda set_id: paths[set_id][depth]):
                branch = list(branch)
                end = _common_prefix_length(paths[branch[0]], paths[branch[-1]])
                descendant_ids = [
                    set_id for set_id in branch if len(paths[set_id]) > end
                ]
                node = _Node(
                    path=paths[branch[0]][depth:end],
                    ending=branch[: len(branch) - len(descendant_ids)],
                    smallest_size=self.sizes[branch].min(),
                    longest_rest=self.remaining[self.offsets[descendant_ids] + end].max(
                        initial=0
                    ),
                )
                siblings.append(node)
                stack.append((node.children, descendant_ids, end))
        return root_children


def join_tile(members: pa.Table, threshold: Fraction) -> pa.Table:
    """Run a similarity join between a group's ``low`` and ``high`` slices, which may be the same.

    Links are counted and merged into connected components on the fly, never materialized. Returns
    one row per linked class, with the number of documents it links to and the smallest class ID in
    its component. Links within a ``clique`` are already known and are skipped.
    """
    members = members.sort_by("class_id")
    class_ids, copies, slices = (
        members[c].to_numpy() for c in ("class_id", "copies", "slice")
    )
    low = members["low"][0].as_py()
    high = members["high"][0].as_py()
    cliques = members["clique"].fill_null(_NO_CLIQUE_ID).to_numpy()
    link_counts = np.zeros(len(class_ids), np.int64)
    roots = np.arange(len(class_ids))

    tile = Tile(members, threshold)
    build_ids = np.flatnonzero(slices == low)
    probe_ids = np.flatnonzero(slices == high)
    for set_id, matches in tile.links(build_ids, probe_ids):
        if low == high:
            matches = matches[matches < set_id]
        if cliques[set_id] != _NO_CLIQUE_ID:
            matches = matches[cliques[matches] != cliques[set_id]]
        link_counts[set_id] += copies[matches].sum()
        link_counts[matches] += copies[set_id]
        if (roots[matches] != roots[set_id]).any():
            merge_mask = np.zeros(len(class_ids), bool)
            merge_mask[roots[matches]] = merge_mask[roots[set_id]] = True
            roots[merge_mask[roots]] = merge_mask.argmax()

    result = pa.table(
        {"class_id": class_ids, "n_links": link_counts, "root": class_ids[roots]}
    )
    return result.filter(link_counts > 0)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    return np.append(left[:min_length] != right[:min_length], True).argmax()
