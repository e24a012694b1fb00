"""Approximate nearest-neighbour search by cosine similarity, with one vantage-point tree per shard.

A tree is stored implicitly in its row order. A node is a range of positions: the vantage point,
then the nearer half of the remaining points, then the farther half. The vantage point's row stores
the minimum and maximum distance of each half. By the triangle inequality, the gap between that
range and a query's distance to the vantage point is a lower bound on the query's distance to any
point in the half.
"""

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import exists

from wearline.llm.vectors import (
    BLOCK_ROWS,
    COSINE_TOLERANCE,
    DISTANCE_TOLERANCE,
    DOUBLE_SCORES,
    BestSoFar,
    Frontier,
    build_shards,
    chord_distance,
    to_matrix,
    search_shards,
    select_valid_vectors,
)

_DISTANCE_BOUND_COLUMNS = ("inner_least", "outer_least", "inner_most", "outer_most")

# Number of candidate vantage points per node; the one with the highest distance variance is used.
_VANTAGE_TRIALS = 8

# Each shard selects one of these factors by measuring recall on a sample of its queries.
_RELAX_FACTORS = (1, 1.25, 1.5, 2, 3, 4, 5, 6)
_TARGET_RECALL = 0.97
_CALIBRATION_QUERIES = 128


def build_index(
    embeddings: DataFrame, shard_rows: int | None = None, leaf_rows: int = 64
) -> DataFrame:
    """Build an index of all valid, nonzero vectors. See ``vectors`` for the validity rules."""
    columns = "position long, " + ", ".join(
        f"{name} double" for name in _DISTANCE_BOUND_COLUMNS
    )
    return build_shards(
        _select_nonzero_vectors(embeddings),
        lambda shard: build_tree(shard, leaf_rows),
        columns,
        shard_rows,
    )


def nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    relax: float | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Find each query's ``k`` nearest neighbours: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    A subtree is pruned if ``relax`` times its lower bound exceeds the current k-th best distance.
    With 1 the search is exact. Larger values are faster, and no result is more than ``relax`` times
    as far as the true neighbour of the same rank. By default each shard uses the largest factor
    that still reaches 97% recall on a sample of its queries.

    The score is the cosine similarity in double precision, with ties broken by the smaller id. A
    query never matches its own id, and has fewer than ``k`` rows only if there are fewer
    candidates. The result is empty if either input is empty.
    """
    if relax is not None and not relax >= 1:
        raise ValueError("relax must be at least 1")
    return search_shards(
        index,
        _select_nonzero_vectors(queries),
        lambda rows: VPTree(rows, relax).search,
        k,
        DOUBLE_SCORES,
        block_rows,
    )


def build_tree(shard: pa.Table, leaf_rows: int) -> pa.Table:
    """Return a shard's rows in tree order. Distance bounds are NaN except for vantage points."""
    points, norms = _scale_vectors(shard)
    points = points / norms[:, None]
    order = np.arange(len(points))
    ranges = np.full((len(points), 4), np.nan)
    stack = [(0, len(points))]
    while stack:
        start, stop = stack.pop()
        if stop - start <= max(leaf_rows, 2):
            continue
        members = order[start:stop]
        candidate_distances = chord_distance(
            points[members] @ points[members[:_VANTAGE_TRIALS]].T
        )
        vantage = candidate_distances.var(axis=0).argmax()
        distances = candidate_distances[:, vantage]
        distances[vantage] = -1
        distance_order = np.argsort(distances, kind="stable")
        order[start:stop] = members[distance_order]

        inner, outer = _child_ranges(start, stop)
        boundaries = np.array([inner[0], outer[0], inner[1] - 1, outer[1] - 1]) - start
        ranges[start] = distances[distance_order[boundaries]]
        stack += [inner, outer]

    tree = shard.take(order).append_column("position", pa.array(np.arange(len(order))))
    for name, values in zip(_DISTANCE_BOUND_COLUMNS, ranges.T):
        tree = tree.append_column(name, pa.array(values))
    return tree


class VPTree:
    """One shard's in-memory tree. If ``relax`` is unset, it is calibrated on the first queries."""

    def __init__(self, rows: pa.Table, relax: float | None = None) -> None:
        rows = rows.sort_by("position")
        self.relax = relax
        self.ids = rows["vec_id"].to_numpy()
        self.ranges = np.column_stack(
            [rows[name].to_numpy() for name in _DISTANCE_BOUND_COLUMNS]
        )
        self.points, self.lengths = _scale_vectors(rows)

    def search(self, block: pa.Table, best: BestSoFar) -> None:
        """Search the tree for a block of queries, updating ``best`` in place."""
        self.relax = self.relax or self._fitting_factor(
            block[:_CALIBRATION_QUERIES], best.ids.shape[1]
        )
        self._walk(block, best, self.relax)

    def _fitting_factor(self, sample: pa.Table, k: int) -> float:
        def search_sample(relax: float) -> np.ndarray:
            self._walk(sample, best := BestSoFar(sample["vec_id"].to_numpy(), k), relax)
            return best.scores

        kth_scores = search_sample(1)[:, -1:]
        first_failing = bisect_left(
            _RELAX_FACTORS,
            True,
            1,
            key=lambda f: np.mean(search_sample(f) >= kth_scores) < _TARGET_RECALL,
        )
        return _RELAX_FACTORS[first_failing - 1]

    def _walk(self, block: pa.Table, best: BestSoFar, relax: float) -> None:
        (queries, query_norms), points, ranges = (
            _scale_vectors(block),
            self.points,
            self.ranges,
        )

        def score_range(rows: np.ndarray, start: int, stop: int) -> np.ndarray:
            norms = np.outer(query_norms[rows], self.lengths[start:stop])
            cosines = queries[rows] @ points[start:stop].T / norms
            best.distances_computed += cosines.size
            # Rounding error varies between the cells of a matrix product, so rescore candidates
            # individually to make identical vectors tie exactly.
            row, point = np.nonzero(
                cosines >= best.to_beat(rows)[:, None] - COSINE_TOLERANCE
            )
            products = (queries[rows[row]] * points[start + point]).sum(axis=1)
            best.offer(rows[row], self.ids[start + point], products / norms[row, point])
            return chord_distance(cosines)

        frontier = Frontier((0, len(points)), len(queries))
        for (start, stop), rows, bounds, _ in frontier:
            in_radius = (bounds - DISTANCE_TOLERANCE) * relax <= chord_distance(
                best.to_beat(rows)
            )
            rows, bounds = rows[in_radius], bounds[in_radius]
            if not len(rows):
                continue
            if np.isnan(ranges[start, 0]):
                score_range(rows, start, stop)
                continue
            distances = score_range(rows, start, start + 1).repeat(2, axis=1)
            gaps = np.maximum(
                ranges[start, :2] - distances, distances - ranges[start, 2:]
            )
            parent_bounds = np.where(bounds > 0, bounds, -np.inf)[:, None]
            frontier.add(
                _child_ranges(start, stop),
                rows,
                np.maximum(gaps, parent_bounds),
                distances,
            )


def _select_nonzero_vectors(embeddings: DataFrame) -> DataFrame:
    return select_valid_vectors(
        embeddings,
        lambda vector: vector,
        lambda vector: exists(vector, lambda x: x != 0),
    )


def _child_ranges(start: int, stop: int) -> list[tuple[int, int]]:
    middle = (start + 1 + stop) // 2
    return [(start + 1, middle), (middle, stop)]


def _scale_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors and their norms, scaled by powers of two so squaring cannot overflow."""
    matrix = to_matrix(table)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1))[1][:, None])
    return matrix, np.sqrt((matrix * matrix).sum(axis=1))
