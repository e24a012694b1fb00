"""Exact top-k search by integer inner product, with one M-tree per shard.

The inner product is not a metric, so each vector is augmented with an extra coordinate that brings
its norm up to the shard's maximum. Maximum inner product search then reduces to nearest-neighbour
search by angle (Bachrach et al., 2014).

An M-tree (Ciaccia, Patella and Zezula, 1997) is stored as one row per page entry. An entry holds a
vector and its distance to the page's parent. Internal entries also hold a child page and a covering
radius for their subtree. Given only a query's distance to the parent, the triangle inequality
prunes entries without computing their distance to the query.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from wearline.llm import whole_vectors
from wearline.llm.batches import run_bounds
from wearline.llm.vectors import (
    BLOCK_ROWS,
    COSINE_TOLERANCE,
    DISTANCE_TOLERANCE,
    BestSoFar,
    Frontier,
    ScoreType,
    build_shards,
    chord_distance,
    to_matrix,
    search_shards,
    select_valid_vectors,
)

_ENTRY_FIELDS = ("page", "child", "radius", "parent_distance")
_NO_CHILD = -1
_WIDE_SCORE_TYPE = ScoreType(
    whole_vectors.WIDE_SCORE_TYPE, whole_vectors.to_wide, whole_vectors.from_wide
)

# If more than this fraction of a page's query-entry pairs survives pruning, compute all distances
# with a single matrix multiplication.
_DENSE_FRACTION = 0.5


def build_index(
    embeddings: DataFrame,
    scale: float,
    shard_rows: int | None = None,
    page_rows: int = 64,
) -> DataFrame:
    """Index all valid vectors, quantizing each component x to floor(scale * x).

    See ``vectors`` for which vectors are valid; there is no restriction on their norm.
    """
    if page_rows < 2:
        raise ValueError("page_rows must be at least 2")
    return build_shards(
        _prepare_embeddings(embeddings, scale),
        lambda shard: build_tree(shard, page_rows),
        "page long, child long, radius double, parent_distance double",
        shard_rows,
    )


def top_k_inner_products(
    index: DataFrame,
    queries: DataFrame,
    scale: float,
    k: int,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the top ``k`` matches per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Queries are quantized in the same way as the index. Ties are broken by the smaller id. A query
    never matches its own id, and has fewer than ``k`` rows only if there are fewer candidates. The
    result is empty if either input is empty. Inner products of any magnitude are compared exactly;
    the job fails only if a returned score overflows 64 bits.
    """
    matches = search_shards(
        index,
        _prepare_embeddings(queries, scale),
        lambda entries: MTree(entries).search,
        k,
        _WIDE_SCORE_TYPE,
        block_rows,
    )
    return matches.withColumn("score", whole_vectors.score_to_long(col("score")))


def build_tree(shard: pa.Table, page_rows: int) -> pa.Table:
    """Bulk-load a balanced tree bottom-up and return its entries. The last page is the root."""
    points, _ = _augment_and_normalize(to_matrix(shard))
    level = (
        np.arange(len(points)),
        np.full(len(points), _NO_CHILD),
        np.zeros(len(points)),
    )
    pages = []
    while True:
        point_indices, children, radii = level
        clusters = _cluster_points(points[point_indices], page_rows)
        routing_entries = []
        for cluster in clusters:
            page_points = points[point_indices[cluster]]
            centre = (page_points @ page_points.mean(axis=0)).argmax()
            distances = (
                chord_distance(page_points @ page_points[centre])
                if len(clusters) > 1
                else np.zeros(len(cluster))
            )
            routing_entries.append(
                (
                    point_indices[cluster[centre]],
                    len(pages),
                    (distances + radii[cluster]).max(),
                )
            )
            page_ids = np.full(len(cluster), len(pages))
            pages.append(
                (
                    point_indices[cluster],
                    page_ids,
                    children[cluster],
                    radii[cluster],
                    distances,
                )
            )
        if len(clusters) == 1:
            break
        level = map(np.array, zip(*routing_entries))

    point_indices, *columns = map(np.concatenate, zip(*pages))
    tree = shard.take(point_indices)
    for name, values in zip(_ENTRY_FIELDS, columns):
        tree = tree.append_column(name, pa.array(values))
    return tree


class MTree:
    """In-memory M-tree for a single shard."""

    def __init__(self, entries: pa.Table) -> None:
        entries = entries.sort_by([("page", "ascending"), ("vec_id", "ascending")])
        self.ids, pages, self.child, self.radius, self.parent_distance = (
            entries[name].to_numpy() for name in ("vec_id", *_ENTRY_FIELDS)
        )
        self.root = pages[-1]
        self.page_starts = run_bounds(pages)
        self.numbers = to_matrix(entries)
        self.points, self.longest = _augment_and_normalize(self.numbers)

    def search(self, query_block: pa.Table, top_k: BestSoFar) -> None:
        """Run a best-first search for a block of queries, updating ``top_k`` in place."""
        query_vectors = to_matrix(query_block)
        directions, norms = whole_vectors.to_directions_and_norms(query_vectors)
        queries = np.pad(directions, ((0, 0), (0, 1)))

        frontier = Frontier(self.root, len(queries))
        for page, query_indices, lower_bounds, distances_to_parent in frontier:
            entries = np.arange(self.page_starts[page], self.page_starts[page + 1])
            min_cosines = (
                whole_vectors.scores_to_doubles(top_k.to_beat(query_indices))
                / norms[query_indices]
                / self.longest
            )
            min_cosines = np.fmax(min_cosines, -1)[:, None]
            search_radii = chord_distance(min_cosines) + DISTANCE_TOLERANCE

            triangle_bounds = (
                np.abs(distances_to_parent[:, None] - self.parent_distance[entries])
                - self.radius[entries]
            )
            candidate_mask = (
                np.fmax(triangle_bounds, lower_bounds[:, None]) <= search_radii
            )
            if not (has_candidates := candidate_mask.any(axis=1)).any():
                continue
            query_indices = query_indices[has_candidates]
            candidate_mask = candidate_mask[has_candidates]
            if candidate_mask.mean() > _DENSE_FRACTION:
                cosines = queries[query_indices] @ self.points[entries].T
                top_k.distances_computed += cosines.size
            else:
                (row, entry), cosines = np.nonzero(candidate_mask), np.full(
                    candidate_mask.shape, -np.inf
                )
                cosines[row, entry] = np.vecdot(
                    queries[query_indices[row]], self.points[entries[entry]]
                )
                top_k.distances_computed += len(row)

            if self.child[entries[0]] == _NO_CHILD:
                row, entry = np.nonzero(
                    cosines >= min_cosines[has_candidates] - COSINE_TOLERANCE
                )
                query_indices = query_indices[row]
                entries = entries[entry]
                products = whole_vectors.exact_products(
                    query_vectors[query_indices], self.numbers[entries]
                )
                top_k.offer(query_indices, self.ids[entries], products)
            else:
                distances = chord_distance(cosines)
                lower_bounds = distances - self.radius[entries]
                lower_bounds[lower_bounds > search_radii[has_candidates]] = np.inf
                frontier.add(
                    self.child[entries], query_indices, lower_bounds, distances
                )


def _prepare_embeddings(embeddings: DataFrame, scale: float) -> DataFrame:
    return select_valid_vectors(
        embeddings,
        lambda vector: whole_vectors.quantize_vector(vector, scale),
        isnotnull,
    )


def _augment_and_normalize(vectors: np.ndarray) -> tuple[np.ndarray, float]:
    """Return unit vectors with one extra coordinate, and the maximum norm used to scale them."""
    directions, norms = whole_vectors.to_directions_and_norms(vectors)
    scaled = directions * (norms / norms.max())[:, None]
    extra_coordinate = np.sqrt(np.maximum(1 - np.vecdot(scaled, scaled), 0))
    return np.column_stack([scaled, extra_coordinate]), norms.max()


def _cluster_points(points: np.ndarray, max_size: int) -> list[np.ndarray]:
    """Build clusters of up to ``max_size`` points by repeated bisection between distant pivots."""
    clusters, pending = [], [np.arange(len(points))]
    while pending:
        cluster = pending.pop()
        if len(cluster) <= max_size:
            clusters.append(cluster)
            continue
        members = points[cluster]
        pivot = members[(members @ members[0]).argmin()]
        other_pivot = members[(members @ pivot).argmin()]
        pending += np.array_split(
            cluster[np.argsort(members @ (pivot - other_pivot), kind="stable")], 2
        )
    return clusters
