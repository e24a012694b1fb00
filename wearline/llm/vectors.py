"""Shared vector search utilities: index sharding, query batching and top-k merging.

An index is a table in which every ``shard`` holds a tree over a bounded number of vectors. A search
transfers each tree once and streams the queries through it in blocks. Shards are searched in
waves, and each query carries its current k-th best result forward as a pruning threshold. Nothing
is broadcast or collected.

Rows with a null id, a null vector or a null or non-finite component are dropped. Rows are
deduplicated by id, keeping the smallest vector. Only vectors of the same dimension are compared.
"""

import heapq
import math
from collections.abc import Callable, Hashable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    desc,
    explode,
    forall,
    ifnull,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from wearline.functions.missing import is_finite
from wearline.llm import shards
from wearline.llm.tables import join_annotations, checkpoint_table
from wearline.sources.files import create_empty_df

BLOCK_ROWS = 16_384

# Upper bounds on the rounding error of a cosine and of a distance derived from one.
COSINE_TOLERANCE = 1e-12
DISTANCE_TOLERANCE = 1e-6


class ScoreType(NamedTuple):
    """A score's Spark type and its conversions between NumPy and Arrow."""

    name: str
    to_arrow: Callable[[np.ndarray], pa.Array]
    to_numpy: Callable[[pa.Array], np.ndarray]


DOUBLE_SCORES = ScoreType(
    "double", pa.array, lambda scores: scores.fill_null(-np.inf).to_numpy()
)


def select_valid_vectors(
    vectors: DataFrame,
    convert: Callable[[Column], Column],
    predicate: Callable[[Column], Column],
) -> DataFrame:
    """Return ``vec_id`` and the converted ``vector`` of the valid rows, deduplicated by id."""
    df = vectors.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    all_finite = forall("vector", lambda component: is_finite(component))
    return (
        df.filter(isnotnull("vec_id") & when(all_finite, predicate(col("vector"))))
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
        .select("vec_id", convert(col("vector")).alias("vector"))
    )


def build_shards(
    df: DataFrame,
    build_tree: Callable[[pa.Table], pa.Table],
    tree_columns: str,
    shard_rows: int | None,
) -> DataFrame:
    """Hash-partition the rows into shards by id, then build and checkpoint one tree per shard."""
    df = checkpoint_table(df.withColumn("dims", array_size("vector")))
    num_shards = (
        math.ceil(df.count() / shard_rows)
        if shard_rows
        else shards.compute_shard_count(df)
    )
    sharded = df.withColumn(
        "shard", pmod(xxhash64("vec_id"), lit(num_shards or 1)).cast("int")
    )
    trees = (
        sharded.repartitionById(num_shards or 1, "shard")
        .groupBy("shard", "dims")
        .applyInArrow(
            lambda shard: build_tree(shard.sort_by("vec_id")),
            f"{sharded.schema.toDDL()}, {tree_columns}",
        )
    )
    return checkpoint_table(trees)


def search_shards(
    index: DataFrame,
    queries: DataFrame,
    load_tree: Callable[[pa.Table], Callable[[pa.Table, "BestSoFar"], None]],
    k: int,
    score_type: ScoreType,
    block_rows: int,
) -> DataFrame:
    """Return each query's top ``k`` across all shards.

    The columns are ``query_id``, ``rank``, ``vec_id`` and ``score``.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def load_shard(tree: pa.Table) -> shards.BlockSearch:
        search = load_tree(tree)

        def search_block(block: pa.Table) -> pa.Table:
            thresholds = score_type.to_numpy(block["bar"].combine_chunks())[:, None]
            threshold_ids = block["bar_id"].fill_null(0).to_numpy()[:, None]
            best = BestSoFar(block["vec_id"].to_numpy(), k, threshold_ids, thresholds)
            search(block, best)
            hits = np.nonzero((best.ids != threshold_ids) | (best.scores > thresholds))
            ids = {"query_id": best.query_ids[hits[0]], "vec_id": best.ids[hits]}
            return pa.table({**ids, "score": score_type.to_arrow(best.scores[hits])})

        return search_block

    spark = index.sparkSession
    queries = checkpoint_table(queries)
    schema = f"query_id long, vec_id long, score {score_type.name}"
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    rank = row_number().over(rank_window).alias("rank")
    top_k = create_empty_df(spark, f"{schema}, rank int")
    for wave in shards.plan_shard_waves(
        spark, (index.agg(F.max("shard")).first()[0] or 0) + 1
    ):
        top_k = checkpoint_table(top_k) if wave.start else top_k
        thresholds = (
            top_k.filter(col("rank") == k).drop("rank").toDF("vec_id", "bar_id", "bar")
        )
        shard_id = explode(sequence(lit(wave[0]), lit(wave[-1])))
        shard_queries = join_annotations(queries, thresholds, "vec_id").withColumn(
            "shard", shard_id
        )
        candidates = shards.search_shard_wave(
            index, shard_queries, wave, load_shard, schema, block_rows
        )
        ranked = candidates.union(top_k.drop("rank")).select(
            "query_id", rank, "vec_id", "score"
        )
        top_k = ranked.filter(col("rank") <= k)
    return top_k


def compute_recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ground-truth neighbours in the results, or 1 if there are none."""
    hits = results.select("query_id", "vec_id", lit(1.0).alias("hit"))
    joined = ground_truth.select("query_id", "vec_id").join(
        hits, ["query_id", "vec_id"], "left"
    )
    return joined.agg(ifnull(avg(ifnull("hit", lit(0.0))), lit(1.0))).first()[0]


def to_matrix(table: pa.Table) -> np.ndarray:
    """Convert a table's equal-dimension vectors to a matrix with one row per vector."""
    components = table["vector"].combine_chunks().flatten().to_numpy()
    return components.reshape(table.num_rows, len(components) // table.num_rows)


def chord_distance(cosines: np.ndarray) -> np.ndarray:
    """Convert cosines to distances between unit vectors. Unlike 1 - cosine, this is a metric."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


class BestSoFar:
    """The running top ``k`` scores of each query, with ties broken by the smaller id.

    Every slot is initialized to the query's threshold, the result that a candidate must beat.
    """

    def __init__(
        self,
        query_ids: np.ndarray,
        k: int,
        threshold_ids: ArrayLike = 0,
        thresholds: ArrayLike = -np.inf,
    ) -> None:
        self.query_ids = query_ids
        self.scores = np.full((len(query_ids), k), thresholds)
        self.ids = np.full((len(query_ids), k), threshold_ids, np.int64)
        self.distances_computed = 0

    def to_beat(self, rows: np.ndarray) -> np.ndarray:
        """Return the current k-th best score of each query in ``rows``."""
        return self.scores[rows, -1]

    def offer(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge each candidate into the top k of its query row, excluding self-matches."""
        not_self = ids != self.query_ids[rows]
        updated_rows = np.unique(rows[not_self])
        k = self.scores.shape[1]
        rows = np.concatenate([np.repeat(updated_rows, k), rows[not_self]])
        ids = np.concatenate([self.ids[updated_rows].ravel(), ids[not_self]])
        scores = np.concatenate([self.scores[updated_rows].ravel(), scores[not_self]])
        order = np.lexsort((ids, -scores, rows))
        top_k = order[
            np.searchsorted(rows[order], updated_rows)[:, None] + np.arange(k)
        ]
        self.scores = self.scores.astype(scores.dtype, copy=False)
        self.ids[updated_rows], self.scores[updated_rows] = ids[top_k], scores[top_k]


class Frontier:
    """The tree nodes that a block of queries has yet to visit.

    Each query first descends greedily to its most promising leaf to get a tight search radius. The
    remaining nodes are visited best-first, by the minimum lower bound of their pending queries.
    Iteration yields a node with its queries' row indices, their lower bounds and their distances
    from the pivot that led to the node.
    """

    def __init__(self, root: Hashable, queries: int) -> None:
        self._dives = [(root, np.arange(queries), np.zeros(queries), np.zeros(queries))]
        self._diving = True
        self._queue = []
        self._waiting = {}

    def add(
        self,
        nodes: Sequence[Hashable],
        rows: np.ndarray,
        bounds: np.ndarray,
        distances: np.ndarray,
    ) -> None:
        """Enqueue sibling nodes, one column of bounds and distances each. Infinite bounds prune."""
        nearest = bounds.argmin(axis=1) if self._diving else np.full(len(rows), -1)
        for column, node in enumerate(nodes):
            visit = rows, bounds[:, column], distances[:, column]
            is_active = bounds[:, column] < np.inf
            if (descend := is_active & (nearest == column)).any():
                self._dives.append((node, *[values[descend] for values in visit]))
            if (deferred := is_active & ~descend).any():
                self._waiting.setdefault(node, []).append(
                    [values[deferred] for values in visit]
                )
                heapq.heappush(self._queue, (bounds[deferred, column].min(), node))

    def __iter__(self) -> Iterator[tuple]:
        while self._dives:
            yield self._dives.pop()
        self._diving = False
        while self._queue:
            _, node = heapq.heappop(self._queue)
            if visits := self._waiting.pop(node, None):
                yield node, *map(np.concatenate, zip(*visits))
