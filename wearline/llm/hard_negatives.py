"""Hard negative mining by exact integer inner product, with LEMP pruning.

An inner product is the product of two norms and a cosine (Teflioudi, Gemulla and Mykytiuk, 2015),
so vectors are sorted by norm and partitioned into shards, then buckets. For each anchor and bucket,
the anchor's current score threshold implies a minimum cosine. A minimum above 1 prunes that bucket
and all buckets with smaller norms. Otherwise it bounds each coordinate of a candidate's unit
vector. The ranges for the anchor's largest coordinates (its focus coordinates) are looked up in the
bucket's sorted coordinate lists, and only the vectors in their intersection are verified.

The search runs twice: first for the positives, then for a score band below each positive. Each pass
searches the shards in waves, in descending norm order, and routes an anchor only to the shards
whose maximum norm could improve its current top k.

Large groups of similar vectors avoid pairwise verification. Among exact duplicates, a shard
searches only the few whose ids can win a tie-break. Near duplicates are filtered against both
bounds of every band.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_min,
    col,
    collect_list,
    desc,
    explode,
    forall,
    greatest,
    lit,
    row_number,
    spark_partition_id,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from wearline.functions.arrays import bind
from wearline.functions.missing import is_finite
from wearline.llm import shards, whole_vectors
from wearline.llm.batches import lengths_to_offsets, ranges
from wearline.llm.exchange import shuffle_partitions
from wearline.llm.tables import join_annotations, checkpoint_table
from wearline.llm.vectors import COSINE_TOLERANCE, DISTANCE_TOLERANCE, to_matrix
from wearline.llm.whole_vectors import (
    WIDE_SCORE_TYPE,
    exact_products,
    scores_to_doubles,
    score_to_long,
    to_directions_and_norms,
)
from wearline.sources.files import create_empty_df

_FOUND = (
    f"anchor_id long, positive_id long, positive_score {WIDE_SCORE_TYPE},"
    f" vec_id long, score {WIDE_SCORE_TYPE}"
)
_RANKED = f"{_FOUND}, rank int"
_BAND = ["anchor_id", "positive_id"]

# Vector components multiplied per verification batch, sized to fit in one core's cache.
_VERIFIED_COMPONENTS = 1 << 17

# Number of rows in a shard's first bucket.
_FIRST_BUCKET_ROWS = 64

# Above this candidate density, filtering with one matrix product is faster than gathering pairs.
_DENSE_SHARE = 1 / 64

# Coordinates lie in [-1, 1], so lists offset by multiples of this value never overlap.
_LIST_SPACING = 4.0


class PruningConfig(NamedTuple):
    """Performance tuning parameters for the search. They do not affect the results."""

    bucket_rows: int = 1024
    focus: int = 3
    block_rows: int = 1024


def build_index(
    embeddings: DataFrame, scale: float, shard_components: int = shards.SHARD_COMPONENTS
) -> DataFrame:
    """Quantize each component x to floor(scale * x) and shard the vectors by descending norm.

    The input needs ``vec_id``, ``embedding`` and an integer ``label``; other columns are ignored.
    Rows with a null in these columns, or with a null or non-finite component, are dropped. Rows are
    deduplicated by id, keeping the smallest vector and then the smallest label.
    """
    vectors = checkpoint_table(_prepare_embeddings(embeddings, scale))
    num_shards = shards.compute_shard_count(vectors, shard_components)
    # The sort uses all shuffle partitions, so one shard may span several partitions.
    partitions_per_shard = math.ceil(
        shuffle_partitions(vectors.sparkSession) / num_shards
    )
    by_norm = vectors.repartitionByRange(
        num_shards * partitions_per_shard, desc("length"), "vec_id"
    )
    return checkpoint_table(
        by_norm.withColumn(
            "shard", (spark_partition_id() / partitions_per_shard).cast("int")
        )
    )


def mine_hard_negatives(
    index: DataFrame,
    anchors: DataFrame,
    scale: float,
    positives: int = 5,
    negatives: int = 10,
    percents: tuple[int, int] = (30, 90),
    pruning: PruningConfig = PruningConfig(),
) -> DataFrame:
    """Find the top ``negatives`` in a score band below each of an anchor's top ``positives``.

    Positives are other rows with the anchor's label. Negatives have a different label and a score
    within the inclusive ``percents`` range of the positive's score, so a positive that scores below
    zero has no negatives. Results are ranked by descending score, with ties broken by the smaller
    id. Only vectors of the same dimension are compared. Anchors are filtered and deduplicated as in
    ``build_index``. Empty input produces no rows.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``. Scores of any magnitude are compared exactly; the job fails only if an
    output score overflows 64 bits.
    """
    if min(positives, negatives) < 1 or not 0 <= percents[0] < percents[1]:
        raise ValueError(
            "The counts must be positive, and the percents rise from 0 or more"
        )
    spark, anchors = index.sparkSession, checkpoint_table(
        _prepare_embeddings(anchors, scale)
    )
    max_norms = dict(index.groupBy("shard").agg(F.max("length")).collect())
    max_norms = [
        max_norms.get(shard, 0.0) for shard in range(max(max_norms, default=0) + 1)
    ]

    def search_top_k(
        band_df: DataFrame, bands: Callable[[pa.Table], "Bands"], k: int
    ) -> DataFrame:
        make_searcher = partial(_make_shard_searcher, bands, k, pruning)
        top_k = create_empty_df(spark, _RANKED)
        rank = row_number().over(
            Window.partitionBy(*_BAND).orderBy(desc("score"), "vec_id")
        )
        for wave in shards.plan_shard_waves(spark, len(max_norms)):
            queries = join_annotations(
                anchors, _collect_bands(band_df, top_k, k), "vec_id", "inner"
            )
            target_shards = _candidate_shards(
                max_norms[wave.start : wave.stop], percents[0]
            )
            routed = queries.withColumn("shard", explode(target_shards))
            routed = routed.withColumn("shard", col("shard") + wave.start)
            matches = shards.search_shard_wave(
                index, routed, wave, make_searcher, _FOUND, pruning.block_rows
            )
            ranked = matches.union(top_k.drop("rank")).withColumn("rank", rank)
            top_k = checkpoint_table(ranked.filter(col("rank") <= k))
        return top_k

    # When searching for positives, each anchor is its own placeholder positive with score 0.
    zero_score = struct(lit(0), lit(None)).cast(WIDE_SCORE_TYPE)
    top_positives = search_top_k(
        anchors.select("vec_id", "vec_id", zero_score), Bands.of_positives, positives
    )
    negative_bands = partial(Bands.of_negatives, percents=percents)
    return search_top_k(
        top_positives.select("anchor_id", "vec_id", "score"), negative_bands, negatives
    ).select(
        "anchor_id",
        "positive_id",
        "rank",
        col("vec_id").alias("negative_id"),
        score_to_long(col("positive_score")).alias("positive_score"),
        score_to_long(col("score")).alias("negative_score"),
    )


class LabelledVectors:
    """Labelled vectors of the same dimension, with their unit vectors and norms."""

    def __init__(self, rows: pa.Table) -> None:
        self.ids = rows["vec_id"].to_numpy()
        self.labels = rows["label"].to_numpy()
        self.numbers = to_matrix(rows)
        self.directions, self.lengths = to_directions_and_norms(self.numbers)


class NormBucket(LabelledVectors):
    """Vectors of similar norm, indexed by one sorted list per unit-vector coordinate."""

    def __init__(self, rows: pa.Table) -> None:
        super().__init__(rows)
        self.shortest, self.longest = self.lengths.min(), self.lengths.max()
        shifted = (
            self.directions.T
            + _LIST_SPACING * np.arange(self.numbers.shape[1])[:, None]
        )
        order = np.argsort(shifted, axis=1)
        self._lists = np.take_along_axis(shifted, order, axis=1).ravel()
        self._places = np.empty(order.shape, np.min_scalar_type(len(rows)))
        np.put_along_axis(self._places, order, np.arange(len(rows)), axis=1)

    def feasible(
        self, focus: np.ndarray, values: np.ndarray, min_cosines: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the bucket vectors that could meet each anchor's minimum cosine.

        Only the anchor's ``values`` at its ``focus`` coordinates are checked. The angles that two
        vectors make with an axis differ by at most the angle between the vectors.
        """
        max_angle = np.arccos(np.clip(min_cosines, -1, 1))[:, None] + DISTANCE_TOLERANCE
        angles = np.arccos(np.clip(values, -1, 1))
        low = (
            np.cos(np.minimum(angles + max_angle, np.pi))
            - COSINE_TOLERANCE
            + _LIST_SPACING * focus
        )
        high = (
            np.cos(np.maximum(angles - max_angle, 0))
            + COSINE_TOLERANCE
            + _LIST_SPACING * focus
        )
        starts, ends = (
            (np.searchsorted(self._lists, bound, side) - focus * len(self.ids))
            .astype(self._places.dtype)
            .T[:, :, None]
            for bound, side in ((low, "left"), (high, "right"))
        )
        mask = np.ones((len(focus), len(self.ids)), bool)
        for coordinates, start, end in zip(focus.T, starts, ends):
            positions = self._places[coordinates]
            mask &= (start <= positions) & (positions < end)
        return mask


class Bands(NamedTuple):
    """The score ranges to search for each anchor, from ``low`` to ``high`` inclusive."""

    same_label: bool
    per_anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of_positives(cls, anchors: pa.Table) -> "Bands":
        """Build one band per anchor, starting at 0 since positives below 0 have no negatives."""
        zeros = np.zeros(len(anchors))
        return cls(True, np.ones(len(anchors), int), zeros, zeros + math.inf)

    @classmethod
    def of_negatives(cls, anchors: pa.Table, percents: tuple[int, int]) -> "Bands":
        """Build one band per positive in each anchor's ``bands`` list."""
        band_lists = anchors["bands"].combine_chunks()
        scores = whole_vectors.from_wide(band_lists.flatten().field("positive_score"))
        scores = np.array(list(map(int, scores)), object)
        bounds = np.array(
            [-(-percents[0] * scores // 100), percents[1] * scores // 100]
        )
        return cls(
            False, band_lists.value_lengths().to_numpy(), *whole_vectors.compact(bounds)
        )


class BandTopK:
    """The running top ``k`` matches for each band. ``verified`` counts the candidates checked."""

    def __init__(self, bands: Bands, k: int) -> None:
        self.bands = bands
        self.starts = lengths_to_offsets(bands.per_anchor)[:-1]
        self.scores = np.full((len(bands.low), k), -math.inf)
        self.ids = np.zeros(self.scores.shape, np.int64)
        self.verified = 0
        self._highest = -scores_to_doubles(-bands.high)

    def start_from(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """Seed each band's top k with the cutoff entry that new candidates must outrank."""
        self.ids, self.scores = (
            np.tile(cutoff[:, None], self.ids.shape[1]) for cutoff in (ids, scores)
        )

    def needed(self) -> np.ndarray:
        """Return the minimum score that any of each anchor's bands still accepts."""
        return np.minimum.reduceat(self._lowest(), self.starts)

    def open_ranges(
        self, anchor_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the minimum and maximum scores these anchors still accept, one band at a time."""
        counts = self.bands.per_anchor[anchor_indices]
        min_scores = self._lowest()
        for offset in range(counts.max(initial=0)):
            band = self.starts[anchor_indices] + np.minimum(offset, counts - 1)
            yield min_scores[band], self._highest[band]

    def offer(
        self, anchor_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge each candidate into the top k of every matching band of its anchor."""
        counts = self.bands.per_anchor[anchor_indices]
        k = self.scores.shape[1]
        band = ranges(self.starts[anchor_indices], counts)
        ids = np.repeat(ids, counts)
        scores = np.repeat(scores, counts)
        cutoff_ids = self.ids[band, -1]
        cutoff_scores = self.scores[band, -1]
        accepted = (self.bands.low[band] <= scores) & (scores <= self.bands.high[band])
        accepted &= (scores > cutoff_scores) | (
            (scores == cutoff_scores) & (ids < cutoff_ids)
        )

        updated_bands = np.unique(band[accepted])
        band = np.concatenate([np.repeat(updated_bands, k), band[accepted]])
        ids = np.concatenate([self.ids[updated_bands].ravel(), ids[accepted]])
        scores = np.concatenate([self.scores[updated_bands].ravel(), scores[accepted]])
        order = np.lexsort((ids, -scores, band))
        top_indices = order[
            np.searchsorted(band[order], updated_bands)[:, None] + np.arange(k)
        ]
        self.scores = self.scores.astype(scores.dtype, copy=False)
        self.ids[updated_bands], self.scores[updated_bands] = (
            ids[top_indices],
            scores[top_indices],
        )

    def _lowest(self) -> np.ndarray:
        return scores_to_doubles(np.maximum(self.bands.low, self.scores[:, -1]))


def search_buckets(
    buckets: list[NormBucket],
    anchors: LabelledVectors,
    top_k: BandTopK,
    focus_size: int,
) -> None:
    """Search buckets in descending norm order for a block of anchors, updating ``top_k``."""
    focus = np.argsort(-np.abs(anchors.directions), axis=1)[:, :focus_size]
    values = np.take_along_axis(anchors.directions, focus, axis=1)
    batch_size = _VERIFIED_COMPONENTS // max(1, anchors.numbers.shape[1]) + 1
    for bucket in buckets:
        min_cosines = (
            top_k.needed() / anchors.lengths / bucket.longest - COSINE_TOLERANCE
        )
        active = np.flatnonzero(min_cosines <= 1)
        if not len(active):
            break
        candidates = bucket.feasible(focus[active], values[active], min_cosines[active])
        candidates &= (
            anchors.labels[active, None] == bucket.labels
        ) == top_k.bands.same_label
        top_k.verified += (num_candidates := np.count_nonzero(candidates))
        if num_candidates > _DENSE_SHARE * candidates.size:
            cosines = anchors.directions[active] @ bucket.directions.T
            candidates &= cosines >= min_cosines[active, None]
            is_dense = np.count_nonzero(candidates, axis=1) > _DENSE_SHARE * len(
                bucket.ids
            )
            candidates[is_dense] &= _band_candidate_mask(
                cosines[is_dense], active[is_dense], anchors, bucket, top_k
            )

        anchor_indices, member_indices = np.nonzero(candidates)
        pairs = np.array([active[anchor_indices], member_indices])
        pairs = pairs[:, anchors.ids[pairs[0]] != bucket.ids[member_indices]]
        for start in range(0, pairs.shape[1], batch_size):
            anchor_indices, member_indices = pairs[:, start : start + batch_size]
            scores = exact_products(
                anchors.numbers[anchor_indices], bucket.numbers[member_indices]
            )
            top_k.offer(anchor_indices, bucket.ids[member_indices], scores)


def bucket_by_norm(rows: pa.Table, bucket_rows: int) -> list[NormBucket]:
    """Split vectors of the same dimension into buckets by descending norm.

    Little can be pruned while the bands are empty, so buckets start small and double in size.
    """
    sorted_rows = rows.take(np.argsort(-LabelledVectors(rows).lengths, kind="stable"))
    offsets = [0]
    while offsets[-1] < len(rows):
        offsets.append(
            offsets[-1] + min(max(offsets[-1], _FIRST_BUCKET_ROWS), bucket_rows)
        )
    return [NormBucket(sorted_rows[start:stop]) for start, stop in pairwise(offsets)]


def limit_duplicates(rows: pa.Table, copies: int) -> pa.Table:
    """Keep at most ``copies`` rows per (label, vector) pair, preferring the smallest ids."""
    keys = np.column_stack([rows["label"].to_numpy(), to_matrix(rows).view(np.int64)])
    _, group_ids = np.unique(
        keys.view(f"V{keys[0].nbytes}").ravel(), return_inverse=True
    )
    order = np.lexsort((rows["vec_id"].to_numpy(), group_ids))
    rank = np.arange(len(rows)) - np.searchsorted(group_ids[order], group_ids[order])
    return rows.take(np.sort(order[rank < copies]))


def _band_candidate_mask(
    cosines: np.ndarray,
    anchor_indices: np.ndarray,
    anchors: LabelledVectors,
    bucket: NormBucket,
    top_k: BandTopK,
) -> np.ndarray:
    """Return a mask of the anchor-vector cosines that could give a score some band accepts."""
    mask = np.zeros(cosines.shape, bool)
    norms = anchors.lengths[anchor_indices]
    for min_scores, max_scores in top_k.open_ranges(anchor_indices):
        low = min_scores / norms / bucket.longest - COSINE_TOLERANCE
        high = max_scores / norms / bucket.shortest + COSINE_TOLERANCE
        mask |= (low[:, None] <= cosines) & (cosines <= high[:, None])
    return mask


def _make_shard_searcher(
    bands: Callable[[pa.Table], Bands], k: int, pruning: PruningConfig, shard: pa.Table
) -> shards.BlockSearch:
    # Duplicates tie for every anchor. Keep k + 1 because one may be the anchor itself.
    buckets = bucket_by_norm(limit_duplicates(shard, k + 1), pruning.bucket_rows)

    def search_block(block: pa.Table) -> pa.Table:
        anchors = LabelledVectors(block)
        top_k = BandTopK(bands(block), k)
        flat_bands = block["bands"].combine_chunks().flatten()
        cutoff_ids = flat_bands.field("bar_id").fill_null(0).to_numpy()
        cutoff_scores = whole_vectors.from_wide(flat_bands.field("bar"))
        top_k.start_from(cutoff_ids, cutoff_scores)
        search_buckets(buckets, anchors, top_k, pruning.focus)
        beats_cutoff = (top_k.ids != cutoff_ids[:, None]) | (
            top_k.scores > cutoff_scores[:, None]
        )
        band, rank = np.nonzero(beats_cutoff)
        return pa.table(
            {
                "anchor_id": np.repeat(anchors.ids, top_k.bands.per_anchor)[band],
                "positive_id": flat_bands.field("positive_id").take(band),
                "positive_score": flat_bands.field("positive_score").take(band),
                "vec_id": top_k.ids[band, rank],
                "score": whole_vectors.to_wide(top_k.scores[band, rank]),
            }
        )

    return search_block


def _collect_bands(band_df: DataFrame, top_k: DataFrame, k: int) -> DataFrame:
    """Collect each anchor's ``bands``, with each band's current k-th match as cutoff (``bar``)."""
    cutoffs = top_k.filter(col("rank") == k).selectExpr(
        *_BAND, "vec_id AS bar_id", "score AS bar"
    )
    band = struct("positive_id", "positive_score", "bar_id", "bar")
    return (
        join_annotations(band_df.toDF(*_BAND, "positive_score"), cutoffs, _BAND)
        .groupBy(col("anchor_id").alias("vec_id"))
        .agg(collect_list(band).alias("bands"))
    )


def _candidate_shards(max_norms: list[float], low_percent: int) -> Column:
    """Return the indices of shards whose maximum norm could meet an anchor's score threshold."""

    def min_score(band: Column) -> Column:
        return greatest(
            band.positive_score.nearest * (low_percent / 100), band.bar.nearest
        )

    required_norm = array_min(transform("bands", min_score)) / greatest(
        "length", lit(1.0)
    )
    shard_norms = split(lit(",".join(map(repr, max_norms))), ",").cast("array<double>")
    return bind(
        required_norm * (1 - DISTANCE_TOLERANCE),
        lambda bound: array_compact(
            transform(shard_norms, lambda norm, i: when(norm >= bound, i))
        ),
    )


def _prepare_embeddings(embeddings: DataFrame, scale: float) -> DataFrame:
    typed_df = embeddings.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
        col("label").cast("long"),
    )
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + x * x)
    return (
        typed_df.dropna()
        .filter(forall("vector", lambda component: is_finite(component)))
        .groupBy("vec_id")
        .agg(F.min(struct("vector", "label")).alias("row"))
        .select(
            "vec_id",
            "row.label",
            whole_vectors.quantize_vector(col("row.vector"), scale),
        )
        .toDF("vec_id", "label", "vector")
        .withColumn("length", sqrt(squared_norm))
    )
