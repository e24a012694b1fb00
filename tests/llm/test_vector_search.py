"""Tests for VP-tree (cosine) and M-tree (inner product) search against brute force."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import Observation
from pyspark.sql.functions import count

from tests.llm.corpora import run_corpus_sql, with_conflicting_columns
from tests.support import assert_same_rows, load_rows, to_tuples, table
from wearline.llm import m_tree, queries, shards, vp_tree
from wearline.llm.vectors import BestSoFar, compute_recall

SCHEMA = "vec_id long, embedding array<double>"
RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"


def cosine(one, other):
    return (
        math.fsum(a * b for a, b in zip(one, other))
        / math.hypot(*one)
        / math.hypot(*other)
    )


def integer_product(one, other):
    return sum(math.floor(8 * a) * math.floor(8 * b) for a, b in zip(one, other))


def brute_force(vectors: dict, query_ids, score_fn, k):
    for query_id in query_ids:
        scores = [
            (-score_fn(vectors[query_id], vector), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id and len(vector) == len(vectors[query_id])
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


@pytest.fixture(scope="module")
def vectors() -> dict:
    """Build vectors with varied norms; a third are identical and a few differ in dimension."""
    rng = np.random.default_rng(0)
    points = rng.normal(size=(400, 4)) * rng.uniform(0.2, 3, size=(400, 1))
    points[::3] = points[0]
    return dict(enumerate(points.tolist() + rng.normal(size=(3, 2)).tolist(), -5))


INVALID_ROWS = [
    (1000, None),
    (1001, [1.0, None, 1.0, 1.0]),
    (1002, [math.nan, 1.0, 1.0, 1.0]),
    (1003, [math.inf, 1.0, 1.0, 1.0]),
    (None, [1.0, 1.0, 1.0, 1.0]),
]


def test_relaxation_factor_one_is_exact(spark, vectors):
    duplicates = [(7, vectors[7]), (8, [99.0, 0.0, 0.0, 0.0])]
    zeros = [(1004, [0.0] * 4), (1005, [])]
    df = with_conflicting_columns(
        table(spark, SCHEMA, [*vectors.items(), *INVALID_ROWS, *duplicates, *zeros])
    )
    index = vp_tree.build_index(df, shard_rows=35, leaf_rows=4)
    actual = vp_tree.nearest_neighbours(index, df, 5, relax=1, block_rows=200)
    assert_same_rows(actual, brute_force(vectors, vectors, cosine, 5), tolerance=1e-12)


def test_cosine_is_stable_for_extreme_magnitudes(spark):
    df = table(spark, SCHEMA, [(1, [3e300, 4e300]), (2, [4e-300, 3e-300])])
    actual = vp_tree.nearest_neighbours(vp_tree.build_index(df), df, 5)
    assert_same_rows(actual, [(1, 1, 2, 0.96), (2, 1, 1, 0.96)])


def test_inner_products_are_exact(spark, vectors):
    vectors = vectors | {1004: [0.0] * 4, 1005: [3e8, 1e8, -1e8, 0.125]}
    df = with_conflicting_columns(
        table(spark, SCHEMA, [*vectors.items(), *INVALID_ROWS])
    )
    index = m_tree.build_index(df, scale=8, shard_rows=35, page_rows=4)
    actual = m_tree.top_k_inner_products(index, df, scale=8, k=10, block_rows=200)
    assert_same_rows(actual, brute_force(vectors, vectors, integer_product, 10))


def test_large_norm_vectors_are_valid_queries_and_candidates(spark):
    vectors = {0: [1.0, 0.0], 1: [6e8, 0.0], 2: [0.5, 0.5], 100: [0.0, 6e8]}
    vectors |= {
        3: [1e30, -1e30, 0.125],
        4: [1e300, 1e300, 2.0],
        5: [0.0, 0.0, 1e15 + 0.125],
    }
    df = table(spark, SCHEMA, vectors.items())
    actual = m_tree.top_k_inner_products(
        m_tree.build_index(df, 8, page_rows=2), df, 8, 10
    )
    assert_same_rows(actual, brute_force(vectors, vectors, integer_product, 10))


def test_int64_overflow_raises_only_for_returned_scores(spark):
    df = table(spark, SCHEMA, [(0, [1.0]), (1, [2.0]), (2, [-1e30])])
    index = m_tree.build_index(df, 8)
    query_df = df.filter("vec_id = 0")
    assert_same_rows(
        m_tree.top_k_inner_products(index, query_df, 8, 1), [(0, 1, 1, 128)]
    )
    with pytest.raises(SparkRuntimeException, match="does not fit 64 bits"):
        m_tree.top_k_inner_products(index, query_df, 8, 2).collect()


def test_index_is_shuffled_once_across_query_blocks(spark, vectors, monkeypatch):
    df = table(spark, SCHEMA, vectors.items())
    index = vp_tree.build_index(df, shard_rows=35)
    shuffles = []
    repartition = type(df).repartitionById

    def repartition_spy(input_df, *args):
        shuffles.append(Observation())
        return repartition(
            input_df.observe(shuffles[-1], count("member").alias("members")), *args
        )

    monkeypatch.setattr(type(df), "repartitionById", repartition_spy)
    vp_tree.nearest_neighbours(index, df, 5, block_rows=20).collect()
    assert sum(shuffle.get["members"] for shuffle in shuffles) == len(vectors)


def test_each_shard_is_scheduled_once_in_few_waves(spark):
    waves = list(shards.plan_shard_waves(spark, 50_000))
    assert [shard for wave in waves for shard in wave] == list(range(50_000)) and len(
        waves
    ) < 10


def test_empty_index_or_queries_return_no_results(spark):
    empty_df = table(spark, SCHEMA, [])
    single_row_df = table(spark, SCHEMA, [(0, [1.0])])
    assert vp_tree.nearest_neighbours(
        vp_tree.build_index(empty_df), single_row_df, 5
    ).isEmpty()
    assert m_tree.top_k_inner_products(
        m_tree.build_index(single_row_df, 8), empty_df, 8, 5
    ).isEmpty()


def make_shard(points: np.ndarray) -> pa.Table:
    return pa.table({"vec_id": np.arange(len(points)), "vector": list(points)})


def run_search(tree, query_block: pa.Table, k: int) -> BestSoFar:
    tree.search(query_block, top_k := BestSoFar(query_block["vec_id"].to_numpy(), k))
    return top_k


def mean_recall(actual: BestSoFar, exact: BestSoFar) -> float:
    return np.mean(
        [len(set(a) & set(b)) / len(a) for a, b in zip(exact.ids, actual.ids)]
    )


def test_higher_relaxation_factor_prunes_more():
    shard = make_shard(np.random.default_rng(1).normal(size=(8000, 6)))
    tree = vp_tree.build_tree(shard, leaf_rows=16)
    exact, relaxed = (
        run_search(vp_tree.VPTree(tree, relax), shard[:100], 5) for relax in (1, 2)
    )
    assert (
        relaxed.distances_computed < 0.6 * exact.distances_computed < 0.1 * 8000 * 100
    )
    assert mean_recall(relaxed, exact) > 0.9


@pytest.mark.parametrize("dims", [3, 8, 24])
def test_auto_tuned_relaxation_factor_exceeds_recall_target(dims):
    shard = make_shard(np.random.default_rng(dims).normal(size=(16_384, dims)))
    tree = vp_tree.build_tree(shard, leaf_rows=64)
    exact, tuned = (
        run_search(vp_tree.VPTree(tree, relax), shard[:1000], 5) for relax in (1, None)
    )
    assert mean_recall(tuned, exact) > 0.94
    assert tuned.distances_computed < exact.distances_computed


def test_stored_bounds_prune_most_distance_computations():
    points = (
        np.random.default_rng(2).integers(-1000, 1000, size=(8000, 3)).astype(float)
    )
    tree = m_tree.build_tree(make_shard(points), page_rows=16)
    top_k = run_search(m_tree.MTree(tree), make_shard(points)[:20], 3)
    products = points[:20] @ points.T
    products[np.arange(20), np.arange(20)] = products.min()
    assert (top_k.scores == -np.sort(-products)[:, :3]).all()
    assert top_k.distances_computed < 0.2 * 8000 * 20
    assert np.bincount(tree["page"]).max() <= 16


def test_parent_distance_pruning_reduces_computations_for_large_block():
    points = np.random.default_rng(3).normal(size=(16_384, 4))
    shard = make_shard(
        np.floor(1024 * points / np.linalg.norm(points, axis=1, keepdims=True))
    )
    tree, baseline_tree = (
        m_tree.MTree(m_tree.build_tree(shard, page_rows=64)) for _ in range(2)
    )
    baseline_tree.parent_distance = baseline_tree.parent_distance * np.nan
    pruned, baseline = (run_search(t, shard[:4096], 10) for t in (tree, baseline_tree))
    assert (pruned.ids == baseline.ids).all()
    assert pruned.distances_computed < 0.6 * baseline.distances_computed


def test_nearest_neighbours_query_meets_recall_target(spark, data):
    folder = f"{data}/sf0.1"
    vectors = {
        row["vec_id"]: row["embedding"] for row in load_rows(folder, "embeddings")
    }
    query_ids = [vec_id for vec_id in vectors if vec_id % 50 == 0]
    exact = table(spark, RESULT_SCHEMA, brute_force(vectors, query_ids, cosine, 5))
    actual = queries.nearest_neighbours(spark, folder)
    assert actual.dtypes == exact.dtypes
    assert compute_recall(actual, exact) >= 0.9
    assert compute_recall(exact.filter("rank < 3"), exact) == pytest.approx(0.4)


def test_inner_product_query_matches_reference_sql(spark, typical):
    expected = run_corpus_sql(queries.HIGHEST_INNER_PRODUCTS_SQL, typical, "embeddings")
    actual = queries.highest_inner_products(spark, typical).toArrow()
    assert actual.schema.types == expected.schema.types
    assert sorted(to_tuples(actual)) == sorted(to_tuples(expected))
