"""Test hard-negative mining against a brute-force reference using arbitrary-precision integers."""

import math
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException

from tests.llm.corpora import run_corpus_sql, with_conflicting_columns
from tests.support import assert_same_rows, to_tuples, table
from wearline.llm import hard_negatives, queries
from wearline.llm.hard_negatives import (
    Bands,
    BandTopK,
    PruningConfig,
    LabelledVectors,
    build_index,
    limit_duplicates,
    bucket_by_norm,
    mine_hard_negatives,
    search_buckets,
)

SCHEMA = "vec_id long, embedding array<double>, label int"
INVALID_ROWS = [
    (1000, None, 0),
    (1001, [1.0, None, 1.0], 0),
    (1002, [math.nan, 1.0, 1.0], 1),
    (1003, [-math.inf, 1.0, 1.0], 1),
    (1004, [1.0, 1.0, 1.0], None),
    (None, [1.0, 1.0, 1.0], 0),
]


def brute_force(rows, num_positives, num_negatives, scale=8):
    quantised = {
        i: ([math.floor(scale * x) for x in vector], label) for i, vector, label in rows
    }
    for anchor, (anchor_vector, label) in quantised.items():
        ranked = sorted(
            (
                -sum(a * b for a, b in zip(anchor_vector, vector)),
                vec_id,
                other_label == label,
            )
            for vec_id, (vector, other_label) in quantised.items()
            if vec_id != anchor and len(vector) == len(anchor_vector)
        )
        negatives = [
            (-neg_dot, vec_id)
            for neg_dot, vec_id, same_label in ranked
            if not same_label
        ]
        for positive_score, positive in [
            (-neg_dot, vec_id) for neg_dot, vec_id, same_label in ranked if same_label
        ][:num_positives]:
            in_band = [
                pair
                for pair in negatives
                if 30 * positive_score <= 100 * pair[0] <= 90 * positive_score
            ]
            for rank, (negative_score, negative) in enumerate(
                in_band[:num_negatives], 1
            ):
                yield anchor, positive, rank, negative, positive_score, negative_score


def run_mining(spark, rows, num_positives=5, num_negatives=10, **options):
    embeddings = with_conflicting_columns(table(spark, SCHEMA, rows))
    index = build_index(embeddings, 8, shard_components=50)
    return mine_hard_negatives(
        index, embeddings, 8, num_positives, num_negatives, **options
    )


@pytest.mark.parametrize(
    "pruning", [PruningConfig(), PruningConfig(bucket_rows=7, focus=2, block_rows=50)]
)
def test_triples_match_brute_force(spark, pruning):
    """Cover varied norms, one-third duplicates, label skew, zero vectors and mixed dimensions."""
    rng = np.random.default_rng(0)
    points = rng.normal(size=(330, 3)) * rng.lognormal(size=(330, 1))
    points[::3], points[[1, 2, 4]] = points[0], 0
    vectors = points.tolist() + rng.normal(size=(12, 2)).tolist() + [[]] * 6
    labels = rng.choice([0, 0, 1, 2], len(vectors)).tolist()
    rows = list(zip(range(-5, 999), vectors, labels))
    duplicate_id_rows = [rows[7], (rows[8][0], [1e3, 0.0, 0.0], 1)]
    actual = run_mining(
        spark, rows + INVALID_ROWS + duplicate_id_rows, 3, 4, pruning=pruning
    )
    assert_same_rows(actual, brute_force(rows, 3, 4))


@pytest.mark.parametrize("spread", [0, 0.3])
def test_dense_cluster_in_single_shard_matches_brute_force(spark, spread):
    """Half of the rows are exact or near duplicates, far exceeding any band's top-k limit."""
    rng = np.random.default_rng(3)
    points = 5 * rng.normal(size=(300, 4))
    points[::2] = points[0] + spread * rng.normal(size=(150, 4))
    ids = rng.permutation(300).tolist()
    labels = rng.integers(0, 3, 298).tolist() + [7, 7]
    rows = list(zip(ids, points.tolist(), labels))
    embeddings = table(spark, SCHEMA, rows)
    actual = mine_hard_negatives(build_index(embeddings, 8), embeddings, 8, 3, 4)
    assert_same_rows(actual, brute_force(rows, 3, 4))


def test_large_magnitude_vectors_are_scored_exactly(spark):
    rows = [(0, [1.0, 1.0, 0.0], 0), (1, [2.0, 1.0, 0.0], 0), (2, [0.0, 1.5, 0.0], 1)]
    rows += [
        (3, [1e200, 0.0, 0.0], 0),
        (4, [1e300, -1e300, 1.0], 2),
        (5, [1e30, 0.0, 0.0], 0),
    ]
    rows += [
        (6, [3e8, 0.125], 3),
        (7, [3e8, 0.375], 3),
        (8, [2e8, 0.625], 4),
        (9, [2e8, 0.75], 4),
    ]
    expected = list(brute_force(rows, 3, 10))
    assert max(row[-1] for row in expected) > 2**60
    assert_same_rows(run_mining(spark, rows, 3), expected)


def test_output_score_overflow_raises(spark):
    with pytest.raises(SparkRuntimeException, match="does not fit 64 bits"):
        run_mining(spark, [(0, [1e20], 0), (1, [1e20], 0), (2, [5e19], 1)]).collect()


def test_empty_input_returns_no_triples(spark):
    assert run_mining(spark, []).isEmpty()
    assert run_mining(spark, [*INVALID_ROWS, (0, [1.0], 0)]).isEmpty()


def make_labelled_table(points: np.ndarray) -> pa.Table:
    ids = np.arange(len(points))
    return pa.table({"vec_id": ids, "label": ids * 0, "vector": list(np.floor(points))})


def search_top_positives(rows: pa.Table, bucket_rows: int, focus: int) -> BandTopK:
    top_k = BandTopK(Bands.of_positives(rows[:50]), 5)
    search_buckets(
        bucket_by_norm(rows, bucket_rows), LabelledVectors(rows[:50]), top_k, focus
    )
    return top_k


def test_focus_coordinates_prune_most_candidates():
    points = np.random.default_rng(1).normal(size=(20_000, 4))
    rows = make_labelled_table(
        1000 * points / np.linalg.norm(points, axis=1, keepdims=True)
    )
    unfocused, focused = (search_top_positives(rows, 500, focus) for focus in (0, 3))
    assert (focused.ids == unfocused.ids).all()
    assert focused.verified < 0.1 * unfocused.verified


def test_low_norm_buckets_are_pruned():
    rng = np.random.default_rng(2)
    rows = make_labelled_table(
        100 * rng.normal(size=(20_000, 16)) * rng.lognormal(size=(20_000, 1))
    )
    assert search_top_positives(rows, 100, focus=0).verified < 0.05 * 20_000 * 50


def test_limit_duplicates_keeps_lowest_ids_per_vector_and_label():
    vectors = [[1.0, 2.0]] * 5 + [[2.0, 1.0]]
    rows = pa.table(
        {"vec_id": [9, 3, 5, 1, 8, 7], "label": [0, 0, 0, 0, 1, 0], "vector": vectors}
    )
    assert limit_duplicates(rows, 2)["vec_id"].to_pylist() == [3, 1, 8, 7]


def test_skips_pairwise_products_for_near_duplicates_above_or_between_bands():
    rows = make_labelled_table(100 + np.random.default_rng(4).normal(size=(5000, 16)))
    anchors = LabelledVectors(rows[:50].set_column(1, "label", pa.array([1] * 50)))
    # All scores are near 160,000.
    for low, high in ([1e4, 1e5], [5e4, 1.4e5]), ([1e4, 2e5], [5e4, 3e5]):
        top_k = BandTopK(
            Bands(False, np.full(50, 2), np.tile(low, 50), np.tile(high, 50)), 10
        )
        with patch.object(hard_negatives, "exact_products") as mock_exact_products:
            search_buckets(bucket_by_norm(rows, 500), anchors, top_k, 3)
        mock_exact_products.assert_not_called()


def test_query_matches_reference_sql(spark, data):
    folder = f"{data}/sf0.1"
    expected = run_corpus_sql(queries.HARD_NEGATIVE_TRIPLES_SQL, folder, "embeddings")
    actual = queries.hard_negative_triples(spark, folder).toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows and sorted(to_tuples(actual)) == sorted(to_tuples(expected))
