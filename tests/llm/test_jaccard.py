"""Test the Jaccard join and connected components against a brute-force reference."""

import random
import re
import string
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    documents,
    random_text,
    run_corpus_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, table
from wearline.llm import exchange, jaccard, queries, shingles
from wearline.llm.cliques import clique_links, find_cliques
from wearline.llm.components import connected_components
from wearline.llm.jaccard import drop_near_duplicates, jaccard_join
from wearline.llm.set_trie import Tile

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force(rows, threshold_pct, shingle_size):
    shingle_sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    adjacency = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if i != j and 100 * len(a & b) >= threshold_pct * len(a | b) > 0
        ]
        for i, a in enumerate(shingle_sets)
    ]
    for i, (doc_id, _) in enumerate(rows):
        visited, frontier = set(), {i}
        while frontier:
            visited |= frontier
            frontier = {j for node in frontier for j in adjacency[node]} - visited
        ids = [rows[j][0] for j in visited if rows[j][0] is not None]
        yield doc_id, len(shingle_sets[i]), min(ids, default=None), len(adjacency[i])


def apply_word_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = random_text(
            rng, rng.randint(0, 1), "ab"
        ).split()
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    hot_text, template, passage, long_text = (
        random_text(rng, n) for n in (100, 60, 30, 5000)
    )
    chain = [random_text(rng, 80)]
    for _ in range(30):
        chain.append(apply_word_edits(rng, chain[-1], 1))
    texts = [
        *chain,
        *[apply_word_edits(rng, hot_text, rng.randint(0, 3)) for _ in range(130)],
        *[f"{template} {random_text(rng, rng.randint(0, 14))}" for _ in range(40)],
        *[f"{passage} {random_text(rng, rng.randint(1, 40))}" for _ in range(40)],
        *[
            long_text,
            apply_word_edits(rng, long_text, 20),
            None,
            "",
            " \t",
            "",
            "One two",
            "one\x0btwo ",
            "É",
            "é",
        ],
        *[
            "a b c d e f g h",
            "a b c d e f g h i",
            "x x x x x",
            "x x x x x x x",
            "x x x x",
        ],
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts, -9),
        (3, hot_text),
        (3, hot_text),
        (None, hot_text),
        (None, "alone"),
        (3, None),
    ]


@pytest.mark.parametrize(
    "percent, words, slice_tokens", [(80, 5, 65_536), (50, 2, 3_000)]
)
def test_jaccard_join_matches_brute_force(spark, rows, percent, words, slice_tokens):
    actual = jaccard_join(
        with_conflicting_columns(documents(spark, rows)),
        percent / 100,
        words,
        slice_tokens,
    )
    assert_same_rows(actual, brute_force(rows, percent, words))


def test_hot_shingles_two_stage_shuffle_and_small_tiles_preserve_results(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(exchange, "MAX_DIRECT_BUCKETS", 4)
    monkeypatch.setattr(shingles, "BUCKET_SHINGLES", 100)
    docs = documents(spark, rows)
    assert (
        not shingles.find_shared_tokens(docs, 5, 30_000).filter("token >= 0").isEmpty()
    )
    assert_same_rows(jaccard_join(docs, slice_tokens=2_000), brute_force(rows, 80, 5))


def test_edges_are_counted_exactly_once_with_cliques_and_weaker_matches(
    spark, monkeypatch
):
    rng = random.Random(2)
    original = random_text(rng, 300)
    base_texts = original, apply_word_edits(rng, original, 4), random_text(rng, 300)
    texts = [
        apply_word_edits(rng, base_text, rng.choice([1, 1, 2, 2, 3, 5, 8]))
        for base_text, num_variants in zip(base_texts, (150, 60, 90))
        for _ in range(num_variants)
    ]
    rows = list(enumerate(rng.sample(texts * 2, 400)))
    clique_row_counts = []

    def spy_clique_links(cliques):
        clique_row_counts.append(cliques.count())
        return clique_links(cliques)

    monkeypatch.setattr(jaccard, "clique_links", spy_clique_links)
    actual = jaccard_join(documents(spark, rows), slice_tokens=4_000)
    assert_same_rows(actual, brute_force(rows, 80, 5))
    assert clique_row_counts[0] > 100


def test_clique_contains_exactly_the_members_guaranteed_to_match(spark):
    centre = list(range(20))
    token_sets = [
        (centre, 20),
        (centre[2:], 18),
        (centre[:-2], 18),
        (centre[3:], 17),
        (centre, 23),
    ]
    classes = table(
        spark,
        "class_id long, copies long, n_shingles long, group long, group_size long,"
        " tokens array<long>, weights array<int>",
        [
            (i, i + 1, size, 7, 5, tokens, [1] * len(tokens))
            for i, (tokens, size) in enumerate(token_sets)
        ],
    )
    links = clique_links(find_cliques(classes, Fraction(4, 5)))
    assert_same_rows(links, [(0, 5, 0), (1, 4, 0), (2, 3, 0)])


def test_clique_members_are_replicated_only_to_tiles_with_non_members(spark):
    members = [(i, 1, leader, 9) for leader in (1, 2) for i in range(500)] + [
        (500, 1, 2, None)
    ]
    memberships = table(
        spark, "class_id long, cost int, leader long, clique long", members
    )
    replicated = jaccard._replicate_to_tiles(
        jaccard._assign_slices(memberships, slice_tokens=10)
    )
    assert_same_rows(
        replicated.groupBy("leader", "clique").count(), [(2, 9, 500), (2, None, 51)]
    )


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    rows = [
        (5, "a b c"),
        (2, "A b  c"),
        (2, "A b  c"),
        (None, "a b c"),
        (7, None),
        (7, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert_same_rows(
        deduped.select("doc_id", "text"), [(2, "A b  c"), (7, None), (7, None)]
    )


def test_empty_table(spark):
    assert jaccard_join(documents(spark, [])).isEmpty()


def test_prunes_subtrees_that_cannot_meet_threshold():
    def make_member(tokens):
        return {
            "n_shingles": 5,
            "tokens": tokens,
            "weights": [1] * 5,
            "owned": tokens[:1],
        }

    similar_members = [make_member([1, 2, 3, 10 + i, 99]) for i in range(20)]
    tile = Tile(
        pa.Table.from_pylist([*similar_members, make_member([3, 4, 5, 6, 99])]),
        Fraction(4, 5),
    )
    assert not list(tile.links(np.arange(20), np.array([20])))
    assert tile.nodes_visited == 1


def test_connected_components_on_long_paths_and_star_graphs(spark):
    shuffled = random.Random(1).sample(range(100, 200), 100)
    edges = [*zip(range(64), range(1, 65)), *zip(shuffled, shuffled[1:]), (500, 500)]
    edges += [(400, leaf) for leaf in range(300, 400)]
    expected = [(node, 0) for node in range(1, 65)] + [
        (node, 100) for node in range(101, 200)
    ]
    expected += [(node, 300) for node in range(301, 401)]
    assert_same_rows(
        connected_components(table(spark, "a long, b long", edges)), expected
    )


def test_query_matches_reference_sql(spark, typical):
    expected = run_corpus_sql(queries.NEAR_DUPLICATE_GROUPS_SQL, typical, "documents")
    actual = queries.near_duplicate_groups(spark, typical).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
