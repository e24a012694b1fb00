"""Test collocation mining against a brute-force count of every phrase."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import run_corpus_sql, with_conflicting_columns
from tests.support import assert_same_rows, to_tuples, settings, table
from wearline.llm import collocations, exchange, queries, stripes
from wearline.llm.collocations import top_collocations, mine_collocations

SCHEMA = "lang string, text string"


def reference_counts(rows, max_words=4) -> Counter:
    counts = Counter()
    for lang, text in rows:
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lowercased):
            words = re.findall(r"[^ \t]+", segment)
            for start in range(len(words)):
                for stop in range(start, min(start + max_words, len(words)) + 1):
                    counts[
                        "und" if lang is None else lang, tuple(words[start:stop])
                    ] += 1
    return counts


def reference_collocations(rows, min_count):
    counts = reference_counts(rows)
    candidates = {
        key: n for key, n in counts.items() if len(key[1]) > 1 and n >= min_count
    }
    subsumed = {
        (lang, words[start:stop])
        for (lang, words), count in candidates.items()
        for start in range(len(words))
        for stop in range(start + 2, len(words) + (start > 0))
        if 100 * count >= 80 * counts[lang, words[start:stop]]
    }
    for lang, words in candidates.keys() - subsumed:
        count = counts[lang, words]
        splits = [
            (k, counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        score, _, left, right = min(
            (2_000_000 * count // sum(split[1:]), *split) for split in splits
        )
        yield lang, " ".join(words), count, left, right, counts[lang, ()], score


@pytest.fixture(scope="module")
def rows():
    """Generate texts with a hot word (a third of all words), fixed phrases and every separator."""
    rng = random.Random(0)
    tokens = ["the"] * 12 + [
        *"abcdefg",
        "New York City Hall",
        "ad HOC",
        "É",
        "é",
        "x y",
        "\0",
    ]
    separators = [*" " * 30, "\t", "  ", *".,;:!?\n\v\f\r", "\x1c", "\x85", " - "]
    generated = [
        (
            lang,
            "".join(
                rng.choice(tokens) + rng.choice(separators)
                for _ in range(rng.randint(0, 90))
            ),
        )
        for lang in ["en", "en", "und", None, "", "a b+\n%é"] * 25
    ]
    return generated + [
        generated[0],
        ("en", None),
        ("fr", ""),
        ("fr", " .. "),
        ("la", "la " * 40),
    ]


def test_collocations_match_brute_force(spark, rows):
    docs = with_conflicting_columns(table(spark, SCHEMA, rows).repartition(5))
    assert_same_rows(mine_collocations(docs, 3), reference_collocations(rows, 3))


def test_split_stripes_two_stage_shuffle_and_skew_preserve_results(
    spark, rows, monkeypatch, either_way
):
    monkeypatch.setattr(exchange, "MAX_DIRECT_BUCKETS", 4)
    monkeypatch.setattr(stripes, "_PLACES", 500)
    docs = table(spark, SCHEMA, rows).repartition(5)
    assert_same_rows(
        mine_collocations(docs, 4, bucket_bytes=1000), reference_collocations(rows, 4)
    )


def test_saturated_bitmap_preserves_results(spark, rows, monkeypatch):
    monkeypatch.setattr(stripes, "_MAX_CELLS", 1)
    assert_same_rows(
        mine_collocations(table(spark, SCHEMA, rows), 5),
        reference_collocations(rows, 5),
    )


def test_merged_stripes_have_correct_totals_extensions_and_maxima(spark, rows):
    merged = stripes.merged_stripes(table(spark, SCHEMA, rows), 3, 5).collect()
    hot_word_stripes = [
        row for row in merged if (row.lang, row.prefix) == ("en", ["the"])
    ]
    assert len(hot_word_stripes) > 2

    totals = Counter()
    entries = {}
    expected_counts = reference_counts(rows, 3)
    for row in merged:
        assert row.top == max(row.extensions.values(), default=0)
        totals[row.lang, tuple(row.prefix)] += row.total
        entries |= {
            (row.lang, (*row.prefix, word)): n for word, n in row.extensions.items()
        }
    assert entries == {
        key: n for key, n in expected_counts.items() if key[1] and n >= 5
    }
    assert all(total == expected_counts[key] for key, total in totals.items())


def test_very_long_segment_is_fully_counted(spark):
    docs = table(spark, SCHEMA, [("en", "tick tock " * 600_000)])
    assert_same_rows(
        mine_collocations(docs).select("phrase", "count", "lang_words"),
        [
            ("tick tock tick tock", 599_999, 1_200_000),
            ("tock tick tock tick", 599_998, 1_200_000),
        ],
    )


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", ""), ("en", "...")]])
def test_input_without_words_returns_no_phrases(spark, rows):
    assert top_collocations(
        mine_collocations(table(spark, SCHEMA, rows), 1), 5
    ).isEmpty()


def test_scores_are_exact_when_products_exceed_64_bits(spark, monkeypatch):
    count = 2**61 + 1
    left = 2**62 + 3
    right = 2**62 + 5
    merged = table(
        spark,
        "lang string, prefix array<string>, total long, top long, extensions map<string, long>",
        [
            ("en", [], 7, 0, {}),
            ("en", ["x"], left, count, {"y": count}),
            ("en", ["y"], right, 0, {}),
        ]
        + [("en", ["x", "y"], count, 4 * count // 5, {})],
    )
    monkeypatch.setattr(collocations, "merged_stripes", lambda *_: merged)
    score = 2_000_000 * count // (left + right)
    assert to_tuples(mine_collocations(merged)) == [
        ("en", "x y", count, left, right, 7, score)
    ]


def test_partitioned_ranking_breaks_ties_by_count_then_phrase_bytes(spark):
    rng = random.Random(2)
    phrases = [f"{a} {b}" for a in "aZ￿😀é" for b in range(40)]
    rows = [
        (lang, p, rng.randint(1, 2), rng.randint(1, 2))
        for lang in "xy"
        for p in phrases
    ]
    scored = table(spark, "lang string, phrase string, count long, score long", rows)
    with settings(spark, {"spark.sql.shuffle.partitions": 40}):
        actual = (
            top_collocations(scored, 70)
            .filter(col("lang") == "x")
            .orderBy("rank")
            .collect()
        )
    expected = sorted(rows[:200], key=lambda row: (-row[3], -row[2], row[1].encode()))[
        :70
    ]
    assert actual == [(*row, rank) for rank, row in enumerate(expected, 1)]


def test_query_matches_reference_sql(spark, typical):
    expected = run_corpus_sql(queries.PHRASE_COLLOCATIONS_SQL, typical, "documents")
    actual = queries.phrase_collocations(spark, typical).toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows and sorted(to_tuples(actual)) == sorted(to_tuples(expected))
