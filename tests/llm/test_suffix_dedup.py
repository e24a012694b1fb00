"""Tests for repeated-passage removal against a brute-force sliding-window count."""

import hashlib
import os
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import documents, random_text, with_conflicting_columns
from tests.support import assert_same_rows, load_rows
from wearline.llm import exchange, queries, sorted_runs, suffix_dedup
from wearline.llm.sorted_runs import front_encode, front_decode, merge_runs
from wearline.llm.suffix_dedup import remove_repeated_passages


def brute_force(rows, width):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        t[i : i + width] for _, t in texts for i in range(len(t) - width + 1)
    )
    for doc_id, text in texts:
        mask = bytearray(len(text))
        for start in range(len(text) - width + 1):
            if counts[text[start : start + width]] > 1:
                mask[start : start + width] = b"x" * width
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", mask)
        ]
        yield doc_id, len(text), spans, bytes(
            b for b, removed in zip(text, mask) if not removed
        )


def corpus(width):
    rng = random.Random(width)
    source = random_text(rng, 400, "abé€")
    passage = random_text(rng, width // 3)
    exact, short, repeated, split = (
        random_text(rng, width)[: width + delta] for delta in (0, -1, 9, 0)
    )
    excerpts = [
        source[start : start + rng.randint(0, 2 * width)]
        for start in range(0, 1500, 37)
    ]
    texts = [
        *[
            random_text(rng, rng.randint(0, 50))
            + excerpt
            + random_text(rng, rng.randint(0, 9))
            for excerpt in excerpts
        ],
        *[
            f"{random_text(rng, rng.randint(0, 50))} {passage} {random_text(rng, 50)}"
            for _ in range(150)
        ],
        *[
            source,
            None,
            "",
            f"1{exact}2",
            f"3{exact}4",
            f"1{short}2",
            f"3{short}4",
            short,
        ],
        *[
            f"{repeated}|{repeated}",
            "z" * width,
            "y" * (width + 1),
            "xw" * 40_000,
            random_text(rng, 30_000),
        ],
        *[split[:5], split[5:], split],
    ]
    duplicate = random_text(rng, width)
    return [
        *enumerate(texts),
        (1, duplicate),
        (1, duplicate),
        (None, source[: 3 * width]),
        (None, "brief"),
    ]


@pytest.mark.parametrize("width", [8, 30, 200])
def test_dedup_matches_brute_force(spark, width):
    rows = corpus(width)
    actual = remove_repeated_passages(
        with_conflicting_columns(documents(spark, rows)), width
    )
    assert_same_rows(actual, brute_force(rows, width))


def test_hot_seed_handling_preserves_results(spark, monkeypatch):
    original_hot_items = suffix_dedup.hot_items
    hot_results = []

    def force_hot_items(texts, extract_items, _):
        hot_results.append(original_hot_items(texts, extract_items, 0))
        return hot_results[-1]

    monkeypatch.setattr(suffix_dedup, "hot_items", force_hot_items)
    rows = corpus(60)
    assert_same_rows(
        remove_repeated_passages(documents(spark, rows), 60), brute_force(rows, 60)
    )
    assert len(hot_results[0][0]) > 2


def test_two_stage_shuffle_preserves_results(spark, monkeypatch):
    monkeypatch.setattr(exchange, "MAX_DIRECT_BUCKETS", 4)
    monkeypatch.setattr(suffix_dedup, "BUCKET_SUFFIXES", 300)
    rows = corpus(40)
    assert_same_rows(
        remove_repeated_passages(documents(spark, rows), 40), brute_force(rows, 40)
    )


def test_handles_empty_input_and_short_documents(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
    too_short = remove_repeated_passages(documents(spark, [(1, "é")]))
    assert_same_rows(too_short, brute_force([(1, "é")], 200))


def front_coding_round_trip(strings):
    prefix_lengths, suffixes = front_encode(sorted(strings))
    return zip(
        prefix_lengths,
        front_decode(prefix_lengths, map(len, sorted(strings)), suffixes),
        sorted(strings),
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text("\0a", max_size=14).map(str.encode), max_size=8), max_size=9
    )
)
def test_merge_runs_returns_sorted_strings_with_common_prefix_lengths(runs):
    ordered = sorted(string for run in runs for string in run)
    prefix_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *ordered], ordered)
    ]
    merged = merge_runs([front_coding_round_trip(run) for run in runs])
    assert list(merged) == list(zip(prefix_lengths, ordered, ordered))


def test_merge_runs_does_not_recompare_known_prefixes(monkeypatch):
    rng = random.Random(0)
    common_prefix = sorted_runs.common_prefix
    bytes_compared = []
    runs = [
        front_coding_round_trip([b"p" * 500 + rng.randbytes(4) for _ in range(100)])
        for _ in range(8)
    ]

    def common_prefix_spy(left, right, known_length):
        bytes_compared.append(common_prefix(left, right, known_length) - known_length)
        return known_length + bytes_compared[-1]

    monkeypatch.setattr(sorted_runs, "common_prefix", common_prefix_spy)
    assert len(list(merge_runs(runs))) == 800
    assert sum(bytes_compared) <= 7 * 500 + 800 * 4


def test_query_matches_brute_force(spark, data):
    folder = f"{data}/sf0.001"
    rows = [(row["doc_id"], row["text"]) for row in load_rows(folder, "documents")]
    expected = [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, spans, deduped in brute_force(rows, 200)
    ]
    assert_same_rows(queries.repeated_passages(spark, folder), expected)
