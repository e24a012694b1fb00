"""Tests for context window packing against a sequential best-fit decreasing reference."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import documents, random_text, with_conflicting_columns
from tests.support import assert_same_rows, load_rows, table
from wearline.llm import production, queries
from wearline.llm.window_packing import (
    plan_best_fit_steps,
    tokenize_into_windows,
    pack_windows,
    build_padded_windows,
)


def reference_best_fit(lengths, window_size) -> list[list[int]]:
    windows, fill_levels = [], []
    for length in sorted(lengths, reverse=True):
        candidates = [
            i for i, filled in enumerate(fill_levels) if filled + length <= window_size
        ]
        if not candidates:
            windows.append([])
            fill_levels.append(0)
        best_index = max(candidates, key=fill_levels.__getitem__, default=-1)
        windows[best_index].append(length)
        fill_levels[best_index] += length
    return sorted(windows)


def lengths_by_window(placements) -> list[list[int]]:
    """Group piece lengths by window from (window, offset, length) tuples."""
    windows = defaultdict(list)
    for window, offset, length in sorted(placements):
        assert offset == sum(windows[window])
        windows[window].append(length)
    assert list(windows) == list(range(len(windows)))
    return sorted(windows.values())


def assert_best_fit(placements, window_size) -> None:
    """Assert that window fill levels match the best-fit reference.

    Contents are not compared because windows with equal remaining capacity are interchangeable.
    """
    lengths = [length for *_, length in placements]
    assert Counter(map(sum, lengths_by_window(placements))) == Counter(
        map(sum, reference_best_fit(lengths, window_size))
    )


def reference_pieces(rows, window_size):
    tokenizer = Tokenizer.from_file(production.tokenizer_file())
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for start in range(0, len(ids), window_size):
            piece = ids[start : start + window_size]
            yield doc_id, start, len(piece), len(ids), piece.tobytes()


@settings(max_examples=300, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 31), st.integers(1, 25)), st.integers(31, 33))
def test_planned_steps_match_sequential_best_fit(counts, window_size):
    placements = []
    for step in plan_best_fit_steps(counts, window_size):
        for piece_index in range(step.end_turn - step.first_turn):
            window, slot = divmod(piece_index, step.per_window)
            offset = step.filled + slot * step.length
            placements.append((step.first_window + window, offset, step.length))
    assert Counter(length for *_, length in placements) == counts
    assert_best_fit(placements, window_size)


def test_step_count_does_not_grow_with_corpus_size():
    rng = random.Random(0)
    counts = {length: rng.randrange(10**12) // length + 1 for length in range(1, 4097)}
    assert len(list(plan_best_fit_steps(counts, 4096))) < 2 * 4096 * math.log2(4096)


@pytest.mark.parametrize("by_word", [True, False])
def test_long_documents_are_split_into_full_windows(spark, by_word):
    rows = [
        (1, None),
        (2, ""),
        (3, "a " * 31),
        (3, "a " * 31),
        (None, "a " * 32),
        (4, "É 😀 it's"),
    ]
    rows.append((5, random_text(random.Random(0), 30_000)))
    docs = with_conflicting_columns(documents(spark, rows))
    pieces = tokenize_into_windows(docs, production.tokenizer_file(), 32, 2, by_word)
    assert_same_rows(pieces, reference_pieces(rows, 32))
    assert tokenize_into_windows(
        docs.limit(0), production.tokenizer_file(), 32, 2
    ).isEmpty()


def test_skewed_lengths_across_partitions_match_sequential_best_fit(spark):
    rng = random.Random(1)
    lengths = [
        rng.choice([37, 37, rng.randint(1, 100), rng.randint(1, 9)])
        for _ in range(1500)
    ]
    pieces = table(spark, "length long", zip(lengths)).repartition(7)
    packed = (
        pack_windows(pieces, 100).select("sequence_id", "offset", "length").collect()
    )
    assert sorted(row.length for row in packed) == sorted(lengths)
    assert_best_fit(packed, 100)


def test_pack_windows_handles_edge_cases(spark):
    df = table(
        spark,
        "length int, offset string",
        [(n, "own") for n in (None, 0, 11, 10, 5, 5)],
    )
    packed = pack_windows(with_conflicting_columns(df), 10)
    assert_same_rows(
        packed.select("length", "sequence_id", "offset"),
        [
            (None, None, None),
            (0, None, None),
            (11, None, None),
            (10, 0, 0),
            (5, 1, 0),
            (5, 1, 5),
        ],
    )
    assert {(row["item"], row["lane"]) for row in packed.collect()} == {
        ("own item", "own lane")
    }
    assert pack_windows(df.limit(0), 10).isEmpty()


def test_windows_contain_pieces_and_are_padded_unless_length_is_power_of_two(spark):
    docs = documents(spark, [(1, "a " * 12), (2, "b " * 7), (3, "c")])
    packed = pack_windows(
        tokenize_into_windows(docs, production.tokenizer_file(), 16, 2), 16
    )
    ids = {row.doc_id: row.ids for row in packed.collect()}
    assert_same_rows(
        build_padded_windows(packed, 16, pad_id=7).select(
            "ids", "doc_ids", "offsets", "padding"
        ),
        [(ids[1] + ids[3] + b"\7\0\0\0", [1, 3], [0, 13], 1), (ids[2], [2], [0], 0)],
    )


def test_query_packs_every_token_exactly_once(spark, typical):
    rows = [(row["doc_id"], row["text"]) for row in load_rows(typical, "documents")]
    packed = queries.packed_windows(spark, typical).collect()
    expected = [(*p[:3], zlib.crc32(p[4]), p[3]) for p in reference_pieces(rows, 4096)]
    assert_same_rows([row[:5] for row in packed], expected)
    assert_best_fit([(row.sequence_id, row.offset, row.length) for row in packed], 4096)
