"""Tests for tokenization, sequence packing and bin-packing lower bounds."""

import math
import os
import random
import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import documents, random_text, with_conflicting_columns
from tests.support import assert_same_rows, load_rows, table
from wearline.llm import production, queries
from wearline.llm.packing import assemble_sequences, best_fit, lower_bound, pack
from wearline.llm.tokens import tokenize_and_split


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_pieces(rows, tokenizer_name, max_length):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(ids), max_length)):
            piece = np.array(ids[start : start + max_length], "<u4")
            yield doc_id, piece_index, start, len(piece), piece.tobytes()


def count_valid_sequences(packed_rows, capacity) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@cache
def fewest_bins(lengths: tuple, rooms: tuple, capacity: int) -> int:
    if not lengths:
        return len(rooms)
    first, *rest = lengths
    choices = [(*rooms, capacity - first)]
    choices += [
        (*rooms[:i], r - first, *rooms[i + 1 :])
        for i, r in enumerate(rooms)
        if r >= first
    ]
    return min(fewest_bins(tuple(rest), tuple(sorted(c)), capacity) for c in choices)


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_pieces_match_reference_token_ids(spark, name, by_word):
    text = "It's é ́x ΟΔΟΣ İ\x1c\x85 <|endoftext|>a 12,5 a|b | 😀\r\n\tJ̌ 　 '"
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, text),
        (4, text),
        (None, "no id"),
        (5, "a " * 49),
    ]
    rows += [(6, random_text(random.Random(0), 5000)), (7, "a " * 50)]
    characters = [*map(chr, range(9, 0x110)), *"aS .'" * 30, "<|ENDOFTEXT|>", "\u030c"]
    rows.append((8, "".join(random.Random(1).choices(characters, k=50_000))))
    docs = with_conflicting_columns(documents(spark, rows))
    pieces = tokenize_and_split(docs, tokenizer_file(name), 50, 1, by_word)
    assert_same_rows(pieces, expected_pieces(rows, name, 50))


def test_assembled_sequences_contain_every_piece(spark):
    rng = random.Random(1)
    docs = documents(
        spark, [(i, random_text(rng, rng.randint(0, 60))) for i in range(80)]
    )
    pieces = tokenize_and_split(
        docs, tokenizer_file("word_bpe_49k.json"), 64, 1, by_word=True
    )
    packed = pack(pieces, 64, partition_pieces=30)
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    packed_rows = packed.collect()
    assert count_valid_sequences(packed_rows, 64) == len(sequences)
    for row in packed_rows:
        sequence = sequences[row.sequence_id]
        assert sequence.ids[4 * row.offset : 4 * (row.offset + row.length)] == row.ids
        assert (row.doc_id, row.offset) in zip(sequence.doc_ids, sequence.offsets)


def test_exchanges_reduce_sequence_count(spark):
    rng = random.Random(2)
    pieces = table(spark, "length long", [(rng.randint(5, 95),) for _ in range(1000)])
    baseline, exchanged = (
        pack(pieces, 100, 40, exchanges).collect() for exchanges in (0, 3)
    )
    assert len(exchanged) == 1000
    assert (
        count_valid_sequences(exchanged, 100)
        < count_valid_sequences(baseline, 100) - 10
    )
    assert all(row.partition_bound <= row.partition_sequences for row in exchanged)


def test_pack_handles_edge_cases(spark):
    df = table(
        spark,
        "length int, offset string",
        [(n, "own") for n in (None, 0, 11, 10, 5, 5)],
    )
    packed = pack(with_conflicting_columns(df), 10).collect()
    assert {row.length for row in packed if row.sequence_id is None} == {None, 0, 11}
    assert (
        count_valid_sequences([row for row in packed if row.offset is not None], 10)
        == 2
    )
    assert {(row["item"], row["a.b"]) for row in packed} == {("own item", "own a.b")}
    assert pack(df.limit(0), 10).isEmpty()


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=8), st.integers(20, 25))
def test_optimum_is_between_lower_bound_and_best_fit(lengths, capacity):
    lengths.sort(reverse=True)
    optimum = fewest_bins(tuple(lengths), (), capacity)
    assert (
        math.ceil(sum(lengths) / capacity)
        <= lower_bound(np.array(lengths), capacity)
        <= optimum
    )
    assert optimum <= len(set(best_fit(lengths, capacity)))


def test_lower_bound_is_tighter_than_total_length_bound():
    assert lower_bound(np.array([35] * 10), 100) == 5
    assert lower_bound(np.array([60] * 4 + [45] * 4), 100) == 6


def test_best_fit_selects_fullest_bin():
    assert best_fit([7, 4, 4, 2], 10) == [0, 1, 1, 1]


def test_query_packing_is_near_optimal(spark, typical):
    rows = [(row["doc_id"], row["text"]) for row in load_rows(typical, "documents")]
    expected = expected_pieces(rows, production.TOKENIZER_FILE, 4096)
    packed = queries.packed_pieces(spark, typical).collect()
    assert_same_rows(
        [row[:5] for row in packed], [(*p[:4], zlib.crc32(p[4])) for p in expected]
    )
    assert (
        count_valid_sequences(packed, 4096)
        <= sum(row.length for row in packed) / 4096 + 2
    )
