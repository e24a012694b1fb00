"""Test line deduplication against a brute-force pairwise edit-distance reference."""

import random

import pytest

from tests.llm.corpora import documents, random_text, with_conflicting_columns
from tests.support import assert_same_rows, load_rows
from wearline.llm import queries
from wearline.llm.line_dedup import dedup_lines, is_emptied


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    if left == right or abs(len(left) - len(right)) > max_edits or not max_edits:
        return left == right
    first_diff = next((i for i, (a, b) in enumerate(zip(left, right)) if a != b), None)
    if first_diff is None:
        return True
    return any(
        is_within_edit_distance(
            left[first_diff + left_skip :],
            right[first_diff + right_skip :],
            max_edits - 1,
        )
        for left_skip, right_skip in ((1, 1), (1, 0), (0, 1))
    )


def brute_force(rows, max_edits):
    seen_lines = set()
    for doc_id, text in sorted(rows):
        lines, kept_lines = (text or "").split("\n"), []
        for line in lines:
            if not line.strip() or not any(
                is_within_edit_distance(line, seen, max_edits) for seen in seen_lines
            ):
                kept_lines.append(line)
            if line.strip():
                seen_lines.add(line)
        yield doc_id, text and "\n".join(kept_lines), len(lines) - len(kept_lines)


def add_typos(rng, line, num_edits):
    for _ in range(num_edits):
        pos = rng.choice([0, len(line), rng.randint(0, len(line))])
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "😀"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


@pytest.mark.parametrize("edits", [0, 1, 2])
def test_dedup_lines_matches_brute_force(spark, edits):
    rng = random.Random(edits)
    originals = [random_text(rng, rng.randint(1, 6), "abé") for _ in range(40)] + [
        "",
        " ",
        "a",
        "=" * 9,
    ]
    lines = [
        add_typos(rng, rng.choice(originals), rng.randint(0, 4)) for _ in range(400)
    ]
    lines += [originals[0]] * 200
    rng.shuffle(lines)
    rows = [
        (i * 7919 % 1000 - 500, "\n".join(lines[i : i + 6])) for i in range(0, 600, 6)
    ]
    rows += [(2000, None), (2001, ""), (2002, "\n\n")]
    assert_same_rows(
        dedup_lines(documents(spark, rows), edits), brute_force(rows, edits)
    )


def test_handles_very_long_lines_and_texts(spark):
    line = random_text(random.Random(3), 40_000)
    one_edit, two_edits = f"{line[:70_000]}#{line[70_000:]}", f"#{line[1:-1]}#"
    rows = [(1, line), (2, one_edit), (3, two_edits), (4, "again\n" * 50_000)]
    rows += [(5, "=" * 20_000), (6, "=" * 20_001)]
    expected = [(1, line, 0), (2, "", 1), (3, two_edits, 0), (4, "again\n", 49_999)]
    expected += [(5, "=" * 20_000, 0), (6, "", 1)]
    assert_same_rows(dedup_lines(documents(spark, rows)), expected)


def test_handles_null_and_duplicate_ids_and_preserves_extra_columns(spark):
    rows = [
        (None, "first line\nown words"),
        (4, "first line"),
        (4, "first line"),
        (5, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    actual = dedup_lines(docs)
    assert actual.columns == [*docs.columns, "n_lines_removed"]
    assert_same_rows(
        actual.select("doc_id", "text", is_emptied(), "key"),
        [
            (None, "own words", False, "own key"),
            (4, "first line", False, "own key"),
            (4, "", True, "own key"),
            (5, None, False, "own key"),
        ],
    )


def test_empty_table(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, data):
    folder = f"{data}/sf0.001"
    rows = [(row["doc_id"], row["text"]) for row in load_rows(folder, "documents")]
    actual = queries.deduplicated_lines(spark, folder).select(
        "doc_id", "text", "n_lines_removed"
    )
    assert_same_rows(actual, brute_force(rows, 1))
