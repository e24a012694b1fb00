"""Tests for the secret scanner against Python regexes and a brute-force entropy calculation.

All keys, tokens and passwords in this file are fake test data.
"""

import base64
import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
import regex
from pyspark.sql.functions import col

from tests.llm.corpora import documents, with_conflicting_columns, write_corpus
from tests.support import assert_same_rows, load_rows, explain_plan
from wearline.llm import queries
from wearline.llm.secret_scan import (
    ALLOW_LIST,
    CHARACTER_CLASSES,
    find_secrets,
    peak_entropy,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_FORMATS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]

RANDOM_KEY = "q7Zr2LxV9mKc4TnB8wHy3GdP"


def reference_peak_entropy(text, width):
    windows = [Counter(text[i : i + width]) for i in range(len(text) - width + 1)]
    entropies = [
        sum(n / width * math.log2(width / n) for n in w.values()) for w in windows
    ]
    return max(entropies, default=0)


def reference_spans(text):
    findings = [
        (match.start(), rank, match.end(), kind)
        for rank, (kind, pattern, group, min_length) in enumerate(SECRET_FORMATS)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    seen_spans = {(start, end) for start, _, end, _ in findings}
    for rank, characters in enumerate(CHARACTER_CLASSES, len(SECRET_FORMATS)):
        for candidate in re.finditer(
            f"[{re.escape(characters.alphabet)}]{{20,}}", text
        ):
            parts = regex.split("|".join(ALLOW_LIST), candidate[0])
            entropy = max(
                reference_peak_entropy(part, characters.window) for part in parts
            )
            if (
                entropy >= characters.min_bits - 1e-9
                and candidate.span() not in seen_spans
            ):
                seen_spans.add(candidate.span())
                findings.append((candidate.start(), rank, candidate.end(), "entropy"))
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(findings)]


def scan_text(spark, text, **options):
    row = find_secrets(documents(spark, [(1, text)]), **options).first()
    assert all(text[span.start : span.end] == span.value for span in row.secrets)
    return [(span.kind, span.value) for span in row.secrets]


def test_spans_match_reference_scan(spark, typical, tmp_path):
    rng = random.Random(0)
    parts = ["token", "API_key", "PassWd", "ſecret", "AKIA", *"=: \"'😀é\n"]
    parts += ["ABCD1234", "0123456789ab", "c0ffee", "x", RANDOM_KEY]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 200))) for _ in range(300)]
    texts += [None, "", 'token=token = "abcdefgh"', "😀 secret=abcdef " * 20_000]
    texts += [row["text"] for row in load_rows(typical, "documents")]
    rows = [*enumerate(texts), (None, texts[0]), (1, texts[1])]
    folder = write_corpus(
        tmp_path, documents=with_conflicting_columns(documents(spark, rows))
    )

    def summarize(doc_id, text):
        spans = reference_spans(text or "")
        counts = [
            sum(span.startswith(kind) for span in spans) for kind, *_ in SECRET_FORMATS
        ]
        pattern_spans = ",".join(span for span in spans if "entropy" not in span)
        return (
            doc_id,
            *counts,
            hashlib.sha256(pattern_spans.encode()).hexdigest(),
            ",".join(spans),
        )

    assert_same_rows(
        queries.secret_spans(spark, folder), [summarize(*row) for row in rows]
    )


@pytest.mark.parametrize("characters", CHARACTER_CLASSES)
def test_sliding_window_entropy_matches_brute_force(spark, characters):
    rng, width = random.Random(1), characters.window
    texts = [
        "".join(
            rng.choices(rng.sample(characters.alphabet, size), k=rng.randint(width, 90))
        )
        for size in range(1, len(characters.alphabet) + 1)
    ]
    docs = documents(spark, enumerate(texts))
    actual = docs.select("doc_id", peak_entropy(col("text"), characters))
    assert_same_rows(
        actual, enumerate(reference_peak_entropy(text, width) for text in texts)
    )


def test_entropy_detects_keys_of_unknown_format(spark):
    padded = f"{'z' * 80}{RANDOM_KEY}{'z' * 80}"
    upper_hex = "9F86D081884C7D659A2FEAA0C55AD015"
    text = f"é {RANDOM_KEY}, {padded}; {upper_hex} {upper_hex.lower()} and {'ab12' * 5}"
    expected = [("entropy", key) for key in (RANDOM_KEY, padded, upper_hex)]
    assert scan_text(spark, text) == [*expected, ("hex", upper_hex.lower())]


def test_allow_list_suppresses_only_entropy_findings(spark):
    non_secrets = ["TheQuickBrownFoxJumpsOverLazyDogs", string.ascii_letters]
    non_secrets.append("q7Zr2LxV9mKc4TExample8wHy")
    access_key = "AKIA" + "7Q2X9Z4K8EXAMPLE"
    text = " ".join([*non_secrets, access_key, "thequickbrownfox" * 5_000])
    assert scan_text(spark, text) == [("access", access_key)]
    assert [value for _, value in scan_text(spark, text[:300], allow_list=[])][
        :3
    ] == non_secrets


def test_detects_key_adjacent_to_allow_listed_word(spark):
    keys = [f"{prefix}{RANDOM_KEY}" for prefix in ("/v1/", "/v1/samples/", "resample_")]
    assert scan_text(spark, " ".join(keys)) == [("entropy", key) for key in keys]


def test_detects_key_at_any_offset_in_long_candidate(spark):
    blob = base64.b64encode(random.Random(2).randbytes(750_000)).decode()
    candidates = [
        "z1" * n + RANDOM_KEY[:15] + "z1" * 30 for n in (*range(21), 200_000)
    ] + [blob]
    assert scan_text(spark, " ".join(candidates)) == [
        ("entropy", value) for value in candidates
    ]


def test_scan_avoids_python_udfs_and_shuffles(spark, typical):
    plan = explain_plan(queries.secret_spans(spark, typical))
    assert not re.search("Exchange|Python|Arrow", plan)
    assert find_secrets(documents(spark, [])).isEmpty()
