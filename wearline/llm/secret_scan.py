"""Detect secrets in text using known regex patterns and sliding-window entropy.

All logic uses column expressions, so a scan is a single pass over the text with no shuffle.
"""

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_size,
    concat,
    exists,
    ifnull,
    least,
    length,
    lit,
    log2,
    overlay,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from wearline.functions.arrays import bind
from wearline.llm.expressions import running_sums

ENTROPY = "entropy"


@dataclass(frozen=True)
class SecretFormat:
    """A regex rule for a known type of secret.

    Matches are leftmost and non-overlapping. The full match is reported if capture ``group`` has at
    least ``min_length`` characters. The pattern must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet and its settings for entropy-based detection.

    Candidates are maximal runs of the alphabet with at least ``window`` characters. A candidate is
    flagged as a secret if any of its windows has a Shannon entropy of at least ``min_bits``.
    """

    alphabet: str
    window: int
    min_bits: float


SECRET_FORMATS = (
    SecretFormat(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretFormat("access", r"AKIA[A-Z0-9]{16,}"),
    SecretFormat("hex", r"[0-9a-f]{24,}"),
)

# Hexadecimal and Base64. Random 20-character strings average 3.35 and 4.04 bits, respectively.
CHARACTER_CLASSES = (
    CharacterClass(string.hexdigits, window=20, min_bits=3.0),
    CharacterClass(
        string.ascii_letters + string.digits + "+/_-", window=20, min_bits=3.8
    ),
)

# Known false positives. Full matches: plain or camel-case words and paths made of them, decimal
# numbers and UUIDs. Substring matches: placeholders and sequential letters or digits.
ALLOW_LIST = (
    r"^(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+(?![a-z])|[A-Za-z](?![A-Za-z])|[/_-])++$",
    r"^[0-9+/_-]+$",
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"(?i:example|sample|placeholder|changeme)",
    r"(?i:abcdefgh[i-z]*|01234567[89]*)",
)

# Windows per chunk. The scan of a candidate stops at the first chunk that contains a secret.
_CHUNK_WINDOWS = 20


def find_secrets(
    docs: DataFrame,
    formats: Sequence[SecretFormat] = SECRET_FORMATS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add a ``secrets`` array column with fields ``kind``, ``start``, ``end`` and ``value``.

    Offsets are zero-based code points, and the end is exclusive. Findings are sorted by start, then
    by kind: the formats in the given order, then ``entropy``. Windows that overlap an allow-list
    match are ignored; the rest of the candidate and the known formats are still checked. An entropy
    finding with the same span as an earlier finding is dropped.

    Each row is scanned independently and in full, so duplicate rows get identical results. Null or
    empty text yields an empty array, and an empty DataFrame yields an empty result.
    """
    text = ifnull("text", lit(""))
    detections = [_detect_by_format(text, secret_format) for secret_format in formats]
    detections += [
        _detect_by_entropy(text, char_class, allow_list) for char_class in classes
    ]
    kinds = lit(
        [secret_format.kind for secret_format in formats] + [ENTROPY] * len(classes)
    )

    def add_rank(rank: int, spans: Column) -> Column:
        return transform(
            spans,
            lambda span: _named_struct(
                start=span.start, rank=lit(rank), value=span.value
            ),
        )

    def deduplicate_spans(spans: Column) -> Column:
        def should_keep(span: Column, index: Column) -> Column:
            lookback = least(index, lit(len(detections)))
            is_duplicate = exists(
                F.slice(spans, index - lookback + 1, lookback),
                lambda other: (other.start == span.start) & (other.value == span.value),
            )
            return (span["rank"] < len(formats)) | ~is_duplicate

        return F.filter(spans, should_keep)

    def to_finding(span: Column) -> Column:
        end = span.start + length(span.value)
        return _named_struct(
            kind=kinds[span["rank"]], start=span.start, end=end, value=span.value
        )

    sorted_spans = sort_array(
        concat(*[add_rank(rank, spans) for rank, spans in enumerate(detections)])
    )
    return docs.withColumn(
        "secrets", transform(bind(sorted_spans, deduplicate_spans), to_finding)
    )


def peak_entropy(candidate: Column, char_class: CharacterClass) -> Column:
    """Return the maximum Shannon entropy, in bits, over all sliding windows of a candidate.

    A window of w characters with counts c has entropy log w - sum(c log c) / w. Each step changes
    only the counts of the outgoing and incoming characters, so only two terms of the sum change.
    Counts are stored as the characters of a string, which Spark updates far faster than an array.
    """
    window = char_class.window
    terms = [count * math.log2(count or 1) for count in range(window + 1)]
    term_deltas = lit([after - before for before, after in zip(terms, terms[1:])])

    def update_count(state: Column, symbol: Column, delta: int) -> Column:
        count = F.ascii(substring(state["counts"], symbol, 1))
        return _named_struct(
            counts=overlay(state["counts"], F.char(count + delta), symbol, 1),
            total=state["total"] + delta * term_deltas[count + min(delta, 0)],
            least=state["least"],
        )

    def compute_min_total(symbols: Column) -> Column:
        def slide_window(state: Column, position: Column) -> Column:
            state_with_min = state.withField(
                "least", least(state["least"], state["total"])
            )
            after_eviction = update_count(
                state_with_min, symbols[position - window], -1
            )
            return bind(
                when(position >= window, after_eviction).otherwise(state),
                lambda trimmed_state: update_count(trimmed_state, symbols[position], 1),
            )

        initial_state = _named_struct(
            counts=lit("\0" * len(char_class.alphabet)),
            total=lit(0.0),
            least=lit(math.inf),
        )
        positions = sequence(lit(0), array_size(symbols) - 1)
        return aggregate(
            positions,
            initial_state,
            slide_window,
            lambda acc: least(acc["least"], acc["total"]),
        )

    symbols = transform(
        split(candidate, ""), lambda char: F.position(char, lit(char_class.alphabet))
    )
    return math.log2(window) - bind(symbols, compute_min_total) / window


def _detect_by_format(text: Column, secret_format: SecretFormat) -> Column:
    return F.filter(
        _find_matches(text, secret_format.pattern, secret_format.group),
        lambda match: length(match["group"]) >= secret_format.min_length,
    )


def _detect_by_entropy(
    text: Column, char_class: CharacterClass, allow_list: Sequence[str]
) -> Column:
    allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"
    length_bounds = f"{char_class.window},{char_class.window + _CHUNK_WINDOWS - 1}"
    overlapping_chunk_pattern = rf"(?=(\S{{{length_bounds}}}))\S{{1,{_CHUNK_WINDOWS}}}"

    def has_secret(chunk: Column) -> Column:
        upper_bound = log2(array_size(array_distinct(split(chunk, ""))))
        threshold = char_class.min_bits - 1e-9
        return (upper_bound >= threshold) & (
            peak_entropy(chunk, char_class) >= threshold
        )

    def is_secret(match: Column) -> Column:
        masked_value = regexp_replace(match.value, allow_pattern, " ")
        return exists(
            regexp_extract_all(masked_value, lit(overlapping_chunk_pattern), 1),
            has_secret,
        )

    candidate_pattern = f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}"
    return F.filter(_find_matches(text, candidate_pattern), is_secret)


def _find_matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Return each match's ``start``, ``value`` and ``group``.

    Start offsets are derived from the lengths of the matches and the gaps between them.
    """

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, array_size(values))
        offset_deltas = zip_with(
            gaps, values, lambda gap, value: length(gap) + length(value)
        )
        groups = regexp_extract_all(text, lit(pattern), group) if group else values
        ends = zip_with(
            running_sums(offset_deltas, "int"),
            groups,
            lambda end, capture: _named_struct(end=end, group=capture),
        )
        return zip_with(
            values,
            when(array_size(values) > 0, ends).otherwise(array()),
            lambda value, match: _named_struct(
                start=match.end - length(value), value=value, group=match["group"]
            ),
        )

    return bind(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def _named_struct(**fields: Column) -> Column:
    return struct(*[value.alias(name) for name, value in fields.items()])
