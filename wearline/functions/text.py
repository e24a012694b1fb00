"""String functions for cases where Spark's built-ins have surprising semantics."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    instr,
    length,
    lit,
    overlay,
    regexp_replace,
    repeat,
)

from wearline.functions.missing import ColumnOrName, as_column

_WHITE_SPACE = r"\p{IsWhite_Space}"


def strip(text: ColumnOrName, characters: str | None = None) -> Column:
    """Strip Unicode whitespace or ``characters`` from both ends. ``trim`` only removes U+0020."""
    if characters is not None:
        return btrim(text, lit(characters))
    # The lookbehind allows one match attempt per whitespace run, which keeps the search linear.
    pattern = rf"\A{_WHITE_SPACE}++|(?<!{_WHITE_SPACE}){_WHITE_SPACE}++\z"
    return regexp_replace(text, pattern, "")


def find(text: ColumnOrName, substring: str) -> Column:
    """Return the zero-based code point index of the first ``substring``, or -1 if not found."""
    return instr(text, substring) - 1


def split(text: ColumnOrName, separator: str) -> Column:
    """Split on a literal separator, keeping empty strings."""
    return F.split(text, re.escape(separator))


def zero_fill(text: ColumnOrName, width: int) -> Column:
    """Left-pad with zeros after any leading sign. Unlike ``lpad``, this never truncates."""
    text = as_column(text)
    sign_length = F.substring(text, 1, 1).isin("+", "-").cast("int")
    zeros = repeat(lit("0"), width - length(text))
    return overlay(text, zeros, sign_length + 1, 0)


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string, including any trailing newline, matches a regex."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")
