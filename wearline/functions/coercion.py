"""Type coercion for manually entered strings. Spaces are trimmed and invalid input becomes null.

Spark's casts are more permissive than expected (``1d`` is a valid double), so each parser
validates the format with a regex first.
"""

import re
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    format_string,
    isnull,
    lit,
    raise_error,
    substring,
    substring_index,
    trim,
    try_add,
    try_multiply,
    try_to_timestamp,
    unix_micros,
    when,
)

from wearline.functions.missing import ColumnOrName, finite
from wearline.functions.numeric import holds
from wearline.functions.text import matches
from wearline.functions.times import duration_literal, from_epoch_micros, time_literal


def _trim_and_match(text: ColumnOrName, pattern: str) -> Column:
    trimmed = trim(text)
    return when(matches(trimmed, pattern), trimmed)


def to_integer(text: ColumnOrName) -> Column:
    """Parse digits with an optional sign as a bigint."""
    return _trim_and_match(text, r"[+-]?\d+").try_cast("bigint")


def to_number(text: ColumnOrName) -> Column:
    """Parse a finite double with an optional sign, decimal point and exponent."""
    return finite(
        _trim_and_match(text, r"[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?").try_cast(
            "double"
        )
    )


def to_seconds(text: ColumnOrName) -> Column:
    """Parse ``H:MM:SS`` (any number of hours) into seconds. A leading minus negates the total."""
    duration = _trim_and_match(text, r"-?\d+:[0-5]\d:[0-5]\d")
    hours = F.abs(substring_index(duration, ":", 1).try_cast("decimal(20,0)"))
    minutes, seconds = (substring(duration, start, 2).cast("int") for start in (-5, -2))
    sign = when(duration.startswith("-"), -1).otherwise(1)
    return (sign * (hours * 3600 + minutes * 60 + seconds)).try_cast("bigint")


def to_time(text: ColumnOrName, fmt: str) -> Column:
    """Parse a valid timestamp that exactly matches an all-numeric Spark datetime pattern."""
    escaped_fmt = re.escape(fmt.replace("'", "")).replace("yyyy", "(?!0000)yyyy")
    regex = re.sub("[yMdHmsS]", r"\\d", escaped_fmt)
    # Append a UTC suffix so DST transitions in the session time zone cannot shift the result.
    instant = try_to_timestamp(
        concat(_trim_and_match(text, regex), lit("Z")), lit(fmt + "X")
    )
    return from_epoch_micros(unix_micros(instant))


def to_date(text: ColumnOrName, fmt: str) -> Column:
    """Parse a valid date that exactly matches an all-numeric Spark date pattern."""
    return to_time(text, fmt).cast("date")


def count_to_duration(count: ColumnOrName, unit: timedelta) -> Column:
    """Convert a number of units, such as 1.5 hours, to an interval."""
    return try_multiply(duration_literal(unit), finite(count))


def count_to_time(
    count: ColumnOrName, unit: timedelta, origin: str = "1970-01-01"
) -> Column:
    """Convert a number of units since ``origin`` to a timestamp."""
    return try_add(time_literal(origin), count_to_duration(count, unit))


def is_unparseable(text: ColumnOrName, parsed: ColumnOrName) -> Column:
    """Return whether a non-null, non-blank string failed to parse."""
    return holds(trim(text) != "") & isnull(parsed)


def require_parsed(text: ColumnOrName, parsed: Column) -> Column:
    """Return the parsed value, failing the job if ``text`` is unparseable."""
    error = raise_error(format_string("Unreadable text: %s", text))
    return when(is_unparseable(text, parsed), error).otherwise(parsed)
