"""Parse untrusted JSON, including MongoDB Extended JSON, and serialize columns to JSON.

Input is parsed once into a variant, and each field is extracted only if it has the expected JSON
type. A type mismatch yields null without affecting other fields.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    ifnull,
    lit,
    md5,
    schema_of_variant,
    struct,
    substring_index,
    to_json,
    transform,
    transform_values,
    translate,
    try_parse_json,
    try_variant_get,
    unix_micros,
    when,
)

from wearline.functions.arrays import bind
from wearline.functions.missing import ColumnOrName
from wearline.functions.text import matches
from wearline.functions.times import from_epoch_micros

# Extended JSON wrapper keys for numbers encoded as strings.
_NUMBER_WRAPPERS = ("$numberDouble", "$numberLong", "$numberInt")

_NUMBER_TYPES = ("BIGINT", "DECIMAL", "DOUBLE")
_NUMBER = r"[+-]?((\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?|Infinity)|NaN"
_LOCAL_TIME = r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?"
_UTC_OFFSET = r"(Z|[+-]\d\d(:?\d\d)?)"

# Epoch millisecond bounds for the years 1 to 9999.
_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def encode_json(**fields: Column) -> Column:
    """Serialize the given fields as a JSON object, including null fields."""
    record = struct(*[value.alias(name) for name, value in fields.items()])
    return to_json(record, {"ignoreNullFields": "false"})


def parse_json_strict(text: ColumnOrName) -> Column:
    """Parse a string into a variant, returning null unless it is exactly one JSON value.

    Duplicate object keys are accepted only if ``session.REPEATED_JSON_KEYS`` is enabled when the
    result is evaluated, in which case the last value is kept.
    """
    # The parser ignores anything after the first value. Wrapping the input in an array forces it to
    # parse trailing content too, up to a sentinel the input cannot contain: its own hash.
    sentinel = md5(text)
    wrapped = try_parse_json(concat(lit("["), text, lit(',"'), sentinel, lit('"]')))

    def extract_single_value(values: Column) -> Column:
        has_sentinel = try_variant_get(get(values, 1), "$", "string") == sentinel
        return when(has_sentinel, get(values, 0))

    return bind(try_variant_get(wrapped, "$", "array<variant>"), extract_single_value)


def field(value: ColumnOrName, *path: str) -> Column:
    """Return the variant at a path of object keys, or null if it is missing."""
    return try_variant_get(
        value, "$" + "".join(f"['{key}']" for key in path), "variant"
    )


def as_text(value: Column) -> Column:
    """Extract a JSON string."""
    return when(
        schema_of_variant(value) == "STRING", try_variant_get(value, "$", "string")
    )


def as_number(value: Column) -> Column:
    """Extract a plain JSON number as a double."""
    is_number = substring_index(schema_of_variant(value), "(", 1).isin(*_NUMBER_TYPES)
    return when(is_number, try_variant_get(value, "$", "double"))


def as_integer(value: Column) -> Column:
    """Extract a plain JSON number with no fractional part as a bigint."""
    return when(as_number(value) % 1 == 0, try_variant_get(value, "$", "bigint"))


def as_list(value: Column, parse_element: Callable[[Column], Column]) -> Column:
    """Extract a JSON array, applying ``parse_element`` to each element."""
    return transform(try_variant_get(value, "$", "array<variant>"), parse_element)


def as_map(value: Column, parse_value: Callable[[Column], Column]) -> Column:
    """Extract a JSON object with dynamic keys as a map, applying ``parse_value`` to each value."""
    entries = try_variant_get(value, "$", "map<string, variant>")
    return transform_values(entries, lambda _, v: parse_value(v))


def as_number_list(value: Column) -> Column:
    """Extract a JSON array containing only plain numbers and nulls."""
    is_numeric = schema_of_variant(value).rlike(
        f"^ARRAY<({'|'.join(_NUMBER_TYPES)}|VOID)"
    )
    return when(is_numeric, try_variant_get(value, "$", "array<double>"))


def _unwrap_number(value: Column) -> Column:
    text = coalesce(
        *[try_variant_get(value, f"$.{key}", "string") for key in _NUMBER_WRAPPERS]
    )
    return when(matches(text, _NUMBER), text)


def extended_number(value: Column) -> Column:
    """A double that is plain or wrapped in ``$numberDouble``, ``$numberLong`` or ``$numberInt``."""
    return ifnull(as_number(value), _unwrap_number(value).try_cast("double"))


def extended_number_list(value: Column) -> Column:
    """Extract an array of plain or wrapped doubles, using a single cast if none are wrapped."""
    return coalesce(as_number_list(value), as_list(value, extended_number))


def extended_integer(value: Column) -> Column:
    """Extract a plain or wrapped integer."""
    unwrapped = _unwrap_number(value).try_cast("decimal(38,18)")
    return ifnull(
        as_integer(value), when(unwrapped % 1 == 0, unwrapped.try_cast("bigint"))
    )


def extended_object_id(value: Column) -> Column:
    """Extract an ``$oid`` as 24 lowercase hex digits."""
    text = as_text(field(value, "$oid"))
    return when(matches(text, "[0-9a-fA-F]{24}"), translate(text, "ABCDEF", "abcdef"))


def extended_time(value: Column) -> Column:
    """Extract a UTC timestamp from ``$date``: epoch milliseconds or ISO 8601 (UTC by default)."""

    def parse_date(date: Column) -> Column:
        millis = extended_integer(date)
        text = as_text(date)
        with_offset = when(matches(text, _LOCAL_TIME + _UTC_OFFSET), text).when(
            matches(text, _LOCAL_TIME), concat(text, lit("Z"))
        )
        return from_epoch_micros(
            when(millis.between(*_MILLIS_RANGE), millis * 1000).otherwise(
                unix_micros(with_offset.try_cast("timestamp"))
            )
        )

    return bind(field(value, "$date"), parse_date)
