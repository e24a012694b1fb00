"""Extract leaf values from arbitrarily nested JSON objects with an unknown schema.

This is the only step that needs a UDF: Spark's built-in expressions reach a fixed depth, and a
variant does not preserve key order, which is needed to resolve duplicate paths. Values are only
tagged and returned as strings here; counting, merging and casting are left to Spark.
"""

import json
import re
from collections.abc import Callable, Iterator
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, try_validate_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from wearline.functions.missing import ColumnOrName

# The type name and string form of a scalar, or of each array element. A null leaf has null types.
CELL_SCHEMA = "struct<is_list: boolean, types: array<string>, texts: array<string>>"

# Type names for null elements and for elements that are arrays or objects.
VOID = "void"
NESTED = "nested"

# Extended JSON type wrapper keys.
_WRAPPERS = {"$oid", "$numberInt", "$numberLong", "$numberDouble", "$date"}

# Parse in small batches: Python objects use many times the memory of the raw JSON.
_PARSE_BATCH_SIZE = 128

_OBJECT_ID = re.compile(r"[0-9a-fA-F]{24}")
_INTEGER = re.compile(r"[+-]?[0-9]{1,30}")
_NUMBER = re.compile(
    r"[+-]?(([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?|Infinity)|NaN"
)
_KINDS = {
    type(None): "null",
    bool: "boolean",
    int: "number",
    float: "number",
    str: "string",
}


def leaf_kinds(text: ColumnOrName) -> Column:
    """Return the distinct dotted ``path`` and ``kind`` pairs, or null if not a single JSON object.

    Arrays are treated as leaves. So is a nested object whose only key starts with ``$``; that key
    is reported as its kind.
    """

    def tag_wrapper(value: dict) -> tuple | dict:
        return tuple(value) if len(value) == 1 and min(value).startswith("$") else value

    def extract_kinds(document: dict) -> list[tuple[str, str]]:
        path_kinds = {
            (
                path,
                (
                    _replace_lone_surrogates(leaf[0])
                    if type(leaf) is tuple
                    else _KINDS.get(type(leaf), "list")
                ),
            )
            for path, leaf in _leaves(document, tag_wrapper)
        }
        return sorted(path_kinds)

    return _map_json_objects(
        text, extract_kinds, "array<struct<path: string, kind: string>>"
    )


def leaf_cells(text: ColumnOrName) -> Column:
    """Map each dotted path to its last value, as a ``CELL_SCHEMA`` struct.

    Returns null unless the input is a single JSON object. The types are ``boolean``, ``bigint``,
    ``double``, ``timestamp`` and ``string``. Extended JSON wrappers are decoded, falling back to
    the wrapped content if decoding fails.
    """

    def to_cell(leaf: object) -> tuple:
        if leaf is None:
            return False, None, None
        typed = [
            _typed(element) for element in (leaf if type(leaf) is list else [leaf])
        ]
        return (
            type(leaf) is list,
            [dtype for dtype, _ in typed],
            [text for _, text in typed],
        )

    def extract_cells(document: dict) -> dict:
        return {path: to_cell(leaf) for path, leaf in _leaves(document, _unwrap_value)}

    return _map_json_objects(text, extract_cells, f"map<string, {CELL_SCHEMA}>")


def _map_json_objects(
    text: ColumnOrName, func: Callable[[dict], object], schema: str
) -> Column:
    result_type = DataType.fromDDL(schema)

    def parse_row(text: str | None) -> object:
        try:
            # Bare NaN and Infinity are invalid JSON; ``int`` rejects them with a ValueError.
            document = json.loads(text or "", parse_constant=int)
        except (ValueError, RecursionError):
            return None
        return func(document) if type(document) is dict else None

    @arrow_udf(result_type)
    def parse_batch(texts: pa.Array) -> pa.Array:
        arrow_type = to_arrow_type(result_type)
        starts = range(0, len(texts) + 1, _PARSE_BATCH_SIZE)
        chunks = (
            texts[start : start + _PARSE_BATCH_SIZE].to_pylist() for start in starts
        )
        return pa.concat_arrays(
            [pa.array(map(parse_row, chunk), arrow_type) for chunk in chunks]
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    return parse_batch.asNondeterministic()(try_validate_utf8(text))


def _leaves(
    document: dict, unwrap: Callable[[dict], object]
) -> Iterator[tuple[str, object]]:
    """Yield ``(path, value)`` in document order. ``unwrap`` may convert an object to a leaf."""
    stack = list(reversed(document.items()))
    while stack:
        path, value = stack.pop()
        if type(value) is dict and type(value := unwrap(value)) is dict:
            stack += [
                (f"{path}.{key}", child) for key, child in reversed(value.items())
            ]
        else:
            yield _replace_lone_surrogates(path), value


def _unwrap_value(value: object) -> object:
    while type(value) is dict and len(value) == 1 and value.keys() <= _WRAPPERS:
        [(wrapper, value)] = value.items()
        text = str(value) if type(value) in (str, int, float) else ""
        if wrapper == "$date":
            value = _parse_timestamp(value) or value
        elif wrapper == "$oid":
            value = (
                value.lower()
                if type(value) is str and _OBJECT_ID.fullmatch(value)
                else value
            )
        elif wrapper == "$numberDouble":
            value = float(text) if _NUMBER.fullmatch(text) else value
        elif _INTEGER.fullmatch(text) and _fits_64_bits(int(text)):
            value = int(text)
    return value


def _parse_timestamp(value: object) -> datetime | None:
    """Parse an ISO 8601 string or epoch milliseconds (optionally wrapped) as a UTC datetime."""
    try:
        if type(value) is str:
            parsed = datetime.fromisoformat(value)
            return (
                parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed
            )
        if type(millis := _unwrap_value(value)) in (int, float):
            return datetime(1970, 1, 1) + timedelta(milliseconds=millis)
    except (ValueError, OverflowError, RecursionError):
        pass
    return None


def _typed(value: object) -> tuple[str, str | None]:
    match _unwrap_value(value):
        case float(number):
            return "double", repr(number)
        case bool(flag):
            return "boolean", str(flag).lower()
        case int(number):
            return "bigint" if _fits_64_bits(number) else "double", str(number)
        case str(text):
            return "string", _replace_lone_surrogates(text)
        case datetime() as timestamp:
            return "timestamp", timestamp.isoformat()
        case None:
            return VOID, None
    return NESTED, json.dumps(value)


def _fits_64_bits(number: int) -> bool:
    return -(1 << 63) <= number < 1 << 63


def _replace_lone_surrogates(text: str) -> str:
    """Replace each unpaired Unicode surrogate with ``?``."""
    return text if text.isascii() else text.encode(errors="replace").decode()
