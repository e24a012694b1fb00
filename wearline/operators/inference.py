"""Schema inference for schemaless documents.

Documents are maps from field paths to cells, as returned by ``json_leaves.leaf_cells``. Types are
merged by aggregating over all documents, so even a field that occurs only once is detected.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_max,
    array_remove,
    array_size,
    bool_or,
    col,
    collect_list,
    collect_set,
    explode,
    explode_outer,
    format_string,
    get,
    ifnull,
    isnotnull,
    isnull,
    lag,
    lit,
    map_from_entries,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from wearline.functions.json_leaves import NESTED, VOID
from wearline.functions.missing import finite

MIXED_TYPE = "mixed"

# Inferred types that map to a different Spark type name. All-null columns are stored as strings.
_STORAGE_TYPES = {"timestamp": "timestamp_ntz", VOID: "string"}
_NUMERIC_TYPES = ["bigint", "double"]


def infer_column_types(documents: DataFrame, cells_col: str) -> DataFrame:
    """Infer each ``field_path``'s ``column_type``, with documents per type in ``type_counts``.

    A single type is preserved, ``bigint`` with ``double`` widens to ``double``, any other
    combination is ``mixed``, and an all-null field is ``void``. Arrays are ``array<T>``, with T
    merged across all their elements; nested elements make T ``mixed``. An array is counted once
    per distinct element type.
    """
    return merge_type_counts(count_types(documents, cells_col))


def count_types(documents: DataFrame, cells_col: str, *by: str) -> DataFrame:
    """Count documents per ``field_path``, ``is_list`` and ``type``, reporting void as null.

    Counts from several batches can be unioned to merge their types without rereading the data.
    """
    types = array_distinct(array_remove("value.types", VOID))
    return (
        documents.select(*by, explode(cells_col))
        .select(*by, "key", "value.is_list", explode_outer(types).alias("type"))
        .groupBy(*by, col("key").alias("field_path"), "is_list", "type")
        .count()
    )


def merge_type_counts(counts: DataFrame) -> DataFrame:
    """Build the ``infer_column_types`` result from one or more unioned ``count_types`` results."""
    base_type = ifnull("type", lit(VOID))
    count_entry = struct(
        when(col("is_list"), _array_type(base_type)).otherwise(base_type), "count"
    )
    totals = counts.groupBy("field_path", "is_list", "type").agg(
        F.sum("count").alias("count")
    )
    return totals.groupBy("field_path").agg(
        _resolve_column_type(lambda aggregate: aggregate).alias("column_type"),
        map_from_entries(sort_array(collect_list(count_entry))).alias("type_counts"),
    )


def detect_type_changes(counts: DataFrame, batch_col: str) -> DataFrame:
    """Find the batches in unioned type counts that change a ``field_path``'s ``column_type``.

    ``change`` is ``added`` if ``type_before`` is null, ``conflict`` if the new type is mixed, and
    ``widened`` otherwise. Only the first batch containing each type is considered, so a path has
    at most one row per type regardless of the number of batches.
    """
    first_seen = counts.groupBy("field_path", "is_list", "type").agg(
        F.min(batch_col).alias(batch_col)
    )
    running_window = Window.partitionBy("field_path").orderBy(batch_col)
    merged_type = _resolve_column_type(lambda aggregate: aggregate.over(running_window))
    change = (
        when(isnull("type_before"), "added")
        .when(col("column_type").contains(MIXED_TYPE), "conflict")
        .otherwise("widened")
    )
    return (
        first_seen.select(batch_col, "field_path", merged_type.alias("column_type"))
        .withColumn("type_before", lag("column_type").over(running_window))
        .filter("NOT type_before <=> column_type")
        .select(
            batch_col,
            "field_path",
            change.alias("change"),
            "type_before",
            "column_type",
        )
    )


def cast_cell(cell: Column, column_type: str) -> Column:
    """Cast a cell to its column's type. Mixed columns keep the cell struct to avoid data loss."""
    if MIXED_TYPE in column_type:
        return when(isnotnull(cell["types"]), cell)
    element_type = _element_type(column_type)
    values = cell["texts"].cast(
        f"array<{_STORAGE_TYPES.get(element_type, element_type)}>"
    )
    return values[0] if element_type == column_type else values


def summarize_value(value: Column, column_type: str) -> list[Column]:
    """Summarize a value of any type as four common fields, each null where it does not apply.

    ``number_value`` is a finite number or an array's largest finite number, ``time_value`` is a
    timestamp, ``text_value`` is a string, and ``entries`` is the array length.
    """
    if MIXED_TYPE in column_type:
        scalar_type = when(~value["is_list"], get(value["types"], 0))
        numbers = zip_with(
            value["types"],
            value["texts"],
            lambda dtype, text: when(dtype.isin(_NUMERIC_TYPES), text).cast("double"),
        )
        fields = {
            "number_value": array_max(
                transform(numbers, lambda number: finite(number))
            ),
            "time_value": when(scalar_type == "timestamp", get(value["texts"], 0)),
            "text_value": when(scalar_type == "string", get(value["texts"], 0)),
            "entries": when(value["is_list"], array_size(value["types"])),
        }
    elif (element_type := _element_type(column_type)) != column_type:
        fields = {"entries": array_size(value)}
        if element_type in _NUMERIC_TYPES:
            fields["number_value"] = array_max(
                transform(value, lambda number: finite(number))
            )
    elif column_type in _NUMERIC_TYPES:
        fields = {"number_value": finite(value)}
    else:
        fields = {
            {"timestamp": "time_value", "string": "text_value"}.get(column_type): value
        }

    field_types = {
        "number_value": "double",
        "time_value": "timestamp_ntz",
        "text_value": "string",
        "entries": "int",
    }
    return [
        fields.get(name, lit(None)).cast(dtype).alias(name)
        for name, dtype in field_types.items()
    ]


def _resolve_column_type(wrap_agg: Callable[[Column], Column]) -> Column:
    """Resolve a path's type from its type counts. ``wrap_agg`` may apply a window to aggregates."""
    is_list = col("is_list")
    scalar_types, element_types = (
        sort_array(wrap_agg(collect_set(when(condition, col("type")))))
        for condition in (~is_list, is_list)
    )
    return (
        when(~wrap_agg(bool_or(is_list)), _common_type(scalar_types))
        .when(size(scalar_types) == 0, _array_type(_common_type(element_types)))
        .otherwise(MIXED_TYPE)
    )


def _common_type(types: Column) -> Column:
    return (
        when(size(types) == 0, VOID)
        .when(types == lit(_NUMERIC_TYPES), "double")
        .when((size(types) > 1) | array_contains(types, NESTED), MIXED_TYPE)
        .otherwise(get(types, 0))
    )


def _array_type(element_type: Column) -> Column:
    return format_string("array<%s>", element_type)


def _element_type(column_type: str) -> str:
    return column_type.removeprefix("array<").removesuffix(">")
