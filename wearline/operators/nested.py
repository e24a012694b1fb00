"""Operators for flattening nested documents into tables."""

import itertools
import math
from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    ifnull,
    inline,
    isnotnull,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    posexplode,
    posexplode_outer,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DataType, MapType, StructType

from wearline.functions.missing import named
from wearline.operators.categories import MAX_LEVELS, find_levels
from wearline.operators.ranking import number_rows
from wearline.operators.skew import lookup_join
from wearline.session import new_intermediate_path, materialize
from wearline.sources.files import write_partitioned_and_reload

# Parquet and Spark's planner slow down as columns are added, so wide tables are split into parts.
MAX_COLUMNS_PER_PART = 1000


def flatten(
    df: DataFrame,
    separator: str = ".",
    max_level: int | None = None,
    max_keys: int = MAX_LEVELS,
) -> DataFrame:
    """Flatten structs and maps into one column per leaf, named by its path. Arrays are left intact.

    Maps expand to every key found in any row. More than ``max_keys`` keys raises an error, so split
    such tables with ``split_by_keys`` first. Objects deeper than ``max_level`` stay nested.
    """

    def iter_leaves(
        path: list[str], value: Column, data_type: DataType
    ) -> Iterator[Column]:
        can_recurse = max_level is None or len(path) <= max_level
        if can_recurse and isinstance(data_type, StructType):
            for child in data_type:
                yield from iter_leaves(
                    [*path, child.name], value[child.name], child.dataType
                )
        elif can_recurse and isinstance(data_type, MapType):
            keys = df.select(explode(map_keys(value)).alias("key"))
            for key in find_levels(keys, "key", max_keys):
                yield from iter_leaves(
                    [*path, str(key)], value[key], data_type.valueType
                )
        else:
            yield value.alias(separator.join(path))

    flat_df = df.select(
        *[
            leaf
            for field in df.schema
            for leaf in iter_leaves([field.name], named(field.name), field.dataType)
        ]
    )
    return flat_df.toDF(*deduplicate_column_names(flat_df.columns))


def split_by_keys(
    df: DataFrame, row_key: str, column: str, max_keys: int
) -> Iterator[DataFrame]:
    """Split a table into parts with at most ``max_keys`` distinct keys each in the map ``column``.

    The first part has all rows and columns and is usually the only one. Each subsequent part has
    the unique ``row_key`` and the next map keys in sorted order, only for rows containing any of them.
    """
    keys = df.select(explode(map_keys(column)).alias("key")).distinct()
    if (key_count := keys.count()) <= max_keys:
        yield df
        return

    numbered_keys = number_rows(materialize(keys), [], ["key"], "place", start=0)
    part_lookup = numbered_keys.selectExpr("key", f"place DIV {max_keys} AS _part")
    entries = lookup_join(
        df.select(row_key, explode(column)), part_lookup, ["key"], "inner"
    )
    maps = entries.groupBy(row_key, "_part").agg(
        map_from_entries(collect_list(struct("key", "value"))).alias(column)
    )
    partitioned_df = write_partitioned_and_reload(
        maps, new_intermediate_path(df.sparkSession), "_part"
    )
    first_part = partitioned_df.filter("_part = 0")
    yield df.drop(column).join(first_part, row_key, "left").select(
        *map(named, df.columns)
    )
    for part in range(1, math.ceil(key_count / max_keys)):
        yield partitioned_df.filter(col("_part") == part).drop("_part")


def part_path(path: str, part_number: int) -> str:
    """Return the path of a wide table's part: ``path`` for the first, ``path-2`` for the second."""
    return path if part_number == 1 else f"{path}-{part_number}"


def deduplicate_column_names(paths: Sequence[str]) -> list[str]:
    """Make column names unique under Spark's case-insensitive resolution: ``a``, then ``A~2``."""
    names, seen = [], {""}
    for path in paths:
        candidates = (
            path if suffix == 1 else f"{path}~{suffix}" for suffix in itertools.count(1)
        )
        names.append(next(name for name in candidates if name.lower() not in seen))
        seen.add(names[-1].lower())
    return names


def unpivot_leaves(
    df: DataFrame, key: str, convert_leaf: Callable[[Column, DataType], Column]
) -> DataFrame:
    """Return the non-null leaves of ``flatten`` in long format: ``key``, ``path`` and ``value``.

    ``convert_leaf`` converts a leaf of any type to one common type. Map keys do not become columns,
    so maps may have any number of keys.
    """

    def extract_leaves(path: Column, value: Column, data_type: DataType) -> Column:
        def visit_child(name: Column, child: Column, child_type: DataType) -> Column:
            return extract_leaves(concat_ws(".", path, name), child, child_type)

        if isinstance(data_type, StructType):
            return concat(
                *[
                    visit_child(lit(f.name), value[f.name], f.dataType)
                    for f in data_type
                ]
            )
        if isinstance(data_type, MapType):
            entry_leaves = transform(
                map_entries(value),
                lambda entry: visit_child(entry.key, entry.value, data_type.valueType),
            )
            return ifnull(F.flatten(entry_leaves), array())
        leaf = struct(path.alias("path"), convert_leaf(value, data_type).alias("value"))
        return when(value.isNotNull(), array(leaf)).otherwise(array())

    value_schema = df.drop(key).schema
    row = struct(*map(named, value_schema.names))
    return df.select(key, inline(extract_leaves(lit(None), row, value_schema)))


def explode_entries(
    df: DataFrame, column: str, element_col: str, pos_col: str
) -> DataFrame:
    """Explode non-null array elements with their positions after removing nulls.

    An array that is null or has no non-null elements yields one row with a null element and position.
    """
    return df.select(
        "*", posexplode_outer(array_compact(column)).alias(pos_col, element_col)
    )


def unnest(
    df: DataFrame,
    record_path: Mapping[str, str],
    meta: Sequence[str] = (),
    record_prefix: str = "",
    meta_prefix: str = "",
) -> DataFrame:
    """Explode a path of nested arrays into one row per innermost record, with parent fields.

    Args:
        record_path: the array field at each level, mapped to the name of its position column.
            Null arrays and null elements produce no rows, but null elements occupy a position.
        meta: parent fields to include, such as ``workshop`` or ``repairs.activity``.
    """
    parent = None
    for array_field, pos_col in record_path.items():
        elements = col(parent)[array_field] if parent else col(array_field)
        parent = f"_{array_field}"
        df = df.select("*", posexplode(elements).alias(pos_col, parent)).filter(
            isnotnull(parent)
        )

    def get_meta_column(path: str) -> Column:
        *levels, name = path.split(".")
        value = col(f"_{levels[-1]}")[name] if levels else col(name)
        return value.alias(meta_prefix + name)

    fields = df.schema[parent].dataType.names
    record_cols = [col(parent)[name].alias(record_prefix + name) for name in fields]
    return df.select(*record_path.values(), *map(get_meta_column, meta), *record_cols)
