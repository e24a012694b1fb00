"""Pivoting, unpivoting, concatenating and aligning tables."""

import re
from collections import Counter
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    collect_set,
    count,
    count_if,
    first,
    inline,
    isnotnull,
    lit,
    raise_error,
    sort_array,
    struct,
    when,
)

from wearline.errors import check_choice
from wearline.functions.missing import named, column_without_nan
from wearline.operators.filters import SplitResult


def stack(
    df: DataFrame,
    ids: Sequence[str],
    columns: Sequence[str],
    name: str = "variable",
    value: str = "value",
    keep_missing: bool = False,
) -> DataFrame:
    """Unpivot columns into name/value rows. Values are cast to the columns' common type."""
    long_df = df.unpivot(list(ids), list(columns), name, value)
    long_df = long_df.withColumn(value, column_without_nan(long_df, value))
    return long_df if keep_missing else long_df.filter(isnotnull(value))


def wide_to_long(
    df: DataFrame,
    ids: Sequence[str],
    families: Sequence[str],
    name: str,
    separator: str = "_",
    suffix: str = r"\w+",
) -> DataFrame:
    """Unpivot families of columns named ``<family><separator><suffix>`` together.

    Each matched suffix produces one row, with the suffix in ``name`` and one column per family.
    """
    pattern = re.compile(
        f"(?:{'|'.join(map(re.escape, families))}){re.escape(separator)}({suffix})"
    )
    suffixes = dict.fromkeys(
        match[1] for match in map(pattern.fullmatch, df.columns) if match
    )

    def build_row_struct(column_suffix: str):
        sources = {family: family + separator + column_suffix for family in families}
        values = [
            (
                column_without_nan(df, source) if source in df.columns else lit(None)
            ).alias(family)
            for family, source in sources.items()
        ]
        return struct(lit(column_suffix).alias(name), *values)

    return df.select(*ids, inline(array(*map(build_row_struct, suffixes))))


def pivot_unique(
    df: DataFrame,
    index: Sequence[str],
    column: str,
    value: str,
    levels: Mapping[object, str],
) -> SplitResult:
    """Pivot values into one column per level, named by ``levels``, without aggregating.

    An index key with duplicate rows for any level is excluded entirely. The rejected output lists
    the duplicated index/level pairs with their ``row_count``.
    """
    is_level = {name: col(column) == level for level, name in levels.items()}
    counts = [
        struct(lit(level).alias(column), count_if(is_level[name]).alias("row_count"))
        for level, name in levels.items()
    ]
    pivot_cols = [
        F.max(when(cond, column_without_nan(df, value))).alias(n)
        for n, cond in is_level.items()
    ]
    duplicates = F.filter(array(*counts), lambda entry: entry["row_count"] > 1)
    wide_df = (
        df.filter(col(column).isin(*levels))
        .groupBy(*index)
        .agg(*pivot_cols, duplicates.alias("_repeated"))
    )
    return SplitResult(
        wide_df.filter(array_size("_repeated") == 0).drop("_repeated"),
        wide_df.select(*index, inline("_repeated")),
    )


def concat(
    tables: Mapping[str, DataFrame], source_col: str, shared_only: bool = False
) -> DataFrame:
    """Union tables by column name, recording each row's source table in ``source_col``.

    A column missing from a table is filled with null, or dropped from the result if ``shared_only``.
    """
    shared_columns = set.intersection(*[set(df.columns) for df in tables.values()])

    def tag_with_source(name: str, df: DataFrame) -> DataFrame:
        columns = [
            column
            for column in df.columns
            if column in shared_columns or not shared_only
        ]
        return df.select(
            lit(name).alias(source_col),
            *[column_without_nan(df, c).alias(c) for c in columns],
        )

    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        [tag_with_source(name, df) for name, df in tables.items()],
    )


def align_tables(
    tables: Mapping[str, DataFrame],
    on: Sequence[str],
    source_col: str,
    how: str = "outer",
) -> DataFrame:
    """Join any number of tables on the given keys in a single shuffle. Null keys match each other.

    ``outer`` keeps every key, with nulls for the tables that lack it; ``inner`` keeps only keys
    present in all tables. ``source_col`` lists the tables that contain the key. A column name used
    by several tables is prefixed with the table name. A duplicate key within a table fails the job.
    """
    check_choice("how", how, ("outer", "inner"))
    value_columns = {name: df.drop(*on).columns for name, df in tables.items()}
    name_counts = Counter(
        column for columns in value_columns.values() for column in columns
    )
    aliases = {
        name: {
            column: column if name_counts[column] == 1 else f"{name}_{column}"
            for column in columns
        }
        for name, columns in value_columns.items()
    }
    union_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        [
            df.withColumnsRenamed(aliases[n]).withColumn(source_col, lit(n))
            for n, df in tables.items()
        ],
    )
    duplicate_key_error = raise_error(
        lit(f"A table holds a key of {list(on)} more than once")
    )
    sources = sort_array(collect_set(source_col))
    aligned_df = union_df.groupBy(*on).agg(
        *[
            first(named(c), ignorenulls=True).alias(c)
            for n in tables
            for c in aliases[n].values()
        ],
        when(array_size(sources) < count("*"), duplicate_key_error)
        .otherwise(sources)
        .alias(source_col),
    )
    return (
        aligned_df
        if how == "outer"
        else aligned_df.filter(array_size(source_col) == len(tables))
    )
