"""Column selection and row-wise value replacement."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ifnull, lit, when

from wearline.functions.missing import (
    ColumnOrName,
    as_column,
    named,
    column_without_nan,
)


def select_by_position(df: DataFrame, names: Mapping[int, str]) -> DataFrame:
    """Select columns by zero-based position and alias them to the given names."""
    return df.select(
        *[named(df.columns[index]).alias(name) for index, name in names.items()]
    )


def drop_by_suffix(df: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Drop every column whose name ends in one of the suffixes."""
    return df.select(
        *[named(name) for name in df.columns if not name.endswith(tuple(suffixes))]
    )


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Fill missing values with a per-column default, cast to that column's type."""
    return df.withColumns(
        {
            name: ifnull(
                column_without_nan(df, name),
                lit(default).cast(df.schema[name].dataType),
            )
            for name, default in defaults.items()
        }
    )


def replace_values(
    value: ColumnOrName, replacements: Mapping[object, object]
) -> Column:
    """Replace exact matches against the original value, so replacements do not cascade."""
    value = as_column(value)
    replaced = value
    for old, new in replacements.items():
        replaced = when(value.eqNullSafe(old), new).otherwise(replaced)
    return replaced


def keep_where(
    value: ColumnOrName, condition: Column, otherwise: object = None
) -> Column:
    """Return ``value`` where the condition is true, and ``otherwise`` where it is false or null."""
    return when(condition, as_column(value)).otherwise(otherwise)


def replace_where(
    value: ColumnOrName, condition: Column, replacement: object = None
) -> Column:
    """Return ``replacement`` where the condition is true, and ``value`` where it is false or null."""
    return when(condition, replacement).otherwise(as_column(value))
