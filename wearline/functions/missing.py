"""Null and NaN handling.

Spark orders NaN above every number, so ``NaN > 1000`` is true, and a single NaN propagates through
a sum. These functions prevent that by converting NaN, and optionally infinities, to null.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    ifnull,
    isnan,
    lit,
    struct,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, passing an existing ``Column`` through."""
    return col(value) if isinstance(value, str) else value


def named(name: str) -> Column:
    """Reference a top-level column by its exact name, quoting it so dots are treated literally."""
    return col("`" + name.replace("`", "``") + "`")


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null, preserving infinities."""
    value = as_column(value)
    return when(~isnan(value), value)


def is_finite(value: ColumnOrName) -> Column:
    """Return whether a number is neither NaN nor infinite, or null for null input."""
    return F.abs(as_column(value).cast("double")) < math.inf


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinities with null."""
    value = as_column(value)
    return when(is_finite(value), value)


def is_floating(data_type: DataType) -> bool:
    """Return whether the type is floating-point and can therefore contain NaN."""
    return isinstance(data_type, (FloatType, DoubleType))


def column_without_nan(df: DataFrame, name: str) -> Column:
    """Return the named column, replacing NaN with null if it is floating-point."""
    column = named(name)
    return nan_to_null(column) if is_floating(df.schema[name].dataType) else column


def non_finite_to_null(value: Column, data_type: DataType) -> Column:
    """Recursively replace NaN and infinities with null in a nested value."""
    if is_floating(data_type):
        return finite(value)
    if isinstance(data_type, ArrayType):
        return transform(value, lambda x: non_finite_to_null(x, data_type.elementType))
    if isinstance(data_type, MapType):
        return transform_values(
            value, lambda _, v: non_finite_to_null(v, data_type.valueType)
        )
    if isinstance(data_type, StructType):
        fields = [
            non_finite_to_null(value[f.name], f.dataType).alias(f.name)
            for f in data_type
        ]
        return when(value.isNotNull(), struct(*fields))
    return value


def fill_null(value: ColumnOrName, default: object) -> Column:
    """Replace null with a literal default."""
    return ifnull(value, lit(default))
