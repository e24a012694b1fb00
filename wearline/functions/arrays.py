"""Array and map column functions. All are safe on empty and null arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, get, lit, transform, try_element_at

from wearline.functions.missing import ColumnOrName, as_column, nan_to_null, fill_null


def first_number(numbers: ColumnOrName) -> Column:
    """Return the first element of a numeric array, or null if it is missing or NaN."""
    return nan_to_null(try_element_at(numbers, lit(1)))


def last_number(numbers: ColumnOrName) -> Column:
    """Return the last element (not the max) of a numeric array, or null if it is missing or NaN."""
    return nan_to_null(try_element_at(numbers, lit(-1)))


def array_length(array: ColumnOrName) -> Column:
    """Return the length of an array, treating null as empty."""
    return fill_null(array_size(array), 0)


def to_map_key(id_col: ColumnOrName) -> Column:
    """Convert a numeric ID to a string map key: ``1`` and ``1.0`` both become ``'1'``."""
    return as_column(id_col).try_cast("bigint").cast("string")


def lookup(map_col: ColumnOrName, id_col: ColumnOrName) -> Column:
    """Look up a numeric ID in a string-keyed map, returning null if the key is missing."""
    return try_element_at(map_col, to_map_key(id_col))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it.

    Spark does not apply subexpression elimination inside lambdas and conditional branches, so an
    expensive expression would otherwise be re-evaluated at every reference.
    """
    return get(transform(F.array(value), lambda x: func(x)), 0)
