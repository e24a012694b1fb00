"""One-hot encoding, label encoding and recoding of categorical columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, get, lit

from wearline.errors import TooLargeError
from wearline.functions.missing import (
    ColumnOrName,
    as_column,
    fill_null,
    column_without_nan,
)
from wearline.functions.numeric import holds
from wearline.operators.ranking import number_rows
from wearline.operators.skew import lookup_join
from wearline.session import materialize

# Maximum number of distinct values that may become columns or literals in a query plan.
MAX_LEVELS = 10_000

MISSING_CODE = -1


def find_levels(df: DataFrame, column: str, max_levels: int = MAX_LEVELS) -> list:
    """Collect a column's sorted distinct values. Raise rather than truncate above ``max_levels``."""
    distinct_df = (
        df.select(column_without_nan(df, column).alias("level")).dropna().distinct()
    )
    levels = [row.level for row in distinct_df.limit(max_levels + 1).collect()]
    if len(levels) > max_levels:
        raise TooLargeError(f"{column} has more than {max_levels} distinct values")
    return sorted(levels)


def one_hot_encode(
    df: DataFrame,
    column: str,
    levels: Sequence | None = None,
    missing_indicator: bool = False,
    drop_first: bool = False,
    prefix: str | None = None,
    max_levels: int = MAX_LEVELS,
) -> DataFrame:
    """Replace a column with one 0/1 column per level, inferring levels from the data by default.

    The missing indicator, ``<prefix>_nan``, also covers values not in ``levels``. ``max_levels``
    guards against accidentally creating too many columns.
    """
    levels = find_levels(df, column, max_levels) if levels is None else list(levels)
    value = col(column)
    indicators = {level: holds(value == level) for level in levels[int(drop_first) :]}
    if missing_indicator:
        indicators["nan"] = ~holds(value.isin(levels))
    return df.select(
        *df.drop(column).columns,
        *[
            flag.cast("int").alias(f"{prefix or column}_{level}")
            for level, flag in indicators.items()
        ],
    )


def factorize(df: DataFrame, column: str, seen_by: str | None = None) -> DataFrame:
    """Assign dense 0-based codes to a column of any cardinality. Missing values get -1.

    Adds ``sorted_code``, in ascending order of the values. With ``seen_by`` it also adds
    ``seen_code``, ordered by each value's minimum ``seen_by``.
    """
    df = df.withColumn(column, column_without_nan(df, column))
    codes_df = materialize(
        df.dropna(subset=column)
        .groupBy(column)
        .agg(F.min(seen_by or column).alias("_seen"))
    )
    code_cols = ["sorted_code"]
    if seen_by:
        codes_df = materialize(
            number_rows(codes_df, [], ["_seen", column], "seen_code", start=0)
        )
        code_cols.insert(0, "seen_code")
    codes_df = number_rows(codes_df.drop("_seen"), [], [column], "sorted_code", start=0)
    return lookup_join(df, codes_df, [column]).fillna(MISSING_CODE, subset=code_cols)


def category_code(value: ColumnOrName, categories: Sequence) -> Column:
    """Return the 0-based index of a value in ``categories``, or -1 if it is not found."""
    if not categories:
        return lit(MISSING_CODE)
    position = array_position(lit(list(categories)), as_column(value))
    return fill_null(position - 1, MISSING_CODE).cast("int")


def recode(value: ColumnOrName, new_names: Mapping) -> Column:
    """Map categories to their new names. Unmapped values become null."""
    return get(lit(list(new_names.values())), category_code(value, list(new_names)))


def find_used_categories(df: DataFrame, column: str, categories: Sequence) -> list:
    """Return the categories that occur in a column, preserving their given order."""
    used_levels = find_levels(
        df.filter(col(column).isin(*categories)), column, len(categories)
    )
    return [category for category in categories if category in used_levels]
