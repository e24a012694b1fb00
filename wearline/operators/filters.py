"""Row filters based on membership, completeness and time of day."""

from collections.abc import Collection, Mapping, Sequence
from datetime import time
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    greatest,
    lit,
    when,
)

from wearline.functions import times
from wearline.functions.missing import ColumnOrName, as_column, column_without_nan
from wearline.functions.numeric import holds
from wearline.operators.skew import lookup_join


class SplitResult(NamedTuple):
    """The rows accepted and rejected by a check. Every input row is in exactly one of the two."""

    accepted: DataFrame
    rejected: DataFrame


def is_in(value: ColumnOrName, allowed: Collection) -> Column:
    """Test membership in ``allowed``. Never returns null: a null value matches ``None``."""
    value = as_column(value)
    is_allowed = value.isin([entry for entry in allowed if entry is not None])
    return when(value.isNull(), None in allowed).otherwise(is_allowed)


def keep_members(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose join key exists in ``lookup_df`` (left semi join)."""
    return lookup_join(
        df, lookup_df.select(*join_keys).distinct(), join_keys, "left_semi"
    )


def drop_members(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose join key does not exist in ``lookup_df`` (left anti join)."""
    return lookup_join(
        df, lookup_df.select(*join_keys).distinct(), join_keys, "left_anti"
    )


def build_membership_flags(
    tables: Mapping[str, DataFrame], join_keys: Sequence[str]
) -> DataFrame:
    """Return each distinct key with one membership flag per table, using a single shuffle."""
    tagged_dfs = [
        table.select(*join_keys, lit(name).alias("_table"))
        for name, table in tables.items()
    ]
    union_df = tagged_dfs[0]
    for table in tagged_dfs[1:]:
        union_df = union_df.unionByName(table)
    return union_df.groupBy(*join_keys).agg(
        *[bool_or(col("_table") == name).alias(name) for name in tables]
    )


def flag_members(
    df: DataFrame, tables: Mapping[str, DataFrame], join_keys: Sequence[str]
) -> DataFrame:
    """Add one boolean column per named table indicating whether it contains the row's join key."""
    flagged_df = lookup_join(df, build_membership_flags(tables, join_keys), join_keys)
    return flagged_df.withColumns({name: holds(name) for name in tables})


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names of the conditions that are true, in the order given."""
    return array_compact(
        array(*[when(condition, name) for name, condition in conditions.items()])
    )


def split_missing(df: DataFrame, columns: Sequence[str]) -> SplitResult:
    """Split complete from incomplete rows, which list their null or NaN columns in ``missing``."""
    null_checks = {name: column_without_nan(df, name).isNull() for name in columns}
    has_missing = greatest(lit(False), *null_checks.values())
    return SplitResult(
        df.filter(~has_missing),
        df.filter(has_missing).withColumn(
            "missing", matching_condition_names(null_checks)
        ),
    )


def at_time(timestamp: ColumnOrName, target_time: time) -> Column:
    """Test whether the time of day is exactly ``target_time``."""
    return times.time_of_day(timestamp) == _micros_since_midnight(target_time)


def between_times(
    timestamp: ColumnOrName,
    start: time,
    end: time,
    include_start: bool = True,
    include_end: bool = True,
) -> Column:
    """Test whether the time of day is in a range, which wraps past midnight if ``start > end``."""
    micros = times.time_of_day(timestamp)
    start_micros = _micros_since_midnight(start)
    end_micros = _micros_since_midnight(end)
    after_start = micros >= start_micros if include_start else micros > start_micros
    before_end = micros <= end_micros if include_end else micros < end_micros
    return (
        after_start & before_end
        if start_micros <= end_micros
        else after_start | before_end
    )


def _micros_since_midnight(value: time) -> int:
    return (
        (value.hour * 60 + value.minute) * 60 + value.second
    ) * times.SECOND + value.microsecond
