"""Null-safe equi-joins and join cardinality validation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from wearline.errors import CardinalityError, check_choice
from wearline.functions.missing import fill_null
from wearline.operators.blocks import Blocks, nearest_non_null
from wearline.operators.skew import IS_COPY, SALT, salt_hot_keys
from wearline.session import materialize

CARDINALITIES = ("1:1", "1:m", "m:1", "m:m")
SUFFIXES = ("_x", "_y")


def merge(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    right_on: Sequence[str] | None = None,
    suffixes: tuple[str, str] = SUFFIXES,
    indicator: str | None = None,
    validate: str | None = None,
    skewed: str | None = None,
) -> DataFrame:
    """Join on null-safe key equality, returning the keys once, then each side's other columns.

    Args:
        how: ``inner``, ``left``, ``right`` or ``outer``.
        right_on: join key names in the right table, if they differ.
        suffixes: suffixes for column names present on both sides.
        indicator: name of an output column containing ``left_only``, ``right_only`` or ``both``.
        validate: expected cardinality, such as ``1:m``; raises ``CardinalityError`` if violated.
        skewed: the side, ``left`` or ``right``, whose hot keys to detect and salt. Adaptive query
            execution cannot split skewed partitions on the null-padded side of an outer join.
    """
    check_choice("how", how, ("inner", "left", "right", "outer"))
    check_choice("skewed", skewed, (None, "left", "right"))
    right = right.withColumnsRenamed(dict(zip(right_on or on, on, strict=True)))
    if validate:
        check_cardinality(left, right, on, validate, strict=True)

    joined = _join_salted(left, right, on, how, skewed)
    columns = [*on, *_unpack_sides(left, right, on, suffixes)]
    if indicator:
        side = when(isnull("_right"), "left_only").when(isnull("_left"), "right_only")
        columns.append(side.otherwise("both").alias(indicator))
    return joined.select(*columns)


def merge_ordered(
    left: DataFrame,
    right: DataFrame,
    on: str,
    by: Sequence[str] = (),
    suffixes: tuple[str, str] = SUFFIXES,
) -> DataFrame:
    """Outer-join two time series per group, forward-filling whole rows where a side has no match.

    Each side must have at most one row per group and value of ``on``.
    """
    keys = [*by, on]
    joined = materialize(_join_as_structs(left, right, keys, "outer"))
    filled = Blocks.of(joined, by, [on]).scan(
        {side: nearest_non_null(side) for side in ("_left", "_right")}
    )
    return filled.rows.select(*keys, *_unpack_sides(left, right, keys, suffixes))


def check_cardinality(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    expected: str,
    strict: bool = False,
) -> DataFrame:
    """Return a one-row cardinality report computed from key counts, without running the join.

    The columns are ``expected``, ``observed``, ``left_repeated`` and ``right_repeated`` (numbers of
    duplicated keys), ``passed`` and ``joined_rows``. With ``strict``, a failed check raises
    ``CardinalityError``.
    """
    check_choice("expected", expected, CARDINALITIES)
    key_counts = (
        left.select(*on, lit(True).alias("_is_left"))
        .union(right.select(*on, lit(False)))
        .groupBy(*on)
        .agg(
            count_if("_is_left").alias("lefts"),
            count_if(~col("_is_left")).alias("rights"),
        )
    )
    pair_count = F.sum(col("lefts").cast("decimal(19,0)") * col("rights"))
    totals = key_counts.agg(
        count_if(col("lefts") > 1).alias("left_repeated"),
        count_if(col("rights") > 1).alias("right_repeated"),
        fill_null(pair_count, 0).try_cast("bigint").alias("joined_rows"),
    )
    unique_flags = [col(name) == 0 for name in ("left_repeated", "right_repeated")]
    valid_flags = [
        flag | (multiplicity == "m")
        for flag, multiplicity in zip(unique_flags, expected.split(":"))
    ]
    report = totals.select(
        lit(expected).alias("expected"),
        concat_ws(
            ":", *[when(flag, "1").otherwise("m") for flag in unique_flags]
        ).alias("observed"),
        "left_repeated",
        "right_repeated",
        (valid_flags[0] & valid_flags[1]).alias("passed"),
        "joined_rows",
    )
    if strict and not (result := report.first()).passed:
        raise CardinalityError(
            f"The join on {list(on)} is {result.observed}, not {expected}"
        )
    return report


def _unpack_sides(
    left: DataFrame, right: DataFrame, on: Sequence[str], suffixes: tuple[str, str]
) -> list[Column]:
    common_cols = set(left.columns) & set(right.columns)
    return [
        col(struct_col)[name].alias(name + suffix if name in common_cols else name)
        for struct_col, side_df, suffix in zip(
            ("_left", "_right"), (left, right), suffixes
        )
        for name in side_df.columns
        if name not in on
    ]


def _join_as_structs(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Return the join keys and each side's row as a struct, null only if that side has no match."""
    join_condition = " AND ".join(f"_left.`{key}` <=> _right.`{key}`" for key in on)
    joined = left.select(struct("*").alias("_left")).join(
        right.select(struct("*").alias("_right")), expr(join_condition), how
    )
    key_exprs = [f"ifnull(_left.`{key}`, _right.`{key}`) AS `{key}`" for key in on]
    return joined.selectExpr(*key_exprs, "_left", "_right")


def _join_salted(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str, skewed: str | None
) -> DataFrame:
    if skewed == "left" and (salted := salt_hot_keys(left, right, on)):
        (left, right), replicated_side = salted, "right"
    elif skewed == "right" and (salted := salt_hot_keys(right, left, on)):
        (right, left), replicated_side = salted, "left"
    else:
        return _join_as_structs(left, right, on, how)
    # Drop unmatched replicas: they only mean that no row with that key was assigned their salt.
    is_unmatched_replica = f"_{replicated_side}.{IS_COPY} IS TRUE AND _{skewed} IS NULL"
    return _join_as_structs(left, right, [*on, SALT], how).filter(
        f"NOT ({is_unmatched_replica})"
    )
