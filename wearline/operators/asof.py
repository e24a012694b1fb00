"""As-of joins: match each row to the closest row of another table along an ordered column.

Both tables are unioned and sorted per group, and the latest right row is carried along that order.
This takes one shuffle, generates no candidate pairs, and spreads a hot key over many tasks.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, isnotnull, lit, struct, when

from wearline.errors import check_choice
from wearline.functions.missing import column_without_nan
from wearline.functions.times import duration_literal
from wearline.operators.blocks import Blocks, ScanFrame, nearest_non_null
from wearline.operators.skew import row_hash

DIRECTIONS = ("backward", "forward", "nearest")


def add_asof_matches(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    by: Sequence[str] = (),
    directions: Sequence[str] = ("backward",),
    tie_break: Sequence[str] = (),
    tolerance: timedelta | float | None = None,
    allow_exact: bool = True,
) -> DataFrame:
    """Add one struct column per direction to ``left``, holding the matched right row or null.

    Args:
        by: equality join keys, present in both tables.
        directions: ``backward`` takes the last right row at or before the left one, ``forward``
            the first at or after it, ``nearest`` the closer of the two (backward on a tie).
        tie_break: columns that order right rows with the same ``right_on``.
        tolerance: the maximum distance, inclusive, at which a row still matches.
        allow_exact: whether a right row at distance zero may match.
    """
    for direction in directions:
        check_choice("direction", direction, DIRECTIONS)
    scan_directions = [d for d in DIRECTIONS[:2] if {d, "nearest"} & set(directions)]

    # The phase orders rows with equal as-of keys; left rows have phase 0. Each right row is emitted
    # once per direction and sorts inside that scan's frame, or outside if exact matches are off.
    sign = 1 if allow_exact else -1
    phases = {"backward": -sign, "forward": sign}
    tie_columns = {f"_tie_{i}": name for i, name in enumerate(tie_break)}
    left_rows = left.withColumns(
        {
            "_at": column_without_nan(left, left_on),
            "_phase": lit(0),
            "_spread": row_hash(left),
        }
    )
    right_rows = right.filter(column_without_nan(right, right_on).isNotNull()).select(
        *by,
        col(right_on).alias("_at"),
        explode(lit([phases[d] for d in scan_directions])).alias("_phase"),
        *[col(name).alias(alias) for alias, name in tie_columns.items()],
        struct(*right.drop(*by).columns).alias("_offer"),
    )
    combined = left_rows.unionByName(right_rows, allowMissingColumns=True)

    frames = {"backward": ScanFrame.SO_FAR, "forward": ScanFrame.ONWARD}
    scanned = Blocks.of(combined, by, ["_at", "_phase", *tie_columns, "_spread"]).scan(
        {
            f"_{d}": nearest_non_null(
                expr(f"IF(_phase = {phases[d]}, _offer, NULL)"), frames[d]
            )
            for d in scan_directions
        }
    )

    def distance(match: Column) -> Column:
        return F.abs(col("_at") - match[right_on])

    def apply_tolerance(match: Column) -> Column:
        in_range = (
            isnotnull("_at")
            if tolerance is None
            else distance(match) <= _distance_literal(tolerance)
        )
        return when(in_range, match)

    backward = col("_backward")
    forward = col("_forward")
    prefer_forward = backward.isNull() | (distance(forward) < distance(backward))
    matches = {
        "backward": backward,
        "forward": forward,
        "nearest": when(prefer_forward, forward).otherwise(backward),
    }
    left_blocks = scanned.with_rows(scanned.rows.filter("_phase = 0"))
    return left_blocks.result(
        left, {d: apply_tolerance(matches[d]) for d in directions}
    )


def join_asof(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    by: Sequence[str] = (),
    direction: str = "backward",
    suffix: str = "_y",
    **options,
) -> DataFrame:
    """Perform a left as-of join in one direction. See ``add_asof_matches`` for the options.

    ``suffix`` is appended to right column names that collide with left ones.
    """
    matched = add_asof_matches(
        left, right, left_on, right_on, by, [direction], **options
    )
    right_columns = [
        col(direction)[name].alias(name + suffix if name in left.columns else name)
        for name in right.drop(*by).columns
    ]
    return matched.select(*left.columns, *right_columns)


def _distance_literal(distance: timedelta | float) -> Column:
    return (
        duration_literal(distance) if isinstance(distance, timedelta) else lit(distance)
    )
