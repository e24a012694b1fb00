"""Point-in-interval and interval overlap joins that avoid a Cartesian product within each group.

Values are binned into hierarchical grids whose cell size grows eightfold per level. Each interval
is assigned the finest level whose cell size is at least its length, so it spans at most two cells.
Candidate pairs come from an equi-join on the cell at the coarser of the two rows' levels. Cost
scales with the number of matches, even with a very long interval or a hot key.
"""

import math
import sys
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    unix_date,
    unix_micros,
    when,
)
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from wearline.errors import check_choice
from wearline.functions.missing import column_without_nan
from wearline.functions.times import epoch_micros
from wearline.operators.skew import sort_merge_join

_BITS_PER_LEVEL = 3
_COARSEST_LEVEL = sys.float_info.max_exp // _BITS_PER_LEVEL
_MAX_CELLS = 4096

# Row count per grid level; points have no level. The range of a double allows about 700 levels.
_LevelCounts = dict[int | None, int]


@dataclass(frozen=True)
class Interval:
    """An interval's start and end columns, ``closed`` on the left, right, both or neither side."""

    start: str
    end: str
    closed: str = "right"

    def __post_init__(self) -> None:
        check_choice("closed", self.closed, ("left", "right", "both", "neither"))

    def starts_before_end_of(self, other: "Interval") -> Column:
        """Check that this interval starts before ``other`` ends, inclusive if both bounds are closed."""
        start, end = col(self.start), col(other.end)
        is_inclusive = self.closed in ("left", "both") and other.closed in (
            "right",
            "both",
        )
        return start <= end if is_inclusive else start < end


def join_overlapping(
    left: DataFrame,
    right: DataFrame,
    left_interval: Interval,
    right_interval: Interval,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per pair of rows with overlapping intervals and equal, non-null ``by`` keys.

    Empty intervals and those with a missing bound match nothing. Apart from ``by``, the tables
    must not share column names.
    """
    left, left_counts = _assign_grid_levels(left, left_interval, "_left")
    right, right_counts = _assign_grid_levels(right, right_interval, "_right")
    left, left_levels = _demote_rare_levels(left, "_left", left_counts, right_counts)
    right, right_levels = _demote_rare_levels(
        right, "_right", right_counts, left_counts
    )
    candidates = sort_merge_join(
        _spread(left, "_left", right_levels),
        _spread(right, "_right", left_levels),
        [*by, "_level", "_cell"],
        _estimate_exploded_rows(left_counts, left_levels, right_levels),
        _estimate_exploded_rows(right_counts, right_levels, left_levels),
    )
    # A pair can match in several cells. Deduplicate by keeping the cell containing the later start.
    is_pair_level = col("_level") == greatest("_left_level", "_right_level")
    is_start_cell = col("_cell") == _cell(greatest("_left_start", "_right_start"))
    overlaps = left_interval.starts_before_end_of(right_interval)
    overlaps &= right_interval.starts_before_end_of(left_interval)
    temp_cols = [
        side + suffix
        for side in ("_left", "_right")
        for suffix in ("_start", "_end", "_level")
    ]
    return candidates.filter(is_pair_level & is_start_cell & overlaps).drop(
        "_level", "_cell", *temp_cols
    )


def join_containing(
    points: DataFrame,
    intervals: DataFrame,
    point_col: str,
    interval: Interval,
    by: Sequence[str] = (),
) -> DataFrame:
    """Join each point to every interval that contains it, on equal, non-null ``by`` keys."""
    return join_overlapping(
        points, intervals, Interval(point_col, point_col, "both"), interval, by
    )


def _assign_grid_levels(
    df: DataFrame, interval: Interval, side: str
) -> tuple[DataFrame, _LevelCounts]:
    """Return the valid rows with numeric bounds and a grid level, and the row count per level."""
    is_valid = (
        interval.starts_before_end_of(interval)
        & column_without_nan(df, interval.end).isNotNull()
    )
    start = _position(df, interval.start)
    end = _position(df, interval.end)
    valid_df = df.filter(is_valid).withColumns(
        {f"{side}_start": start, f"{side}_end": end}
    )

    min_level = f"ifnull(ceil(log2({side}_end - {side}_start) / {_BITS_PER_LEVEL}), 0)"
    level = (
        "NULL"
        if interval.start == interval.end
        else f"least({min_level}, {_COARSEST_LEVEL})"
    )
    valid_df = valid_df.withColumn(f"{side}_level", expr(f"int({level})"))
    return valid_df, dict(valid_df.groupBy(f"{side}_level").count().collect())


def _demote_rare_levels(
    df: DataFrame, side: str, counts: _LevelCounts, other_counts: _LevelCounts
) -> tuple[DataFrame, list[int | None]]:
    """Reassign rows in sparse levels to a finer grid; return the rows and the remaining levels.

    Each level in use replicates the other table once. Exploding a few long intervals into many
    small cells is cheaper.
    """
    kept_levels = []
    new_level = col(f"{side}_level")
    for level in sorted(counts):
        cells_per_row = (
            2 ** (_BITS_PER_LEVEL * (level - kept_levels[-1]))
            if kept_levels
            else math.inf
        )
        if cells_per_row <= _MAX_CELLS and counts[level] * cells_per_row <= sum(
            other_counts.values()
        ):
            new_level = when(col(f"{side}_level") == level, kept_levels[-1]).otherwise(
                new_level
            )
        else:
            kept_levels.append(level)
    return df.withColumn(f"{side}_level", new_level), kept_levels


def _position(df: DataFrame, column: str) -> Column:
    data_type = df.schema[column].dataType
    if isinstance(data_type, TimestampNTZType):
        return epoch_micros(column).cast("double")
    if isinstance(data_type, TimestampType):
        return unix_micros(column).cast("double")
    if isinstance(data_type, DateType):
        return unix_date(column).cast("double")
    max_double = lit(sys.float_info.max)
    return greatest(least(col(column).cast("double"), max_double), -max_double)


def _spread(df: DataFrame, side: str, other_levels: list[int | None]) -> DataFrame:
    """Explode each row into the grid cells in which it could match a row of the other table."""
    join_levels = [
        greatest(f"{side}_level", lit(level).cast("int")) for level in other_levels
    ]
    cells = sequence(_cell(col(f"{side}_start")), _cell(col(f"{side}_end")))
    levels = array_distinct(array(*join_levels).cast("array<int>"))
    return df.withColumn("_level", explode(levels)).withColumn("_cell", explode(cells))


def _estimate_exploded_rows(
    counts: _LevelCounts, levels: list[int | None], other_levels: list[int | None]
) -> int:
    """Estimate the number of rows that ``_spread`` produces for a table."""
    if None in counts:
        return counts[None] * len(other_levels)
    row_count = 0
    for level, count in counts.items():
        new_level = max(kept_level for kept_level in levels if kept_level <= level)
        join_levels = {
            new_level if other is None else max(new_level, other)
            for other in other_levels
        }
        row_count += count * sum(
            2 ** (_BITS_PER_LEVEL * max(level - grid, 0)) for grid in join_levels
        )
    return row_count


def _cell(position: Column) -> Column:
    return floor(position / F.pow(2.0, col("_level") * _BITS_PER_LEVEL))
