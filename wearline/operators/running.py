"""Operators over each group's ordered rows: cumulative aggregates, lag/lead and gap filling."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    ifnull,
    lag,
    lead,
    least,
    lit,
    struct,
    when,
)

from wearline.errors import check_choice
from wearline.functions.missing import ColumnOrName, as_column, column_without_nan
from wearline.functions.numeric import interpolate_between_points, divide
from wearline.functions.times import epoch_micros
from wearline.operators import aggregates
from wearline.operators.blocks import Blocks, ScanFrame, Scan, nearest_non_null, count
from wearline.operators.sort_keys import SortOrder


def cumulative(
    df: DataFrame, keys: Sequence[str], order: SortOrder, scans: Mapping[str, Scan]
) -> DataFrame:
    """Add running aggregates, such as ``blocks.total``. Rows with a null input get a null result."""
    scanned = Blocks.of(df, keys, order).scan(
        {f"_{name}": scan for name, scan in scans.items()}
    )
    return scanned.result(
        df,
        {name: when(s.value.isNotNull(), col(f"_{name}")) for name, s in scans.items()},
    )


def shift_and_change(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    column: str,
    periods: int = 1,
    before_first: object = None,
    after_last: object = None,
) -> DataFrame:
    """Add lag, lead and change columns at an offset of ``periods`` rows.

    Adds ``previous`` and ``next`` (defaulting to ``before_first`` and ``after_last`` beyond the
    group's bounds), ``change``, and ``relative_change``, which uses forward-filled values.
    """
    if periods < 1:
        raise ValueError(
            "periods must be positive; reverse the order to compare the other way"
        )
    value = column_without_nan(df, column)

    def build_shifted_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "_previous": lag(value, periods, before_first).over(window),
            "_next": lead(value, periods, after_last).over(window),
            "_base": lag(value, periods).over(window),
            "_filled_base": lag("_filled", periods).over(window),
        }

    forward_filled = Blocks.of(df, keys, order).scan(
        {"_filled": nearest_non_null(value)}
    )
    return forward_filled.frame(build_shifted_columns, periods, periods).result(
        df,
        {
            "previous": "_previous",
            "next": "_next",
            # Adding a bigint zero widens small integer types, whose difference could overflow.
            "change": value + lit(0).cast("bigint") - col("_base"),
            "relative_change": divide("_filled", "_filled_base") - 1,
        },
    )


@dataclass(frozen=True)
class FillStrategy:
    """A strategy for filling missing values from neighbouring known values.

    Attributes:
        method: ``previous`` forward-fills and ``next`` backfills. ``linear`` interpolates by row
            number and ``position`` by the given position; outside the known values both repeat the
            edge value. ``nearest`` copies the closer neighbour by position, only between known values.
        limit: maximum distance, in rows, from a known value to a filled row.
        direction: whether to fill ``forward`` or ``backward`` from a known value, or in ``both``
            directions. Ignored by ``previous`` and ``next``.
        area: fill only ``inside`` or only ``outside`` the span of known values.
    """

    method: str
    limit: int | None = None
    direction: str = "forward"
    area: str | None = None

    def __post_init__(self) -> None:
        check_choice(
            "method", self.method, ("previous", "next", "linear", "position", "nearest")
        )
        check_choice("direction", self.direction, ("forward", "backward", "both"))
        check_choice("area", self.area, (None, "inside", "outside"))

    def estimate(self, current: Column, before: Column, after: Column) -> Column:
        """Compute the fill value from three ``(row, position, value)`` structs."""
        if self.method in ("previous", "next"):
            return (before if self.method == "previous" else after)["value"]
        axis = "row" if self.method == "linear" else "position"
        x = current[axis]
        x0 = before[axis]
        x1 = after[axis]
        if self.method == "nearest":
            return when(x - x0 <= x1 - x, before["value"]).when(
                x - x0 > x1 - x, after["value"]
            )
        interpolated = interpolate_between_points(
            x, x0, before["value"], x1, after["value"]
        )
        return coalesce(interpolated, before["value"], after["value"])

    def applies(self, current: Column, before: Column, after: Column) -> Column:
        """Return whether the limit, direction and area allow a row to be filled."""
        direction = {"previous": "forward", "next": "backward"}.get(
            self.method, self.direction
        )
        distances = {
            "forward": current["row"] - before["row"],
            "backward": after["row"] - current["row"],
        }
        distance = (
            least(*distances.values()) if direction == "both" else distances[direction]
        )
        can_fill = (
            distance.isNotNull() if self.limit is None else distance <= self.limit
        )
        if self.area:
            can_fill &= (before.isNotNull() & after.isNotNull()) == (
                self.area == "inside"
            )
        return can_fill


def fill_gaps(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    column: str,
    strategies: Mapping[str, FillStrategy],
    position: ColumnOrName | None = None,
) -> DataFrame:
    """Add one filled copy of a column per ``FillStrategy``. Gaps may be of any length.

    ``position`` is a numeric column that increases with ``order``, such as a time in microseconds.
    """
    row_number = col("_row")
    point = struct(
        row_number.alias("row"),
        (row_number if position is None else as_column(position)).alias("position"),
        column_without_nan(df, column).alias("value"),
    )
    known_point = expr("IF(_own.value IS NULL, NULL, _own)")
    with_neighbours = (
        Blocks.of(df, keys, order)
        .scan({"_row": count()})
        .with_columns({"_own": point})
        .scan(
            {
                "_before": nearest_non_null(known_point),
                "_after": nearest_non_null(known_point, ScanFrame.ONWARD),
            }
        )
    )
    points = [col(name) for name in ("_own", "_before", "_after")]
    return with_neighbours.result(
        df,
        {
            name: ifnull(
                "_own.value",
                when(strategy.applies(*points), strategy.estimate(*points)),
            )
            for name, strategy in strategies.items()
        },
    )


def describe_regularity(
    df: DataFrame, keys: Sequence[str], time_col: str, arrival_order: SortOrder
) -> DataFrame:
    """Return ``row_count``, ``is_unique``, ``is_monotonic`` and ``step_micros`` for each group.

    Timestamps are monotonic if they are non-decreasing in ``arrival_order``. ``step_micros`` is
    null unless there are at least three timestamps and they are evenly spaced when sorted.
    """
    micros_df = df.withColumn("_at", epoch_micros(time_col))

    def compute_grouped_gaps(order: SortOrder):
        return (
            Blocks.of(micros_df, keys, order)
            .frame(
                lambda window: {"_gap": col("_at") - lag("_at").over(window)}, before=1
            )
            .rows.groupBy(struct(*keys).alias("_group"))
        )

    spacing_df = compute_grouped_gaps(["_at", *arrival_order]).agg(
        F.count("*").alias("row_count"),
        aggregates.all_true(col("_gap") > 0).alias("is_unique"),
        expr(
            "IF(count(_gap) > 1 AND min(_gap) = max(_gap), nullif(min(_gap), 0), NULL)"
        ).alias("step_micros"),
    )
    monotonic_df = compute_grouped_gaps(arrival_order).agg(
        aggregates.all_true(col("_gap") >= 0).alias("is_monotonic")
    )
    return spacing_df.join(monotonic_df, "_group").select(
        "_group.*", "row_count", "is_unique", "is_monotonic", "step_micros"
    )
