"""Resampling of irregular time series onto a regular grid of periods."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, ifnull, lag, lead, sequence, when

from wearline.errors import check_choice
from wearline.functions.missing import column_without_nan
from wearline.functions.numeric import interpolate_between_points
from wearline.functions.periods import Period
from wearline.functions.times import epoch_micros, midnight
from wearline.operators import aggregates
from wearline.operators.blocks import BLOCK_COLUMN, Blocks
from wearline.operators.sort_keys import SortOrder


def compute_midnight_origins(
    df: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Return each group's ``origin``: midnight at the start of its first day.

    To anchor each group's periods there, join the result to the input, add ``origin`` to the keys
    and resample by ``Anchored(length, "origin")``.
    """
    return df.groupBy(*keys).agg(midnight(F.min(time_col)).alias("origin"))


def downsample(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    period: Period,
    statistics: Mapping[str, Column],
    when_empty: Mapping[str, object] | None = None,
    closed: str = "left",
) -> DataFrame:
    """Aggregate each group per period, from its first period to its last, including empty ones.

    Rows are labelled with ``period_start`` and ``period_end``, the period's last microsecond. In an
    empty period a statistic takes its default from ``when_empty``, or is null. With
    ``closed="right"``, a timestamp on a boundary belongs to the period that ends there.
    """
    check_choice("closed", closed, ("left", "right"))
    timestamp = (
        col(time_col)
        if closed == "left"
        else col(time_col) - expr("INTERVAL 1 MICROSECOND")
    )
    aggregated_df = (
        df.dropna(subset=time_col)
        .groupBy(*keys, period.number(timestamp).alias("_filled"))
        .agg(*[statistic.alias(name) for name, statistic in statistics.items()])
    )
    # After aggregation even a skewed group has only one row per period, so a plain window is safe.
    next_period = lead("_filled").over(Window.partitionBy(*keys).orderBy("_filled"))
    period_number = col("_number")
    has_data = period_number == col("_filled")
    return (
        aggregated_df.withColumn("_until", ifnull(next_period - 1, "_filled"))
        .withColumn("_number", explode(sequence("_filled", "_until")))
        .select(
            *keys,
            period.start(period_number).alias("period_start"),
            period.end(period_number).alias("period_end"),
            *[
                when(has_data, col(name))
                .otherwise((when_empty or {}).get(name))
                .alias(name)
                for name in statistics
            ],
        )
    )


def upsample(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tie_break: SortOrder,
    column: str,
    period: Period,
    prefix: str = "",
    methods: Sequence[str] = ("pad", "backfill", "nearest", "linear"),
    limit: int | None = None,
) -> DataFrame:
    """Estimate a column at the start of every period from a group's first observation to its last.

    Returns ``grid_at`` and one column per method: ``exact`` (observed at that timestamp), ``pad``
    (the latest at or before), ``backfill`` (the earliest at or after), ``nearest`` (the later on
    ties) or ``linear`` interpolation. ``pad``, ``backfill`` and ``nearest`` propagate a value over
    at most ``limit`` grid points. Timestamps are deduplicated, keeping the last value in
    ``tie_break`` order. Each observation generates the grid points since the previous one, which
    avoids a join against a separate grid.
    """
    blocks = Blocks.of(
        df.filter(column_without_nan(df, column).isNotNull()).dropna(subset=time_col),
        keys,
        [time_col],
    )
    deduplicated_df = blocks.rows.groupBy(*keys, BLOCK_COLUMN, time_col).agg(
        aggregates.last(column, tie_break).alias("_value")
    )
    lagged = blocks.with_rows(deduplicated_df).frame(
        lambda window: {
            "_since": lag(time_col).over(window),
            "_prior": lag("_value").over(window),
        },
        before=1,
    )
    last_period = period.number(time_col)
    first_period = ifnull(period.number("_since") + 1, last_period)
    grid_df = (
        lagged.rows.filter(first_period <= last_period)
        .withColumn("_number", explode(sequence(first_period, last_period)))
        .withColumn("grid_at", period.start(col("_number")))
    )

    grid_ts, prev_ts, next_ts = (
        epoch_micros(name) for name in ("grid_at", "_since", time_col)
    )
    prev_value = col("_prior")
    next_value = col("_value")
    exact = when(grid_ts == next_ts, next_value)
    pad, backfill = prev_value, next_value
    if limit is not None:
        last_gap_period = period.number(col(time_col) - expr("INTERVAL 1 MICROSECOND"))
        pad = when(col("_number") - first_period < limit, prev_value)
        backfill = when(last_gap_period - col("_number") < limit, next_value)
    estimates = {
        "exact": exact,
        "pad": exact.otherwise(pad),
        "backfill": backfill,
        "nearest": when(grid_ts - prev_ts < next_ts - grid_ts, pad).otherwise(backfill),
        "linear": exact.otherwise(
            interpolate_between_points(
                grid_ts, prev_ts, prev_value, next_ts, next_value
            )
        ),
    }
    for method in methods:
        check_choice("method", method, estimates)
    return grid_df.select(
        *keys, "grid_at", *[estimates[m].alias(prefix + m) for m in methods]
    )
