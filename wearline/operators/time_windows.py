"""Moments and exact quantiles over fixed-length rolling time windows with any number of rows.

As in ``rolling.rolling_time``, time is bucketed into tiles of the window length. Each row emits an
entry event in its own tile and an exit event in the next. Power sums are running aggregates over
both. For quantiles, each tile is seeded with all values of the previous tile and exit events have
weight -1, which reduces the problem to running quantiles. Hot groups can therefore be split into
blocks as usual, and no window is ever materialized.
"""

import math
from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, explode, isnotnull, lit, pmod, when

from wearline.errors import check_choice
from wearline.functions.missing import fill_null, column_without_nan
from wearline.functions.periods import FixedPeriod
from wearline.functions.times import epoch_micros, micros
from wearline.operators.blocks import (
    Blocks,
    ScanFrame,
    first_non_null,
    greatest,
    least,
    total,
)
from wearline.operators.expanding import summarise
from wearline.operators.quantiles import Quantile
from wearline.operators.sort_keys import SortOrder

# Event type and scan frame for each half of a window. Order matters: each change of direction adds
# a sort that the task holds in memory, and the quantiles also scan forward.
_HALF_WINDOW_FRAMES = {"leaves": ScanFrame.ONWARD, "enters": ScanFrame.SO_FAR}

_PLAIN_SCANS = {"_sum": total, "_min": least, "_max": greatest}

# Power sums required by the statistics, as exponents of the value (v) or a pair of values (x, y).
_POWER_SUMS = {
    "_n": {"v": 0},
    **{f"_s{power}": {"v": power} for power in (1, 2, 3, 4)},
    "_pairs": {"x": 0, "y": 0},
    "_sx": {"x": 1, "y": 0},
    "_sy": {"x": 0, "y": 1},
    "_sxx": {"x": 2, "y": 0},
    "_syy": {"x": 0, "y": 2},
    "_sxy": {"x": 1, "y": 1},
}


def add_time_window_statistics(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    tie_break: SortOrder,
    column: str,
    window_length: timedelta,
    statistics: Mapping[str, str | Quantile],
    other: str | None = None,
    closed: str = "right",
    min_values: int = 1,
) -> DataFrame:
    """Add the statistics supported by ``expanding`` over each row's trailing ``window_length``.

    ``closed`` selects the inclusive bounds: ``right``, ``left``, ``both`` or ``neither``. Tied rows
    that sort later by ``tie_break`` are always excluded. Rows with a null timestamp get nulls.
    """
    check_choice("closed", closed, ("right", "left", "both", "neither"))
    # Order of events with the same timestamp. Each row's statistics are read at ``query_event``.
    phases = {
        "enters": 1 if closed in ("right", "both") else 2,
        "leaves": 2 if closed in ("left", "both") else 0,
    }
    query_event = "enters" if phases["enters"] == 1 else "asks"
    phases[query_event] = 1
    if any(isinstance(statistic, Quantile) for statistic in statistics.values()):
        phases["opens"] = 0

    event_type = col("_copy")
    has_value = (event_type != "asks") & isnotnull(time_column)
    phase_map = create_map(*[lit(item) for entry in phases.items() for item in entry])
    events_df = df.select("*", explode(phase_map).alias("_copy", "_phase")).withColumns(
        {
            "_tile": FixedPeriod(window_length).number(time_column)
            + event_type.isin("opens", "leaves").cast("int"),
            "_within": when(event_type == "opens", -1).otherwise(
                pmod(epoch_micros(time_column), micros(window_length))
            ),
            "_sign": when(event_type == "leaves", -1).otherwise(1),
            "_value": when(has_value, column_without_nan(df, column).cast("double")),
            "_other": column_without_nan(df, other or column).cast("double"),
        }
    )
    blocks = Blocks.of(events_df, [*keys, "_tile"], ["_within", "_phase", *tie_break])
    summarized_blocks, statistic_exprs = summarise(
        blocks, _with_window_sums, statistics, min_values
    )
    output_columns = {
        name: when(isnotnull(time_column), expr)
        for name, expr in statistic_exprs.items()
    }
    return summarized_blocks.with_rows(
        summarized_blocks.rows.filter(event_type == query_event)
    ).result(df, output_columns)


def _with_window_sums(blocks: Blocks) -> Blocks:
    """Add power sums, centered on a value within each window for numerical stability.

    Each half of the window is centered on its own outermost value (its anchor). The older half is
    then shifted to the newer half's anchor using the binomial theorem.
    """
    factors = {
        "v": "_value",
        "x": "nvl2(_other, _value, NULL)",
        "y": "nvl2(_value, _other, NULL)",
    }
    summed_blocks = blocks
    for half, frame in _HALF_WINDOW_FRAMES.items():
        half_values = {
            f: when(col("_copy") == half, F.expr(value)) for f, value in factors.items()
        }
        anchors = {
            f"_{half}_{f}": first_non_null(value, frame)
            for f, value in half_values.items()
        }
        scans = {
            f"_{half}{name}": scan(half_values["v"], frame)
            for name, scan in _PLAIN_SCANS.items()
        }
        for name, powers in _POWER_SUMS.items():
            deviations = {f: half_values[f] - col(f"_{half}_{f}") for f in powers}
            term = when(
                half_values[min(powers)].isNotNull(),
                _product_of_powers(deviations, powers),
            )
            scans[f"_{half}{name}"] = total(term, frame)
        summed_blocks = summed_blocks.scan(anchors, summarising=blocks)
        summed_blocks = summed_blocks.scan(scans, summarising=blocks.scan(anchors))

    shifts = {
        f: fill_null(col(f"_leaves_{f}") - col(f"_enters_{f}"), 0.0) for f in factors
    }
    merged = {
        name: scan("_value").merge(col(f"_enters{name}"), col(f"_leaves{name}"))
        for name, scan in _PLAIN_SCANS.items()
    }
    for name, powers in _POWER_SUMS.items():
        merged[name] = fill_null(f"_enters{name}", 0.0)
        for term_name, term_powers in _POWER_SUMS.items():
            if term_powers.keys() == powers.keys() and all(
                term_powers[f] <= powers[f] for f in powers
            ):
                coefficient = math.prod(
                    math.comb(powers[f], term_powers[f]) for f in powers
                )
                shift = _product_of_powers(
                    shifts, {f: powers[f] - term_powers[f] for f in powers}
                )
                merged[name] += (
                    coefficient * shift * fill_null(f"_leaves{term_name}", 0.0)
                )
    counts = {name: merged[name].cast("bigint") for name in ("_n", "_pairs")}
    return summed_blocks.with_columns(merged | counts)


def _product_of_powers(
    bases: Mapping[str, Column], powers: Mapping[str, int]
) -> Column:
    factors = [bases[factor] for factor, power in powers.items() for _ in range(power)]
    return math.prod(factors, start=lit(1.0))
