"""Exponentially weighted moving statistics.

Each row is represented by a small state: its decay factor, weight and moments. Merging adjacent
states is associative, so each block is prefix-scanned in a few vectorised steps, and a block of a
split group needs only one state summarising the preceding blocks. Spark has no window aggregate
for this, and the closed form with growing powers overflows after a few thousand rows.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    get,
    isnotnull,
    lit,
    sqrt,
    try_divide,
    when,
)

from wearline.errors import check_choice
from wearline.functions.missing import is_finite, fill_null
from wearline.functions.moments import pearson
from wearline.operators.blocks import BLOCK_COLUMN, Blocks, ScanFrame, count, greatest
from wearline.operators.sort_keys import SortOrder

# ``pairs`` is the sum of the weight products w_i * w_j over all ordered pairs with i != j.
_STATE_FIELDS = ("keep", "weight", "pairs", "x", "y", "xx", "yy", "xy")

# Prevent underflow to zero, which would make the variance 0 / 0 after a very long gap.
_MIN_DECAY_FACTOR = 1e-150


@dataclass(frozen=True)
class Fading:
    """Exponential decay settings for the weights of earlier observations.

    Attributes:
        alpha: smoothing factor, the fraction of its weight that an observation loses per row.
        adjust: give every observation the same initial weight. Otherwise update the running result
            recursively, giving each new observation the weight ``alpha``.
        skip_gaps: do not decay earlier observations on rows with missing values.
    """

    alpha: float
    adjust: bool = True
    skip_gaps: bool = False

    def __post_init__(self) -> None:
        if not 0 < self.alpha <= 1:
            raise ValueError(f"alpha must be above 0 and at most 1, not {self.alpha}")

    @classmethod
    def span(cls, num_rows: float, **options: bool) -> "Fading":
        """Specify decay by span, matching the mean lag of a simple window of ``num_rows`` rows."""
        return cls(2 / (num_rows + 1), **options)

    @classmethod
    def centre_of_mass(cls, num_rows: float, **options: bool) -> "Fading":
        """Specify decay by centre of mass, so the weighted mean lag is ``num_rows`` rows."""
        return cls(1 / (num_rows + 1), **options)

    @classmethod
    def half_life(cls, num_rows: float, **options: bool) -> "Fading":
        """Specify decay by half-life, so weights halve every ``num_rows`` rows."""
        return cls(-math.expm1(-math.log(2) / num_rows), **options)


def add_ewm_statistics(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    column: str,
    statistics: Mapping[str, tuple[str, Fading]],
    other: str | None = None,
) -> DataFrame:
    """Add exponentially weighted statistics of finite values, forward-filled on other rows.

    ``statistics`` maps an output column to ``mean``, ``var``, ``std``, ``cov`` or ``corr`` and its
    ``Fading``. Variances are bias-corrected. With ``other``, only rows with both values are used.
    """
    x = col(column).cast("double")
    y = col(other or column).cast("double")
    is_observed = is_finite(x) & is_finite(y)
    decays = dict.fromkeys(decay for _, decay in statistics.values())
    state_cols = {decay: f"_state_{index}" for index, decay in enumerate(decays)}

    state_blocks = (
        Blocks.of(df, keys, order)
        .scan({"_row": count()})
        .scan(
            {"_last_seen": greatest(when(is_observed, col("_row")), ScanFrame.BEFORE)}
        )
        .with_columns(
            {
                name: _row_state(decay, is_observed, x, y)
                for decay, name in state_cols.items()
            }
        )
    )
    scanned = _accumulate_states(
        state_blocks.with_rows(state_blocks.rows.drop("_row", "_last_seen")),
        [*state_cols.values()],
    )
    return scanned.result(
        df,
        {
            name: _statistic_from_state(state_cols[decay], stat)
            for name, (stat, decay) in statistics.items()
        },
    )


def _row_state(decay: Fading, is_observed: Column, x: Column, y: Column) -> Column:
    lag = lit(1) if decay.skip_gaps else expr("_row - _last_seen")
    clamped_decay = F.greatest(
        F.pow(1.0 - decay.alpha, lag), lit(_MIN_DECAY_FACTOR * (decay.alpha < 1))
    )
    decay_factor = when(isnotnull("_last_seen"), clamped_decay).otherwise(0.0)
    weight = lit(1.0)
    if not decay.adjust:
        decay_factor, weight = decay_factor / (
            decay_factor + decay.alpha
        ), decay.alpha / (decay_factor + decay.alpha)
    zero = lit(0.0)
    state = array(decay_factor, weight, zero, x, y, zero, zero, zero)
    return when(is_observed, state).otherwise(lit(_empty_state()))


def _empty_state() -> list[float]:
    return [1.0] + [0.0] * (len(_STATE_FIELDS) - 1)


def _statistic_from_state(state_col: str, statistic: str) -> Column:
    check_choice("statistic", statistic, ("mean", "var", "std", "cov", "corr"))

    def get_field(name: str) -> Column:
        return get(state_col, _STATE_FIELDS.index(name))

    if statistic == "mean":
        return when(get_field("weight") > 0, get_field("x"))
    if statistic == "corr":
        return pearson(get_field("xy"), get_field("xx"), get_field("yy"))
    moment = get_field("xy" if statistic == "cov" else "xx")
    unbiased = try_divide(moment * get_field("weight"), get_field("pairs"))
    return sqrt(unbiased) if statistic == "std" else unbiased


def _accumulate_states(blocks: Blocks, state_cols: list[str]) -> Blocks:
    """Replace each row's states with the cumulative states of its group up to that row."""
    if not blocks.has_cuts:
        return _scan_blocks(blocks, state_cols)

    keys = blocks.keys
    split_groups = blocks.cut_groups()
    block_states_df = (
        _scan_blocks(split_groups, state_cols)
        .rows.filter("_ends_block")
        .select(*keys, col(BLOCK_COLUMN).alias("_of_block"), *state_cols)
    )
    cumulative = _scan_blocks(
        Blocks.whole(block_states_df, keys, ["_of_block"]), state_cols
    )
    seeds_df = cumulative.rows.select(
        *keys,
        "_of_block",
        *[
            F.lag(name).over(cumulative.window()).alias(f"{name}_seed")
            for name in state_cols
        ],
    )
    seeded_blocks = blocks.with_block_values(
        seeds_df.withColumnRenamed("_of_block", BLOCK_COLUMN)
    )
    seed_cols = {
        f"{name}_seed": fill_null(f"{name}_seed", _empty_state()) for name in state_cols
    }
    return _scan_blocks(seeded_blocks.with_columns(seed_cols), state_cols)


def _scan_blocks(blocks: Blocks, state_cols: list[str]) -> Blocks:
    """Accumulate states within each block, starting from its ``<state>_seed`` if there is one."""
    seed_cols = [
        f"{name}_seed" for name in state_cols if f"{name}_seed" in blocks.rows.columns
    ]

    def accumulate(table: pa.Table, offsets: np.ndarray) -> pa.Table:
        for name in state_cols:
            state = _prefix_scan(_states_to_matrix(table[name]), offsets)
            if seed_cols:
                state = _merge(_states_to_matrix(table[f"{name}_seed"]), state)
            list_offsets = np.arange(
                0, state.size + 1, len(_STATE_FIELDS), dtype=np.int32
            )
            state_array = pa.ListArray.from_arrays(list_offsets, state.T.ravel())
            table = table.set_column(table.column_names.index(name), name, state_array)
        is_block_end = pa.array(np.append(offsets[1:] == 0, True))
        return table.drop_columns(seed_cols).append_column("_ends_block", is_block_end)

    schema = (
        blocks.rows.drop(*seed_cols).schema.toNullable().add("_ends_block", "boolean")
    )
    return blocks.with_rows(blocks.map_sorted(accumulate, schema))


def _states_to_matrix(states: pa.ChunkedArray) -> np.ndarray:
    return (
        states.combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(_STATE_FIELDS))
        .T.copy()
    )


def _prefix_scan(state: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Run an inclusive prefix scan within each block, doubling the stride at every step."""
    for bit in range(int(offsets.max()).bit_length()):
        indices = np.flatnonzero(offsets >= 1 << bit)
        state[:, indices] = _merge(state[:, indices - (1 << bit)], state[:, indices])
    return state


def _merge(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Merge the states of two adjacent ranges using the pairwise update of Chan et al. (1979)."""
    a = dict(zip(_STATE_FIELDS, earlier))
    b = dict(zip(_STATE_FIELDS, later))
    decayed_weight = a["weight"] * b["keep"]
    weight = decayed_weight + b["weight"]
    weight_ratio = np.divide(
        b["weight"], weight, out=np.zeros_like(weight), where=weight > 0
    )
    delta = {axis: b[axis] - a[axis] for axis in "xy"}
    merged = {
        "keep": a["keep"] * b["keep"],
        "weight": weight,
        "pairs": a["pairs"] * b["keep"] ** 2
        + b["pairs"]
        + 2 * decayed_weight * b["weight"],
        **{axis: a[axis] + delta[axis] * weight_ratio for axis in "xy"},
        **{
            i
            + j: a[i + j] * b["keep"]
            + b[i + j]
            + delta[i] * delta[j] * decayed_weight * weight_ratio
            for i, j in ("xx", "yy", "xy")
        },
    }
    return np.stack([merged[name] for name in _STATE_FIELDS])
