"""Exact cumulative quantiles per group.

When a group is split into blocks, no fixed-size summary of the preceding blocks gives exact
results. However, adding ``m`` values shifts a quantile by at most ``m`` ranks, so a block only
needs the preceding values near the quantile. Values are bucketed into bands. Each block receives
the bands near the quantile in full, and every other band as a single representative value that
carries the band's total weight.

A row with ``_sign`` -1 retracts a preceding value; the same bound on the rank shift applies.
"""

from collections.abc import Mapping
from dataclasses import replace
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    ifnull,
    isnull,
    lead,
    lit,
    struct,
)
from pyspark.sql.types import StructType

from wearline.operators.blocks import BLOCK_COLUMN, Blocks
from wearline.operators.quantiles import Quantile
from wearline.operators.skew import join_null_safe
from wearline.session import materialize

EARLIER_COLUMN = "_earlier"


def with_earlier_values(blocks: Blocks, quantiles: Mapping[str, Quantile]) -> Blocks:
    """Prepend rows to each block that summarize preceding blocks' ``_value`` in ``EARLIER_COLUMN``.

    Their other data columns are null, so value scans can run over the result in the same shuffle.
    """
    df = blocks.rows.withColumn(
        EARLIER_COLUMN, lit(None).cast("struct<value: double, weight: long>")
    )
    if not blocks.has_cuts:
        return blocks.with_rows(df)

    earlier_df = _summarize_earlier_values(
        blocks, [quantile.q for quantile in quantiles.values()]
    )
    weighted_value_sql = (
        f"struct(_value AS value, _weight AS weight) AS {EARLIER_COLUMN}"
    )
    summary_df = materialize(
        earlier_df.selectExpr(*blocks.keys, BLOCK_COLUMN, weighted_value_sql)
    )
    df = df.unionByName(summary_df, allowMissingColumns=True)
    return replace(blocks, rows=df, order=[EARLIER_COLUMN, *blocks.order])


def with_running_quantiles(blocks: Blocks, quantiles: Mapping[str, Quantile]) -> Blocks:
    """Add running quantiles to the output of ``with_earlier_values`` and drop its summary rows."""
    weighted_blocks = blocks.with_columns(
        {
            "_value": expr(f"coalesce({EARLIER_COLUMN}.value, _value, 0)"),
            "_weight": expr(f"ifnull({EARLIER_COLUMN}.weight, nvl2(_value, _sign, 0))"),
        }
    )
    ratios = [quantile.ratio for quantile in quantiles.values()]
    bound_fields = [
        f"_{side}_{name} double"
        for side in ("lower", "following")
        for name in quantiles
    ]
    added_schema = StructType.fromDDL(", ".join(["_seen bigint", *bound_fields]))
    schema = StructType(
        weighted_blocks.rows.schema.toNullable().fields + added_schema.fields
    )

    def append_bounds(table: pa.Table, offsets: np.ndarray) -> pa.Table:
        values = table["_value"].to_numpy()
        weights = table["_weight"].to_numpy()
        running_weight, bounds = _find_bracketing_values(
            values, weights, offsets, ratios
        )
        bound_arrays = [pa.array(bound, mask=running_weight == 0) for bound in bounds]
        return pa.table([*table.columns, running_weight, *bound_arrays], schema.names)

    bounds_df = weighted_blocks.map_sorted(append_bounds, schema).filter(
        isnull(EARLIER_COLUMN)
    )
    return blocks.with_rows(bounds_df).with_columns(
        {
            name: q.between(
                col(f"_lower_{name}"), col(f"_following_{name}"), col("_seen")
            )
            for name, q in quantiles.items()
        }
    )


def _find_bracketing_values(
    values: np.ndarray, weights: np.ndarray, offsets: np.ndarray, ratios: list[Fraction]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's cumulative weight and the values at and just after each quantile's rank."""
    stop = np.arange(1, len(values) + 1)
    start = stop - 1 - offsets
    prefix_weights = _prefix_sums(weights)
    running_weight = prefix_weights[stop] - prefix_weights[start]
    lower_ranks = np.stack(
        [
            (running_weight - 1) * ratio.numerator // ratio.denominator
            for ratio in ratios
        ]
    )
    ranks = np.concatenate([lower_ranks, lower_ranks + 1]).clip(
        0, np.maximum(running_weight - 1, 0)
    )
    return running_weight, _range_kth_smallest(values, weights, start, stop, ranks)


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(values)])


def _range_kth_smallest(
    values: np.ndarray,
    weights: np.ndarray,
    start: np.ndarray,
    stop: np.ndarray,
    k: np.ndarray,
) -> np.ndarray:
    """Return the ``k``-th smallest value (0-based) of each weighted slice ``values[start:stop]``.

    All slices traverse a wavelet matrix in one vectorized pass, resolving one bit of each
    result's rank per level.
    """
    distinct_values, ranks = np.unique(values, return_inverse=True)
    result_ranks = np.zeros_like(k)
    for bit in reversed(range((len(distinct_values) - 1).bit_length())):
        is_low = (ranks >> bit) & 1 == 0
        low_counts, low_weights = _prefix_sums(is_low), _prefix_sums(weights * is_low)
        weight_below = low_weights[stop] - low_weights[start]
        in_high_half = k >= weight_below
        k = k - weight_below * in_high_half
        result_ranks = 2 * result_ranks + in_high_half
        start, stop = (
            np.where(in_high_half, low_counts[-1] + i - low_counts[i], low_counts[i])
            for i in (start, stop)
        )
        ranks, weights = (
            np.concatenate([a[is_low], a[~is_low]]) for a in (ranks, weights)
        )
    return distinct_values[np.minimum(result_ranks, len(distinct_values) - 1)]


def _summarize_earlier_values(blocks: Blocks, fractions: list[float]) -> DataFrame:
    """For each block of a split group, return weighted values summarizing all preceding blocks."""
    keys = list(blocks.keys)
    values_df = blocks.cut_groups().rows.select(
        *keys, col(BLOCK_COLUMN).alias("_from"), "_value", "_sign"
    )
    value_counts_df = materialize(
        Blocks.of(values_df, keys, ["_value"])
        .rows.groupBy(*keys, "_from", col(BLOCK_COLUMN).alias("_band"), "_value")
        .agg(
            expr("sum(nvl2(_value, _sign, 0)) AS _weight"),
            count("_value").alias("_size"),
        )
    )
    bands_df = materialize(_summarize_earlier_bands(blocks, value_counts_df, fractions))

    # Add the source block to the join key to avoid skew, since every block needs the middle band.
    required_bands_df = bands_df.filter("_is_near").select(
        *keys,
        BLOCK_COLUMN,
        "_band",
        expr(f"explode(sequence(_first, {BLOCK_COLUMN} - 1)) AS _from"),
    )
    near_values_df = (
        join_null_safe(
            value_counts_df, required_bands_df, [*keys, "_from", "_band"], "inner"
        )
        .groupBy(*keys, BLOCK_COLUMN, "_value")
        .agg(F.sum("_weight").alias("_weight"))
    )
    return near_values_df.unionByName(
        bands_df.filter("NOT _is_near").select(*near_values_df.columns)
    )


def _summarize_earlier_bands(
    blocks: Blocks, value_counts_df: DataFrame, fractions: list[float]
) -> DataFrame:
    """Summarize the preceding blocks' values per block and band.

    Each row has their total weight, a representative value and whether the band is near a quantile.
    """
    keys = list(blocks.keys)
    band_totals_df = value_counts_df.groupBy(*keys, "_from", "_band").agg(
        *[F.sum(name).alias(name) for name in ("_weight", "_size")],
        F.min("_value").alias("_value"),
    )
    # Safe to broadcast: one row per block and one per split group, both bounded by MAX_BLOCKS.
    block_sizes_df = band_totals_df.groupBy(
        *keys, col("_from").alias(BLOCK_COLUMN)
    ).agg(F.sum("_size").alias("_size"))
    block_ranges_df = block_sizes_df.groupBy(struct(*keys).alias("_group")).agg(
        F.min(BLOCK_COLUMN).alias("_first"), F.max(BLOCK_COLUMN).alias("_last")
    )

    band_window = Window.partitionBy(*keys, "_band").orderBy("_from")
    forward_filled_df = (
        band_totals_df.drop("_size")
        .withColumn("_group", struct(*keys))
        .join(broadcast(block_ranges_df), "_group")
        .withColumns(
            {
                "_weight": F.sum("_weight").over(band_window),
                "_value": F.min("_value").over(band_window),
                "_last": ifnull(lead("_from").over(band_window), "_last"),
            }
        )
        .filter("_weight > 0 AND _from < _last")
        .withColumn(BLOCK_COLUMN, expr("explode(sequence(_from + 1, _last))"))
    )

    block_window = Window.partitionBy(*keys, BLOCK_COLUMN)
    ranked_bands_df = join_null_safe(
        forward_filled_df, broadcast(block_sizes_df), [*keys, BLOCK_COLUMN], "inner"
    ).withColumns(
        {
            "_through": F.sum("_weight").over(block_window.orderBy("_band")),
            "_count": F.sum("_weight").over(block_window),
        }
    )
    is_near_sql = " OR ".join(
        f"_count * {q}D BETWEEN _through - _weight - _size - 2 AND _through + _size + 2"
        for q in fractions
    )
    return ranked_bands_df.select(
        *keys,
        BLOCK_COLUMN,
        "_band",
        "_first",
        "_value",
        "_weight",
        expr(is_near_sql).alias("_is_near"),
    )
