"""Exact covariance and Pearson, Spearman and Kendall correlations for groups of any size.

All statistics are derived from a frequency table of distinct ``(x, y)`` pairs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, when

from wearline.functions.missing import column_without_nan
from wearline.functions.moments import pearson, variance
from wearline.operators.blocks import Blocks, ScanFrame, count, total
from wearline.operators.skew import join_null_safe
from wearline.session import materialize


def correlate(
    df: DataFrame, keys: Sequence[str], x: str, y: str, min_pairs: int = 2
) -> DataFrame:
    """Compute ``pair_count``, ``covariance``, ``pearson``, ``spearman`` and ``kendall`` per group.

    Only rows with both values are used. The statistics are null below ``min_pairs``, and the
    correlations are also null if either column is constant. ``kendall`` is Kendall's tau-b.
    """
    is_complete = (
        column_without_nan(df, x).isNotNull() & column_without_nan(df, y).isNotNull()
    )
    counts_df = materialize(
        df.groupBy(
            *keys,
            when(is_complete, col(x)).cast("double").alias("x"),
            when(is_complete, col(y)).cast("double").alias("y"),
        ).agg(count_if(is_complete).cast("double").alias("n"))
    )
    counts_df = materialize(_with_marginals(counts_df, keys))

    def weighted_sum(term: str) -> Column:
        return expr(f"sum(n * ({term}))")

    def weighted_corr(a: str, b: str) -> Column:
        return pearson(
            weighted_sum(f"{a} * {b}"),
            weighted_sum(f"{a} * {a}"),
            weighted_sum(f"{b} * {b}"),
        )

    terms_df = counts_df.unionByName(
        _count_discordant_pairs(counts_df, keys), allowMissingColumns=True
    )
    sums_df = terms_df.groupBy(*keys).agg(
        expr("ifnull(sum(n), 0)").alias("n"),
        expr("ifnull(sum(discordant), 0)").alias("discordant"),
        expr("max(x.distinct) > 1 AND max(y.distinct) > 1").alias("varies"),
        weighted_sum("x.centred * y.centred").alias("products"),
        weighted_corr("x.centred", "y.centred").alias("pearson"),
        weighted_corr("x.centred_rank", "y.centred_rank").alias("spearman"),
        weighted_sum("x.others / 2").alias("x_untied"),
        weighted_sum("y.others / 2").alias("y_untied"),
        weighted_sum("(x.others - (y.n - n)) / 2").alias("untied"),
    )
    net_concordant = expr("untied - 2 * discordant")
    correlations = {
        "pearson": col("pearson"),
        "spearman": col("spearman"),
        "kendall": pearson(net_concordant, col("x_untied"), col("y_untied")),
    }
    has_min_pairs = col("n") >= min_pairs
    return sums_df.select(
        *keys,
        col("n").cast("bigint").alias("pair_count"),
        when(has_min_pairs, variance(col("products"), col("n"))).alias("covariance"),
        *[
            when(has_min_pairs & col("varies"), r).alias(name)
            for name, r in correlations.items()
        ],
    )


def _with_marginals(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace ``x`` and ``y`` with structs of per-group marginal counts, ranks and centred values."""
    marginals_df = materialize(
        counts_df.unpivot([*keys, "n"], ["x", "y"], "axis", "value")
        .groupBy(*keys, "axis", "value")
        .agg(F.sum("n").alias("n"))
    )
    ranked_blocks = Blocks.of(marginals_df, [*keys, "axis"], ["value"]).scan(
        {
            "through": total("n"),
            "place": count("value"),
            "size": total("n", ScanFrame.ALL),
            "places": count("value", ScanFrame.ALL),
            "amount": total(expr("n * value"), ScanFrame.ALL),
        }
    )
    marginal_stats = expr("""named_struct(
            'n', n,
            'others', size - n,
            'dense_rank', place - 1,
            'distinct', places,
            'centred', value - try_divide(amount, size),
            'centred_rank', through - (n + size) / 2)""")
    for axis in ("x", "y"):
        axis_df = ranked_blocks.rows.filter(col("axis") == axis).select(
            *keys, col("value").alias(axis), marginal_stats.alias("margin")
        )
        counts_df = join_null_safe(counts_df, axis_df, [*keys, axis], "inner")
        counts_df = counts_df.drop(axis).withColumnRenamed("margin", axis)
    return counts_df


def _count_discordant_pairs(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute partial counts of discordant pairs without enumerating the pairs.

    Two distinct ``y`` ranks share a binary prefix up to their first differing bit. For each bit and
    prefix, a scan in ``x`` order therefore only needs to count the rows with that bit set that
    precede each row with it unset.
    """
    bits_df = (
        counts_df.filter("n > 0 AND y.distinct > 1")
        .withColumn(
            "bit", expr("explode(sequence(0, length(bin(y.distinct - 1)) - 1))")
        )
        .selectExpr(
            *keys,
            "bit",
            "shiftright(y.dense_rank, bit + 1) AS leading_bits",
            "x.dense_rank AS x",
            "y.dense_rank AS y",
            "getbit(y.dense_rank, bit) AS is_high",
            "n",
        )
    )
    scanned_blocks = Blocks.of(
        bits_df, [*keys, "bit", "leading_bits"], ["x", "y"]
    ).scan({"highs": total(expr("n * is_high"))})
    return scanned_blocks.rows.selectExpr(
        *keys, "n * (1 - is_high) * highs AS discordant"
    )
