"""Survival curves for right-censored lifetimes (Kaplan and Meier, 1958)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from wearline.functions.missing import column_without_nan
from wearline.operators.blocks import Blocks, ScanFrame, least, product, total
from wearline.session import materialize


def estimate_survival_curves(
    df: DataFrame, keys: Sequence[str], duration: str, has_failed: str
) -> DataFrame:
    """Return ``at_risk``, ``failed``, ``censored`` and ``survival`` per group and ``duration``.

    Each input row is a unit that either failed or was censored at its duration. ``at_risk`` counts
    the units with at least that duration, and ``survival`` estimates the fraction surviving beyond
    it. Rows with a missing duration are dropped. Large groups are processed in blocks.
    """
    failure_count = count_if(has_failed)
    event_counts_df = materialize(
        df.filter(column_without_nan(df, duration).isNotNull())
        .groupBy(*keys, duration)
        .agg(
            failure_count.alias("failed"),
            (count("*") - failure_count).alias("censored"),
        )
    )
    exit_count = col("failed") + col("censored")
    curves = (
        Blocks.of(event_counts_df, keys, [duration])
        .scan({"_ended": total(exit_count), "_units": total(exit_count, ScanFrame.ALL)})
        .with_columns({"at_risk": col("_units") - col("_ended") + exit_count})
        .scan({"_share": product(1 - col("failed") / col("at_risk"))})
        # Blocks change the multiplication order, so rounding could make the curve increase.
        # A running minimum keeps it monotonic.
        .scan({"survival": least("_share")})
    )
    return curves.rows.select(
        *keys, duration, "at_risk", "failed", "censored", "survival"
    )
