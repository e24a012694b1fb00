"""Detect cliques of near-duplicates without pairwise comparisons.

Take any shingle set C as a *centre*. Suppose one set is missing a of its shingles and has x extra,
and another is missing b and has y extra. Their intersection is at least |C| - a - b and their union
at most |C| + x + y, so they meet a Jaccard threshold t if (a + t x) + (b + t y) <= (1 - t) |C|.
Sets that cost at most half of that budget form a *clique*, whose link count follows from its size.

The bound holds for any centre; a better one only makes the clique larger. The tokens present in a
majority of a group's members work well, since for near-duplicates they represent the source text.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline

from wearline.llm.tables import checkpoint_table
from wearline.operators.skew import lookup_join


def find_cliques(classes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``class_id``, ``copies`` and ``clique`` for classes near their group's centre.

    Expects one row per class, with ``tokens``, ``weights``, ``n_shingles``, a single ``group`` and
    its ``group_size``. A centre has fewer than twice the tokens of an average member, regardless
    of group size. Classes too far from the centre, or whose group has no centre, are omitted.
    """
    class_cols = ["class_id", "copies", "n_shingles", "group"]
    tokens = checkpoint_table(
        classes.select(*class_cols, "group_size", "tokens", "weights")
    ).select(
        *class_cols,
        "group_size",
        inline(arrays_zip("tokens", "weights")).alias("token", "weight")
    )
    centres = (
        tokens.groupBy("group", "group_size", "token", "weight")
        .count()
        .filter("2 * count > group_size")
        .select(
            "group",
            "token",
            F.sum("weight").over(Window.partitionBy("group")).alias("centre"),
        )
    )
    n_missing = col("centre") - col("overlap")
    n_extra = col("n_shingles") - col("overlap")
    cost = n_missing * threshold.denominator + n_extra * threshold.numerator
    budget = col("centre") * (threshold.denominator - threshold.numerator)
    return (
        lookup_join(tokens, centres, ["group", "token"], "inner")
        .groupBy(*class_cols, "centre")
        .agg(F.sum("weight").alias("overlap"))
        .filter(2 * cost <= budget)
        .select("class_id", "copies", col("group").alias("clique"))
    )


def clique_links(cliques: DataFrame) -> DataFrame:
    """Return ``n_links`` to the rest of the clique and the clique's ``root`` per ``class_id``."""
    clique_stats = cliques.groupBy("clique").agg(
        F.sum("copies").alias("documents"), F.min("class_id").alias("root")
    )
    return lookup_join(cliques, clique_stats, ["clique"], "inner").select(
        "class_id", (col("documents") - col("copies")).alias("n_links"), "root"
    )
