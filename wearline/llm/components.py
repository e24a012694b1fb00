"""Distributed connected components for graphs of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, greatest, ifnull, isnotnull, least, when

from wearline.llm.tables import checkpoint_table
from wearline.operators.skew import join_null_safe, lookup_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    Roots are omitted from the output. Edges point from the larger node to the smaller. In each
    iteration, a node keeps only the edge to its smallest neighbour and reattaches its other
    neighbours to that one, and every edge advances by one hop (pointer jumping). The edge count
    never grows, path lengths halve, and no task collects a node's adjacency list (based on Liu and
    Tarjan, 2019).
    """
    endpoints = [
        greatest(*edges.columns).alias("node"),
        least(*edges.columns).alias("root"),
    ]
    edges = checkpoint_table(edges.select(*endpoints).filter("node != root").distinct())
    while True:
        parents = edges.groupBy("node").agg(F.min("root"))
        with_next_hop = lookup_join(edges, parents.toDF("root", "ahead"), ["root"])
        joined = join_null_safe(
            with_next_hop, parents.toDF("node", "smallest"), ["node"], "inner"
        )

        is_parent_edge = col("root") == col("smallest")
        src = when(is_parent_edge, col("node")).otherwise(col("smallest"))
        dst = ifnull("ahead", "root")
        updated_edges = checkpoint_table(
            joined.filter(src != dst)
            .groupBy(greatest(src, dst).alias("node"), least(src, dst).alias("root"))
            .agg(bool_or(~is_parent_edge | isnotnull("ahead")).alias("changed"))
        )
        edges = updated_edges.drop("changed")
        if updated_edges.filter("changed").isEmpty():
            return edges
