"""Field profiling for schemaless JSON documents."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    ifnull,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from wearline.functions.json_leaves import leaf_kinds
from wearline.session import materialize


class FieldProfile(NamedTuple):
    """Per-field statistics and the number of rows without a complete JSON object."""

    fields: DataFrame
    unused_rows: int


def profile_fields(df: DataFrame, id_column: str, json_column: str) -> FieldProfile:
    """Count rows per dotted ``field_path`` and value type (``kind``), at any nesting depth.

    Arrays are treated as leaves. So are type wrappers, objects whose only key starts with ``$``;
    that key is reported as the type. Returns ``row_count``, ``row_share`` (fraction of valid rows),
    ``first_row_id`` (minimum ID) and ``mixed`` (whether the path has multiple non-null types).
    The documents are read once, and only counts are shuffled or stored.
    """
    parsed_df = df.select(
        col(id_column).alias("row_id"), leaf_kinds(json_column).alias("leaves")
    )
    # Add a sentinel leaf with a null path to each row to get row totals in the same aggregation.
    parse_status = when(isnull("leaves"), "unused").otherwise("used")
    sentinel = struct(
        lit(None).cast("string").alias("path"), parse_status.alias("kind")
    )
    leaves = concat(ifnull("leaves", array()), array(sentinel))
    counts_df = materialize(
        parsed_df.select("row_id", inline(leaves))
        .groupBy(col("path").alias("field_path"), "kind")
        .agg(count("*").alias("row_count"), F.min("row_id").alias("first_row_id"))
    )
    row_counts = dict(
        counts_df.filter("field_path IS NULL").select("kind", "row_count").collect()
    )
    type_count = count_if(col("kind") != "null").over(Window.partitionBy("field_path"))
    fields_df = counts_df.filter("field_path IS NOT NULL").select(
        "field_path",
        "kind",
        "row_count",
        (col("row_count") / row_counts.get("used", 1)).alias("row_share"),
        "first_row_id",
        (type_count > 1).alias("mixed"),
    )
    return FieldProfile(fields_df, row_counts.get("unused", 0))
