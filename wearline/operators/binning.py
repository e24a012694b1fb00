"""Numeric binning and histograms."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
)

from wearline.functions.missing import (
    ColumnOrName,
    as_column,
    finite,
    nan_to_null,
    fill_null,
)
from wearline.operators.quantiles import Quantile, quantiles


def bin_number(
    value: ColumnOrName,
    edges: Sequence[float],
    right: bool = True,
    include_outer: bool = False,
) -> Column:
    """Return the zero-based bin index for ascending edges, or null for values outside them.

    Bins include their upper edge if ``right``, else their lower one. ``include_outer`` also
    includes the outermost edge that would otherwise be open.
    """
    if any(low >= high for low, high in zip(edges, edges[1:])):
        raise ValueError("Bin edges must rise")
    if len(edges) < 2:
        return lit(None).cast("int")

    value = nan_to_null(value)
    above_min = value > edges[0] if right and not include_outer else value >= edges[0]
    below_max = value <= edges[-1] if right or include_outer else value < edges[-1]

    def binary_search(first: int, last: int) -> Column:
        if first == last:
            return lit(first)
        middle = (first + last + 1) // 2
        in_lower_half = value <= edges[middle] if right else value < edges[middle]
        return when(in_lower_half, binary_search(first, middle - 1)).otherwise(
            binary_search(middle, last)
        )

    return when(above_min & below_max, binary_search(0, len(edges) - 2))


def bin_label(bin_index: ColumnOrName, labels: Sequence) -> Column:
    """Return the label for a bin index."""
    return get(lit(list(labels)), as_column(bin_index))


def value_range(df: DataFrame, column: str) -> tuple[float, float] | None:
    """Return the minimum and maximum finite value, or ``None`` if there are no finite values.

    If the two are equal, the range is widened by 0.5 on each side.
    """
    value = finite(column).cast("double")
    low, high = df.agg(F.min(value), F.max(value)).first()
    if low is None:
        return None
    return (low, high) if low < high else (low - 0.5, high + 0.5)


def equal_width_bin(
    value: ColumnOrName,
    bounds: tuple[float, float] | None,
    bins: int,
    right: bool = True,
) -> Column:
    """Return the zero-based index among equal-width bins over ``bounds``, both ends inclusive."""
    if bounds is None:
        return lit(None).cast("int")
    low, high = bounds
    value = as_column(value)
    # Multiply before dividing so that rounding does not move a value off a bin edge.
    position = (value - low) * bins / (high - low)
    bin_index = ceil(position) - 1 if right else floor(position)
    clamped = greatest(least(bin_index, lit(bins - 1)), lit(0))
    return when(value.between(low, high), clamped).cast("int")


def bin_by_quantile(df: DataFrame, column: str, bins: int) -> DataFrame:
    """Add ``bin_no``, ``lower_edge`` and ``upper_edge`` for bins between exact quantiles.

    Edges are deduplicated, so equal values always share a bin.
    """
    quantile_specs = {f"edge_{i}": Quantile(i / bins) for i in range(bins + 1)}
    quantile_row = quantiles(
        df.select(finite(column).alias(column)), [], column, quantile_specs
    ).first()
    edges = sorted({quantile_row[name] for name in quantile_specs} - {None})
    binned = df.withColumn("bin_no", bin_number(column, edges, include_outer=True))
    edge_array = lit(edges).cast("array<double>")
    return binned.withColumns(
        {
            "lower_edge": get(edge_array, "bin_no"),
            "upper_edge": get(edge_array, col("bin_no") + 1),
        }
    )


def bin_counts(
    df: DataFrame, keys: Sequence[str], bins: Mapping[str, Sequence[float] | int]
) -> DataFrame:
    """Count each group's values per ``column`` and ``bin_no``, empty bins included, in one shuffle.

    A column's bins are given as edges, or as a number of equal-width bins over its full range.
    Bins include their upper edge, and the first also its lower one. Alongside ``row_count``,
    ``group_rows`` counts all rows of the group, binned or not, and ``share`` is their ratio.
    """

    def assign_bin(name: str, bin_spec: Sequence[float] | int) -> Column:
        if isinstance(bin_spec, int):
            num_bins = bin_spec
            bin_index = equal_width_bin(name, value_range(df, name), bin_spec)
        else:
            num_bins = len(bin_spec) - 1
            bin_index = bin_number(name, bin_spec, include_outer=True)
        fields = {
            "column": lit(name),
            "_bins": lit(num_bins),
            "_bin": fill_null(bin_index, -1),
        }
        return struct(*[value.alias(field) for field, value in fields.items()])

    row_count = fill_null(try_element_at("_counts", "bin_no"), 0)
    return (
        df.select(*keys, inline(array(*[assign_bin(*entry) for entry in bins.items()])))
        .groupBy(*keys, "column", "_bins", "_bin")
        .agg(count("*").alias("_rows"))
        .groupBy(*keys, "column", "_bins")
        .agg(
            map_from_entries(collect_list(struct("_bin", "_rows"))).alias("_counts"),
            F.sum("_rows").alias("group_rows"),
        )
        .withColumn("bin_no", explode(sequence(lit(0), col("_bins") - 1)))
        .withColumns({"row_count": row_count, "share": row_count / col("group_rows")})
        .select(*keys, "column", "bin_no", "row_count", "group_rows", "share")
    )


def histogram(
    df: DataFrame,
    column: str,
    bins: int = 10,
    bounds: tuple[float, float] | None = None,
    weight: ColumnOrName | None = None,
) -> DataFrame:
    """Return one row per equal-width bin, even if empty; no rows if no value is within ``bounds``.

    Bins include their lower edge. The columns are ``bin_no``, ``lower_edge``, ``upper_edge``,
    ``row_count``, ``weight_sum`` and ``density``, the fraction of rows per unit of width.
    """
    value = finite(column).cast("double")
    in_range_df = df.filter(value.between(*bounds) if bounds else value.isNotNull())
    low, high, total = in_range_df.agg(F.min(value), F.max(value), count(value)).first()
    if bounds or not total:
        low, high = bounds or (0.0, 1.0)
    elif low == high:
        low, high = low - 0.5, high + 0.5

    binned = in_range_df.select(
        equal_width_bin(column, (low, high), bins, right=False).alias("bin_no"),
        lit(1).alias("rows"),
        (lit(1) if weight is None else as_column(weight))
        .cast("double")
        .alias("weight"),
    )
    empty_bins = df.sparkSession.range(
        bins if total else 0, numPartitions=1
    ).selectExpr("int(id)", "0", "0d")
    bin_index = col("bin_no")
    return (
        binned.union(empty_bins)
        .groupBy("bin_no")
        .agg(
            (low + bin_index * (high - low) / bins).alias("lower_edge"),
            (low + (bin_index + 1) * (high - low) / bins).alias("upper_edge"),
            F.sum("rows").alias("row_count"),
            F.sum("weight").alias("weight_sum"),
            try_divide(F.sum("rows"), lit(total * (high - low) / bins)).alias(
                "density"
            ),
        )
    )


def joint_histogram(
    df: DataFrame,
    edges: Mapping[str, Sequence[float]],
    weight: ColumnOrName | None = None,
) -> DataFrame:
    """Count rows per non-empty cell of a grid with the given edges for each column.

    Returns ``<column>_bin`` per column, ``row_count`` and ``weight_sum``. Bins include their lower
    edge, and the last bin of each column also includes its upper edge.
    """
    bins = {
        f"{column}_bin": bin_number(
            column, column_edges, right=False, include_outer=True
        )
        for column, column_edges in edges.items()
    }
    weights = (lit(1) if weight is None else as_column(weight)).cast("double")
    return (
        df.withColumns(bins)
        .dropna(subset=list(bins))
        .groupBy(*bins)
        .agg(count("*").alias("row_count"), F.sum(weights).alias("weight_sum"))
    )
