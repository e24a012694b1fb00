"""Pivot tables and cross-tabulations with margins."""

import json
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    from_json,
    grouping,
    inline,
    isnull,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
)
from pyspark.sql.types import ArrayType

from wearline.functions.missing import ColumnOrName, fill_null, column_without_nan
from wearline.operators.categories import MAX_LEVELS, find_levels
from wearline.operators.skew import row_hash
from wearline.session import materialize

ALL = "All"


def pivot_table(
    df: DataFrame,
    index: str,
    column: str,
    values: Sequence[str],
    aggregate: Callable[..., Column] = avg,
    levels: Sequence | None = None,
    margin: str | None = None,
    fill: float | None = None,
    max_levels: int = MAX_LEVELS,
) -> DataFrame:
    """Pivot to one row per ``index`` and one column per level of ``column`` in one aggregation.

    Args:
        aggregate: aggregates the ``values`` columns, which are null for rows outside the cell.
        levels: pivot values, inferred from the data by default. Rows of other levels are dropped.
        margin: name of a totals column across all levels. Also adds an ``All`` row, flagged by
            ``is_total``. Margins aggregate the input rows, not the cells.
        fill: replacement value for null cells.
        max_levels: limit on inferred levels, to guard against an unexpectedly wide result.
    """
    levels = find_levels(df, column, max_levels) if levels is None else list(levels)
    filtered_df = df.dropna(subset=index).filter(col(column).isin(levels))

    def aggregate_cell(condition: Column) -> Column:
        return fill_null(
            aggregate(
                *[when(condition, column_without_nan(df, name)) for name in values]
            ),
            fill,
        )

    cell_exprs = [
        aggregate_cell(col(column) == level).alias(str(level)) for level in levels
    ]
    if margin is None:
        return filtered_df.groupBy(index).agg(*cell_exprs)

    rollup_df = filtered_df.rollup(index).agg(
        (grouping(index) == 1).alias("is_total"),
        *cell_exprs,
        aggregate_cell(lit(True)).alias(margin)
    )
    return rollup_df.withColumn(index, fill_null(col(index).cast("string"), ALL))


def crosstab(
    df: DataFrame,
    row: str,
    column: str,
    weight: ColumnOrName | None = None,
    max_levels: int = MAX_LEVELS,
) -> DataFrame:
    """Cross-tabulate two string columns in long format, including empty cells and margins.

    ``cell_kind`` is ``cell``, ``row_total``, ``column_total`` or ``total``. ``row_count`` is also
    normalized as ``row_share``, ``column_share`` and ``total_share``.
    """
    count_expr = count("*") if weight is None else F.sum(weight)
    # Drop null keys first so that a null in the cube always identifies a margin.
    cube_df = materialize(
        df.dropna(subset=[row, column]).cube(row, column).agg(count_expr.alias("_n"))
    )
    row_totals_df = cube_df.filter(isnull(column)).select(
        row, col("_n").alias("_of_row")
    )
    column_totals_df = cube_df.filter(isnull(row)).select(
        column, col("_n").alias("_of_column")
    )
    column_count, grand_total = column_totals_df.agg(
        count("*"), F.max("_of_column")
    ).first()
    grid_df = _build_cell_grid(
        row_totals_df, column_totals_df, column_count, max_levels
    )

    cell_count = fill_null(F.max("_n"), 0)
    cells_df = (
        grid_df.unionByName(cube_df, allowMissingColumns=True)
        .groupBy(row, column)
        .agg(
            cell_count.alias("row_count"),
            try_divide(cell_count, F.max("_of_row")).alias("row_share"),
            try_divide(cell_count, F.max("_of_column")).alias("column_share"),
            try_divide(cell_count, lit(grand_total)).alias("total_share"),
        )
    )
    cell_kind = (
        when(isnull(row) & isnull(column), "total")
        .when(isnull(row), "column_total")
        .when(isnull(column), "row_total")
        .otherwise("cell")
    )
    return cells_df.select(cell_kind.alias("cell_kind"), "*").fillna(
        ALL, subset=[row, column]
    )


def _build_cell_grid(
    row_totals_df: DataFrame,
    column_totals_df: DataFrame,
    column_count: int,
    max_levels: int,
) -> DataFrame:
    """Cross join row and column totals via an array literal, or by hash bucket for wide grids."""
    if column_count <= max_levels:
        columns_json = json.dumps(
            [entry.asDict() for entry in column_totals_df.collect()]
        )
        return row_totals_df.select(
            "*",
            inline(from_json(lit(columns_json), ArrayType(column_totals_df.schema))),
        )
    bucket_count = math.ceil(column_count / max_levels)
    return (
        row_totals_df.withColumn(
            "_strip", explode(sequence(lit(0), lit(bucket_count - 1)))
        )
        .join(
            column_totals_df.withColumn(
                "_strip", pmod(row_hash(column_totals_df), bucket_count)
            ),
            "_strip",
        )
        .drop("_strip")
    )
