"""Row numbering, ranking and row selection by sort position."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, row_number, struct, when

from wearline.errors import check_choice
from wearline.functions.missing import column_without_nan
from wearline.operators.blocks import Blocks, ScanFrame, count, greatest, least, total
from wearline.operators.sort_keys import (
    SortOrder,
    SortKey,
    reverse_order,
    to_sort_columns,
    to_sort_keys,
    to_sortable_struct,
)

# SQL for each ranking method, using the 1-based positions computed by ``_with_rank_expressions``.
_RUN_LAST_SQL = "ifnull(_next_run - 1, _group_size)"
_RANK_EXPRESSIONS = {
    "first": "_place",
    "min": "_run_first",
    "max": _RUN_LAST_SQL,
    "average": f"(_run_first + {_RUN_LAST_SQL}) / 2",
    "dense": "_run_no",
}
_RANK_EXPRESSIONS |= {
    f"{method}_pct": f"({sql}) / {'_ranked_runs' if method == 'dense' else '_ranked_rows'}"
    for method, sql in _RANK_EXPRESSIONS.items()
}


def number_rows(
    df: DataFrame, keys: Sequence[str], order: SortOrder, name: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers per group, or across the whole table if ``keys`` is empty."""
    numbered = Blocks.of(df, keys, order).scan({"_place": count()})
    return numbered.result(df, {name: col("_place") + (start - 1)})


def rank(
    df: DataFrame,
    keys: Sequence[str],
    by: str | SortKey,
    tie_break: SortOrder,
    methods: Mapping[str, str],
    rank_missing: bool = False,
) -> DataFrame:
    """Rank the rows within each group by one column.

    Args:
        tie_break: sort order for tied rows. Also lets a very large tie be split across tasks.
        methods: maps each output column to ``first``, ``min``, ``max``, ``average`` or ``dense``.
            Add the suffix ``_pct`` to get the rank as a fraction of the highest possible rank.
        rank_missing: rank missing values where ``by`` sorts them, instead of returning null.
    """
    for method in methods.values():
        check_choice("rule", method, _RANK_EXPRESSIONS)
    [by] = to_sort_keys([by])
    sort_key = SortKey("_value", by.descending, by.nulls_first and rank_missing)
    prepared_df = df.withColumn("_value", column_without_nan(df, by.name)).withColumn(
        "_ranked", lit(rank_missing) | isnotnull("_value")
    )
    ranks = {
        name: f"IF(_ranked, {_RANK_EXPRESSIONS[method]}, NULL)"
        for name, method in methods.items()
    }
    return _with_rank_expressions(prepared_df, keys, sort_key, tie_break, ranks)


def number_groups(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Add 0-based group numbers and per-group row numbers, both ascending and descending.

    Adds ``group_no``, ``group_no_desc``, ``row_no`` and ``row_no_desc``. Null keys sort first.
    """
    prepared_df = df.withColumns({"_value": struct(*keys), "_ranked": lit(True)})
    expressions = {
        "group_no": "_run_no - 1",
        "group_no_desc": "_ranked_runs - _run_no",
        "row_no": "_place - _run_first",
        "row_no_desc": f"{_RUN_LAST_SQL} - _place",
    }
    return _with_rank_expressions(
        prepared_df, [], SortKey("_value"), order, expressions
    )


def _with_rank_expressions(
    df: DataFrame,
    keys: Sequence[str],
    by: SortKey,
    tie_break: SortOrder,
    expressions: Mapping[str, str],
) -> DataFrame:
    """Add columns from SQL expressions over each row's position and its run of tied values."""
    value = to_sortable_struct([by.reversed() if by.descending else by])
    previous = (least if by.descending else greatest)(value, ScanFrame.BEFORE)
    numbered = Blocks.of(df, keys, [by, *tie_break]).scan(
        {"_place": count(), "_prior": previous}
    )

    run_start = when(~value.eqNullSafe(col("_prior")), col("_place"))
    is_ranked = col("_ranked")
    scans = {
        "_run_first": greatest(run_start),
        "_run_no": count(run_start),
        "_group_size": count(reach=ScanFrame.ALL),
        "_ranked_rows": total(is_ranked.cast("int"), ScanFrame.ALL),
        "_ranked_runs": count(when(is_ranked, run_start), ScanFrame.ALL),
        "_next_run": least(run_start, ScanFrame.AFTER),
    }
    if required_scans := {
        name: scans[name] for name in scans if name in " ".join(expressions.values())
    }:
        numbered = numbered.scan(required_scans)
    outputs = {name: expr(sql) for name, sql in expressions.items()}
    return numbered.result(df.drop("_value", "_ranked"), outputs)


def head(
    df: DataFrame, keys: Sequence[str], order: SortOrder, n: int, name: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based row number in ``name``."""
    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        numbered_df = number_rows(df, keys, order, name)
    else:
        # Up to this threshold, Spark limits each group to n rows per task before the shuffle.
        window = Window.partitionBy(*keys).orderBy(*to_sort_columns(order))
        numbered_df = df.withColumn(name, row_number().over(window))
    return numbered_df.filter(col(name) <= n).withColumn(name, col(name).cast("int"))


def tail(
    df: DataFrame, keys: Sequence[str], order: SortOrder, n: int, name: str
) -> DataFrame:
    """Return the last ``n`` rows of each group, with their row number from the end in ``name``."""
    return head(df, keys, reverse_order(order), n, name)


def nth(df: DataFrame, keys: Sequence[str], order: SortOrder, n: int) -> DataFrame:
    """Return the row at index ``n`` of each group, if any: 0 is the first row, -1 the last."""
    take_rows, position = (head, n + 1) if n >= 0 else (tail, -n)
    return (
        take_rows(df, keys, order, position, "_place")
        .filter(col("_place") == position)
        .drop("_place")
    )


def top_k(
    df: DataFrame, by: str | SortKey, k: int, tie_break: SortOrder, keep: str = "first"
) -> DataFrame:
    """Return the first ``k`` rows sorted by one column, excluding rows where it is missing.

    ``keep`` controls ties: prefer the ``first`` or ``last`` rows in ``tie_break`` order, or keep
    ``all`` rows tied with the k-th.
    """
    check_choice("keep", keep, ("first", "last", "all"))
    [by] = to_sort_keys([by])
    valid_df = df.filter(column_without_nan(df, by.name).isNotNull())
    if keep != "all":
        tie_order = tie_break if keep == "first" else reverse_order(tie_break)
        return valid_df.orderBy(*to_sort_columns([by, *tie_order])).limit(k)

    top_df = valid_df.select(by.name).orderBy(by.column()).limit(k)
    kth_value = top_df.agg((F.min if by.descending else F.max)(by.name)).scalar()
    return valid_df.filter(
        col(by.name) >= kth_value if by.descending else col(by.name) <= kth_value
    )
