"""Set operations and deduplication. All comparisons are null-safe."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from wearline.errors import check_choice
from wearline.operators.blocks import Blocks, ScanFrame, count
from wearline.operators.filters import matching_condition_names, build_membership_flags
from wearline.operators.ranking import nth
from wearline.operators.sort_keys import SortOrder

SET_OPERATIONS = {
    "union": "in_left OR in_right",
    "intersection": "in_left AND in_right",
    "difference": "in_left AND NOT in_right",
    "symmetric": "in_left != in_right",
}


def set_operations(
    left: DataFrame, right: DataFrame, operations: Sequence[str] = tuple(SET_OPERATIONS)
) -> DataFrame:
    """Return the distinct rows of each set operation, labeled by an ``operation`` column.

    All operations share one shuffle of the two tables.
    """
    for operation in operations:
        check_choice("operation", operation, SET_OPERATIONS)
    membership_df = build_membership_flags(
        {"in_left": left, "in_right": right}, left.columns
    )
    matching_operations = matching_condition_names(
        {name: expr(SET_OPERATIONS[name]) for name in operations}
    )
    return membership_df.select(
        explode(matching_operations).alias("operation"), *left.columns
    )


def mark_duplicates(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Add the row count per key as ``copies``, and flag the rows each deduplication rule keeps.

    The flags are ``keep_first``, ``keep_last`` and ``keep_none``.
    """
    numbered_blocks = Blocks.of(df, keys, order).scan(
        {"_place": count(), "_size": count(reach=ScanFrame.ALL)}
    )
    return numbered_blocks.result(
        df,
        {
            "copies": "_size",
            "keep_first": expr("_place = 1"),
            "keep_last": expr("_place = _size"),
            "keep_none": expr("_size = 1"),
        },
    )


def drop_duplicates(
    df: DataFrame, keys: Sequence[str], order: SortOrder, keep: str = "first"
) -> DataFrame:
    """Deduplicate by key, keeping the ``first`` or ``last`` duplicate in ``order``, or ``none``."""
    check_choice("keep", keep, ("first", "last", "none"))
    if keep == "none":
        return mark_duplicates(df, keys, order).filter("keep_none").select(*df.columns)
    return nth(df, keys, order, 0 if keep == "first" else -1)
