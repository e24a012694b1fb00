"""Hot key detection and skew-tolerant joins.

A key is *hot* if it has more rows than an average shuffle partition, or more than a million rows.
Hot keys are detected from a bounded sample, so everything derived from it is bounded too.
Sampling only affects partitioning, never the result.
"""

import math
from collections import Counter
from collections.abc import Sequence
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    explode,
    expr,
    from_json,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    IntegralType,
    StringType,
    StructType,
    VariantType,
)

from wearline.errors import check_choice
from wearline.operators.sort_keys import SortOrder, to_sortable_struct

# Session config that overrides the rows per block; the default depends on the shuffle partitions.
BLOCK_ROWS_SETTING = "spark.wearline.blockRows"

# Maximum blocks per table. This bounds all data that is collected or broadcast.
MAX_BLOCKS = 100_000
BLOCKS_PER_PARTITION = 4
SAMPLES_PER_BLOCK = 32

# Cap on the default block size. This bounds how much a Python stage holds in memory at once.
MAX_BLOCK_ROWS = 250_000

# Target rows per task when sorting a large table, even if the session has few shuffle partitions.
TASK_ROWS = 250_000

SALT = "_salt"
IS_COPY = "_is_copy"

_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class SplitPoints(NamedTuple):
    """Block boundaries as sorted, JSON-encoded ``position`` structs, and a hot key predicate."""

    places: list[str]
    is_hot: Column


def key_hash(keys: Sequence[str]) -> Column:
    """Hash the key columns to a bigint. Colliding keys are simply treated as equally hot."""
    return xxhash64(*keys) if keys else lit(0).cast("bigint")


def row_hash(df: DataFrame) -> Column:
    """Hash rows to distribute them evenly. Unlike a random value, this is stable on task retry."""
    hashable_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
    ]
    return key_hash([f"`{name}`" for name in hashable_columns])


def position(df: DataFrame, keys: Sequence[str], order: SortOrder) -> Column:
    """Build a struct that sorts rows by key hash and then by ``order``."""
    return struct(
        key_hash(keys).alias("hash"),
        to_sortable_struct(order, df.schema).alias("order"),
    )


def struct_array_literal(entries: Sequence[str], entry_type: StructType) -> Column:
    """Build an array of structs from any number of JSON objects as a single query plan literal."""
    return from_json(
        lit(f"[{','.join(entries)}]"), ArrayType(entry_type), _JSON_OPTIONS
    )


def compute_task_count(spark: SparkSession, row_count: int) -> int | None:
    """Return the task count for ``TASK_ROWS`` rows each, or ``None`` if Spark already uses enough.

    Adaptive query execution (AQE) coalesces partitions by compressed size, down to one per core,
    and never adds partitions for a sort. Neither compressed size nor core count is a good
    predictor of the memory the sorted rows need.
    """
    shuffle_partitions = _get_shuffle_partitions(spark)
    required_tasks = math.ceil(row_count / TASK_ROWS)
    if required_tasks <= min(shuffle_partitions, spark.sparkContext.defaultParallelism):
        return None
    return min(required_tasks, max(shuffle_partitions, MAX_BLOCKS))


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks in a shuffle stage that can run concurrently."""
    return min(_get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)


def find_split_points(
    df: DataFrame, keys: Sequence[str], order: SortOrder
) -> SplitPoints | None:
    """Return the points that split hot keys into evenly sized blocks, or ``None`` if none is hot.

    There are at most about ``MAX_BLOCKS`` split points, regardless of table size.
    """
    return plan_blocks(df, keys, order)[0]


def plan_blocks(
    df: DataFrame, keys: Sequence[str], order: SortOrder
) -> tuple[SplitPoints | None, int | None]:
    """Return the ``find_split_points`` and ``compute_task_count`` results from one row count."""
    if not (sample_result := _sample(df)):
        return None, None

    sample_df, stride, row_count = sample_result
    return _split_points_from_sample(
        sample_df, stride, keys, order
    ), compute_task_count(df.sparkSession, row_count)


def _split_points_from_sample(
    sample_df: DataFrame, stride: int, keys: Sequence[str], order: SortOrder
) -> SplitPoints | None:
    schema = sample_df.schema
    pushdown_keys = [
        key
        for key in keys
        if isinstance(schema[key].dataType, (IntegralType, StringType))
    ]
    candidates = (
        sample_df.select(
            position(sample_df, keys, order).alias("_place"), *pushdown_keys
        )
        .repartition("_place.hash")
        .sortWithinPartitions("_place")
        .withColumn("_number", monotonically_increasing_id())
        .filter(f"_number % {stride} = {stride - 1}")
        .select("_place.hash", to_json("_place", _JSON_OPTIONS), *pushdown_keys)
        .collect()
    )
    block_counts = Counter(row[0] for row in candidates)
    hot_rows = sorted(
        (row for row in candidates if block_counts[row[0]] > BLOCKS_PER_PARTITION),
        key=itemgetter(0),
    )
    if not hot_rows:
        return None

    hashes, positions, *key_values = zip(*hot_rows)
    is_hot = key_hash(keys).isin(set(hashes))
    # The hash filter works for any key type. Filtering on values too enables predicate pushdown.
    for key, hot_values in zip(pushdown_keys, map(set, key_values)):
        is_hot_value = col(key).isin(hot_values - {None})
        is_hot &= (
            (isnull(key) | is_hot_value)
            if None in hot_values
            else (isnotnull(key) & is_hot_value)
        )
    return SplitPoints(list(positions), is_hot)


def _sample(
    df: DataFrame, row_count: int | None = None
) -> tuple[DataFrame, int, int] | None:
    """Return (sample, samples per block, total row count), or ``None`` if no key can be hot."""
    row_count = df.count() if row_count is None else row_count
    rows_per_block = _get_rows_per_block(df, row_count)
    if row_count <= BLOCKS_PER_PARTITION * rows_per_block:
        return None
    stride = min(SAMPLES_PER_BLOCK, rows_per_block)
    return df.sample(fraction=stride / rows_per_block, seed=0), stride, row_count


def _get_rows_per_block(df: DataFrame, row_count: int) -> int:
    target_rows = df.sparkSession.conf.get(BLOCK_ROWS_SETTING, None)
    if target_rows is None:
        block_count = BLOCKS_PER_PARTITION * _get_shuffle_partitions(df.sparkSession)
        target_rows = min(
            max(SAMPLES_PER_BLOCK, math.ceil(row_count / block_count)), MAX_BLOCK_ROWS
        )
    return max(int(target_rows), math.ceil(row_count / MAX_BLOCKS))


def _get_shuffle_partitions(spark: SparkSession) -> int:
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def salt_hot_keys(
    skewed: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    skewed_row_count: int | None = None,
) -> tuple[DataFrame, DataFrame] | None:
    """Salt two tables for a join on ``on`` and ``SALT``; ``None`` if ``skewed`` has no hot key.

    Hot key rows in ``skewed`` are assigned one of several salts. Matching rows in ``other`` are
    replicated once per salt and flagged ``IS_COPY``; their key is guaranteed to exist in
    ``skewed``. Pass an estimated ``skewed_row_count`` to avoid counting the rows.
    """
    skewed, other = _cast_to_common_types(skewed, other, on)
    if not (sample_result := _sample(skewed, skewed_row_count)):
        return None

    sample_df, stride, _ = sample_result
    key_position = position(skewed, on, on)
    block_count = expr(f"int(_rows DIV {stride})")
    hot_keys = (
        sample_df.groupBy(*on)
        .agg(count("*").alias("_rows"))
        .filter(block_count > BLOCKS_PER_PARTITION)
        .select(key_hash(on), to_json(key_position, _JSON_OPTIONS), block_count)
        .collect()
    )
    if not hot_keys:
        return None

    hashes, positions, block_counts = zip(*hot_keys)
    hot_positions = struct_array_literal(
        positions, skewed.select(key_position).schema[0].dataType
    )
    salt_counts = expr(f"array(1, {', '.join(map(str, block_counts))})")
    salt_count = when(
        key_hash(on).isin(*hashes),
        salt_counts[array_position(hot_positions, key_position)],
    ).otherwise(1)
    return (
        skewed.withColumn(SALT, pmod(row_hash(skewed), salt_count).cast("int")),
        other.withColumns(
            {IS_COPY: salt_count > 1, SALT: explode(sequence(lit(0), salt_count - 1))}
        ),
    )


def _cast_to_common_types(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> list[DataFrame]:
    """Cast the join keys to common types so that equal keys have equal hashes."""
    common_schema = left.select(*on).union(right.select(*on)).schema
    casts = {key: col(key).cast(common_schema[key].dataType) for key in on}
    return [side.withColumns(casts) for side in (left, right)]


def sort_merge_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_row_count: int,
    right_row_count: int,
) -> DataFrame:
    """Inner join two exploded tables, given their estimated row counts. Null keys never match.

    Spark estimates an exploded table's size from its source files and would broadcast it regardless
    of its actual size. This forces a sort-merge join with a task count based on the row counts.
    """
    original_key_casts = {key: col(key).cast(left.schema[key].dataType) for key in on}
    on, temp_columns = list(on), []
    if task_count := compute_task_count(
        left.sparkSession, left_row_count + right_row_count
    ):
        # AQE does not split skewed partitions when the partition count is set explicitly.
        if left_row_count >= right_row_count:
            salted = salt_hot_keys(left, right, on, left_row_count)
        elif salted := salt_hot_keys(right, left, on, right_row_count):
            salted = salted[::-1]
        if salted:
            (left, right), on, temp_columns = salted, [*on, SALT], [SALT, IS_COPY]
        left, right = (
            side.repartition(task_count, *on)
            for side in _cast_to_common_types(left, right, on)
        )
    return (
        left.join(right.hint("merge"), on)
        .drop(*temp_columns)
        .withColumns(original_key_casts)
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe join ``rows`` to a lookup table of any size with one or a few rows per key.

    Hot keys are salted by row hash, so exact duplicates share a salt and any skew they cause is
    left to AQE. If Spark estimates that the lookup table is small enough to broadcast, ``rows`` is
    not shuffled and hot key detection is skipped.
    """
    check_choice("how", how, ("inner", "left", "left_semi", "left_anti"))
    if not _will_be_broadcast(lookup) and (salted := salt_hot_keys(rows, lookup, on)):
        return join_null_safe(*salted, [*on, SALT], how).drop(SALT, IS_COPY)
    return join_null_safe(rows, lookup, on, how)


def _will_be_broadcast(df: DataFrame) -> bool:
    """Return whether the planner's size estimate is within the auto-broadcast threshold.

    Always false when ``BLOCK_ROWS_SETTING`` is set, which is treated as a request for salting.
    """
    spark = df.sparkSession
    if spark.conf.get(BLOCK_ROWS_SETTING, None):
        return False
    threshold = spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join, keeping the left key columns."""
    right_keys = {key: f"_right_{key}" for key in on}
    condition = " AND ".join(
        f"`{key}` <=> `{right_key}`" for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), expr(condition), how).drop(
        *right_keys.values()
    )
