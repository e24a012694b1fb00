"""Bucketed shuffle for large numbers of small items, such as shingles or suffixes.

Each task packs all its items for a bucket into one row to reduce Spark's per-row overhead. The
bucket count scales with the data so that each bucket fits in memory, provided that hot keys (items
frequent enough to fill a bucket alone) are detected up front and spread across buckets.

With millions of buckets, a task would have one item per bucket and packing would save nothing.
The shuffle then runs in two stages, each with a fan-out of the square root of the bucket count.
"""

import math
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, spark_partition_id

from wearline.llm.batches import run_bounds

# Caps the data that ``hot_items`` collects and its callers broadcast at 16 MB.
MAX_HOT_ITEMS = 1_000_000

# Maximum bucket count for a single-stage shuffle.
MAX_DIRECT_BUCKETS = 4096

_LEAST_HOT_COUNT = 64
_SAMPLES_PER_HOT_ITEM = 32

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
TableFunction = Callable[[pa.Table], pa.Table]


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


class Buckets(NamedTuple):
    """A shuffle layout of ``count`` buckets. Tasks pack items by bucket modulo ``first_hop``."""

    count: int
    first_hop: int

    @classmethod
    def enough_for(
        cls, spark: SparkSession, items: float, bucket_items: int
    ) -> "Buckets":
        """Size buckets to at most about ``bucket_items``, evenly spread over shuffle partitions."""
        n_partitions = shuffle_partitions(spark)
        count = n_partitions * max(1, math.ceil(items / bucket_items / n_partitions))
        return cls(count, count if count <= MAX_DIRECT_BUCKETS else math.isqrt(count))

    def gather(
        self,
        packed: DataFrame,
        repack_fn: TableFunction,
        reduce_fn: TableFunction,
        schema: str,
    ) -> DataFrame:
        """Reduce each bucket. In a two-stage shuffle, ``repack_fn`` repacks by final bucket."""
        if self.first_hop < self.count:
            salt = spark_partition_id() % math.ceil(self.count / self.first_hop)
            salted = packed.withColumn("bucket", col("bucket") + salt * self.first_hop)
            packed = apply_per_bucket(salted, repack_fn, packed.schema.toDDL())
        return apply_per_bucket(packed, reduce_fn, schema)


def group_indices_by_bucket(buckets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each non-empty bucket with the indices of its items in ascending order."""
    bucket_ids = buckets.astype(np.min_scalar_type(buckets.max(initial=0)))
    order = np.argsort(bucket_ids, kind="stable")
    for start, stop in pairwise(run_bounds(bucket_ids[order])):
        yield int(bucket_ids[order[start]]), order[start:stop]


def apply_per_bucket(
    rows: DataFrame, reduce_fn: TableFunction, schema: str
) -> DataFrame:
    """Apply ``reduce_fn`` to each ``bucket``. Buckets are assigned to partitions round-robin."""
    partitioned = rows.repartitionById(shuffle_partitions(rows.sparkSession), "bucket")
    return partitioned.groupBy("bucket").applyInArrow(
        lambda table: reduce_fn(table), schema
    )


def hot_items(
    texts: DataFrame, items_of: BatchFunction, hot_count: float
) -> tuple[np.ndarray, np.ndarray]:
    """Detect hot keys: items that would be shuffled about ``hot_count`` times or more.

    ``items_of`` maps batches of ``text`` to one 64-bit ``item`` per occurrence. It runs on a
    sample of the texts, so the estimate may guide partitioning but must never affect results.
    Returns the items, sorted as unsigned integers, and their counts in the sample.
    """
    fraction = _SAMPLES_PER_HOT_ITEM / max(hot_count, _LEAST_HOT_COUNT)
    item_counts = (
        texts.select("text")
        .sample(fraction, seed=0)
        .mapInArrow(items_of, "item long")
        .groupBy("item")
        .count()
        .filter(col("count") >= _SAMPLES_PER_HOT_ITEM)
        .orderBy(desc("count"), "item")
        .limit(MAX_HOT_ITEMS)
        .toArrow()
    )
    items = item_counts["item"].to_numpy().view(np.uint64)
    order = np.argsort(items)
    return items[order], item_counts["count"].to_numpy()[order]
