"""Search a sharded vector index.

Each task loads its shard into memory once and streams the queries routed to that shard in blocks.
Nothing is broadcast, and the index is never replicated, regardless of the number of queries.
"""

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, isnull, struct, xxhash64

from wearline.llm.batches import run_bounds

# Target number of vector components per shard: 32 MB as doubles.
SHARD_COMPONENTS = 1 << 22

# Past this limit shards grow in size instead, which bounds the shard metadata that is collected.
MAX_SHARDS = 100_000

_MIN_SHARD_COMPONENTS = 1 << 17
_WAVE_GROWTH_FACTOR = 4

BlockSearch = Callable[[pa.Table], pa.Table]


def compute_shard_count(df: DataFrame, shard_components: int = SHARD_COMPONENTS) -> int:
    """Return the shard count for ``vector``: at least one per core, unless shards would be tiny."""
    total_components = df.agg(F.sum(array_size("vector"))).first()[0] or 0
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    parallelism = min(num_cores, total_components // _MIN_SHARD_COMPONENTS)
    return min(
        max(1, parallelism, math.ceil(total_components / shard_components)), MAX_SHARDS
    )


def plan_shard_waves(spark: SparkSession, num_shards: int) -> Iterator[range]:
    """Yield geometrically growing ranges of shard IDs, starting with one shard per core.

    If each query carries its best results so far into a wave, the wave returns only improvements.
    The number of results to merge then grows logarithmically, not linearly, with the shard count.
    """
    start = 0
    stop = spark.sparkContext.defaultParallelism
    while start < num_shards:
        yield range(start, min(stop, num_shards))
        start, stop = stop, stop * _WAVE_GROWTH_FACTOR


def search_shard_wave(
    index: DataFrame,
    queries: DataFrame,
    wave: range,
    load_shard: Callable[[pa.Table], BlockSearch],
    schema: str,
    block_rows: int,
) -> DataFrame:
    """Search each ``shard`` in a wave with the queries routed to it.

    ``load_shard`` takes the rows of a shard that have the same ``vector`` dimension and returns a
    search function for blocks of queries of that dimension.
    Queries are sorted by a hash of ``vec_id``, so a retried task sees the same blocks.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index_batches, searchers = [], {}
        for batch in batches:
            index_rows, query_rows = (
                batch[name].drop_null() for name in ("member", "query")
            )
            if len(index_rows):
                index_batches.append(pa.RecordBatch.from_struct_array(index_rows))
            for start in range(0, len(query_rows) if index_batches else 0, block_rows):
                searchers = searchers or {
                    dims: load_shard(rows)
                    for dims, rows in _group_by_dimension(
                        pa.Table.from_batches(index_batches)
                    )
                }
                block = pa.Table.from_struct_array(
                    query_rows[start : start + block_rows]
                )
                for dims, rows in _group_by_dimension(block):
                    yield from (
                        searchers[dims](rows).to_batches() if dims in searchers else []
                    )

    def pack_wave_rows(df: DataFrame, name: str) -> DataFrame:
        wave_df = df.filter(col("shard").between(wave[0], wave[-1]))
        return wave_df.select("shard", struct(*df.drop("shard").columns).alias(name))

    return (
        pack_wave_rows(index, "member")
        .unionByName(pack_wave_rows(queries, "query"), allowMissingColumns=True)
        .repartitionById(len(wave), "shard")
        .sortWithinPartitions(isnull("member"), xxhash64("query.vec_id"))
        .mapInArrow(search_partition, schema)
    )


def _group_by_dimension(table: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    dims = pc.list_value_length(table["vector"]).to_numpy()
    order = np.argsort(dims, kind="stable")
    for start, stop in pairwise(run_bounds(dims[order])):
        yield dims[order[start]], table.take(order[start:stop])
