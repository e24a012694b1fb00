"""Apply user-defined Python functions to rows and groups. For windows, see ``Rows.apply``.

Data is transferred to Python in Arrow batches. A function that needs an entire group does not scale
to hot groups, so the group operators accept an optional second function for combining partial
results. Without it, each group is loaded in full, and a warning is logged if any is large.
``apply_batches`` streams each group in batches instead, so it handles any size in constant memory.
"""

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, expr, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wearline.operators.blocks import BLOCK_COLUMN, Blocks
from wearline.operators.ranking import number_rows
from wearline.operators.skew import row_hash
from wearline.operators.sort_keys import SortOrder, to_sort_keys
from wearline.session import materialize

log = logging.getLogger(__name__)

LARGE_GROUP_ROWS = 5_000_000

# Functions may return a pandas DataFrame or, more cheaply, a mapping of column names to values.
FrameFunction = Callable[[pd.DataFrame], pd.DataFrame | Mapping[str, Sequence]]
StitchFunction = Callable[[dict, dict], dict | None]


def apply_rows(
    df: DataFrame, function: Callable[[dict], tuple | dict], result_ddl: str
) -> DataFrame:
    """Apply ``function`` to each row as a ``dict`` and add the columns in ``result_ddl``."""
    result_schema = StructType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_schema)

    @arrow_udf(result_schema)
    def map_rows(rows: pa.Array) -> pa.Array:
        return pa.array([function(row) for row in rows.to_pylist()], arrow_type)

    return df.withColumn("_result", map_rows(struct("*"))).select(
        *df.columns, "_result.*"
    )


def reduce_groups(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    function: Callable[[pd.DataFrame], object],
    result_ddl: str,
    condense: FrameFunction | None = None,
    warn_above_rows: int = LARGE_GROUP_ROWS,
) -> DataFrame:
    """Reduce each group's columns to one value, declared in ``result_ddl``, e.g. ``"peak double"``.

    ``condense`` is an optional partial aggregation. It must reduce any subset of a group's rows to
    a few rows for which ``function`` gives the same result, and is used to pre-aggregate hot groups
    in parallel.
    """
    input_df = df.select(*keys, *columns, row_hash(df).alias("_spread"))
    order = ["_spread"]
    if condense is None:
        _warn_on_large_groups(df, keys, warn_above_rows)
    elif (blocks := Blocks.of(input_df, keys, order)).has_cuts:
        partial_df = _apply_per_block(
            blocks.cut_groups(), columns, condense, df.select(*columns).schema
        )
        input_df = input_df.where(~blocks.in_cut_group).unionByName(
            partial_df, allowMissingColumns=True
        )

    result_schema = StructType.fromDDL(result_ddl)
    [result_name] = result_schema.names
    groups = Blocks.whole(input_df, keys, order)
    reduced_df = _apply_per_block(
        groups, columns, lambda group: {result_name: [function(group)]}, result_schema
    )
    return reduced_df.select(*keys, result_name)


def apply_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    function: FrameFunction,
    result_ddl: str,
    stitch: StitchFunction | None = None,
    warn_above_rows: int = LARGE_GROUP_ROWS,
) -> DataFrame:
    """Map each group, sorted by ``order``, to any number of rows with the ``result_ddl`` schema.

    The output contains the keys, ``row_no`` (1-based within each group) and the declared columns.

    With ``stitch``, hot groups are passed to ``function`` in consecutive blocks. At each boundary,
    ``stitch`` receives the last output row of one block and the first of the next, and returns a
    merged row that replaces both, or ``None`` to keep both.
    """
    if stitch is None:
        _warn_on_large_groups(df, keys, warn_above_rows)
    blocks = Blocks.of(df, keys, order) if stitch else Blocks.whole(df, keys, order)
    result_schema = StructType.fromDDL(result_ddl)
    partial_df = _apply_per_block(blocks, df.columns, function, result_schema)
    output_columns = [*keys, "row_no", *result_schema.names]
    if not blocks.has_cuts:
        return partial_df.withColumnRenamed("_place", "row_no").select(*output_columns)

    partial_df = materialize(
        partial_df.withColumnsRenamed({BLOCK_COLUMN: "_piece", "_place": "_within"})
    )
    unsplit_df = partial_df.where("_piece = 0").withColumnRenamed("_within", "row_no")
    merged_df = materialize(
        _stitch_block_boundaries(
            partial_df.where("_piece > 0"), keys, result_schema.names, stitch
        )
    )
    renumbered_df = number_rows(merged_df, keys, ["_piece", "_within"], "row_no")
    return unsplit_df.select(*output_columns).union(
        renumbered_df.select(*output_columns)
    )


def apply_batches(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    function: Callable[
        [Iterator[pd.DataFrame]], Iterable[pd.DataFrame | Mapping[str, Sequence]]
    ],
    result_ddl: str,
) -> DataFrame:
    """Stream each group, sorted by ``order``, to ``function`` as an iterator of pandas batches.

    The function yields any number of rows with the ``result_ddl`` schema. The key columns are
    prepended to the output.
    """
    result_schema = StructType.fromDDL(result_ddl)
    fields = list(to_arrow_type(result_schema))
    columns = df.columns

    def split_by_group(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        group_id = 0
        for batch in batches:
            is_group_start = batch["_offset"].to_numpy() == 0
            for start, stop in pairwise(
                sorted({0, *np.flatnonzero(is_group_start), len(batch)})
            ):
                group_id += is_group_start[start]
                yield group_id, batch[start:stop]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, keyed_batches in groupby(split_by_group(batches), itemgetter(0)):
            group_batches = map(itemgetter(1), keyed_batches)
            first_batch = next(group_batches)
            pdfs = (
                batch.select(columns).to_pandas()
                for batch in chain([first_batch], group_batches)
            )
            for output in function(pdfs):
                value_arrays = [
                    pa.array(output[f.name], f.type, from_pandas=True) for f in fields
                ]
                key_arrays = [
                    first_batch[key].take(np.zeros(len(value_arrays[0]), int))
                    for key in keys
                ]
                yield pa.record_batch(
                    key_arrays + value_arrays, [*keys, *result_schema.names]
                )

    output_schema = StructType(
        [df.schema[key] for key in keys] + result_schema.fields
    ).toNullable()
    return (
        Blocks.whole(df, keys, order)
        .in_order()
        .mapInArrow(process_partition, output_schema)
    )


def _stitch_block_boundaries(
    partial_df: DataFrame,
    keys: Sequence[str],
    result_columns: list[str],
    stitch: StitchFunction,
) -> DataFrame:
    """Apply ``stitch`` at each block boundary. A task reads at most two rows per block."""

    def merge_boundary_rows(boundary_pdf: pd.DataFrame) -> pd.DataFrame:
        output_rows, previous_block = [], None
        for row in boundary_pdf.to_dict("records"):
            merged_row = None
            if output_rows and row["_piece"] != previous_block:
                merged_row = stitch(
                    *[
                        {name: side[name] for name in result_columns}
                        for side in (output_rows[-1], row)
                    ]
                )
            if merged_row is None:
                output_rows.append(row)
            else:
                output_rows[-1].update(merged_row)
            previous_block = row["_piece"]
        return pd.DataFrame(output_rows)

    columns = ["_piece", "_within", *result_columns]
    is_boundary = expr("_within IN (1, _places)")
    boundary_blocks = Blocks.whole(partial_df.where(is_boundary), keys, columns[:2])
    merged_df = _apply_per_block(
        boundary_blocks,
        columns,
        merge_boundary_rows,
        partial_df.select(*columns).schema,
    )
    return (
        partial_df.where(~is_boundary)
        .select(*keys, *columns)
        .union(merged_df.select(*keys, *columns))
    )


def _apply_per_block(
    blocks: Blocks,
    columns: Sequence[str],
    function: FrameFunction,
    result_schema: StructType,
) -> DataFrame:
    """Apply ``function`` to each block.

    Each output row also gets the keys, the block ID, its row number within the block's output
    (``_place``) and the block's output row count (``_places``).
    """
    block_keys, columns = [*blocks.keys, BLOCK_COLUMN], list(columns)
    sort_columns = [key.name for key in to_sort_keys(blocks.order)]
    projected_blocks = blocks.with_rows(
        blocks.rows.select(*dict.fromkeys(block_keys + columns + sort_columns))
    )
    fields = list(to_arrow_type(result_schema))

    def process_blocks(table: pa.Table, offsets: np.ndarray) -> pa.Table:
        pdf = table.select(columns).to_pandas()
        starts = np.flatnonzero(offsets == 0)
        pdf.index = offsets
        outputs = [
            function(pdf.iloc[start:stop])
            for start, stop in pairwise([*starts, len(offsets)])
        ]
        sizes = np.array([len(output[fields[0].name]) for output in outputs])
        row_numbers = (
            np.arange(sizes.sum()) - np.repeat(sizes.cumsum() - sizes, sizes) + 1
        )
        output_arrays = {
            "_place": pa.array(row_numbers),
            "_places": pa.array(np.repeat(sizes, sizes)),
        }
        for field in fields:
            chunks = [
                pa.array(output[field.name], field.type, from_pandas=True)
                for output in outputs
            ]
            output_arrays[field.name] = pa.concat_arrays(chunks)
        key_table = table.select(block_keys).take(np.repeat(starts, sizes))
        return pa.table(
            [*key_table.columns, *output_arrays.values()], [*block_keys, *output_arrays]
        )

    base_schema = (
        blocks.rows.select(*block_keys)
        .schema.add("_place", "long")
        .add("_places", "long")
    )
    return projected_blocks.map_sorted(
        process_blocks,
        StructType(base_schema.fields + result_schema.fields).toNullable(),
    )


def _warn_on_large_groups(
    df: DataFrame, keys: Sequence[str], warn_above_rows: int
) -> None:
    max_group_size = (
        df.groupBy(*keys).agg(count("*").alias("_rows")).agg(F.max("_rows")).first()[0]
    )
    if max_group_size and max_group_size > warn_above_rows:
        log.warning(
            "One task will hold a group of %d rows in memory; say how its pieces combine, "
            "or use apply_batches",
            max_group_size,
        )
