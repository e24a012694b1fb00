"""Skew-tolerant window operations over ordered groups of any size.

``Window.partitionBy(keys)`` assigns each group to one task, which stalls when one vehicle holds a
third of all trips or when the whole table is a single group. ``Blocks`` splits such skewed groups
into contiguous, evenly sized blocks, evaluates the window per block and propagates only the
required state across block boundaries:

* ``scan``: running aggregates, merged with one partial aggregate row per block;
* ``frame``: small bounded row frames, padded with copies of the rows next to each boundary.

Other groups are not split, and without skew the plan is a regular window. The task count scales
with the row count, so the amount of data sorted per task does not grow with the table.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from enum import Enum
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    expr,
    get,
    ifnull,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import StructType

from wearline.functions.missing import ColumnOrName, as_column
from wearline.operators import skew
from wearline.operators.sort_keys import (
    SortOrder,
    reverse_order,
    to_sort_columns,
    to_sortable_struct,
)

# Block ID: 0 for an unsplit group; positive and increasing in sort order within a split group.
BLOCK_COLUMN = "_block"


class ScanFrame(Enum):
    """The window frame of a running aggregate within its group."""

    SO_FAR = "up to and including the row"
    BEFORE = "before the row"
    ONWARD = "from the row to the end"
    AFTER = "after the row"
    ALL = "the whole group"

    @property
    def backward(self) -> bool:
        """Whether the aggregate accumulates from the end of the group."""
        return self in (ScanFrame.ONWARD, ScanFrame.AFTER)


@dataclass(frozen=True)
class Scan:
    """An aggregate whose partial results over row ranges can be merged.

    Attributes:
        aggregate: aggregates ordered values, from the frame's unbounded end to the current row.
        merge: combines the partial results of the nearer and farther range; either may be null.
        unordered: aggregates unsorted values using their sort keys. Needed only if order matters.
    """

    value: Column
    reach: ScanFrame
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    unordered: Callable[[Column, Column], Column] | None = None

    def summarise(self, sort_key: Column) -> Column:
        """Return the partial aggregate expression for a block's unsorted rows."""
        if self.unordered is None:
            return self.aggregate(self.value)
        return self.unordered(self.value, when(isnotnull(self.value), sort_key))

    def complete(self, local: Column, carry: Column) -> Column:
        """Combine the block-local result with the result carried over from the block aggregates."""
        return (
            ifnull(carry, local)
            if self.reach is ScanFrame.ALL
            else self.merge(local, carry)
        )


def total(value: ColumnOrName, reach: ScanFrame = ScanFrame.SO_FAR) -> Scan:
    """Build a running sum of the non-null values, which is null if there are none."""
    return Scan(
        as_column(value),
        reach,
        F.sum,
        lambda local, carry: coalesce(local + carry, local, carry),
    )


def product(value: ColumnOrName, reach: ScanFrame = ScanFrame.SO_FAR) -> Scan:
    """Build a running product of the non-null values, which is null if there are none."""
    return Scan(
        as_column(value),
        reach,
        F.product,
        lambda local, carry: coalesce(local * carry, local, carry),
    )


def count(
    value: ColumnOrName | None = None, reach: ScanFrame = ScanFrame.SO_FAR
) -> Scan:
    """Build a running count of non-null values or, by default, a 1-based row number per group."""
    return total(lit(1) if value is None else isnotnull(value).cast("int"), reach)


def least(value: ColumnOrName, reach: ScanFrame = ScanFrame.SO_FAR) -> Scan:
    """Build a running minimum of the non-null values."""
    return Scan(as_column(value), reach, F.min, F.least)


def greatest(value: ColumnOrName, reach: ScanFrame = ScanFrame.SO_FAR) -> Scan:
    """Build a running maximum of the non-null values."""
    return Scan(as_column(value), reach, F.max, F.greatest)


def nearest_non_null(value: ColumnOrName, reach: ScanFrame = ScanFrame.SO_FAR) -> Scan:
    """Build a scan for the non-null value nearest the row, or the last one for ``ScanFrame.ALL``."""
    select_by = min_by if reach.backward else max_by
    return Scan(
        as_column(value), reach, partial(last, ignorenulls=True), ifnull, select_by
    )


def first_non_null(value: ColumnOrName, reach: ScanFrame = ScanFrame.SO_FAR) -> Scan:
    """Build a scan for the frame's first non-null value, or its last if the frame looks ahead."""
    first = partial(F.first, ignorenulls=True)
    select_by = max_by if reach.backward else min_by
    return Scan(
        as_column(value),
        reach,
        first,
        lambda local, carry: ifnull(carry, local),
        select_by,
    )


@dataclass(frozen=True)
class Blocks:
    """Rows in ordered groups, each tagged with its block ID in ``BLOCK_COLUMN``."""

    rows: DataFrame
    keys: Sequence[str]
    order: SortOrder
    # Predicate on the group keys alone that matches split groups; None if no group is split.
    in_cut_group: Column | None = None
    # Number of partitions to distribute the blocks over; None lets Spark decide.
    tasks: int | None = None

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: SortOrder) -> "Blocks":
        """Sample ``df`` and split its skewed groups. Rows that tie in ``order`` share a block."""
        splits, num_partitions = skew.plan_blocks(df, keys, order)
        if not splits:
            return replace(cls.whole(df, keys, order), tasks=num_partitions)

        indexed_df = _count_preceding_boundaries(
            df, skew.position(df, keys, order), splits.places
        )
        tagged_df = indexed_df.withColumn(
            BLOCK_COLUMN, when(splits.is_hot, col("_passed") + 1).otherwise(0)
        )
        return cls(
            tagged_df.drop("_passed"), keys, order, splits.is_hot, num_partitions
        )

    @classmethod
    def whole(cls, df: DataFrame, keys: Sequence[str], order: SortOrder) -> "Blocks":
        """Create one block per group, for groups known to fit in a single task."""
        return cls(df.withColumn(BLOCK_COLUMN, lit(0)), keys, order)

    @property
    def has_cuts(self) -> bool:
        """Whether any group is split."""
        return self.in_cut_group is not None

    def with_rows(self, df: DataFrame) -> "Blocks":
        """Return a copy backed by ``df``, which must retain the key, sort and block columns."""
        return replace(self, rows=df)

    def with_columns(self, columns: Mapping[str, Column]) -> "Blocks":
        """Return a copy with the given columns added or replaced."""
        return self.with_rows(self.rows.withColumns(dict(columns)))

    def cut_groups(self) -> "Blocks":
        """Filter to the groups that were split."""
        return self.with_rows(self.rows.where(self.in_cut_group))

    def window(self, backward: bool = False) -> WindowSpec:
        """Return the ordered window partitioned by group keys and block ID."""
        order = reverse_order(self.order) if backward else self.order
        return Window.partitionBy(*self.keys, BLOCK_COLUMN).orderBy(
            *to_sort_columns(order)
        )

    def _dealt(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` for ``window``. Spark skips the shuffle if the partitioning matches."""
        # Spark prunes a constant block ID from window keys, so including it would add a shuffle.
        partition_cols = [*self.keys, BLOCK_COLUMN] if self.has_cuts else self.keys
        return (
            df.repartition(self.tasks, *partition_cols)
            if self.tasks and partition_cols
            else df
        )

    def dealt(self) -> "Blocks":
        """Repartition the blocks up front so that derived rows stay in the same partition."""
        # AQE would otherwise coalesce partitions based on their size before the rows fan out.
        num_partitions = self.tasks or skew.get_shuffle_parallelism(
            self.rows.sparkSession
        )
        return replace(
            self, rows=replace(self, tasks=num_partitions)._dealt(self.rows), tasks=None
        )

    def across(self) -> WindowSpec:
        """Return a window over a whole split group, for tables with a fixed row count per block."""
        return Window.partitionBy(*self.keys, expr(f"{BLOCK_COLUMN} > 0"))

    def with_block_values(self, block_values_df: DataFrame) -> "Blocks":
        """Broadcast join a table with one row per split-group block (at most ``MAX_BLOCKS``)."""
        join_keys = [*self.keys, BLOCK_COLUMN]
        return self.with_rows(
            skew.join_null_safe(
                self.rows, broadcast(block_values_df), join_keys, "left"
            )
        )

    def scan(
        self, scans: Mapping[str, Scan], summarising: "Blocks | None" = None
    ) -> "Blocks":
        """Add running aggregates over whole groups as columns.

        ``summarising`` is an optional, cheaper input that yields the same per-block aggregates.
        """
        frames = self._frames(
            {scan.reach for scan in scans.values()}, self.window, own_row=True
        )
        local_blocks = self.with_rows(self._dealt(self.rows)).with_columns(
            {
                name: s.aggregate(s.value).over(frames[s.reach])
                for name, s in scans.items()
            }
        )
        if not self.has_cuts:
            return local_blocks

        merged_cols = {
            n: s.complete(col(n), col(f"_far.{n}")) for n, s in scans.items()
        }
        carry_df = (summarising or self)._other_blocks(scans)
        merged_blocks = local_blocks.with_block_values(carry_df).with_columns(
            merged_cols
        )
        return self.with_rows(merged_blocks.rows.drop("_far"))

    def _other_blocks(self, scans: Mapping[str, Scan]) -> DataFrame:
        """Return a ``_far`` struct per block: each scan over the block aggregates in its frame."""
        sort_key = to_sortable_struct(self.order, self.rows.schema)
        block_aggs_df = (
            self.cut_groups()
            .rows.groupBy(*self.keys, BLOCK_COLUMN)
            .agg(
                *[scan.summarise(sort_key).alias(name) for name, scan in scans.items()]
            )
        )
        frames = self._frames(
            {scan.reach for scan in scans.values()},
            lambda backward: self.across().orderBy(
                desc(BLOCK_COLUMN) if backward else BLOCK_COLUMN
            ),
            own_row=False,
        )
        carry_cols = [
            s.aggregate(col(n)).over(frames[s.reach]).alias(n) for n, s in scans.items()
        ]
        return block_aggs_df.select(
            *self.keys, BLOCK_COLUMN, struct(*carry_cols).alias("_far")
        )

    @staticmethod
    def _frames(
        scan_frames: set[ScanFrame],
        build_window: Callable[[bool], WindowSpec],
        own_row: bool,
    ) -> dict[ScanFrame, WindowSpec]:
        # Expanding frames run in linear time, but Spark recomputes shrinking frames for every
        # row. Look-ahead frames therefore use an expanding frame over the reversed sort order.
        def get_frame_end(frame: ScanFrame) -> int:
            if frame is ScanFrame.ALL:
                return Window.unboundedFollowing
            return (
                0 if own_row and frame in (ScanFrame.SO_FAR, ScanFrame.ONWARD) else -1
            )

        return {
            frame: build_window(frame.backward).rowsBetween(
                Window.unboundedPreceding, get_frame_end(frame)
            )
            for frame in scan_frames
        }

    def frame(
        self,
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
        before: int = 0,
        after: int = 0,
    ) -> "Blocks":
        """Add window columns over at most ``before`` preceding and ``after`` following rows."""
        padded_df = self.rows.withColumn("_lent", lit(False))
        for overlap, backward in ((before, False), (after, True)):
            if self.has_cuts and overlap > 0:
                padded_df = padded_df.unionByName(self._lent_rows(overlap, backward))
        windowed_df = self._dealt(padded_df).withColumns(
            dict(build_columns(self.window()))
        )
        return self.with_rows(windowed_df.where("NOT _lent").drop("_lent"))

    def _lent_rows(self, overlap: int, backward: bool) -> DataFrame:
        """Replicate each block's last rows to later blocks, or its first rows to earlier ones."""
        boundary_df = (
            self.cut_groups()
            .rows.withColumn("_from_edge", row_number().over(self.window(not backward)))
            .where(f"_from_edge <= {overlap}")
        )
        # A block may be shorter than the overlap, so several blocks can need the same boundary
        # row: the blocks containing the next ``overlap`` boundary rows.
        sort_cols = to_sort_columns(
            reverse_order(self.order) if backward else self.order
        )
        target_blocks = collect_set(BLOCK_COLUMN).over(
            self.across().orderBy(*sort_cols).rowsBetween(1, overlap)
        )
        return (
            boundary_df.withColumn(
                "_takers", array_remove(target_blocks, col(BLOCK_COLUMN))
            )
            .withColumns({BLOCK_COLUMN: explode("_takers"), "_lent": lit(True)})
            .drop("_from_edge", "_takers")
        )

    def map_sorted(
        self, transform: Callable[[pa.Table, np.ndarray], pa.Table], schema: StructType
    ) -> DataFrame:
        """Apply a Python transform, for logic that Spark expressions cannot compute.

        ``transform`` receives many complete, sorted blocks at once and each row's 0-based offset in
        its block. For small groups this is far cheaper than ``applyInPandas`` with a call per group.
        """

        def transform_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for table in _align_batches_to_blocks(batches):
                offsets = table["_offset"].to_numpy()
                yield from transform(
                    table.drop_columns("_offset"), offsets
                ).to_batches()

        return self.in_order().mapInArrow(transform_batches, schema)

    def in_order(self) -> DataFrame:
        """Return rows in sorted, contiguous blocks, with their index in the block as ``_offset``."""
        offset = row_number().over(self.window()) - 1
        indexed_df = self._dealt(self.rows).withColumn("_offset", offset)
        return indexed_df.sortWithinPartitions(
            *self.keys, BLOCK_COLUMN, *to_sort_columns(self.order)
        )

    def result(
        self, source_df: DataFrame, columns: Mapping[str, ColumnOrName]
    ) -> DataFrame:
        """Select the columns of ``source_df`` plus ``columns``, dropping temporary columns."""
        source_cols = {name: f"`{name}`" for name in source_df.columns}
        added_cols = {
            name: as_column(value).alias(name) for name, value in columns.items()
        }
        return self.rows.select(*{**source_cols, **added_cols}.values())


def _count_preceding_boundaries(
    df: DataFrame, sort_key: Column, boundaries: list[str]
) -> DataFrame:
    """Add ``_passed``, the number of sorted boundaries that precede the row's sort key.

    Uses a binary search with one projection per step, so that it compiles together with the scan.
    Each step embeds only the boundaries it can probe, as an array literal.
    """
    num_steps = len(boundaries).bit_length()
    padded = boundaries + boundaries[-1:] * (2**num_steps - len(boundaries))
    boundary_type = df.select(sort_key).schema[0].dataType.toNullable()
    probe_type = StructType().add("node", "integer").add("place", boundary_type)
    df = df.withColumn("_position", sort_key.cast(boundary_type))
    node = lit(0)
    for step in reversed(range(num_steps)):
        candidates = enumerate(padded[2**step - 1 :: 2 ** (step + 1)])
        probes = [
            f'{{"node":{index},"place":{boundary}}}' for index, boundary in candidates
        ]
        df = df.withColumn(
            "_probe", get(skew.struct_array_literal(probes, probe_type), node)
        )
        node = expr("2 * _probe.node + int(_probe.place < _position)")
    # The generator blocks predicate pushdown; a pushed filter would double in size at each step.
    boundary_count = explode(array(F.least(node, lit(len(boundaries)))))
    return df.withColumn("_passed", boundary_count).drop("_probe", "_position")


def _align_batches_to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches into tables that end on block boundaries."""
    buffer = []
    for batch in batches:
        block_starts = np.flatnonzero(batch["_offset"].to_numpy() == 0)
        if len(block_starts):
            complete_blocks = pa.Table.from_batches(
                [*buffer, batch.slice(0, block_starts[-1])]
            )
            if complete_blocks.num_rows:
                yield complete_blocks
            buffer, batch = [], batch.slice(block_starts[-1])
        if batch.num_rows:
            buffer.append(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)
