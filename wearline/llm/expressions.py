"""Column expressions shared by several operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    concat,
    element_at,
    flatten,
    greatest,
    lit,
    sequence,
    shiftrightunsigned,
    transform,
    xxhash64,
    zip_with,
)

from wearline.functions.arrays import bind
from wearline.functions.missing import ColumnOrName

_BLOCK_SIZE = 128


def uniform(*values: ColumnOrName) -> Column:
    """Hash the values to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*values), 11) / float(1 << 53)


def running_sums(numbers: Column, element_type: str) -> Column:
    """Return the cumulative sums of an array.

    Appending to an array copies it, so the sums are computed in small blocks and each block's
    offset is added afterwards. This keeps the cost low for long arrays.
    """
    zero = lit(0).cast(element_type)

    def compute_prefix_sums(values: Column) -> Column:
        return aggregate(
            values,
            array(zero),
            lambda acc, value: concat(acc, array(element_at(acc, -1) + value)),
        )

    def compute_block_sums(values: Column) -> Column:
        starts = sequence(
            lit(1), greatest(array_size(values), lit(1)), lit(_BLOCK_SIZE)
        )
        return transform(
            starts,
            lambda start: compute_prefix_sums(F.slice(values, start, _BLOCK_SIZE)),
        )

    def add_offset(block: Column, offset: Column) -> Column:
        return transform(F.slice(block, 2, _BLOCK_SIZE), lambda value: value + offset)

    def merge_blocks(blocks: Column) -> Column:
        offsets = compute_prefix_sums(
            transform(blocks, lambda block: element_at(block, -1))
        )
        return flatten(
            zip_with(blocks, F.slice(offsets, 1, array_size(blocks)), add_offset)
        )

    return bind(bind(numbers, compute_block_sums), merge_blocks)
