"""Convert range predicates to equi-join keys using aligned power-of-two blocks (dyadic intervals).

Block ``b`` at ``level`` k covers ``[b * 2**k, (b + 1) * 2**k)``. At each level, a range needs at
most two blocks and a value belongs to exactly one. Row replication is therefore at most logarithmic
on both sides, regardless of how the ranges overlap.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    flatten,
    greatest,
    inline,
    length,
    lit,
    sequence,
    struct,
    transform,
    when,
)

BLOCK_KEYS = ("level", "block")


def levels_up_to(size: Column) -> Column:
    """Return the levels whose block size is at most ``size``, always including level 0."""
    return sequence(lit(0), length(F.bin(greatest(size, lit(1)))) - 1)


def tiling_blocks(start: Column, end: Column) -> Column:
    """Explode the inclusive range ``[start, end]`` into the fewest blocks that cover it exactly."""
    start, stop = start.cast("long"), end.cast("long") + 1

    def get_boundary_blocks(level: Column) -> Column:
        # Emit the first and last fully contained blocks unless their parent is also contained.
        low = _block_index(start - 1, level) + 1
        high = _block_index(stop, level)
        return array(
            when((low < high) & (low % 2 != 0), _block_struct(level, low)),
            when((low < high) & (high % 2 != 0), _block_struct(level, high - 1)),
        )

    blocks_per_level = transform(levels_up_to(stop - start), get_boundary_blocks)
    return inline(array_compact(flatten(blocks_per_level)))


def enclosing_blocks(value: Column, levels: Column) -> Column:
    """Generate one row for the block that contains ``value`` at each of the ``levels``."""
    value = value.cast("long")
    return inline(
        transform(
            levels, lambda level: _block_struct(level, _block_index(value, level))
        )
    )


def _block_index(value: Column, level: Column) -> Column:
    return call_function("shiftright", value, level)


def _block_struct(level: Column, block: Column) -> Column:
    return struct(level.alias("level"), block.alias("block"))
