"""Running aggregates over ordered rows that can be computed slice by slice.

Each fold pairs a window expression with a combine function that merges the results of two adjacent
row ranges. :class:`~pagetrail.plans.timeline.Timeline` evaluates the window within each slice and
uses the combine function to merge results across slices.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass, replace
from enum import Enum, auto

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    greatest,
    lag,
    last,
    least,
    lit,
    when,
)

ColumnOrName = Column | str

# running_reduce aggregates in blocks of this many rows, then in groups of this many blocks.
_COMPOSITION_BLOCK_SIZE = 64


@dataclass(frozen=True)
class Ordering:
    """The partition and sort columns of a fold's window."""

    groups: tuple[ColumnOrName, ...]
    order: tuple[str, ...]

    def within(self, *subgroups: ColumnOrName) -> "Ordering":
        return replace(self, groups=(*self.groups, *subgroups))

    @property
    def window(self) -> WindowSpec:
        return Window.partitionBy(*self.groups).orderBy(*self.order)

    @property
    def so_far(self) -> WindowSpec:
        return self.window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    @property
    def earlier(self) -> WindowSpec:
        return self.window.rowsBetween(Window.unboundedPreceding, -1)


class FoldFrame(Enum):
    """A fold's window frame, relative to the current row."""

    THROUGH = auto()
    BEFORE = auto()
    AFTER = auto()


@dataclass(frozen=True)
class Fold:
    """A running aggregate.

    ``value`` is the per-row input, and ``over`` aggregates inputs into a value of the same type.
    ``combine`` merges the non-null results of two row ranges, the one farther from the current row
    first, and must be associative. ``finish`` converts the aggregate into the output column.
    """

    value: Column
    over: Callable[[Column, Ordering], Column]
    combine: Callable[[Column, Column], Column]
    reach: FoldFrame = FoldFrame.THROUGH
    finish: Callable[[Column], Column] = lambda acc: acc
    subgroups: tuple[str, ...] = ()

    def per(self, *columns: str) -> "Fold":
        """Return a copy that further partitions each group by ``columns``."""
        return replace(self, subgroups=(*columns, *self.subgroups))

    def then(self, transform: Callable[[Column], Column]) -> "Fold":
        """Return a copy that applies ``transform`` to the result."""
        return replace(self, finish=lambda acc: transform(self.finish(acc)))

    def otherwise(self, default: object) -> "Fold":
        """Return a copy that replaces null results with ``default``."""
        return self.then(lambda result: coalesce(result, lit(default)))

    def before(self) -> "Fold":
        """Return a copy whose frame ends just before the current row."""
        if self.reach is not FoldFrame.THROUGH:
            raise ValueError("This fold already leaves out the current row.")
        return replace(
            self,
            over=lambda value, ordering: lag(self.over(value, ordering)).over(
                ordering.window
            ),
            reach=FoldFrame.BEFORE,
        )

    def join(self, far: Column, near: Column) -> Column:
        """Apply ``combine``, treating null as an empty partial result."""
        return (
            when(far.isNull(), near)
            .when(near.isNull(), far)
            .otherwise(self.combine(far, near))
        )


def last_non_null(value: ColumnOrName) -> Fold:
    """Return the last non-null value up to and including the current row."""
    return Fold(
        _to_column(value),
        lambda v, ordering: last(v, True).over(ordering.so_far),
        _take_nearest,
    )


def previous_non_null(value: ColumnOrName) -> Fold:
    """Return the last non-null value before the current row."""
    return Fold(
        _to_column(value), _ignore_nulls("lag"), _take_nearest, FoldFrame.BEFORE
    )


def next_non_null(value: ColumnOrName) -> Fold:
    """Return the first non-null value after the current row."""
    return Fold(
        _to_column(value), _ignore_nulls("lead"), _take_nearest, FoldFrame.AFTER
    )


def running_sum(value: ColumnOrName) -> Fold:
    """Sum integer values up to and including the current row, returning 0 if all are null."""
    amount = _to_column(value).cast("long")
    return Fold(
        amount, lambda v, ordering: F.sum(v).over(ordering.so_far), operator.add
    ).otherwise(0)


def running_count(condition: Column | None = None) -> Fold:
    """Return the cumulative row count, restricted to rows matching ``condition`` if given."""
    return running_sum(lit(1) if condition is None else condition)


def ordinal() -> Fold:
    """Return the zero-based row number within the group."""
    return running_count().then(lambda count: count - 1)


def running_max(value: ColumnOrName) -> Fold:
    """Return the maximum non-null value up to and including the current row."""
    return Fold(
        _to_column(value), lambda v, ordering: F.max(v).over(ordering.so_far), greatest
    )


def running_min(value: ColumnOrName) -> Fold:
    """Return the minimum non-null value up to and including the current row."""
    return Fold(
        _to_column(value), lambda v, ordering: F.min(v).over(ordering.so_far), least
    )


def running_reduce(
    value: Column,
    combine: Callable[[Column, Column], Column],
    compact: Callable[[Column], Column] = lambda values: values,
) -> Fold:
    """Cumulatively reduce non-null values with an associative ``combine(earlier, later)``.

    Spark has no such window function, and collecting all preceding values at each row is quadratic.
    Instead, each row collects the values in its own small block and only the aggregates of earlier
    blocks. ``compact`` may replace an array with a shorter one that reduces to the same result.
    """

    def reduce_array(values: Column) -> Column:
        return aggregate(F.slice(values, 2, F.size(values)), get(values, 0), combine)

    def compact_and_reduce(values: Column) -> Column:
        # Spark evaluates a window once per reference. Bind it to a lambda argument to run it once.
        return F.transform(F.transform(array(values), compact), reduce_array)[0]

    def window_fn(row_value: Column, ordering: Ordering) -> Column:
        row_number = F.row_number().over(ordering.window)
        block_sizes = (_COMPOSITION_BLOCK_SIZE, _COMPOSITION_BLOCK_SIZE**2)
        small_block, large_block = (
            ordering.within(ceil(row_number / size)) for size in block_sizes
        )
        collected = collect_list(row_value).over(small_block.so_far)
        for size, parent in zip(block_sizes, (large_block, ordering), strict=True):
            block_totals = collect_list(
                when(row_number % size == 0, compact_and_reduce(collected))
            )
            collected = concat(block_totals.over(parent.earlier), collected)
        return compact_and_reduce(collected)

    return Fold(value, window_fn, combine)


def _to_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def _take_nearest(far: Column, near: Column) -> Column:
    return near


def _ignore_nulls(offset_function: str) -> Callable[[Column, Ordering], Column]:
    """Wrap SQL's ``lag`` or ``lead`` with ``IGNORE NULLS``, which the PySpark wrappers lack."""

    def window_fn(value: Column, ordering: Ordering) -> Column:
        offset = lit(1)
        default = lit(None)
        ignore_nulls = lit(True)
        shifted = call_function(offset_function, value, offset, default, ignore_nulls)
        return shifted.over(ordering.window)

    return window_fn
