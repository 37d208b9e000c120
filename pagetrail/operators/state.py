"""Folds that track page state, for use with :meth:`Timeline.scan`.

Each fold returns the state after a row's event; ``.before()`` returns the state before it.
Any number of folds can run in a single scan with one shuffle:

>>> visits.scan(menu_open=latch_state(opens, closes), slide=cyclic_cursor(step, jump, 3))
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_min,
    array_position,
    array_union,
    coalesce,
    collect_set,
    count_if,
    flatten,
    get,
    isnan,
    last,
    lit,
    pmod,
    reverse,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from pagetrail.functions.columns import null_to_false
from pagetrail.functions.events import (
    closes_menu,
    new_scroll_position,
    opens_menu,
    slide_jump,
    slide_step,
)
from pagetrail.page import CAROUSEL_SLIDES
from pagetrail.plans.folds import (
    Fold,
    Ordering,
    running_reduce,
    last_non_null,
    running_count,
)


def toggle_state(toggle_when: Column, initial: Column | bool = False) -> Fold:
    """Track a flag that starts as ``initial`` and is inverted wherever ``toggle_when`` is true."""
    return running_count(toggle_when).then(lambda count: (count % 2 == 1) != initial)


def latch_state(set_when: Column, clear_when: Column) -> Fold:
    """Track a set/reset flag that starts false. Setting takes precedence if both apply."""
    return last_non_null(when(set_when, True).when(clear_when, False)).otherwise(False)


def carried_position(value: Column, reset_when: Column | None = None) -> Fold:
    """Forward-fill ``value`` over nulls and NaNs, using 0 initially and after a reset."""
    valid_value = when(~isnan(value), value)
    if reset_when is not None:
        valid_value = when(reset_when, 0.0).otherwise(valid_value)
    return last_non_null(valid_value).otherwise(0.0)


def open_set(items: Column, clear_when: Column) -> Fold:
    """Track the sorted distinct integers added since the set was last cleared.

    ``items`` is the array that a row adds, or null. If a row both clears and adds, it clears first.
    """

    def window_fn(update: Column, ordering: Ordering) -> Column:
        reset_count = count_if(update["restarts"]).over(ordering.so_far)
        added = collect_set(update["value"]).over(ordering.within(reset_count).so_far)
        return _state_update(reset_count > 0, flatten(added))

    def get_sorted_items(state: Column) -> Column:
        # Skip the sort when the set is empty, as it is for most rows.
        sorted_items = sort_array(array_distinct(state["value"]))
        return when(F.size(state["value"]) > 0, sorted_items).otherwise(
            array().cast("array<int>")
        )

    def union(far: Column, near: Column) -> Column:
        return coalesce(array_union(far, near), far)

    return Fold(
        _state_update(clear_when, items), window_fn, _make_resettable_combiner(union)
    ).then(get_sorted_items)


def cyclic_cursor(step: Column, jump: Column, size: Column | int) -> Fold:
    """Track an index modulo ``size`` that starts at 0 and is set to ``jump`` or moved by ``step``.

    ``jump`` takes precedence, and the index does not move if both are null. ``size`` may vary by
    row, in which case the index wraps to each row's size. Rows whose size is null or less than 1
    are ignored.
    """
    if isinstance(size, int):
        return fixed_size_cursor(step, jump, size)
    step_move = _transition(size, coalesce(step, lit(0)))
    jump_move = _transition(lit(1), lit(0), array(pmod(jump.cast("long"), size)))
    move = when(size > 0, when(jump.isNull(), step_move).otherwise(jump_move))
    moves = running_reduce(move, _compose_transitions, _compact_moves)
    return moves.then(lambda composed: _apply_transition(lit(0), composed)).otherwise(0)


def fixed_size_cursor(step: Column, jump: Column, size: Column | int) -> Fold:
    """Compute :func:`cyclic_cursor` using only sums, for a size that is constant within a group."""

    def window_fn(update: Column, ordering: Ordering) -> Column:
        # Subtract the sum accumulated before the last jump to avoid a second sort by jump.
        total = F.sum(update["value"]).over(ordering.so_far)
        offset = last(when(update["restarts"], total - update["value"]), True).over(
            ordering.so_far
        )
        return _state_update(offset.isNotNull(), total - coalesce(offset, lit(0)))

    move = coalesce(jump, step, lit(0)).cast("long") % size
    fold = Fold(
        _state_update(jump.isNotNull(), move),
        window_fn,
        _make_resettable_combiner(lambda far, near: far + near),
    )
    return fold.then(lambda state: pmod(state["value"], lit(size))).otherwise(0)


def menu_state() -> Fold:
    """Track whether the menu is open across event log rows."""
    return latch_state(opens_menu(), closes_menu())


def scroll_position() -> Fold:
    """Track the vertical scroll position across event log rows."""
    return carried_position(new_scroll_position())


def carousel_slide() -> Fold:
    """Track the active slide index across event log rows."""
    return cyclic_cursor(slide_step(), slide_jump(), CAROUSEL_SLIDES)


def _transition(size: Column, shift: Column, table: Column | None = None) -> Column:
    """Build a transition: add ``shift`` modulo ``size``, then map through ``table`` if given."""
    size = size.cast("long")
    table = lit(table).cast("array<long>")
    return struct(
        size.alias("size"), pmod(shift, size).alias("shift"), table.alias("table")
    )


def _apply_transition(index: Column, transition: Column) -> Column:
    wrapped = pmod(index + transition["shift"], transition["size"])
    return coalesce(get(transition["table"], wrapped.cast("int")), wrapped)


def _compose_transitions(far: Column, near: Column) -> Column:
    """Compose two transitions. Only a size change with no prior jump needs a full lookup table."""
    can_sum_shifts = far["table"].isNull() & (far["size"] == near["size"])
    far_outputs = coalesce(far["table"], sequence(lit(0), far["size"] - 1))
    return (
        when(near["size"] == 1, near)
        .when(
            can_sum_shifts,
            _transition(far["size"], far["shift"] + near["shift"], near["table"]),
        )
        .otherwise(
            far.withField(
                "table",
                transform(far_outputs, lambda index: _apply_transition(index, near)),
            )
        )
    )


def _compact_moves(moves: Column) -> Column:
    """Drop the moves before the last jump, or sum the steps if they all have the same ``size``."""
    sizes = moves["size"]
    moves_since_jump = array_position(reverse(sizes), 1).cast("int")
    can_sum_shifts = (array_min(sizes) == array_max(sizes)) & array_max(
        moves["table"]
    ).isNull()
    total_shift = aggregate(
        moves["shift"], lit(0).cast("long"), lambda far, near: far + near
    )
    return (
        when(moves_since_jump > 0, F.slice(moves, -moves_since_jump, moves_since_jump))
        .when(can_sum_shifts, array(_transition(sizes[0], total_shift)))
        .otherwise(moves)
    )


def _state_update(is_reset: Column, value: Column) -> Column:
    """Build an update that either adds ``value`` to the state or resets the state to ``value``."""
    return struct(null_to_false(is_reset).alias("restarts"), value.alias("value"))


def _make_resettable_combiner(
    merge_values: Callable[[Column, Column], Column],
) -> Callable[[Column, Column], Column]:
    def combine(far: Column, near: Column) -> Column:
        merged = _state_update(
            far["restarts"], merge_values(far["value"], near["value"])
        )
        return when(near["restarts"], near).otherwise(merged)

    return combine
