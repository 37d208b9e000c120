"""Finds ancestors and descendants at any nesting depth without a self-join.

A sweep in document order counts the open ranges at each element, called its *level*. The nearest
ancestor of an element at level n is the most recent range that opened level n.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, explode, isnotnull, lit, when

from pagetrail.functions.columns import any_of
from pagetrail.plans.folds import Fold, next_non_null, last_non_null, running_sum
from pagetrail.plans.timeline import Timeline

# Sweep order within one ordinal: visit the element, open its range, close ranges that end there.
_MEET, _OPEN, _CLOSE = 0, 1, 2


def add_nearest_ancestors(pages: Timeline, **columns: Column) -> Timeline:
    """For each keyword, add its value from the element's nearest ancestor where it is not null.

    ``<keyword>_level`` is the number of such ancestors. ``pages`` holds the elements in document
    order; their ranges must be nested or disjoint.

    >>> add_nearest_ancestors(pages, parent=F.col("elem_ord"), form=F.when(has_tag("form"), ...))
    """
    phase = col("phase")
    is_ancestor = (col("end_ord") > col("elem_ord")) & any_of(map(isnotnull, columns))
    phases = when(is_ancestor, lit([_MEET, _OPEN, _CLOSE])).otherwise(lit([_MEET]))
    position = when(phase == _CLOSE, col("end_ord")).otherwise(col("elem_ord"))
    sweep_events = pages.with_columns(**columns).transform(
        lambda df: df.withColumn("phase", explode(phases)).withColumn(
            "elem_ord", position
        ),
        then_by=["phase"],
    )

    level_delta = when(phase == _OPEN, 1).when(phase == _CLOSE, -1)
    levels = {
        f"{name}_level": running_sum(when(isnotnull(name), level_delta))
        for name in columns
    }
    sweep = sweep_events.scan(**levels).where(phase != _CLOSE)
    for name in columns:
        sweep = sweep.scan(
            f"{name}_level", **{name: last_non_null(when(phase == _OPEN, col(name)))}
        )
    return sweep.where(phase == _MEET)


def first_descendant(condition: Column) -> Fold:
    """Return a fold for the ``elem_ord`` of the first descendant matching ``condition``, or null."""
    next_match = next_non_null(when(condition, col("elem_ord")))
    return next_match.then(lambda elem_ord: when(elem_ord <= col("end_ord"), elem_ord))
