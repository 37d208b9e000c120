"""Resolve theme state for visitors with multiple open tabs.

A tab reads the stored theme once, on load. It then toggles its own copy and overwrites the stored
value, regardless of writes from other tabs. Each visit therefore inherits from the last visit to
toggle before it loaded, so a visitor's visits form a tree rather than a single sequence.
"""

import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, when

from pagetrail.operators.theme import filter_theme_toggles
from pagetrail.plans.chains import fold_from_roots
from pagetrail.plans.folds import last_non_null, running_count
from pagetrail.plans.joins import lookup_join
from pagetrail.plans.timeline import Timeline
from pagetrail.sources.schemas import EVENT_ORDER, VISIT_KEYS
from pagetrail.sources.scratch import materialize


def count_flips_before_load(log: DataFrame) -> DataFrame:
    """Count how many times the stored theme had been flipped when each visit loaded.

    ``flips`` counts only the toggles that the visit inherits; ``earlier_toggles`` counts all of the
    visitor's prior toggles. A visit is considered to load just before its first event.
    """
    first_event = F.min(struct(*EVENT_ORDER)).alias("first")
    loads = (
        log.groupBy(*VISIT_KEYS)
        .agg(first_event)
        .select(*VISIT_KEYS, "first.*", lit(False).alias("toggle"))
    )
    events = materialize(
        loads.union(
            filter_theme_toggles(log).select(*VISIT_KEYS, *EVENT_ORDER, lit(True))
        )
    )

    is_toggle = col("toggle")
    visits = (
        Timeline.of(events, ["visitor_id"], [*EVENT_ORDER, "toggle"])
        .once("event_id", "toggle")
        .scan(
            earlier_toggles=running_count(is_toggle),
            own=running_count(is_toggle).per("visit_id"),
        )
        .scan(
            parent_id=last_non_null(when(is_toggle, col("visit_id"))),
            flips=last_non_null(when(is_toggle, col("own"))).otherwise(0),
        )
        .rows.where(~is_toggle)
    )
    return _sum_ancestor_flips(
        visits.select(*VISIT_KEYS, "earlier_toggles", "parent_id", "flips")
    )


def _sum_ancestor_flips(visits: DataFrame) -> DataFrame:
    """Add the ``flips`` of each visit's ancestors to its own.

    Only parent visits take part in the iterative fold. Leaf visits join to their parent's result.
    """
    visits = materialize(visits)

    def build_node_key(id_col: str) -> Column:
        return when(isnotnull(id_col), struct("visitor_id", col(id_col).alias("id")))

    tree = visits.withColumns(
        {"node": build_node_key("visit_id"), "parent": build_node_key("parent_id")}
    )
    parents = lookup_join(
        tree, tree.select(col("parent").alias("node")), ["node"], "left_semi"
    )
    inherited = fold_from_roots(
        parents.withColumnRenamed("flips", "value"), operator.add
    )
    total_flips = (col("flips") + coalesce("inherited", lit(0))).alias("flips")
    return lookup_join(
        tree, inherited.toDF("parent", "inherited"), ["parent"], "left"
    ).select(*VISIT_KEYS, "earlier_toggles", total_flips)
