"""Propagate values down chains and trees of any depth using pointer doubling."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from pagetrail.plans.joins import salted_lookup_join
from pagetrail.sources.scratch import materialize


def fold_from_roots(
    nodes: DataFrame, combine: Callable[[Column, Column], Column]
) -> DataFrame:
    """Combine the values along the path from the root to each node.

    Takes ``node, parent, value`` rows and returns ``node, value``. Roots have a null parent, and
    every other parent must exist as a node. ``combine(ancestor, descendant)`` must be associative.

    Each iteration doubles the distance that a pointer spans, so depth n takes log2(n) iterations.
    An iteration writes only the rows that had not yet reached their root. Once few remain, Spark
    broadcasts them instead of shuffling the rest.
    """
    current = materialize(nodes.select("node", "parent", "value"))
    resolved = current.where("parent IS NULL")
    while not (unresolved := current.where("parent IS NOT NULL")).isEmpty():
        ancestors = resolved.union(unresolved).toDF("parent", "further", "upper")
        updated = salted_lookup_join(unresolved, ancestors, ["parent"], "node").select(
            "node", "further", combine(col("upper"), col("value"))
        )
        current = materialize(updated.toDF(*current.columns))
        resolved = resolved.union(current.where("parent IS NULL"))
    return resolved.drop("parent")
