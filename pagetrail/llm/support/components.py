"""Distributed connected components using alternating large-star and small-star contractions.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm needs
only min aggregations, which combine map-side, and lookup joins, which can be salted, so a component
never has to fit in one task. Each task also merges its local edges to reduce the iteration count.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from pagetrail.plans.joins import lookup_join, salted_lookup_join
from pagetrail.sources.scratch import materialize

# Each edge points from a node to one with a smaller id.
EDGE_SCHEMA = "node bigint, root bigint"

_MAX_EDGES_IN_MEMORY = 1 << 20


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for each non-root node, where ``root`` is its component's smallest node.

    Every iteration is materialized, so losing an executor recomputes at most part of one iteration.
    """
    edges = _merge_within_partitions(edges)
    while not _is_star_forest(edges):
        edges = _merge_within_partitions(_small_star(_large_star(edges)))
    return edges


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the pairs, starting from ``roots``, and return each index's smallest connected index."""
    while True:
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return roots
        left = left[is_disjoint]
        right = right[is_disjoint]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents


def _merge_within_partitions(edges: DataFrame) -> DataFrame:
    distinct_edges = edges.select("node", "root").where("node <> root").distinct()
    return materialize(distinct_edges.mapInArrow(_merge_in_memory, EDGE_SCHEMA))


def _merge_in_memory(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def build_star_forest(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.Table.from_batches(buffer).columns]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = nodes[
            union_components(np.arange(len(nodes)), *np.split(node_indices, 2))
        ]
        return pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _MAX_EDGES_IN_MEMORY:
            yield build_star_forest(buffer)
            buffer = []
    if buffer:
        yield build_star_forest(buffer)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "end"))
    is_unconverged = (F.max("points") == 1) & (count("*") > 1)
    return (
        endpoints.groupBy("end")
        .agg(is_unconverged.alias("unsettled"))
        .where("unsettled")
        .count()
        == 0
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest parent of its root, if the root has a parent."""
    min_parents = (
        edges.groupBy("node").agg(F.min("root").alias("above")).toDF("root", "above")
    )
    return salted_lookup_join(edges, min_parents, ["root"], "node", "left").select(
        "node", coalesce("above", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    min_parents = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return (
        lookup_join(edges, min_parents, ["node"])
        .select(source_node, "lowest")
        .toDF("node", "root")
    )
