"""Nearest neighbours by Euclidean distance, with a vantage-point tree in each shard.

Vectors are hash-partitioned by id into shards of bounded size, so duplicates and dense regions
spread evenly. Each shard is shuffled once and its tree is built once. All queries are then
streamed through the tree in bounded blocks, and the shard returns its local top k for each.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from pagetrail.llm.support.vectors import as_matrix, validate_vectors
from pagetrail.sources.scratch import materialize

NEIGHBOURS = 10
RELAXATION = 1.5
# Size of a shard's vectors in double precision. Building its tree needs about four times this.
SHARD_BYTES = 128 << 20
LEAF_ROWS = 256

_MIN_SHARD_ROWS = 16_384
_QUERIES_AT_ONCE = 2048
_BLOCK_KEYS = ("shard", "dimensions", "is_query")
# Well above the relative rounding error of a distance, so rounding never prunes a neighbour.
_EPSILON = 1e-9
_SENTINEL_ID = np.iinfo(np.int64).max
_NEIGHBOURS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = NEIGHBOURS,
    relaxation: float = RELAXATION,
    shard_bytes: int = SHARD_BYTES,
    leaf_rows: int = LEAF_ROWS,
) -> DataFrame:
    """Return each query's ``k`` approximate nearest neighbours: ``query_id, rank, vec_id, score``.

    Both inputs have ``vec_id, embedding``; other columns are ignored. ``rank`` starts at 1.
    ``score`` is the exact distance in double precision, and ties go to the smaller id. A query
    never matches its own id.

    A branch is pruned when ``relaxation`` times its distance lower bound exceeds the current k-th
    best distance. At 1 the search is exact. Above 1, the distance at each rank is within that
    factor of the true one. Queries are replicated to every shard, so shards grow until the
    replicated queries no longer outnumber the candidates or the shards reach ``shard_bytes``. Set
    that as high as task memory allows.

    Null ids are dropped, as are vectors that are null, zero, or contain null or non-finite values.
    Ids are deduplicated. Only vectors of equal dimension are compared. A query with fewer than
    ``k`` candidates returns all of them, and empty input returns an empty DataFrame.
    """
    if relaxation < 1 or k < 1:
        raise ValueError("relaxation and k must be at least 1.")
    queries, candidates = (
        materialize(validate_vectors(df).dropna()) for df in (queries, candidates)
    )
    n_candidates, n_elements = candidates.agg(count("*"), F.sum(size("vector"))).first()
    preferred_shards = min(
        n_candidates / _MIN_SHARD_ROWS, n_candidates / max(queries.count(), 1)
    )
    n_shards = math.ceil(max(1, preferred_shards, 8 * (n_elements or 0) / shard_bytes))

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = {}
        for (shard, dimensions, is_query), blocks in groupby(
            _split_into_blocks(batches), _block_key
        ):
            if not is_query:
                trees.clear()
                points = _points(pa.Table.from_batches(blocks))
                trees[shard, dimensions] = VantageTree(*points, leaf_rows)
            elif tree := trees.get((shard, dimensions)):
                for block in blocks:
                    yield from BatchTreeSearch(
                        tree, *_points(block), k, relaxation
                    ).run().to_batches()

    candidate_shard = pmod(xxhash64("vec_id"), lit(n_shards)).alias("shard")
    all_shards = explode(sequence(lit(0), lit(n_shards - 1)))
    matches = (
        candidates.select("*", candidate_shard, lit(0).alias("is_query"))
        .union(queries.select("*", all_shards, lit(1)))
        .withColumn("dimensions", size("vector"))
        .repartition("shard")
        .sortWithinPartitions(*_BLOCK_KEYS)
        .mapInArrow(search_partition, "query_id bigint, vec_id bigint, score double")
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _split_into_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into bounded blocks whose rows share the same ``_BLOCK_KEYS`` values."""
    for batch in batches:
        changes = np.diff([batch[name].to_numpy() for name in _BLOCK_KEYS]).any(axis=0)
        bounds = {
            *range(0, len(batch), _QUERIES_AT_ONCE),
            *np.flatnonzero(changes) + 1,
            len(batch),
        }
        yield from (batch[start:stop] for start, stop in pairwise(sorted(bounds)))


def _block_key(block: pa.RecordBatch) -> tuple[int, ...]:
    return tuple(block[name][0].as_py() for name in _BLOCK_KEYS)


def _points(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return rows["vec_id"].to_numpy(), as_matrix(rows["vector"])


@dataclass(frozen=True)
class _Branch:
    """A subtree of points at distance ``nearest`` to ``farthest`` from the parent's vantage point.

    A leaf has ``members``. An internal node has a ``vantage`` point and two ``children``.
    """

    nearest: float
    farthest: float
    members: np.ndarray | None = None
    vantage: np.ndarray | None = None
    children: tuple["_Branch", ...] = ()


class VantageTree:
    """A VP-tree that recursively splits points in half by distance from a vantage point.

    Splitting by rank rather than by radius keeps the tree balanced when there are duplicates.
    """

    def __init__(
        self, ids: np.ndarray, points: np.ndarray, leaf_rows: int = LEAF_ROWS
    ) -> None:
        # Sort by id so the tree does not depend on row order after the shuffle.
        order = np.argsort(ids)
        self.ids = ids[order]
        self.points = points[order]
        self._leaf_rows = leaf_rows
        self.root = self._grow(np.arange(len(ids)), 0.0, np.inf)

    def _grow(
        self, members: np.ndarray, min_distance: float, max_distance: float
    ) -> _Branch:
        if len(members) <= self._leaf_rows:
            return _Branch(min_distance, max_distance, members)
        # Use the point farthest from the parent's vantage: distances vary most from the boundary.
        vantage = self.points[members[-1]]
        distances = np.linalg.norm(self.points[members] - vantage, axis=1)
        children = tuple(
            self._grow(members[half], distances[half[0]], distances[half[-1]])
            for half in np.array_split(np.argsort(distances, kind="stable"), 2)
        )
        return _Branch(min_distance, max_distance, None, vantage, children)


class BatchTreeSearch:
    """Searches a tree for a batch of queries at once. ``compared`` counts distance evaluations."""

    def __init__(
        self,
        tree: VantageTree,
        ids: np.ndarray,
        points: np.ndarray,
        k: int,
        relaxation: float,
    ) -> None:
        self._tree = tree
        self._ids = ids
        self._points = points
        self._k, self._relaxation = k, relaxation
        self._best = np.full((len(ids), k), np.inf)
        self._best_ids = np.full((len(ids), k), _SENTINEL_ID)
        self._home = np.zeros(len(ids), np.int64)
        self.compared = 0

    def run(self) -> pa.Table:
        """Scan each query's own leaf for an initial bound, then search all unpruned branches."""
        all_queries = np.arange(len(self._ids))
        self._go_home(self._tree.root, all_queries)
        self._explore(self._tree.root, all_queries)
        found = np.isfinite(self._best)
        columns = [
            self._ids[found.nonzero()[0]],
            self._best_ids[found],
            self._best[found],
        ]
        return pa.table(columns, _NEIGHBOURS_SCHEMA)

    def _go_home(self, branch: _Branch, queries: np.ndarray) -> None:
        if branch.members is not None:
            self._home[queries] = branch.members[0]
            self._scan(branch.members, queries)
        elif len(queries):
            inner, outer = branch.children
            distances = np.linalg.norm(self._points[queries] - branch.vantage, axis=1)
            self._go_home(inner, queries[distances <= inner.farthest])
            self._go_home(outer, queries[distances > inner.farthest])

    def _explore(self, branch: _Branch, queries: np.ndarray) -> None:
        if branch.members is not None:
            self._scan(
                branch.members, queries[self._home[queries] != branch.members[0]]
            )
        elif len(queries):
            distances = np.linalg.norm(self._points[queries] - branch.vantage, axis=1)
            for child in branch.children:
                # Triangle-inequality lower bound on the distance to any point in the child.
                bound = np.maximum(
                    child.nearest - distances, distances - child.farthest
                )
                bound -= _EPSILON * (distances + child.farthest)
                self._explore(
                    child, queries[bound * self._relaxation <= self._best[queries, -1]]
                )

    def _scan(self, members: np.ndarray, queries: np.ndarray) -> None:
        """Prefilter candidates with one matrix product, then compute their exact distances."""
        self.compared += len(queries) * len(members)
        points = self._tree.points[members]
        ids = self._tree.ids[members]
        query_points = self._points[queries]
        sq_norms = (query_points**2).sum(axis=1)[:, None] + (points**2).sum(axis=1)
        sq_dists = sq_norms - 2 * query_points @ points.T
        not_self = self._ids[queries, None] != ids
        limit = self._best[queries, -1] ** 2
        if len(members) > self._k and np.isinf(limit).any():
            upper_bounds = np.where(not_self, sq_dists + _EPSILON * sq_norms, np.inf)
            limit = np.minimum(
                limit, np.partition(upper_bounds, self._k - 1)[:, self._k - 1]
            )
        rows, columns = np.nonzero(
            not_self & (sq_dists - _EPSILON * sq_norms <= limit[:, None])
        )
        distances = np.linalg.norm(query_points[rows] - points[columns], axis=1)
        self._offer(queries[rows], ids[columns], distances)

    def _offer(
        self, queries: np.ndarray, ids: np.ndarray, distances: np.ndarray
    ) -> None:
        unique_queries = np.unique(queries)
        queries = np.append(queries, unique_queries.repeat(self._k))
        ids = np.append(ids, self._best_ids[unique_queries])
        distances = np.append(distances, self._best[unique_queries])
        order = np.lexsort((ids, distances, queries))
        top_k = order[
            queries[order].searchsorted(unique_queries)[:, None] + np.arange(self._k)
        ]
        self._best[unique_queries], self._best_ids[unique_queries] = (
            distances[top_k],
            ids[top_k],
        )
