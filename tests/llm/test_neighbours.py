import math

import numpy as np

from pagetrail.llm import neighbours
from pagetrail.llm.neighbours import (
    RELAXATION,
    BatchTreeSearch,
    VantageTree,
    nearest_neighbours,
)
from tests.comparing import collect_sorted_tuples
from tests.llm.samples import VECTORS_SCHEMA, with_conflicting_columns


def find_neighbours_brute_force(
    points: np.ndarray, query_ids: range, k: int
) -> list[tuple]:
    results = []
    for query_id in query_ids:
        distances = np.linalg.norm(points - points[query_id], axis=1)
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, distances[vec_id])
            for rank, vec_id in enumerate(ranked_ids[:k], 1)
        ]
    return results


def test_unrelaxed_search_is_exact_across_shards_with_ties_and_duplicates(spark):
    points = np.random.default_rng(1).integers(1, 7, size=(900, 3)).astype(float)
    points[::3] = points[0]
    vectors_df = spark.createDataFrame(list(enumerate(points.tolist())), VECTORS_SCHEMA)
    queries_df = vectors_df.where("vec_id % 4 = 0")
    result_df = nearest_neighbours(
        queries_df, vectors_df, relaxation=1, shard_bytes=3600, leaf_rows=12
    )
    assert collect_sorted_tuples(result_df) == find_neighbours_brute_force(
        points, range(0, 900, 4), 10
    )


def test_builds_each_tree_once_across_query_batches(spark, monkeypatch):
    indexed_count = spark.sparkContext.accumulator(0)
    original_tree_cls = VantageTree

    def count_and_build_tree(ids, *args):
        indexed_count.add(len(ids))
        return original_tree_cls(ids, *args)

    monkeypatch.setattr(neighbours, "VantageTree", count_and_build_tree)
    monkeypatch.setattr(neighbours, "_QUERIES_AT_ONCE", 40)
    points = np.random.default_rng(3).normal(size=(600, 4))
    vectors_df = spark.createDataFrame(list(enumerate(points.tolist())), VECTORS_SCHEMA)
    result_df = nearest_neighbours(
        vectors_df, vectors_df, k=2, relaxation=1, shard_bytes=3000
    )
    assert (
        collect_sorted_tuples(result_df)
        == find_neighbours_brute_force(points, range(600), 2)
        and indexed_count.value == 600
    )


def test_relaxation_reduces_comparisons_within_approximation_bound():
    points = np.random.default_rng(2).normal(size=(6000, 6))
    ids = np.arange(len(points))
    exact = find_neighbours_brute_force(points, range(200), 10)
    tree = VantageTree(ids, points, leaf_rows=16)
    comparisons = {}
    recall = {}
    for factor in (1, RELAXATION, 4):
        search = BatchTreeSearch(tree, ids[:200], points[:200], 10, factor)
        query_ids, vec_ids, scores = (
            column.to_pylist() for column in search.run().columns
        )
        hits = set(zip(query_ids, vec_ids, strict=True)) & {
            (row[0], row[2]) for row in exact
        }
        comparisons[factor], recall[factor] = search.compared, len(hits) / len(exact)
        assert all(
            score <= factor * row[3] for score, row in zip(scores, exact, strict=True)
        )
    assert (
        comparisons[4]
        < comparisons[RELAXATION]
        < comparisons[1]
        < 200 * len(points) / 2
    )
    assert recall[1] == 1 and recall[RELAXATION] >= 0.9


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [3.0, 0.0]),
        (2, [0.0, 4.0]),
        (2, [0.0, 4.0]),
        (3, [1.0]),
        (None, [3.0, 0.1]),
    ]
    vectors_df = spark.createDataFrame(
        rows + list(enumerate(invalid_vectors, 10)), VECTORS_SCHEMA
    )
    result_df = nearest_neighbours(
        with_conflicting_columns(vectors_df), with_conflicting_columns(vectors_df)
    )
    assert collect_sorted_tuples(result_df) == [(1, 1, 2, 5.0), (2, 1, 1, 5.0)]
