"""Check the two Markov chain jobs and their linear solver against reference calculations."""

from collections import defaultdict
from itertools import groupby, pairwise

import numpy as np
import pytest

from pagetrail.catalog import with_shared_definitions
from pagetrail.jobs.scrolls import (
    contact_reach_odds,
    section_flow_rank,
    top_section_paths,
)
from pagetrail.operators import equations
from pagetrail.operators.equations import solve_per_layout
from tests.building import make_scroll, read_stored_rows, write_tables
from tests.comparing import run_sql, collect_sorted_tuples

CONSTANTS_SCHEMA = "layout_id long, section_ord int, constant double"
WEIGHTS_SCHEMA = "layout_id long, section_ord int, other_ord int, weight double"


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def compute_section_transitions(data_dir):
    """Return the transition targets per layout and section, with ``None`` marking an exit."""
    paths_sql = """
        SELECT layout_id, list(section_ord ORDER BY seq) AS ords
        FROM located GROUP BY visitor_id, visit_id, layout_id
    """
    layouts = defaultdict(lambda: defaultdict(list))
    for path in run_sql(data_dir, with_shared_definitions(paths_sql)).to_pylist():
        stays = [section for section, _ in groupby(path["ords"])]
        for section, target in pairwise([*stays, None]):
            layouts[path["layout_id"]][section].append(target)
    return layouts


def read_section_ids(data_dir):
    layouts = defaultdict(dict)
    for row in read_stored_rows(data_dir, "sections"):
        layouts[row["layout_id"]][row["section_ord"]] = row["section_id"]
    return layouts


def test_flow_rank_matches_power_iteration(spark, data_dir):
    expected = {}
    section_ids = read_section_ids(data_dir)
    for layout_id, transitions in compute_section_transitions(data_dir).items():
        sections = list(section_ids[layout_id])
        counts = np.array(
            [[transitions[s].count(t) for t in sections] for s in sections], float
        )
        if counts.any():
            counts[~counts.any(axis=1)] = 1
            transition_matrix, scores = counts / counts.sum(
                axis=1, keepdims=True
            ), np.zeros(len(sections))
            for _ in range(300):
                scores = 0.15 / len(sections) + 0.85 * scores @ transition_matrix
            expected |= {
                (layout_id, s): score for s, score in zip(sections, scores, strict=True)
            }
    actual = {
        row[:2]: row[2]
        for row in collect_sorted_tuples(section_flow_rank(spark, data_dir))
    }
    assert actual == pytest.approx(expected, abs=1e-12)


def test_contact_reach_probabilities_satisfy_absorption_equations(spark, data_dir):
    rows = collect_sorted_tuples(contact_reach_odds(spark, data_dir))
    probs = {(layout_id, section): prob for layout_id, section, _, prob in rows}
    layouts = compute_section_transitions(data_dir)
    section_ids = read_section_ids(data_dir)
    assert len(rows) == sum(map(len, layouts.values()))
    for layout_id, section, stay_count, prob in rows:
        transitions = layouts[layout_id]
        mean = np.mean(
            [probs.get((layout_id, target), 0) for target in transitions[section]]
        )
        assert stay_count == len(transitions[section])
        assert prob == pytest.approx(
            1 if section_ids[layout_id][section] == "contact" else mean, 1e-10
        )

        reachable = {section}
        for _ in transitions:
            reachable |= {
                target
                for s in reachable
                for target in transitions[s]
                if target is not None
            }
        assert (prob > 0) == any(
            section_ids[layout_id][s] == "contact" for s in reachable
        )


@pytest.mark.parametrize(
    ("size", "degree", "per_task"),
    [(40, 1, 9), (40, 3, 20), (600, 4, 600), (30, 30, 30)],
)
def test_solver_matches_direct_solution_for_any_task_size(
    spark, size, degree, per_task
):
    rng = np.random.default_rng(1)
    matrix = np.zeros((size + 2, size + 2))
    for _ in range(degree):
        matrix[np.arange(size), rng.permutation(size)] += 0.9999 / degree
    # The other unknowns depend on the last two, which depend only on each other.
    matrix[[0, size, size + 1], [size, size + 1, size]] = 1e-5, 0.5, 0.5
    constants = [(1, n, float(n == 0)) for n in range(size + 2)] + [(2, 0, 3.0)]
    weights = [(1, s, t, float(matrix[s, t])) for s, t in np.argwhere(matrix).tolist()]
    tables = spark.createDataFrame(constants, CONSTANTS_SCHEMA), spark.createDataFrame(
        weights, WEIGHTS_SCHEMA
    )
    solution = collect_sorted_tuples(
        solve_per_layout(*tables, unknowns_per_task=per_task + 2)
    )
    expected = np.linalg.solve(np.eye(size + 2) - matrix, np.eye(size + 2)[0])
    assert [value for _, _, value in solution[:-1]] == pytest.approx(
        expected, rel=1e-10, abs=1e-11
    )
    assert solution[-3:] == [(1, size, 0.0), (1, size + 1, 0.0), (2, 0, 3.0)]


def test_dense_system_is_reduced_by_joins_to_task_term_limit(spark, monkeypatch):
    size = 12
    max_terms = 120
    original_solve = equations._solve_systems

    def solve_with_size_check(systems):
        if any(len(system) > max_terms for system in systems):
            raise ValueError("A task was given too many terms.")
        return original_solve(systems)

    monkeypatch.setattr(equations, "_solve_systems", solve_with_size_check)
    matrix = 0.999 * np.random.default_rng(2).dirichlet(np.ones(size), size)
    constants = [(1, n, 1.0) for n in range(size)] + [(2, 0, 3.0)]
    weights = [(1, s, t, float(matrix[s, t])) for s, t in np.argwhere(matrix).tolist()]
    tables = spark.createDataFrame(constants, CONSTANTS_SCHEMA), spark.createDataFrame(
        weights, WEIGHTS_SCHEMA
    )
    solution = collect_sorted_tuples(
        solve_per_layout(*tables, terms_per_task=max_terms, dense_unknowns=4)
    )
    expected = np.linalg.solve(np.eye(size) - matrix, np.ones(size))
    assert [value for _, _, value in solution] == pytest.approx(
        [*expected, 3.0], rel=1e-10
    )


def test_thousand_fully_connected_sections_skip_join_based_elimination(
    spark, monkeypatch
):
    size = 1000
    monkeypatch.setattr(equations, "_eliminate_some", None)
    endpoint_exprs = [
        f"int(id div {size}) AS section_ord",
        f"int(id % {size}) AS other_ord",
    ]
    weights = spark.range(size**2).selectExpr(
        "1L AS layout_id", *endpoint_exprs, "id % 7 / 3100 AS weight"
    )
    weights = weights.union(spark.sql(f"SELECT 1L, {size}, {size}, 0.5D"))
    constants = spark.range(size + 1).selectExpr(
        "1L AS layout_id", "int(id) AS section_ord", "double(id % 5) AS constant"
    )
    matrix = (np.arange(size**2) % 7 / 3100).reshape(size, size)
    expected = np.linalg.solve(np.eye(size) - matrix, np.arange(size) % 5)
    *values, isolated_value = (
        value
        for *_, value in collect_sorted_tuples(solve_per_layout(constants, weights))
    )
    assert values == pytest.approx(expected, rel=1e-9) and isolated_value == 0


def test_solver_supports_sparse_section_ordinals(spark):
    constants = spark.createDataFrame([(1, 0, 1.0), (1, 10**6, 0.0)], CONSTANTS_SCHEMA)
    weights = spark.createDataFrame(
        [(1, 0, 10**6, 0.999), (1, 10**6, 0, 1.0)], WEIGHTS_SCHEMA
    )
    solution = collect_sorted_tuples(solve_per_layout(constants, weights))
    assert np.allclose(solution, [(1, 0, 1000), (1, 10**6, 1000)])


def test_long_cycles_with_slow_absorption_are_solved_exactly(spark, tmp_path):
    # Two visits traverse each cycle twice. One then exits, and the other moves to contact.
    sizes = (2048, 2049, 10_000)
    sections = []
    events = []
    for size in sizes:
        names = [None] * size + ["contact"]
        sections += [
            (size, n, name, 100.0 * n + 50, 100.0) for n, name in enumerate(names)
        ]
        for visit, suffix in enumerate([[], [size]]):
            ids = {"layout_id": size, "visitor_id": size, "visit_id": visit}
            for section in [*range(size), *range(size), *suffix]:
                events.append(make_scroll(len(events), 100.0 * section + 1, **ids))
    data_dir = write_tables(tmp_path, interactions=events, sections=sections)

    probs = [
        row[-1] for row in collect_sorted_tuples(contact_reach_odds(spark, data_dir))
    ]
    assert probs == pytest.approx([prob for n in sizes for prob in [0.5] * n + [1]])
    expected = []
    for size in sizes:
        # An unnormalised score is 1 + 0.85 * inflow, so it converges to 1 / 0.15.
        steady_state = 1 / 0.15
        cycle_scores = steady_state - steady_state / 3 * 0.85 ** np.arange(1, size + 1)
        scores = np.append(cycle_scores, 1 + 0.85 * steady_state / 3)
        expected += list(scores / scores.sum())
    actual = [
        row[-1] for row in collect_sorted_tuples(section_flow_rank(spark, data_dir))
    ]
    assert actual == pytest.approx(expected, rel=1e-10)


def test_top_paths_are_grouped_by_path_string_without_truncation(spark, tmp_path):
    sections = [
        (1, n, name, 100.0 * n + 50, 100.0) for n, name in enumerate(["a", "b", "a>b"])
    ]
    visit_paths = [[0, 1], [2], [1, 0], [0, 1] * 5000]
    events = [
        make_scroll(100_000 * visit + step, 100.0 * section + 1, visit_id=visit)
        for visit, path in enumerate(visit_paths)
        for step, section in enumerate(path)
    ]
    paths = top_section_paths(
        spark, write_tables(tmp_path, interactions=events, sections=sections)
    )
    assert collect_sorted_tuples(paths) == [
        (1, "a>b", 2),
        (2, ">".join(["a>b"] * 5000), 1),
        (3, "b>a", 1),
    ]
