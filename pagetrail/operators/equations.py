"""Solves one linear system per layout: ``value(s) = constant(s) + sum(weight(s, t) * value(t))``.

Unknowns are eliminated by substitution, which is exact and whose cost does not depend on the
chain's absorption rate. Elimination uses Spark joins until a layout's unknowns and terms fit in one
task, as typical layouts do from the start. The task continues eliminating while fill-in stays low.
The remaining system is well connected, so GMRES reduces its residual to rounding error in a few
iterations. A layout with few unknowns but very many terms is solved directly as a dense matrix.
"""

import heapq
import sys
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    inline,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from pagetrail.plans.joins import lookup_join
from pagetrail.sources.schemas import SECTION_KEYS
from pagetrail.sources.scratch import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNKNOWNS_PER_TASK = 65_536
TERMS_PER_TASK = 524_288
# Up to this many unknowns fit in one task regardless of term count: the dense matrix takes 32 MB.
MAX_DENSE_UNKNOWNS = 2048

_OTHER_SECTION_KEYS = ("layout_id", "other_ord")
# A task eliminates an unknown only if doing so creates at most this many terms.
_MAX_FILL_IN = 100
_RESIDUAL_TOLERANCE = 1e-14

# Maps each unknown to its weights, keyed by the referenced unknown. The constant's key is ``None``.
Equations = dict[int, dict[int | None, float]]


def solve_per_layout(
    constants: DataFrame,
    weights: DataFrame,
    unknowns_per_task: int = UNKNOWNS_PER_TASK,
    terms_per_task: int = TERMS_PER_TASK,
    dense_unknowns: int = MAX_DENSE_UNKNOWNS,
) -> DataFrame:
    """Solve each layout's system, returning ``layout_id, section_ord, value`` per ``constants`` row.

    ``constants`` has ``layout_id, section_ord, constant`` for every unknown, and ``weights`` has
    ``layout_id, section_ord, other_ord, weight``. Constants and weights must be non-negative. For
    the solution to be unique, the weights must lose mass, as in an absorbing Markov chain. An
    unknown that no constant contributes to, directly or indirectly, is exactly 0.
    """
    # Represent each constant as a term with a null other_ord.
    constant_terms = constants.select(*SECTION_KEYS, lit(None).cast("int"), "constant")
    terms = materialize(
        weights.select(*SECTION_KEYS, "other_ord", "weight").union(constant_terms)
    )
    ready_terms, eliminated = terms.limit(0), []
    unknown_count = count_if(isnull("other_ord"))
    has_too_many_terms = (count("*") > terms_per_task) & (
        unknown_count > dense_unknowns
    )
    too_large = ((unknown_count > unknowns_per_task) | has_too_many_terms).alias(
        "too_large"
    )
    while not (
        oversized_layouts := terms.groupBy("layout_id")
        .agg(too_large)
        .where("too_large")
    ).isEmpty():
        ready_terms = ready_terms.union(
            lookup_join(terms, oversized_layouts, ["layout_id"], "left_anti")
        )
        oversized_terms = lookup_join(
            terms, oversized_layouts, ["layout_id"], "left_semi"
        )
        definitions, terms = _eliminate_some(oversized_terms, seed=len(eliminated))
        eliminated.append(definitions)

    system = collect_list(struct("section_ord", "other_ord", "weight")).alias("system")
    solve_udf = arrow_udf(
        _solve_systems, "array<struct<section_ord int, value double>>"
    )
    systems = ready_terms.union(terms).groupBy("layout_id").agg(system)
    values = materialize(systems.select("layout_id", inline(solve_udf("system"))))
    for definitions in reversed(eliminated):
        substituted = lookup_join(
            definitions,
            values.toDF(*_OTHER_SECTION_KEYS, "known"),
            _OTHER_SECTION_KEYS,
            "left",
        )
        value = F.sum(col("weight") * coalesce("known", lit(1.0))).alias("value")
        values = values.union(
            materialize(substituted.groupBy(*SECTION_KEYS).agg(value))
        )
    return values


def _eliminate_some(terms: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Eliminate an independent set of unknowns, returning their equations and the reduced system.

    An unknown is selected if its hash is lower than all its neighbours', or about a third of a chain.
    """
    section_ord = col("section_ord")
    other_ord = col("other_ord")
    hash_ranks = (
        struct(xxhash64(end, lit(seed)), end.alias("end"))
        for end in (section_ord, other_ord)
    )
    higher_ranked = greatest(*hash_ranks)["end"].alias("section_ord")
    excluded = terms.where(section_ord != other_ord).select("layout_id", higher_ranked)
    self_loops = (
        terms.where(section_ord == other_ord)
        .groupBy(*SECTION_KEYS)
        .agg(F.sum("weight").alias("loop"))
    )
    selected = lookup_join(
        terms.where(~section_ord.eqNullSafe(other_ord)),
        excluded,
        SECTION_KEYS,
        "left_anti",
    )
    scaled_weight = (col("weight") / (1 - coalesce("loop", lit(0.0)))).alias("weight")
    definitions = materialize(
        lookup_join(selected, self_loops, SECTION_KEYS, "left").select(
            *SECTION_KEYS, other_ord, scaled_weight
        )
    )

    remaining = lookup_join(terms, definitions, SECTION_KEYS, "left_anti")
    new_other_ord = (
        when(isnull("factor"), other_ord).otherwise(col("further")).alias("other_ord")
    )
    substituted = (
        lookup_join(
            remaining,
            definitions.toDF(*_OTHER_SECTION_KEYS, "further", "factor"),
            _OTHER_SECTION_KEYS,
            "left",
        )
        .groupBy(*SECTION_KEYS, new_other_ord)
        .agg(F.sum(col("weight") * coalesce("factor", lit(1.0))).alias("weight"))
    )
    return definitions, materialize(substituted)


def _solve_systems(systems: pa.Array) -> pa.Array:
    def solve(system: pa.StructArray) -> list[tuple[int, float]]:
        if (
            len(system) > TERMS_PER_TASK
            and system.field("other_ord").null_count <= MAX_DENSE_UNKNOWNS
        ):
            return _solve_dense(system)
        equations = defaultdict(lambda: defaultdict(float))
        columns = (column.to_pylist() for column in system.flatten())
        for unknown, other, weight in zip(*columns, strict=True):
            equations[unknown][other] += weight
        definitions = _eliminate_low_cost_unknowns(equations)
        values = _solve_gmres(equations) if equations else {}
        for unknown, terms in reversed(definitions.items()):
            values[unknown] = sum(
                weight * values.get(other, 1) for other, weight in terms.items()
            )
        return list(values.items())

    result_type = pa.list_(
        pa.struct([("section_ord", pa.int32()), ("value", pa.float64())])
    )
    return pa.array([solve(system.values) for system in systems], result_type)


def _solve_dense(system: pa.StructArray) -> list[tuple[int, float]]:
    section_ords, other_ords, weights = system.flatten()
    unknowns = section_ords.unique()
    size = len(unknowns)
    indices = (
        pc.index_in(column, unknowns).fill_null(size).to_numpy()
        for column in (section_ords, other_ords)
    )
    matrix = np.zeros((size, size + 1))
    np.add.at(matrix, tuple(indices), weights.to_numpy())
    values = np.linalg.solve(np.eye(size) - matrix[:, :-1], matrix[:, -1])
    # Unknowns that are unreachable from any constant must be exactly 0, despite rounding error.
    reachable, frontier = np.zeros(size, bool), [size]
    while len(frontier := np.flatnonzero(matrix[:, frontier].any(axis=1) & ~reachable)):
        reachable[frontier] = True
    return list(
        zip(
            unknowns.to_pylist(), np.where(reachable, values, 0.0).tolist(), strict=True
        )
    )


def _eliminate_low_cost_unknowns(equations: Equations) -> Equations:
    """Eliminate unknowns in place, lowest fill-in first, and return their equations in that order."""
    dependents, definitions = defaultdict(set), {}
    for unknown, terms in equations.items():
        for other in terms:
            dependents[other].add(unknown)

    def estimate_fill_in(unknown: int) -> int:
        return len(dependents[unknown]) * len(equations[unknown])

    queue = sorted((estimate_fill_in(unknown), unknown) for unknown in equations)
    while queue and queue[0][0] <= _MAX_FILL_IN:
        queued_fill_in, unknown = heapq.heappop(queue)
        if unknown in definitions or queued_fill_in != estimate_fill_in(unknown):
            continue
        terms, referrers = equations.pop(unknown), dependents.pop(unknown) - {unknown}
        pivot = 1 - terms.pop(unknown, 0)
        terms = definitions[unknown] = {
            other: weight / pivot for other, weight in terms.items()
        }
        for referrer in referrers:
            factor = equations[referrer].pop(unknown)
            for other, weight in terms.items():
                equations[referrer][other] += factor * weight
        for other in terms:
            dependents[other] |= referrers
            dependents[other].discard(unknown)
        for changed in (referrers | terms.keys()) - {None}:
            heapq.heappush(queue, (estimate_fill_in(changed), changed))
    return definitions


def _solve_gmres(equations: Equations) -> dict[int, float]:
    """Solve using GMRES without restarts, which takes at most one iteration per unknown."""
    unknown_index = {unknown: i for i, unknown in enumerate(equations)}
    constants = np.array([terms.pop(None, 0.0) for terms in equations.values()])
    rows = np.repeat(
        np.arange(len(unknown_index)), [len(terms) for terms in equations.values()]
    )
    columns = np.array(
        [unknown_index[other] for terms in equations.values() for other in terms]
    )
    weights = np.array(
        [weight for terms in equations.values() for weight in terms.values()]
    )
    if not (rhs_norm := np.linalg.norm(constants)):
        return dict.fromkeys(unknown_index, 0.0)

    # The relative residual is 1 / norm(normal), where normal is orthogonal to the Hessenberg columns.
    basis = constants[None] / rhs_norm
    hessenberg = np.zeros((1, 0))
    normal = np.ones(1)
    while True:
        next_vector = basis[-1] - np.bincount(
            rows, weights * basis[-1][columns], len(unknown_index)
        )
        hessenberg = np.pad(hessenberg, (0, 1))
        for _ in range(2):
            hessenberg[:-1, -1] += (projection := basis @ next_vector)
            next_vector -= projection @ basis
        hessenberg[-1, -1] = next_norm = np.linalg.norm(next_vector)
        normal_dot = normal @ hessenberg[:-1, -1]
        if next_norm <= _RESIDUAL_TOLERANCE * abs(normal_dot) or len(basis) == len(
            unknown_index
        ):
            break
        basis = np.vstack([basis, next_vector / next_norm])
        normal = np.append(normal, -normal_dot / next_norm)
    coefficients = np.linalg.lstsq(
        hessenberg, rhs_norm * np.eye(len(hessenberg))[0], rcond=0
    )[0]
    return dict(zip(unknown_index, (coefficients @ basis).tolist(), strict=True))
