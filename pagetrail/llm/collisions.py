"""Near-duplicate detection for embeddings by collision counting in one-dimensional projections.

Similar vectors stay close under every projection. Each projection is sorted, and a vector collides
with those inside a window centred on it (Huang et al., 2015). Pairs with enough collisions are
verified by exact cosine similarity. The collision threshold is derived from the target recall.

A window covers a fixed fraction of the vectors, so counting collisions over the full table would
be quadratic. It runs in two stages instead, and the target recall covers both:

1. Ids and quantized projections are partitioned into cells, where collisions form groups of
   *candidates* (see :mod:`~pagetrail.llm.support.sketches`). No vectors are shuffled.
2. Only the candidates' vectors are fetched. Each group is sent to a single task for sorting,
   counting and verification. Groups too large for one task are hashed into cells by the signs of
   additional projections, once per LSH table (*route*).

Projections cannot separate a dense cluster of near-duplicates. However, by the triangle inequality,
vectors within half the threshold angle of a common centre are all linked. Links within such a
clique are derived from its size, and its members are only compared with vectors outside it.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    first,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from pagetrail.llm.support.components import connected_components, union_components
from pagetrail.llm.support.rows import uniform
from pagetrail.llm.support.sketches import (
    Screen,
    num_partition_bits,
    sign_collision_probability,
    hit_count_lower_bound,
    min_trials_required,
)
from pagetrail.llm.support.tiles import TILE_KEYS, Tiling
from pagetrail.llm.support.vectors import (
    as_matrix,
    validate_and_count_vectors,
    random_projections,
    l2_normalize,
)
from pagetrail.plans.joins import lookup_join, salted_lookup_join
from pagetrail.sources.scratch import materialize_with_cleanup, materialize

MIN_COSINE = 0.95
RECALL = 0.999
PROJECTIONS = 32
CELL_ROWS = 1024

# Window half-width, as a multiple of the maximum distance between linked vectors.
_WINDOW_REACH = 1.75
_PROBE_BATCH_SIZE = 128
# Small groups are verified together, in batches of about this many candidates.
_BUNDLE_ROWS = 256
# Number of largest hot buckets that get a centre, and the approximate sample size per centre. Both
# affect performance only: vectors outside any clique are compared in full.
_MAX_CLIQUES = 256
_ROWS_PER_CENTRE = 512
_SEED = 9
_CELL_KEYS = ("route", "cell")
_LINKS_SCHEMA = "node bigint, links bigint, root bigint"


@dataclass(frozen=True)
class Calibration:
    """LSH parameters that achieve the target recall for a pair exactly at ``min_cosine``."""

    min_cosine: float
    routes: int
    sign_bits: int
    projections: int
    half_window: float
    min_collisions: int

    @classmethod
    def of(
        cls,
        num_vectors: int,
        min_cosine: float,
        recall: float,
        projections: int,
        cell_rows: int,
    ) -> "Calibration":
        """Derive the parameters, splitting the miss rate evenly between hashing and counting."""
        miss_rate = (1 - recall) / 2
        sign_bits = num_partition_bits(num_vectors, cell_rows)
        routes = min_trials_required(
            sign_collision_probability(min_cosine) ** sign_bits, miss_rate
        )
        # Under a Gaussian projection, the difference between two vectors is normally distributed
        # with their distance as its standard deviation, so the collision count is binomial.
        min_collisions = hit_count_lower_bound(
            projections, math.erf(_WINDOW_REACH / math.sqrt(2)), miss_rate
        )
        half_window = _WINDOW_REACH * math.sqrt(2 - 2 * min_cosine)
        return cls(
            min_cosine, routes, sign_bits, projections, half_window, min_collisions
        )


def embedding_groups(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    recall: float = RECALL,
    projections: int = PROJECTIONS,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Group near-duplicates in ``vec_id, embedding`` as ``vec_id, n_links, component_id, kept``.

    Pairs below ``min_cosine`` are never linked. A pair at the threshold is linked with probability
    ``recall`` at any table size, closer pairs almost always, and identical vectors always.
    ``component_id`` is the smallest id in the connected component, and that vector is ``kept``.

    Vectors that are null, zero, or contain null or non-finite values have no links, and only
    vectors of equal dimension are compared. Duplicate ids count once and null ids are dropped.
    Other columns are ignored. Empty input gives an empty result.

    Exact duplicates are collapsed into one weighted point, and links are counted within each task.
    A large group of near-duplicates is tiled across tasks without emitting pairs. Runtime is linear
    for the part of it that forms a clique and quadratic for the rest. ``embeddings`` is scanned
    several times, so pass a materialized table.
    """
    if not (0 < min_cosine < 1 and 0 < recall < 1 and 0 < projections < 256):
        raise ValueError(
            "min_cosine and recall must be in (0, 1), and projections 1 to 255."
        )
    (vectors, num_vectors), miss_rate = (
        validate_and_count_vectors(embeddings),
        (1 - recall) / 2,
    )
    screen = Screen.of(num_vectors, min_cosine, miss_rate, cell_rows)
    valid_vectors = vectors.dropna()
    ids = materialize(
        screen.sketched(valid_vectors).select(
            "vec_id", "digest", screen.home.alias("home")
        )
    )

    def calibrate(num_candidates: int) -> Calibration:
        return Calibration.of(
            num_candidates, min_cosine, 1 - miss_rate, projections, cell_rows
        )

    def find_linked_points() -> DataFrame:
        centres = _find_hot_bucket_centres(ids, valid_vectors, 2 * cell_rows)
        points = _points(
            screen.sketched(_with_cliques(valid_vectors, centres, min_cosine))
        )
        candidates = _find_candidate_points(
            points, screen.groups(points), 2 * cell_rows
        )
        node_vectors = valid_vectors.withColumnRenamed("vec_id", "node")
        verified = _verify_links(candidates, node_vectors, calibrate, 2 * cell_rows)
        all_links = materialize(
            verified.union(_clique_links(points)).union(_exact_duplicate_links(points))
        )
        degrees = all_links.groupBy("node").agg(F.sum("links").alias("links"))
        with_roots = degrees.join(connected_components(all_links), "node", "left")
        return with_roots.join(points.select("node", "digest"), "node")

    linked = salted_lookup_join(
        ids, materialize_with_cleanup(find_linked_points), ["digest"], "vec_id"
    )
    component = coalesce("root", "node", "vec_id")
    return lookup_join(vectors.select("vec_id"), linked, ["vec_id"], "left").select(
        "vec_id",
        coalesce("links", lit(0)).alias("n_links"),
        component.alias("component_id"),
        (component == col("vec_id")).alias("kept"),
    )


def collision_candidates(
    probes: np.ndarray, points: np.ndarray, calibration: Calibration
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row index pairs from two sets of unit vectors that meet the collision threshold."""
    projections = random_projections(
        points.shape[1], calibration.projections, purpose=0
    )
    centres = projections @ probes.T
    positions = projections @ points.T
    order = np.argsort(positions, axis=1)
    rank_type = np.uint16 if len(points) < 2**15 else np.uint32
    ranks = np.argsort(order, axis=1).astype(rank_type)
    window_starts, widths = np.zeros((2, *centres.shape), rank_type)
    for i, sorted_positions in enumerate(np.take_along_axis(positions, order, axis=1)):
        window_starts[i] = sorted_positions.searchsorted(
            centres[i] - calibration.half_window
        )
        widths[i] = (
            sorted_positions.searchsorted(centres[i] + calibration.half_window)
            - window_starts[i]
        )

    for start in range(0, len(probes), _PROBE_BATCH_SIZE):
        batch = slice(start, start + _PROBE_BATCH_SIZE)
        collisions = np.zeros((len(probes[batch]), len(points)), np.uint8)
        for rank, window_start, width in zip(ranks, window_starts, widths, strict=True):
            # Ranks before the window underflow to large values, so one comparison checks both bounds.
            collisions += (rank - window_start[batch, None] < width[batch, None]).view(
                np.uint8
            )
        candidates = np.flatnonzero(collisions >= calibration.min_collisions)
        yield start + candidates // len(points), candidates % len(points)


def _points(sketched: DataFrame) -> DataFrame:
    """Materialize one row per distinct vector, with its smallest id (``node``) and ``copies``."""
    first_values = (
        first(name).alias(name) for name in ("clique", "sketch", "addresses")
    )
    node = F.min("vec_id").alias("node")
    copies = count("*").alias("copies")
    return materialize(sketched.groupBy("digest").agg(node, copies, *first_values))


def _find_candidate_points(
    points: DataFrame, groups: DataFrame, rows_per_task: int
) -> DataFrame:
    """Return ``node, copies, clique, group, is_large`` for groups that are not a single clique."""
    members = materialize(
        lookup_join(points.select("node", "copies", "clique"), groups, ["node"])
    )
    is_clique = (count("clique") == count("*")) & (F.min("clique") == F.max("clique"))
    group_flags = members.groupBy("group").agg(
        is_clique.alias("is_clique"), (count("*") > rows_per_task).alias("is_large")
    )
    groups_to_verify = group_flags.where("NOT is_clique").drop("is_clique")
    return materialize(salted_lookup_join(members, groups_to_verify, ["group"], "node"))


def _verify_links(
    candidates: DataFrame,
    vectors: DataFrame,
    calibrate: Callable[[int], Calibration],
    rows_per_task: int,
) -> DataFrame:
    """Verify the candidates and return ``node, links, root``.

    Each batch of small groups is treated as one cell on a single route.
    """
    large_group_rows, small_group_rows = candidates.agg(
        count_if("is_large"), count_if(~col("is_large"))
    ).first()
    calibration = calibrate(large_group_rows)

    @arrow_udf("array<bigint>")
    def assign_cells(batch: pa.Array) -> pa.Array:
        return _assign_cells(batch, calibration)

    candidate_vectors = candidates.join(vectors, "node")
    if large_group_rows:
        candidate_vectors = materialize(candidate_vectors)
    # Use negative ids to avoid clashing with sign-hash cell ids, which are never negative.
    batch_cell = -1 - pmod(xxhash64("group"), lit(small_group_rows // _BUNDLE_ROWS + 1))
    small_groups = _explode_cells(
        candidate_vectors.where("NOT is_large").withColumn("cells", array(batch_cell))
    )
    tiles = Tiling(_CELL_KEYS, "node", rows_per_task, crowded=None).tiles(small_groups)
    if large_group_rows:
        with_cells = materialize(
            candidate_vectors.where("is_large").withColumn(
                "cells", assign_cells("vector")
            )
        )
        large_groups = _explode_cells(with_cells)
        tiles = tiles.unionByName(
            Tiling.of(large_groups, _CELL_KEYS, "node", rows_per_task).tiles(
                large_groups, "clique"
            )
        )
    return tiles.groupBy(*_CELL_KEYS, *TILE_KEYS).applyInArrow(
        lambda tile: _tile_links(tile, calibration), _LINKS_SCHEMA
    )


def _assign_cells(batch: pa.ListArray, calibration: Calibration) -> pa.ListArray:
    """Compute each vector's cell id on every route: its dimension followed by the sign bits."""
    dims = pc.list_value_length(batch).to_numpy().astype(np.int64)
    cells = np.repeat(
        dims[:, None] << calibration.sign_bits, calibration.routes, axis=1
    )
    for dim in np.unique(dims):
        vectors = l2_normalize(as_matrix(batch.filter(dims == dim)))
        signs = (
            vectors
            @ random_projections(
                dim, calibration.routes * calibration.sign_bits, purpose=1
            ).T
            > 0
        )
        bits = signs.reshape(len(vectors), calibration.routes, calibration.sign_bits)
        cells[dims == dim] += bits @ 2 ** np.arange(calibration.sign_bits)
    offsets = np.arange(len(batch) + 1, dtype=np.int32) * calibration.routes
    return pa.ListArray.from_arrays(offsets, cells.ravel())


def _explode_cells(points: DataFrame) -> DataFrame:
    return points.select("*", posexplode("cells").alias(*_CELL_KEYS))


def _find_hot_bucket_centres(
    ids: DataFrame, vectors: DataFrame, hot_threshold: int
) -> list[list[float]]:
    """Return median directions of the largest buckets with over ``hot_threshold`` distinct vectors."""

    def compute_centre(members: pa.Table) -> pa.Table:
        median = np.median(l2_normalize(as_matrix(members["vector"])), axis=0)
        return members.select(["home", "count"])[:1].append_column(
            "centre", pa.array([median])
        )

    by_size = (desc("count"), "home")
    is_hot = (approx_count_distinct("digest", 0.2) > hot_threshold).alias("is_crowded")
    hot_buckets = (
        ids.groupBy("home").agg(count("*").alias("count"), is_hot).where("is_crowded")
    )
    largest_buckets = hot_buckets.orderBy(*by_size).limit(_MAX_CLIQUES).toArrow()
    if not len(largest_buckets):
        return []
    broadcast_buckets = broadcast(ids.sparkSession.createDataFrame(largest_buckets))
    is_sampled = uniform(_SEED, "vec_id") * col("count") < _ROWS_PER_CENTRE
    sample = (
        ids.select("vec_id", "home").join(broadcast_buckets, "home").where(is_sampled)
    )
    centres = (
        vectors.join(broadcast(sample), "vec_id")
        .groupBy("home")
        .applyInArrow(compute_centre, "home bigint, count bigint, centre array<double>")
    )
    return [row.centre for row in centres.orderBy(*by_size).take(_MAX_CLIQUES)]


def _with_cliques(
    vectors: DataFrame, centres: list[list[float]], min_cosine: float
) -> DataFrame:
    """Add ``clique``: the index of the first centre within half the threshold angle, or null."""
    if not centres:
        return vectors.withColumn("clique", lit(None).cast("long"))
    # The margin far exceeds rounding error, so every pair in a clique meets ``min_cosine``.
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + 1e-9

    @arrow_udf("bigint")
    def assign_clique(batch: pa.Array) -> pa.Array:
        dims = pc.list_value_length(batch).to_numpy()
        centre_dims = list(map(len, centres))
        clique_ids = np.full(len(batch), -1)
        for dim in np.intersect1d(dims, centre_dims):
            centre_ids, dim_mask = np.flatnonzero(dim == centre_dims), dims == dim
            centre_matrix = np.array([centres[centre_id] for centre_id in centre_ids])
            dot_products = (
                l2_normalize(as_matrix(batch.filter(dim_mask))) @ centre_matrix.T
            )
            in_clique = dot_products > half_angle_cosine * np.linalg.norm(
                centre_matrix, axis=1
            )
            clique_ids[dim_mask] = np.where(
                in_clique.any(axis=1), centre_ids[in_clique.argmax(axis=1)], -1
            )
        return pa.array(clique_ids, mask=clique_ids < 0)

    return vectors.withColumn("clique", assign_clique("vector"))


def _exact_duplicate_links(points: DataFrame) -> DataFrame:
    """Return ``node, links, root`` for the links between each vector and its exact duplicates."""
    links = (col("copies") - 1).alias("links")
    return points.where("copies > 1").select("node", links, col("node").alias("root"))


def _clique_links(points: DataFrame) -> DataFrame:
    """Return ``node, links, root`` for each point's links within its clique."""
    members = points.dropna(subset=["clique"])
    cliques = members.groupBy("clique").agg(
        F.sum("copies").alias("size"), F.min("node").alias("root")
    )
    links = (col("size") - col("copies")).alias("links")
    return members.join(broadcast(cliques), "clique").select("node", links, "root")


def _tile_links(tile: pa.Table, calibration: Calibration) -> pa.Table:
    """Return ``node, links, root`` for each point in the tile linked to one outside its clique."""
    tile = tile.sort_by("node")
    nodes, copies, is_high = (
        tile[name].to_numpy() for name in ("node", "copies", "is_high")
    )
    route, low_block, high_block = (
        tile[name][0].as_py() for name in ("route", *TILE_KEYS)
    )
    vectors = l2_normalize(as_matrix(tile["vector"]))
    earlier_routes = as_matrix(tile["cells"], np.int64).T[:route]
    cliques = tile["clique"].fill_null(-1).to_numpy()
    probes = np.flatnonzero(~is_high)
    targets = probes if low_block == high_block else np.flatnonzero(is_high)

    links = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for left, right in collision_candidates(
        vectors[probes], vectors[targets], calibration
    ):
        left, right = probes[left], targets[right]
        if low_block == high_block:
            left, right = left[left < right], right[left < right]
        is_outside_clique = (cliques[left] < 0) | (cliques[left] != cliques[right])
        left = left[is_outside_clique]
        right = right[is_outside_clique]
        # Deduplicate pairs across routes: count each only on the first route where it shares a cell.
        for cell_ids in earlier_routes:
            is_new = cell_ids[left] != cell_ids[right]
            left, right = left[is_new], right[is_new]
        is_linked = _cosines(vectors, left, right) >= calibration.min_cosine
        left, right = left[is_linked], right[is_linked]
        np.add.at(links, left, copies[right])
        np.add.at(links, right, copies[left])
        roots = union_components(roots, left, right)
    return pa.table({"node": nodes, "links": links, "root": nodes[roots]}).filter(
        links > 0
    )


def _cosines(vectors: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute each pair's cosine similarity, multiplying only the distinct rows referenced."""
    unique_left, left_inverse = np.unique(left, return_inverse=True)
    unique_right, right_inverse = np.unique(right, return_inverse=True)
    return (vectors[unique_left] @ vectors[unique_right].T)[left_inverse, right_inverse]
