"""Find candidate groups of similar vectors by locality-sensitive hashing, without shuffling vectors.

A *sketch* holds 64 random projections of a vector, each quantized to four bits, so it takes 32
bytes regardless of dimension. Two sketches collide on a projection if they differ by at most two
quantization steps. Only sketches are shuffled: for each hash table (*route*), the sign bits of
further projections select a bucket (*cell*). Each task uses more sign bits to split its cell into
sub-buckets (*parts*) in three independent rounds, and counts collisions within each part. This
limits the number of comparisons while requiring few hash tables.

Candidate pairs stay local to a task. Pairs with enough collisions are merged into components, and
each member of a component is emitted once.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, posexplode, shiftright

from pagetrail.llm.support.components import (
    EDGE_SCHEMA,
    connected_components,
    union_components,
)
from pagetrail.llm.support.tiles import TILE_KEYS, Tiling
from pagetrail.llm.support.vectors import as_matrix, random_projections, l2_normalize

LINES = 64

# Quantization step, as a fraction of the maximum distance between matching vectors.
_STEP = 0.7
_REACH = 2
_CUTS = 3
_MAX_PARTITION_BITS = 6
_PAIR_BATCH_SIZE = 1 << 17
_MIN_PROBES = 8
_CELL_KEYS = ("route", "cell")
_SKETCH_SCHEMA = "digest binary, sketch binary, addresses array<bigint>"


def sign_collision_probability(cosine: float) -> float:
    """Return the probability that vectors at this cosine are on the same side of a random hyperplane."""
    return 1 - math.acos(cosine) / math.pi


def num_partition_bits(n_rows: int, target_rows: int) -> int:
    """Return the number of sign bits that split ``n_rows`` into buckets of about ``target_rows``."""
    return math.ceil(math.log2(max(1, n_rows / target_rows)))


def min_trials_required(hit_prob: float, max_miss_prob: float) -> int:
    """Return the fewest trials for which P(no hits) is at most ``max_miss_prob``."""
    return (
        math.ceil(math.log(max_miss_prob) / math.log1p(-hit_prob))
        if hit_prob < 1
        else 1
    )


def hit_count_lower_bound(n_trials: int, hit_prob: float, max_miss_prob: float) -> int:
    """Return the largest k for which the binomial P(hits < k) is at most ``max_miss_prob``."""
    pmf = [
        math.comb(n_trials, hits) * hit_prob**hits * (1 - hit_prob) ** (n_trials - hits)
        for hits in range(n_trials + 1)
    ]
    return int(np.cumsum(pmf).searchsorted(max_miss_prob, side="right"))


@dataclass(frozen=True)
class Screen:
    """LSH parameters that miss a pair at ``min_cosine`` with probability at most ``max_miss_prob``."""

    routes: int
    cell_bits: int
    part_bits: int
    part_rows: int
    step: float
    min_collisions: int

    @classmethod
    def of(
        cls, n_vectors: int, min_cosine: float, max_miss_prob: float, part_rows: int
    ) -> "Screen":
        """Derive parameters, splitting ``max_miss_prob`` evenly between bucketing and collision counting."""
        bits = num_partition_bits(n_vectors, part_rows)
        sign_prob = sign_collision_probability(min_cosine)
        part_bits = min(_MAX_PARTITION_BITS, 2 * bits // 3)
        same_bucket_prob = sign_prob ** (bits - part_bits) * (
            1 - (1 - sign_prob**part_bits) ** _CUTS
        )
        # Quantization uses a random offset, so the collision radius extends uniformly into the next step.
        radii = _STEP * (_REACH + (np.arange(100) + 0.5) / 100)
        collision_prob = float(
            np.mean([math.erf(radius / math.sqrt(2)) for radius in radii])
        )
        return cls(
            routes=min_trials_required(same_bucket_prob, max_miss_prob / 2),
            cell_bits=bits - part_bits,
            part_bits=part_bits,
            part_rows=part_rows,
            step=_STEP * math.sqrt(2 - 2 * min_cosine),
            min_collisions=hit_count_lower_bound(
                LINES, collision_prob, max_miss_prob / 2
            ),
        )

    @property
    def home(self) -> Column:
        """A sketched row's primary bucket: its first part in the first hash table."""
        return shiftright(col("addresses")[0], (_CUTS - 1) * self.part_bits)

    def sketched(self, vectors: DataFrame) -> DataFrame:
        """Replace each valid ``vector`` with its 128-bit ``digest``, ``sketch`` and ``addresses``."""

        def sketch_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                lengths = pc.list_value_length(batch["vector"]).to_numpy()
                for length in np.unique(lengths):
                    yield self._described(batch.filter(lengths == length))

        return vectors.mapInArrow(
            sketch_batches, f"{vectors.drop('vector').schema.toDDL()}, {_SKETCH_SCHEMA}"
        )

    def sketches(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return one row of packed bytes per unit vector. Quantized projections wrap modulo 16."""
        offsets = np.random.default_rng(LINES).random(LINES)
        projections = (
            unit_vectors @ random_projections(unit_vectors.shape[1], LINES, purpose=2).T
        )
        codes = (
            np.floor(projections / self.step + offsets).astype(np.int64) & 15
        ).astype(np.uint8)
        return codes[:, ::2] << 4 | codes[:, 1::2]

    def groups(self, points: DataFrame) -> DataFrame:
        """Return ``node, group`` for each point that has a candidate match.

        ``points`` holds materialized ``node, sketch, addresses, clique`` rows. Members of a clique
        need not be compared with each other, so a skewed cell's cost is linear in its clique size.
        """
        total_part_bits = _CUTS * self.part_bits
        address = col("address")
        bucketed = points.select(
            "*", posexplode("addresses").alias("route", "address")
        ).select(
            "route",
            shiftright(address, total_part_bits).alias("cell"),
            "clique",
            "node",
            address.bitwiseAND(2**total_part_bits - 1).alias("parts"),
            "sketch",
        )
        tiling = Tiling.of(
            bucketed, _CELL_KEYS, "node", 2 * self.part_rows << self.part_bits
        )
        tiles = tiling.tiles(bucketed, group="clique").groupBy(*_CELL_KEYS, *TILE_KEYS)
        components = connected_components(
            tiles.applyInArrow(lambda tile: self._edges(tile), EDGE_SCHEMA)
        )
        return components.union(
            components.select("root").distinct().select("root", "root")
        ).toDF("node", "group")

    def _described(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Sketch a batch. Each address packs the vector's dimension and its cell and part sign bits."""
        # Adding 0.0 normalizes -0.0 so that both produce the same digest.
        vectors = as_matrix(batch["vector"]) + 0.0
        unit_vectors = l2_normalize(vectors)
        dimensions = vectors.shape[1]
        bits = self.cell_bits + _CUTS * self.part_bits
        signs = (
            unit_vectors
            @ random_projections(dimensions, self.routes * bits, purpose=3).T
            > 0
        )
        addresses = signs.reshape(len(batch), self.routes, bits) @ 2 ** np.arange(bits)
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * self.routes
        return pa.record_batch(
            {
                **{
                    name: batch[name] for name in batch.column_names if name != "vector"
                },
                "digest": [
                    blake2b(vector, digest_size=16).digest() for vector in vectors
                ],
                "sketch": list(map(bytes, self.sketches(unit_vectors))),
                "addresses": pa.ListArray.from_arrays(
                    offsets, addresses.ravel() | dimensions << bits
                ),
            }
        )

    def _edges(self, tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        nodes = tile["node"].to_numpy()
        packed_parts = tile["parts"].to_numpy()
        sketch_bytes = b"".join(tile["sketch"].to_numpy(zero_copy_only=False))
        sketches = np.frombuffer(sketch_bytes, np.uint8).reshape(len(tile), -1)
        roots = np.arange(len(tile))
        for round_index in range(_CUTS if self.part_bits else 1):
            part_ids = (
                packed_parts >> round_index * self.part_bits
            ) % 2**self.part_bits
            order = np.argsort(part_ids, kind="stable")
            part_roots = [
                members[cluster_by_collisions(sketches[members], self.min_collisions)]
                for members in np.split(
                    order, np.flatnonzero(np.diff(part_ids[order])) + 1
                )
            ]
            roots = union_components(roots, order, np.concatenate(part_roots))
        return pa.table({"node": nodes, "root": nodes[roots]}).filter(
            nodes != nodes[roots]
        )


def cluster_by_collisions(sketches: np.ndarray, min_collisions: int) -> np.ndarray:
    """Link pairs with at least ``min_collisions`` and return each sketch's smallest connected index.

    Members of the largest cluster are probed last, and skipped once only they remain. A large
    cluster of near-duplicates is therefore compared with the other sketches, but not with itself.
    """
    # With codes in the high nibble, uint8 differences wrap modulo 16 just as the codes do.
    high_codes = sketches & np.uint8(0xF0)
    low_codes = sketches << 4
    radius = np.uint8(_REACH << 4)
    width = np.uint8(2 * _REACH << 4)
    roots = pending = np.arange(len(sketches))
    while len(pending):
        in_largest = roots[pending] == np.bincount(roots[pending]).argmax()
        if in_largest.all():
            break
        pending = pending[np.argsort(in_largest, kind="stable")]
        probes = pending[: max(_MIN_PROBES, _PAIR_BATCH_SIZE // len(pending))]

        projections = np.ascontiguousarray(high_codes[pending].T)
        collisions = np.zeros((len(probes), len(pending)), np.uint8)
        for codes, lower_bounds in zip(
            projections, projections[:, : len(probes), None] - radius, strict=True
        ):
            collisions += (codes - lower_bounds <= width).view(np.uint8)
        # Prune early: after half of the projections, few pairs can still reach the threshold.
        candidates = np.flatnonzero(
            collisions >= max(0, min_collisions - len(projections))
        )
        left = probes[candidates // len(pending)]
        right = pending[candidates % len(pending)]
        is_disjoint = roots[left] != roots[right]
        left = left[is_disjoint]
        right = right[is_disjoint]
        counts = collisions.ravel()[candidates[is_disjoint]]
        diffs = low_codes.take(left, axis=0) - low_codes.take(right, axis=0)
        is_match = (
            counts + (diffs + radius <= width).sum(axis=1, dtype=np.uint8)
            >= min_collisions
        )
        roots = union_components(roots, left[is_match], right[is_match])
        pending = pending[len(probes) :]
    return roots
