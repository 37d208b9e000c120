"""SimHash near-deduplication that embeds fingerprints as per-segment bit counts.

Flipping a bit changes one segment's count by one, so the Manhattan distance of two embeddings
never exceeds the Hamming distance of their fingerprints. Matches are found in three steps:

1. A grid range join generates candidates. Dimensions are assigned to bands round-robin. Points
   within distance ``d`` differ in at most ``d`` bands, so they share a cell in one of the grids
   that each omit ``d`` bands.
2. Within a cell, the Manhattan distance over all dimensions prunes nearly all false positives.
3. The remaining candidates are verified by exact Hamming distance.

There are no false negatives. Identical fingerprints are deduplicated first, skewed cells are
tiled, and each task emits only a spanning forest of its matches, so a large cluster is never
expanded into all its pairs. Skewed cells also get an initial pass within single blocks. This
connects most of a dense cluster, whose members then only need comparing with points outside it.
"""

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_list,
    lit,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
)

from pagetrail.llm.support.components import (
    EDGE_SCHEMA,
    connected_components,
    union_components,
)
from pagetrail.llm.support.rows import ROW_COLUMN, pack_columns, unpack_columns
from pagetrail.llm.support.tiles import TILE_KEYS, Tiling
from pagetrail.plans.joins import salted_lookup_join
from pagetrail.plans.sizes import ensure_parallelism
from pagetrail.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
# Two bits per segment keep 45 of a fingerprint's 64 bits of information; four would keep 30.
SEGMENT_BITS = 2
BLOCK_ROWS = 4096

_CELL_KEYS = ("grid", "cell")
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 16
_PROBE_BATCH_SIZE = 128
# Shuffling and grouping a point costs about as much as this many pairwise comparisons.
_SHUFFLE_COST = 400


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row, ignoring other columns.

    Documents match if their fingerprints differ in at most ``max_distance`` bits. ``component_id``
    is the smallest ``doc_id`` in the connected component. Null, empty and blank texts have
    fingerprint 0 and are matched like any other. Duplicate rows are preserved. A row with a null
    ``doc_id`` matches nothing and has a null component. Empty input produces an empty result.
    """
    fingerprints = ensure_parallelism(
        docs.select(col("doc_id").cast("long"), "text")
    ).select("doc_id", fingerprint(col("text"), shingle_words).alias("fingerprint"))
    return fingerprint_groups(materialize(fingerprints), max_distance)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Rows are also deduplicated on id and text. Rows with a null id belong to no group and are kept.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    is_canonical = bool_or(col("doc_id") == col("component_id")).alias("leads")
    duplicate_ids = (
        groups.groupBy("doc_id").agg(is_canonical).where("NOT leads").select("doc_id")
    )
    packed = pack_columns(
        docs, doc_id=col("doc_id").cast("long"), text_hash=xxhash64("text")
    )
    deduped = packed.join(duplicate_ids, "doc_id", "left_anti").dropDuplicates(
        ["doc_id", "text_hash"]
    )
    return unpack_columns(deduped.select(ROW_COLUMN))


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the full text as a ``bigint``.

    ASCII letters are lower-cased and words are split on ASCII whitespace. Each shingle of
    ``shingle_words`` words is hashed with XXH64; a shorter text forms a single shingle. A bit is
    set if it is set in more than half of the hashes, including duplicates.
    """

    def hash_text(content: bytes | None) -> bytes:
        words = (content or b"").lower().split()
        width = min(shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(width)), strict=False)
        )
        hashes = map(xxhash.xxh64_digest, shingles, repeat(_HASH_SEED))
        bit_counts = np.zeros(64, np.int64)
        while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
            bits = np.unpackbits(np.frombuffer(digests, np.uint8))
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
        return np.packbits(2 * bit_counts > len(words) - width + 1).tobytes()

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        big_endian = b"".join(hash_text(content.as_py()) for content in texts)
        return pa.array(np.frombuffer(big_endian, ">i8").astype(np.int64))

    return simhash(text.cast("binary"))


def fingerprint_groups(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    segment_bits: int = SEGMENT_BITS,
    block_rows: int = BLOCK_ROWS,
    bands: int | None = None,
) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame of ``doc_id, fingerprint``.

    The last three parameters affect performance only, not the result. By default the number of
    ``bands`` grows with the input size, which keeps the cells small.
    """
    if (
        segment_bits not in (1, 2, 4, 8, 16)
        or not 0 <= max_distance < 64 // segment_bits
    ):
        raise ValueError(
            "Segments must have 1, 2, 4, 8 or 16 bits and outnumber max_distance."
        )
    points = materialize(
        fingerprints.dropna(subset=["doc_id"])
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"))
    )
    bands = bands or choose_band_count(points.count(), max_distance, segment_bits)
    masks = grid_masks(bands, max_distance, segment_bits)
    cell_points = _explode_grid_cells(points, masks, segment_bits)
    tiling = Tiling.of(cell_points, _CELL_KEYS, "fingerprint", block_rows)
    if tiling.crowded is not None:
        points = materialize(
            _contract_components(
                points, tiling.single_blocks(cell_points), max_distance
            )
        )
        cell_points = _explode_grid_cells(points, masks, segment_bits)
    points = _contract_components(
        points, tiling.tiles(cell_points, group="node"), max_distance
    )
    components = points.withColumnRenamed("node", "component_id")
    return salted_lookup_join(
        fingerprints, components, ["fingerprint"], "doc_id", "left"
    ).withColumn("component_id", when(col("doc_id").isNotNull(), col("component_id")))


def segment_counts(bits: Column, segment_bits: int = SEGMENT_BITS) -> Column:
    """Embed a fingerprint by replacing each segment with its unary-encoded bit count.

    With this encoding, a grid cell is a bitwise AND and Manhattan distance is a popcount of an XOR.
    """

    def encode_unary(offset: int) -> Column:
        count = bit_count(
            shiftrightunsigned(bits, offset).bitwiseAND(2**segment_bits - 1)
        )
        return shiftleft(
            call_function("shiftleft", lit(1).cast("long"), count) - 1, offset
        )

    return reduce(
        lambda acc, segment: acc.bitwiseOR(segment),
        map(encode_unary, range(0, 64, segment_bits)),
    )


def grid_masks(bands: int, max_distance: int, segment_bits: int) -> list[int]:
    """Return a signed 64-bit mask for each combination of all but ``max_distance`` bands."""
    if bands <= max_distance:
        raise ValueError("There must be more bands than max_distance.")
    segment_masks = [
        (2**segment_bits - 1) << offset for offset in range(0, 64, segment_bits)
    ]
    band_masks = [sum(segment_masks[band::bands]) for band in range(bands)]
    masks = [sum(subset) for subset in combinations(band_masks, bands - max_distance)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def choose_band_count(num_points: int, max_distance: int, segment_bits: int) -> int:
    """Return the band count with the lowest estimated cost.

    More bands shuffle each point to more grids, but reduce the comparisons within each cell.
    """
    num_segments = 64 // segment_bits
    collision_prob = math.comb(2 * segment_bits, segment_bits) / 4**segment_bits

    def estimate_cost(bands: int) -> float:
        expected_cell_size = num_points * collision_prob ** (
            num_segments * (bands - max_distance) / bands
        )
        return math.comb(bands, max_distance) * (_SHUFFLE_COST + expected_cell_size / 2)

    return min(range(max_distance + 1, num_segments + 1), key=estimate_cost)


def _explode_grid_cells(
    points: DataFrame, masks: list[int], segment_bits: int
) -> DataFrame:
    """Explode each point into one row per ``grid``, with its ``cell`` and embedding ``counts``."""
    cells = array(*(col("counts").bitwiseAND(lit(mask)) for mask in masks))
    embedded = points.withColumn(
        "counts", segment_counts(col("fingerprint"), segment_bits)
    )
    return embedded.select("*", posexplode(cells).alias(*_CELL_KEYS))


def _contract_components(
    points: DataFrame, tiled: DataFrame, max_distance: int
) -> DataFrame:
    """Find edges within each tile and relabel every ``node`` with the smallest in its component."""
    edges = (
        tiled.groupBy(*_CELL_KEYS, *TILE_KEYS)
        .agg(
            collect_list(struct("node", "counts", "fingerprint", "is_high")).alias(
                "points"
            )
        )
        .where(size("points") > 1)
        .select("points")
        .mapInArrow(lambda batches: _spanning_links(batches, max_distance), EDGE_SCHEMA)
    )
    with_roots = salted_lookup_join(
        points, connected_components(edges), ["node"], "fingerprint", "left"
    )
    return with_roots.select("fingerprint", coalesce("root", "node").alias("node"))


def _spanning_links(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """For each tile, yield an edge from every matched point to its component's representative."""
    for batch in batches:
        tiles = batch.column(0)
        nodes, embeddings, fingerprints, is_high = (
            field.to_numpy(zero_copy_only=False) for field in tiles.flatten().flatten()
        )
        embeddings = embeddings.view(np.uint64)
        fingerprints = fingerprints.view(np.uint64)
        roots = nodes.copy()
        for tile in map(slice, *zip(*pairwise(tiles.offsets.to_pylist()), strict=True)):
            root_idx = np.arange(tile.stop - tile.start)
            for left, right in _pairs_within_manhattan_distance(
                embeddings[tile], is_high[tile], max_distance
            ):
                is_match = (
                    np.bitwise_count(
                        fingerprints[tile][left] ^ fingerprints[tile][right]
                    )
                    <= max_distance
                )
                root_idx = union_components(root_idx, left[is_match], right[is_match])
            roots[tile] = nodes[tile][root_idx]
        edges = {"node": np.maximum(nodes, roots), "root": np.minimum(nodes, roots)}
        yield pa.record_batch(edges).filter(nodes != roots)


def _pairs_within_manhattan_distance(
    embeddings: np.ndarray, is_high: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs in a tile whose embeddings are within ``max_distance``."""
    is_cross_block = is_high.any()
    low = np.flatnonzero(~is_high)
    high = np.flatnonzero(is_high)
    for start in range(0, len(low), _PROBE_BATCH_SIZE):
        probes = low[start : start + _PROBE_BATCH_SIZE]
        candidates = high if is_cross_block else low[start:]
        matches = np.flatnonzero(
            np.bitwise_count(embeddings[probes, None] ^ embeddings[candidates])
            <= max_distance
        )
        # Within a single block, every probe matches at least itself.
        if len(matches) > (0 if is_cross_block else len(probes)):
            yield probes[matches // len(candidates)], candidates[
                matches % len(candidates)
            ]
