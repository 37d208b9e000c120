"""Packs document pieces into fixed context windows using non-negative least squares (NNLS).

The packing plan is built from the length histogram alone (Krell et al., 2021), so its cost and
size depend on the window rather than the corpus:

1. Enumerate packing strategies: combinations of a few lengths, rounded up to a length class, that
   fill a window.
2. Solve for the repeat count of each strategy so that together they best match the histogram.
3. Round the repeat counts, capped by the pieces available in the histogram.
4. Pack the residual pieces greedily by their exact lengths.

Spark then numbers the pieces of each length, and each piece's number determines its sequence.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from pagetrail.llm.support.rows import pack_columns, unpack_columns
from pagetrail.llm.tokens import ID_BYTES
from pagetrail.plans.folds import ordinal
from pagetrail.plans.timeline import Timeline
from pagetrail.sources.scratch import materialize

WINDOW = 4096
DEPTH = 4
LENGTH_CLASSES = 256
LANES = 512


class Slot(NamedTuple):
    """Assigns a range of ``pieces`` of one ``length``, starting at ``first_piece``, to sequences.

    Assignment is round-robin over ``sequences`` consecutive sequences, which separates duplicates.
    """

    length: int
    first_piece: int
    pieces: int
    first_sequence: int
    sequences: int
    is_residual: bool


def pack_pieces(
    pieces: DataFrame,
    window: int = WINDOW,
    depth: int = DEPTH,
    length_classes: int = LENGTH_CLASSES,
    lanes: int = LANES,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each row of ``doc_id, start, length``.

    Sequences are numbered from 0 and filled contiguously from offset 0, longest piece first, up to
    ``window`` tokens. Every row is packed exactly once, including duplicates and rows with a null
    id, and reruns are deterministic. Other columns pass through, except those that share a name
    with the two output columns; drop the token ids if only the layout is needed. Empty input
    returns an empty DataFrame. A null length or one outside 1 to ``window`` raises ``ValueError``.

    Each strategy combines at most ``depth`` of the ``length_classes``. Pieces of the same length
    are salted into ``lanes`` partitions for numbering, so a common length does not cause skew.
    """
    piece_key = struct("doc_id", "start")
    salted = materialize(
        pack_columns(
            pieces,
            length=col("length").cast("long"),
            identity=piece_key,
            lane=pmod(xxhash64(piece_key), lit(lanes)),
        )
    )
    lane_sizes = materialize(salted.groupBy("length", "lane").count())
    slots = plan_slots(_histogram(lane_sizes, window), depth, length_classes)
    # The plan has only a few rows per possible length, regardless of the number of pieces.
    plan = pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(Slot._fields)).T), Slot._fields
    )

    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    lane_offsets = lane_sizes.withColumn("lane_start", running_count - col("count"))
    index_in_lane = (
        row_number().over(Window.partitionBy("length", "lane").orderBy("identity")) - 1
    )
    numbered = salted.join(lane_offsets, ["length", "lane"]).withColumn(
        "number", col("lane_start") + index_in_lane
    )
    index_in_slot = col("number") - col("first_piece")
    packed = (
        numbered.join(broadcast(pieces.sparkSession.createDataFrame(plan)), "length")
        .where((index_in_slot >= 0) & (index_in_slot < col("pieces")))
        .withColumn(
            "sequence_id", col("first_sequence") + index_in_slot % col("sequences")
        )
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(
        desc("length"), "number"
    )
    packed = packed.withColumn(
        "offset", F.sum("length").over(sequence_window) - col("length")
    )
    return unpack_columns(packed, sequence_id=col("sequence_id"), offset=col("offset"))


def number_copies(packed: DataFrame) -> DataFrame:
    """Add a zero-based ``copy`` index to distinguish pieces that share ``doc_id`` and ``start``."""
    pieces = Timeline.of(
        materialize(packed), ["doc_id", "start"], ["sequence_id", "offset"]
    )
    return pieces.scan(copy=ordinal()).rows


def assemble_sequences(
    packed: DataFrame, pad_id: int, window: int = WINDOW
) -> DataFrame:
    """Build ``sequence_id, tokens, offsets, ids`` from packed pieces that include their ``ids``.

    ``offsets`` holds each piece's start position, for attention masks. ``ids`` is padded to
    ``window`` with ``pad_id``, unless the ``tokens`` count is a power of two. If any piece has null
    ``ids``, so does its sequence. Other columns are ignored, and empty input returns an empty
    DataFrame.
    """
    pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    tokens = col("tokens")
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded = rpad(ids, ID_BYTES * window, lit(pad_id.to_bytes(ID_BYTES, "little")))
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("tokens"), pieces)
        .select(
            "sequence_id",
            "tokens",
            col("pieces.offset").alias("offsets"),
            when(bit_count(tokens) == 1, ids).otherwise(padded).alias("ids"),
        )
    )


def plan_slots(
    histogram: np.ndarray, depth: int = DEPTH, length_classes: int = LENGTH_CLASSES
) -> list[Slot]:
    """Plan slots for all pieces, given the piece count at each length from 0 to the window size."""
    window = len(histogram) - 1
    n_classes = min(length_classes, window)
    # Class c covers lengths in (upper_bounds[c - 1], upper_bounds[c]]. Class 0 means no piece.
    upper_bounds = np.arange(n_classes + 1) * window // n_classes
    class_counts = np.diff(np.cumsum(histogram)[upper_bounds], prepend=0)
    strategies = filling_combinations(n_classes, depth)
    strategies = strategies[
        ((class_counts[strategies] > 0) | (strategies == 0)).all(axis=1)
    ]
    repeats = solve_repeats(strategies, class_counts)

    allocator = _PieceAllocator(histogram)
    for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        class_ids, needed = np.unique(
            strategies[index][strategies[index] > 0], return_counts=True
        )
        n_sequences = min(
            round(repeats[index]), int((class_counts[class_ids] // needed).min())
        )
        class_counts[class_ids] -= n_sequences * needed
        for class_id in class_ids.repeat(needed):
            allocator.take_longest(upper_bounds[class_id], n_sequences)
        allocator.sequences += n_sequences
    while strategy := dict(_greedy_recipe(allocator.left)):
        n_sequences = min(
            allocator.left[length] // count for length, count in strategy.items()
        )
        for length, count in strategy.items():
            allocator.take(
                length,
                n_sequences * count,
                allocator.sequences,
                n_sequences,
                is_residual=True,
            )
        allocator.sequences += n_sequences
    return allocator.slots


def filling_combinations(total: int, depth: int) -> np.ndarray:
    """Enumerate all non-increasing rows of ``depth`` non-negative integers summing to ``total``."""
    rows = np.arange(math.ceil(total / depth), total + 1)[:, None]
    for positions_left in range(depth - 1, 0, -1):
        remainder = total - rows.sum(axis=1)
        min_value = -(-remainder // positions_left)
        n_choices = np.minimum(remainder, rows[:, -1]) - min_value + 1
        steps = np.arange(n_choices.sum()) - np.repeat(
            np.cumsum(n_choices) - n_choices, n_choices
        )
        rows = np.column_stack(
            [rows.repeat(n_choices, axis=0), min_value.repeat(n_choices) + steps]
        )
    return rows


def solve_repeats(strategies: np.ndarray, class_counts: np.ndarray) -> np.ndarray:
    """Solve for the non-negative strategy repeat counts that best match ``class_counts``.

    Uses the Lawson-Hanson active-set method. It selects no more strategies than there are classes,
    so little is lost to rounding.
    """
    scale = max(1, class_counts.max())
    target = class_counts / scale
    columns = np.ascontiguousarray(strategies.T)
    active = np.zeros(0, np.int64)
    coeffs = np.zeros(0)
    usage = np.zeros((0, len(class_counts)))
    for _ in range(10 * len(class_counts) if len(strategies) else 0):
        residual = target - coeffs @ usage
        gains = sum(residual[column] for column in columns)
        if gains.max() < 1e-7:
            break
        entering = gains.argmax()
        usage_row = np.bincount(
            strategies[entering][strategies[entering] > 0], minlength=len(class_counts)
        )
        active = np.append(active, entering)
        coeffs = np.append(coeffs, 0)
        usage = np.vstack([usage, usage_row])
        # Step towards the unconstrained optimum, dropping strategies whose coefficient hits zero.
        while (optimum := np.linalg.solve(usage @ usage.T, usage @ target)).min() < 0:
            negative = np.flatnonzero(optimum < 0)
            step_sizes = coeffs[negative] / (coeffs[negative] - optimum[negative])
            keep_mask = np.arange(len(active)) != negative[step_sizes.argmin()]
            coeffs = np.maximum(coeffs + step_sizes.min() * (optimum - coeffs), 0)[
                keep_mask
            ]
            active = active[keep_mask]
            usage = usage[keep_mask]
        coeffs = optimum
    repeats = np.zeros(len(strategies))
    repeats[active] = coeffs * scale
    return repeats


class _PieceAllocator:
    """Allocates pieces from a length histogram to sequences and records the resulting slots."""

    def __init__(self, histogram: np.ndarray) -> None:
        self._histogram = histogram
        self.left = histogram.copy()
        self.sequences = 0
        self.slots: list[Slot] = []

    def take(
        self,
        length: int,
        n_pieces: int,
        first_sequence: int,
        n_sequences: int,
        is_residual: bool,
    ) -> None:
        first_piece = self._histogram[length] - self.left[length]
        self.slots.append(
            Slot(
                length, first_piece, n_pieces, first_sequence, n_sequences, is_residual
            )
        )
        self.left[length] -= n_pieces

    def take_longest(self, length: int, n_sequences: int) -> None:
        """Assign each of the next ``n_sequences`` the longest remaining piece, up to ``length``."""
        assigned = 0
        while assigned < n_sequences:
            if n_pieces := min(self.left[length], n_sequences - assigned):
                self.take(
                    length,
                    n_pieces,
                    self.sequences + assigned,
                    n_pieces,
                    is_residual=False,
                )
            assigned, length = assigned + n_pieces, length - 1


def _greedy_recipe(remaining: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield ``(length, count)`` pairs for one window, always taking the longest piece that fits."""
    lengths = np.flatnonzero(remaining)
    capacity = len(remaining) - 1
    while len(lengths := lengths[: lengths.searchsorted(capacity, side="right")]):
        length, lengths = lengths[-1], lengths[:-1]
        count = min(remaining[length], capacity // length)
        capacity -= count * length
        yield length, count


def _histogram(lane_sizes: DataFrame, window: int) -> np.ndarray:
    length = when(col("length").between(1, window), col("length")).otherwise(0)
    histogram = np.zeros(window + 1, np.int64)
    for piece_length, count in lane_sizes.groupBy(length).agg(F.sum("count")).collect():
        histogram[piece_length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces do not have a length from 1 to {window}."
        )
    return histogram
