"""Represent texts as arrays of code points for vectorized feature extraction."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

NEWLINE = ord("\n")

# Sized so that working arrays fit in the CPU cache.
_CHUNK_CHARACTERS = 1 << 17
# Both constants are odd, and therefore invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def sanitize_text(text_col: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD so Python can decode it."""
    return make_valid_utf8(coalesce(col(text_col).cast("string"), lit("")))


@dataclass(frozen=True)
class CharacterBuffer:
    """The code points of concatenated texts, each terminated by a newline.

    Text ``i``, including its newline, is ``codes[bounds[i]:bounds[i + 1]]``.
    """

    codes: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def are(self, predicate: np.ufunc) -> np.ndarray:
        """Return a mask of the characters matching a predicate such as ``np.strings.isalpha``."""
        alphabet = np.arange(self.codes.max() + 1, dtype=np.uint32).view("U1")
        return predicate(alphabet).take(self.codes)

    def among(self, characters: str) -> np.ndarray:
        """Return a mask of the positions matching any of ``characters``. Intended for small sets."""
        return np.logical_or.reduce(
            [self.codes == ord(character) for character in characters]
        )

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the text index for each of ``positions``, which must be sorted ascending."""
        return np.repeat(
            np.arange(len(self)), np.diff(positions.searchsorted(self.bounds))
        )


def iter_text_chunks(
    texts: pa.Array | pa.ChunkedArray, lower: bool = False
) -> Iterator[CharacterBuffer]:
    """Yield the texts in order, in small chunks. A text is never split, regardless of length."""
    sizes = pc.utf8_length(texts).to_numpy().astype(np.int64) + 1
    ends, start_row = np.cumsum(sizes), 0
    while start_row < len(texts):
        offset = ends[start_row] - sizes[start_row]
        end_row = max(start_row + 1, int(ends.searchsorted(offset + _CHUNK_CHARACTERS)))
        # Arrow's lowercase mapping is one character to one character, so offsets are preserved.
        chunk = (
            pc.utf8_lower(texts[start_row:end_row])
            if lower
            else texts[start_row:end_row]
        )
        codes = np.frombuffer(
            "\n".join([*chunk.to_pylist(), ""]).encode("utf-32-le"), "<u4"
        )
        yield CharacterBuffer(
            codes, np.concatenate([[0], ends[start_row:end_row] - offset])
        )
        start_row = end_row


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of consecutive true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ``[start, stop)`` ranges into parallel arrays of range indices and values."""
    sizes = np.maximum(stops - starts, 0)
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - sizes.cumsum() + sizes)[range_indices],
    )


class SpanHashes:
    """Polynomial rolling hash that hashes any span of the codes in constant time."""

    def __init__(self, codes: np.ndarray) -> None:
        self._powers = np.full(len(codes) + 1, _HASH_BASE, np.uint64).cumprod()
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * self._powers[:-1], out=self._sums[1:])
        self._rewind = np.uint64(pow(_HASH_BASE, -len(codes), 2**64))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash each span. Equal spans have equal hashes regardless of position or chunk."""
        return (
            (self._sums[ends] - self._sums[starts])
            * self._powers[::-1][starts]
            * self._rewind
        )


def hash_to_buckets(hashes: np.ndarray, bits: int, seed: int = 0) -> np.ndarray:
    """Map hashes to ``2**bits`` buckets, independently for each feature type's ``seed``."""
    mixed = (hashes + np.uint64(seed)) * _HASH_MULTIPLIER
    mixed = (mixed ^ (mixed >> np.uint64(32))) * _HASH_MULTIPLIER
    return (mixed >> np.uint64(64 - bits)).astype(np.int64)
