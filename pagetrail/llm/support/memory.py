"""Per-worker cache of encoded words, since tokenizing is much slower than a lookup."""

from collections.abc import Callable
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MAX_CACHE_BYTES = 40 << 20


def create_word_cache(value_type: pa.DataType) -> SimpleNamespace:
    """Create an empty ``words, values`` cache. If broadcast, it persists across a worker's tasks."""
    return SimpleNamespace(
        words=pa.array([], pa.string()), values=pa.array([], value_type)
    )


def encode_with_cache(
    cache: SimpleNamespace,
    words: pa.Array,
    encode: Callable[[pa.Array], pa.Array],
    batch_size: int,
) -> pa.Array:
    """Encode distinct ``words``, passing cache misses to ``encode`` in batches of ``batch_size``."""
    # Look up the cached words in the input so the hash table is built on the smaller side.
    input_indices = pc.index_in(cache.words, words)
    value_indices = np.full(len(words), -1)
    value_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
        input_indices.is_valid()
    ).to_numpy()
    misses = words.filter(value_indices < 0)
    value_indices[value_indices < 0] = len(cache.words) + np.arange(len(misses))
    encoded = (
        encode(misses[start : start + batch_size])
        for start in range(0, len(misses), batch_size)
    )
    values = pa.concat_arrays([cache.values, *encoded])
    # Nothing is evicted when the cache is full, since frequent words tend to be cached first.
    if cache.words.nbytes + misses.nbytes + values.nbytes <= _MAX_CACHE_BYTES:
        cache.words, cache.values = pa.concat_arrays([cache.words, misses]), values
    return values.take(value_indices)
