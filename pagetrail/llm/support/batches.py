"""Limit the size of the Arrow text batches passed to Python workers."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set ``BATCH_BYTES_CONF_KEY`` if it is unset. Call this from jobs, never from operators.

    Each batch is copied several times off-heap. At Spark's default size, batches of full documents
    would use much of a small executor's memory overhead.
    """
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``target_bytes`` of ``text`` each."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy()
        slice_ids = (lengths.cumsum() - lengths) // target_bytes
        _, starts, sizes = np.unique(slice_ids, return_index=True, return_counts=True)
        yield from map(batch.slice, starts, sizes)
