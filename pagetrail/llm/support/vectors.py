"""Validate and prepare embedding vectors for distance computations."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, exists, forall, when

from pagetrail.sources.scratch import materialize

_SEED = 9


def validate_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one ``vec_id, vector`` row per distinct non-null ``vec_id``.

    ``vector`` is null if the ``embedding`` is null, empty or all zeros, or has a null or non-finite
    component. If an id has several valid embeddings, the first in sort order is kept.
    """
    return (
        _validate_rows(embeddings)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def validate_and_count_vectors(embeddings: DataFrame) -> tuple[DataFrame, int]:
    """Return the rows of :func:`validate_vectors`, suitable for repeated reads, and their count.

    If ids are unique, vectors are read directly from the source and only the ids are shuffled.
    """
    validated = _validate_rows(embeddings)
    n_rows, n_distinct = validated.agg(
        count("vec_id"), count_distinct("vec_id")
    ).first()
    return (
        validated if n_rows == n_distinct else materialize(validate_vectors(embeddings))
    ), n_distinct


def as_matrix(lists: pa.ChunkedArray, dtype: type = np.float64) -> np.ndarray:
    """Convert one or more equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().astype(dtype).reshape(len(lists), -1)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Normalize each row to unit length, rescaling first to avoid overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def random_projections(dimensions: int, n_projections: int, purpose: int) -> np.ndarray:
    """Generate Gaussian projection vectors, identical across tasks and independent per ``purpose``."""
    return np.random.default_rng([_SEED, purpose]).standard_normal(
        (n_projections, dimensions)
    )


def _validate_rows(embeddings: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    is_valid = is_finite & exists("embedding", lambda x: x != 0)
    vector = when(is_valid, col("embedding")).alias("vector")
    return embeddings.select(col("vec_id").cast("long"), vector).dropna(
        subset=["vec_id"]
    )
