"""Mixes sources to target weights by upsampling or downsampling their documents.

Only built-in DataFrame operations are used and the sources table stays distributed, so sources
can be as fine-grained as individual sites.

    sources = source_sizes(docs, size).withColumn("weight", ...)
    resample_documents(docs, select_sampling_attempts(docs, repetition_rates(sources), size))
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    nanvl,
    regexp_count,
    sequence,
    struct,
    transform,
    when,
)

from pagetrail.llm.support.rows import ROW_COLUMN, pack_columns, uniform, unpack_columns
from pagetrail.plans.joins import salted_lookup_join
from pagetrail.sources.scratch import materialize

MAX_REPEATS = 3.0
SEED = 0
MAX_ATTEMPTS = 32
# A sampling attempt is accepted if it is within this relative error of its source's target.
TOLERANCE = 0.01


def word_count(text: Column | str = "text") -> Column:
    """Count the words in the full text, split on ASCII whitespace. Null text counts as 0."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def source_sizes(docs: DataFrame, size: Column) -> DataFrame:
    """Sum tokens per source into ``source, source_size``. Null is treated as its own source."""
    return docs.groupBy("source").agg(
        coalesce(F.sum(size), lit(0)).alias("source_size")
    )


def repetition_rates(
    sources: DataFrame, budget_share: float = 1.0, max_repeats: float = MAX_REPEATS
) -> DataFrame:
    """Compute ``source, source_size, target, rate`` from ``source, source_size, weight``.

    Expects one row per source. ``budget_share`` of the total tokens is allocated by weight. Each
    target is capped at ``max_repeats`` times its source's size, and the excess is redistributed by
    weight until no source exceeds its cap. ``rate`` is the target divided by the size. Both are 0
    for a source with no tokens or no positive weight.
    """
    weight = greatest(nanvl(col("weight").cast("double"), lit(0.0)), lit(0.0))
    sources = materialize(
        sources.select("source", "source_size", weight.alias("weight"))
    )
    size = col("source_size")
    weight = col("weight")
    cap = size * float(max_repeats)

    # Water-filling: the level is tokens per unit of weight. It only rises as sources are capped.
    level, prev_n_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (cap <= weight * level)
        total, n_capped, capped_tokens, uncapped_weight = sources.agg(
            F.sum(size),
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            break
        level = max(level, (budget_share * total - capped_tokens) / uncapped_weight)
        prev_n_capped = n_capped

    target = least(cap, weight * level)
    rate = when(size > 0, least(target / size, lit(float(max_repeats)))).otherwise(0.0)
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def select_sampling_attempts(
    docs: DataFrame,
    rates: DataFrame,
    size: Column,
    seed: int = SEED,
    attempts: int = MAX_ATTEMPTS,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Add to ``rates`` the first sampling ``attempt`` that brings each source near its target.

    A single sample matches the target only in expectation: if a few long documents dominate a
    source, it can be off by half. Several independent samples are therefore evaluated in one
    aggregation. Each source uses the first within ``tolerance``, falling back to the closest. Use
    the same ``seed`` when resampling.

    A large source keeps its first attempt, which preserves each document's exact sampling
    probability. Retrying biases all probabilities in a source: a document that alone overshoots
    the target is never selected, and the others are selected more often. Set ``attempts=1`` to
    avoid this bias. A null size counts as 0.
    """
    docs_with_rates = _with_rates(
        docs.select("doc_id", "source", size.alias("size")), rates
    )
    size = coalesce(col(ROW_COLUMN)["size"], lit(0))
    sample_sizes = (
        F.sum(size * _copy_count(seed, lit(attempt))) for attempt in range(attempts)
    )
    target = col("target")
    errors = transform(
        "taken", lambda x: greatest(F.abs(x - target), tolerance * target)
    )
    best_attempt = (array_position(errors, array_min(errors)) - 1).cast("int")
    selected_attempts = (
        docs_with_rates.groupBy("key", "target")
        .agg(array(*sample_sizes).alias("taken"))
        .select("key", best_attempt.alias("attempt"))
    )
    return unpack_columns(
        pack_columns(rates, key=_source_key()).join(selected_attempts, "key", "left"),
        attempt=coalesce("attempt", lit(0)),
    )


def with_copy_counts(docs: DataFrame, rates: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``source_size``, ``target`` and the number of ``copies`` in the mix to every row.

    ``copies`` is the integer part of the source's rate, plus one with probability equal to the
    fractional part. Sampling hashes ``seed``, ``doc_id`` and the source's ``attempt``, if present
    in ``rates``. Reruns are therefore deterministic, and rows of a source that share an id (null
    included) get the same count. A source without a rate gets no copies. Other columns pass
    through, except those that share a name with the three output columns. Empty input returns an
    empty DataFrame.
    """
    return unpack_columns(
        _sample_copy_counts(docs, rates, seed),
        source_size=col("source_size"),
        target=col("target"),
        copies=col("copies"),
    )


def resample_documents(
    docs: DataFrame, rates: DataFrame, seed: int = SEED
) -> DataFrame:
    """Repeat each row by its :func:`with_copy_counts` count, adding a zero-based ``copy`` index."""
    sampled = _sample_copy_counts(docs, rates, seed).where("copies > 0")
    copy_index = explode(sequence(lit(0), col("copies") - 1))
    return unpack_columns(sampled.withColumn("copy", copy_index), copy=col("copy"))


def _sample_copy_counts(docs: DataFrame, rates: DataFrame, seed: int) -> DataFrame:
    return _with_rates(docs, rates).withColumn(
        "copies", _copy_count(seed, col("attempt"))
    )


def _with_rates(docs: DataFrame, rates: DataFrame) -> DataFrame:
    attempt = col("attempt") if "attempt" in rates.columns else lit(0).alias("attempt")
    lookup = rates.select(
        _source_key().alias("key"), "source_size", "target", "rate", attempt
    )
    keyed_docs = pack_columns(docs, key=_source_key(), doc_id=col("doc_id"))
    return salted_lookup_join(keyed_docs, lookup, ["key"], "doc_id", "left")


def _copy_count(seed: int, attempt: Column) -> Column:
    rate = coalesce("rate", lit(0.0))
    has_extra_copy = uniform(seed, attempt, "doc_id") < rate - floor(rate)
    return floor(rate) + has_extra_copy.cast("long")


def _source_key() -> Column:
    """Build a null-safe join key by wrapping ``source`` in a struct."""
    return struct(col("source").cast("string").alias("source"))
