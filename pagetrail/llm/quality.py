"""Document quality scoring with a Bradley-Terry ranking model.

The odds that one document is preferred to another are the exponential of the difference of their
strengths. A strength is a sum of piecewise linear functions of language-agnostic text statistics,
so training is logistic regression on feature differences. Preference pairs determine a ranking but
no acceptance threshold; the threshold is set at a quantile of the strengths of the whole corpus.

    features = materialize(quality_features(docs))
    ranked = with_strength(features, train_ranker(features, sample_preference_pairs(labels)))
    classify_by_strength(ranked, reject_share=0.1)
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asinh,
    broadcast,
    col,
    count,
    count_if,
    exp,
    floor,
)

from pagetrail.llm.support.characters import (
    NEWLINE,
    CharacterBuffer,
    SpanHashes,
    hash_to_buckets,
    iter_text_chunks,
    sanitize_text,
    find_runs,
)
from pagetrail.llm.support.rows import uniform
from pagetrail.llm.support.sampling import sample_balanced_labels
from pagetrail.plans.joins import lookup_join
from pagetrail.plans.sizes import ensure_parallelism

MAX_PAIRS = 40_000

_PAIRS_PER_DOCUMENT = 4
# Each feature's piecewise linear function has knots at these quantiles of the training data.
_KNOT_QUANTILES = (0, 0.02, 0.1, 0.3, 0.5, 0.7, 0.8, 0.9, 0.98, 1)
_NEWTON_STEPS = 12
# Thresholds are found from strength histograms. Label histogram bins are about 0.01 wide near 0.
_STEPS_PER_UNIT = 100
_QUANTILE_BINS = 16_384
_SEED = 5


@dataclass(frozen=True)
class Ranker:
    """The knots and heights that define each feature's piecewise linear function."""

    knots: tuple[np.ndarray, ...]
    heights: tuple[np.ndarray, ...]


def quality_features(docs: DataFrame) -> DataFrame:
    """Compute ``doc_id, features`` from each row's full ``text``, treating null text as empty."""

    @arrow_udf("array<float>")
    def extract_features(texts: pa.Array) -> pa.Array:
        matrix = np.concatenate(
            [_compute_text_statistics(chunk) for chunk in iter_text_chunks(texts)],
            dtype=np.float32,
        )
        offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
        return pa.ListArray.from_arrays(offsets, matrix.ravel())

    return ensure_parallelism(docs.select("doc_id", "text")).select(
        "doc_id", extract_features(sanitize_text()).alias("features")
    )


def sample_preference_pairs(labels: DataFrame, max_pairs: int = MAX_PAIRS) -> DataFrame:
    """Sample at most ``max_pairs`` ``winner, loser`` pairs from ``doc_id, label``.

    Label 1 is preferred to label 0. Each sampled document is paired with a few documents of the
    other class, avoiding a cross join. The result is empty unless both classes are present.
    """
    binary_labels = labels.where(col("label").isin(0, 1))
    sample = (
        sample_balanced_labels(binary_labels, max_pairs // 2)
        .toArrow()
        .sort_by("priority")
    )
    ids = sample["doc_id"].to_numpy()
    is_positive = sample["label"].to_numpy() == 1
    majority_count = max(is_positive.sum(), (~is_positive).sum())
    num_pairs = (
        0
        if majority_count == len(ids)
        else min(max_pairs, _PAIRS_PER_DOCUMENT * majority_count)
    )
    rng = np.random.default_rng(_SEED)
    winners, losers = (
        rng.permutation(np.resize(ids[mask], num_pairs))
        for mask in (is_positive, ~is_positive)
    )
    pairs = pa.table({"winner": winners, "loser": losers})
    return labels.sparkSession.createDataFrame(pairs)


def train_ranker(
    features: DataFrame, pairs: DataFrame, max_pairs: int = MAX_PAIRS, l2: float = 1.0
) -> Ranker:
    """Fit a ranker to a sample of at most ``max_pairs`` of the ``winner, loser`` pairs.

    Pairs with an unknown or null document id are ignored. If none remain, all strengths are 0.
    """
    sample_key = uniform(_SEED, "winner", "loser")
    sampled_pairs = (
        pairs.select("winner", "loser")
        .dropna()
        .orderBy(sample_key)
        .limit(max_pairs)
        .toArrow()
    )
    pair_ids = np.stack(
        [sampled_pairs["winner"].to_numpy(), sampled_pairs["loser"].to_numpy()]
    )
    sampled_ids = features.sparkSession.createDataFrame(
        pa.table({"doc_id": np.unique(pair_ids)})
    )
    train_features = (
        features.join(broadcast(sampled_ids), "doc_id")
        .groupBy("doc_id")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    ids = train_features["doc_id"].to_numpy()
    winners, losers = ids.searchsorted(pair_ids[:, np.isin(pair_ids, ids).all(axis=0)])
    if not len(winners):
        return Ranker((), ())

    columns = _to_column_arrays(train_features["features"].combine_chunks())
    knots = [np.unique(np.quantile(column, _KNOT_QUANTILES)) for column in columns]
    # Each basis function ramps from 0 to 1 between two knots, so its weight is the height increment.
    basis = np.hstack(
        [
            np.clip((column[:, None] - column_knots[:-1]) / np.diff(column_knots), 0, 1)
            for column, column_knots in zip(columns, knots, strict=True)
        ]
    )
    weights = fit_bradley_terry(basis[winners] - basis[losers], l2)
    weights_by_feature = np.split(
        weights, np.cumsum([len(column_knots) - 1 for column_knots in knots])[:-1]
    )
    return Ranker(
        tuple(knots),
        tuple(np.append(0, increments.cumsum()) for increments in weights_by_feature),
    )


def fit_bradley_terry(differences: np.ndarray, l2: float) -> np.ndarray:
    """Minimise the logistic loss on winner-minus-loser features using Newton's method."""
    weights = np.zeros(differences.shape[1])
    for _ in range(_NEWTON_STEPS):
        error_prob = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = l2 * weights - error_prob @ differences
        hessian = (differences.T * (error_prob * (1 - error_prob))) @ differences
        weights -= np.linalg.solve(hessian + l2 * np.eye(len(weights)), gradient)
    return weights


def with_strength(features: DataFrame, ranker: Ranker) -> DataFrame:
    """Return ``doc_id, strength`` for every row. Strength differences are log-odds of winning."""

    @arrow_udf("double")
    def compute_strength(rows: pa.Array) -> pa.Array:
        contributions = map(
            np.interp, _to_column_arrays(rows), ranker.knots, ranker.heights
        )
        return pa.array(sum(contributions, np.zeros(len(rows))))

    return features.select("doc_id", compute_strength("features").alias("strength"))


def best_reject_share(ranked: DataFrame, labels: DataFrame) -> float:
    """Return the quantile of all strengths whose threshold best reproduces ``doc_id, label``.

    Ties resolve to the middle threshold. Returns 0 if no document has label 0.
    """
    deduped_labels = labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    histogram = (
        lookup_join(
            ranked.select("doc_id", "strength"), deduped_labels, ["doc_id"], "left"
        )
        .groupBy(
            F.round(asinh(col("strength") / 10) * 10 * _STEPS_PER_UNIT).alias("step")
        )
        .agg(
            F.min("strength").alias("strength"),
            count("*").alias("documents"),
            count_if(col("label") == 0).alias("bad"),
            count_if(col("label") == 1).alias("good"),
        )
        .drop("step")
        .toArrow()
        .sort_by("strength")
    )
    strengths, doc_counts, negatives, positives = (
        column.to_numpy() for column in histogram.columns
    )
    if not negatives.any():
        return 0.0
    # Cutoff i rejects the i lowest bins.
    error_deltas = np.append(0, np.cumsum(positives - negatives))[:-1]
    best_cutoffs = np.flatnonzero(error_deltas == error_deltas.min())
    midpoint = (
        strengths[max(best_cutoffs[0] - 1, 0)] + strengths[best_cutoffs[-1]]
    ) / 2
    cutoff = best_cutoffs[strengths[best_cutoffs].searchsorted(midpoint)]
    return float(doc_counts[:cutoff].sum() / doc_counts.sum())


def classify_by_strength(ranked: DataFrame, reject_share: float) -> DataFrame:
    """Return ``doc_id, strength, score, predicted``, predicting 0 for the lowest ``reject_share``.

    ``ranked`` comes from :func:`with_strength` and is scanned repeatedly, so materialize it first.
    ``score`` is the probability of being preferred to a document at the threshold, and
    ``predicted`` is 1 when ``score >= 0.5``. Documents tied at the threshold are all accepted.
    Duplicate rows and rows with a null id are counted and returned like any other row. Empty input
    produces an empty result.
    """
    if not 0 <= reject_share < 1:
        raise ValueError("reject_share must be at least 0 and below 1.")
    score = 1 / (1 + exp(_find_threshold(ranked, reject_share) - col("strength")))
    return ranked.select(
        "doc_id",
        "strength",
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
    )


def _find_threshold(ranked: DataFrame, reject_share: float) -> float:
    """Return the midpoint between the exact quantile and the next lower strength.

    The quantile is found by iterative histogram refinement.
    """
    strength = col("strength")
    agg_exprs = count(strength), F.min(strength).alias("low"), F.max(strength)
    total, low, high = ranked.agg(*agg_exprs).first()
    if not total:
        return 0.0
    rank = min(round(reject_share * total), total - 1)
    next_lower = low
    while low < high:
        bin_id = floor((strength - low) / (high - low) * _QUANTILE_BINS)
        bins = ranked.where(strength.between(low, high)).groupBy(bin_id).agg(*agg_exprs)
        _, counts, lows, highs = map(np.asarray, bins.toArrow().sort_by("low").columns)
        idx = counts.cumsum().searchsorted(rank, side="right")
        rank = rank - counts[:idx].sum()
        next_lower = highs[idx - 1] if idx else next_lower
        low, high = float(lows[idx]), float(highs[idx])
    return float(next_lower + low) / 2


def _to_column_arrays(rows: pa.ListArray) -> np.ndarray:
    return rows.flatten().to_numpy().reshape(len(rows), -1).T.astype(np.float64)


def _compute_text_statistics(texts: CharacterBuffer) -> np.ndarray:
    """Compute one row of length, character-class and repetition features per text."""

    def count_chars(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, texts.bounds[:-1], dtype=np.int32)

    def count_per_doc(doc_idx: np.ndarray) -> np.ndarray:
        return np.bincount(doc_idx, minlength=len(texts))

    def count_duplicates(doc_idx: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        keys = np.sort(doc_idx << 40 | hash_to_buckets(hashes, 40))
        return count_per_doc(keys[1:][keys[1:] == keys[:-1]] >> 40)

    def ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    span_hashes = SpanHashes(texts.codes)
    is_visible = ~texts.are(np.strings.isspace)
    is_letter = texts.are(np.strings.isalpha)
    is_period = texts.among(".。")
    visible = count_chars(is_visible)
    letters = count_chars(is_letter)
    periods = count_chars(is_period)
    digits = count_chars(texts.are(np.strings.isdigit))
    commas = count_chars(texts.among(",，"))

    starts, ends = find_runs(is_visible)
    word_doc_idx = texts.owners(starts)
    word_hashes = span_hashes.of(starts, ends)
    words = count_per_doc(word_doc_idx)
    is_same_doc = word_doc_idx[1:] == word_doc_idx[:-1]
    bigram_doc_idx = word_doc_idx[1:][is_same_doc]
    bigram_hashes = span_hashes.of(starts[:-1], ends[1:])[is_same_doc]
    is_repeated_word = (word_hashes[1:] == word_hashes[:-1])[is_same_doc]

    line_starts, line_ends = find_runs(texts.codes != NEWLINE)
    line_doc_idx = texts.owners(line_starts)
    lines = count_per_doc(line_doc_idx)
    return np.column_stack(
        [
            np.log1p(words),
            ratio(letters, words),
            np.log1p(ratio(words, lines)),
            ratio(letters, visible),
            ratio(digits, visible),
            ratio(visible - letters - digits - periods - commas, visible),
            ratio(count_chars(texts.are(np.strings.isupper)), letters),
            ratio(periods, words),
            ratio(commas, words),
            ratio(count_per_doc(word_doc_idx[~is_letter[starts]]), words),
            ratio(
                count_per_doc(word_doc_idx[is_letter[starts] & (ends - starts <= 3)]),
                words,
            ),
            ratio(count_duplicates(word_doc_idx, word_hashes), words),
            ratio(count_duplicates(bigram_doc_idx, bigram_hashes), words),
            ratio(count_per_doc(bigram_doc_idx[is_repeated_word]), words),
            ratio(
                count_duplicates(line_doc_idx, span_hashes.of(line_starts, line_ends)),
                lines,
            ),
            ratio(count_per_doc(line_doc_idx[is_period[line_ends - 1]]), lines),
        ]
    )
