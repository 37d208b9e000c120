"""Language identification by sparse multinomial logistic regression on character n-grams.

Texts are encoded as L2-normalized TF-IDF vectors of hashed n-grams. The weights are trained with
follow-the-regularised-leader (FTRL; McMahan et al., 2013), whose elastic-net penalty leaves most of
them exactly zero. Scores are calibrated with a single temperature fitted on held-out texts.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from pagetrail.llm.support.characters import (
    CharacterBuffer,
    iter_text_chunks,
    sanitize_text,
)
from pagetrail.llm.support.rows import pack_columns, unpack_columns
from pagetrail.llm.support.sampling import SampleLimit, sample_labelled_texts
from pagetrail.plans.sizes import ensure_parallelism

UNDETERMINED = "und"
TRAINING_SAMPLE_LIMIT = SampleLimit(rows=8_000, text_bytes=24 << 20)

_MAX_NGRAM_LENGTH = 3
_FEATURE_BITS = 16
_NUM_FEATURES = 1 << _FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Every fifth sampled text of each language is held out for calibration.
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.05, 20, 200)


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters: the learning rate ``alpha / (beta + ...)`` and L1 and L2 penalties.

    Training runs full epochs over the sample until it has made at least ``least_updates`` updates.
    """

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.001
    least_updates: int = 4_000


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` has a row per language and a column for each of the n-gram ``features``."""

    languages: tuple[str, ...]
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0


def train_language_model(
    docs: DataFrame,
    limit: SampleLimit = TRAINING_SAMPLE_LIMIT,
    learner: FtrlConfig = FtrlConfig(),
) -> LanguageModel:
    """Train on ``doc_id, text, lang``, ignoring rows with a null ``lang`` or no letters.

    Document frequencies are computed over all remaining rows. The weights and temperature are
    fitted on a stratified sample, capped by ``limit``, that gives every language an equal share.
    """
    labelled = docs.select(
        "doc_id", "text", col("lang").cast("string").alias("label")
    ).where(col("label").isNotNull())
    valid_docs = labelled.where(col("text").rlike(r"\p{L}"))
    idf = inverse_document_frequencies(valid_docs)
    sample = sample_labelled_texts(valid_docs, labelled, limit)
    texts = sample["text"].combine_chunks()
    languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)

    is_holdout = np.zeros(len(labels), bool)
    for label in range(len(languages)):
        indices = np.flatnonzero(labels == label)
        is_holdout[indices[_CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE]] = True
    weights = _fit_ftrl(
        _sparse_rows(texts.filter(~is_holdout), idf),
        labels[~is_holdout],
        len(languages),
        learner,
    )
    features = np.flatnonzero(weights.any(axis=1))
    model = LanguageModel(
        tuple(languages), idf, features, weights[features].T.astype(np.float32)
    )
    if not is_holdout.any():
        return model
    logits, _ = _logits(texts.filter(is_holdout), model)
    return replace(model, temperature=fit_temperature(logits, labels[is_holdout]))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its calibrated probability ``score`` to every row.

    A text that is null or has no letters gets ``und`` and 0, as does every text if the model has
    no languages. Ties go to the language that sorts first. Predictions depend only on the full
    ``text``, so duplicate rows get the same result. Other columns pass through, except those that
    share a name with the two output columns. Empty input returns an empty DataFrame.
    """

    @arrow_udf("struct<language: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        labels = np.full(len(texts), len(model.languages))
        scores = np.zeros(len(texts))
        if model.languages:
            logits, has_letter = _logits(texts, model)
            probs = _softmax(logits[has_letter] / model.temperature)
            labels[has_letter], scores[has_letter] = probs.argmax(axis=1), probs.max(
                axis=1
            )
        languages = pa.array([*model.languages, UNDETERMINED]).take(labels)
        return pa.StructArray.from_arrays([languages, scores], ["language", "score"])

    scored = pack_columns(ensure_parallelism(docs), guess=predict(sanitize_text()))
    return unpack_columns(
        scored, lang_pred=col("guess.language"), score=col("guess.score")
    )


def inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    """Compute each hashed n-gram's smoothed IDF. Each task emits at most one row per feature."""

    def count_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra element after the last feature holds the total document count.
        counts = np.zeros(_NUM_FEATURES + 1, np.int64)
        for batch in batches:
            counts[-1] += len(batch)
            for chunk in iter_text_chunks(batch.column(0), lower=True):
                counts[:-1] += np.bincount(
                    _ngram_counts(chunk)[1], minlength=_NUM_FEATURES
                )
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch({"feature": nonzero, "documents": counts[nonzero]})

    totals = (
        ensure_parallelism(docs.select(sanitize_text().alias("text")))
        .mapInArrow(count_documents, "feature bigint, documents bigint")
        .groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    counts = np.zeros(_NUM_FEATURES + 1)
    counts[totals["feature"].to_numpy()] = totals["documents"].to_numpy()
    return (1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))).astype(np.float32)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the softmax temperature that maximizes the likelihood of the labels.

    Applies light label smoothing, as in Platt scaling. Otherwise a perfectly classified sample
    would push the temperature to zero.
    """
    smoothing = 1 / (len(labels) + 2)
    targets = np.full(logits.shape, smoothing / logits.shape[1])
    targets[np.arange(len(labels)), labels] += 1 - smoothing

    def loss(temperature: float) -> float:
        scaled = logits / temperature
        return np.logaddexp.reduce(scaled, axis=1).sum() - (targets * scaled).sum()

    return float(min(_TEMPERATURES, key=loss))


def _ngram_counts(texts: CharacterBuffer) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, feature and count of each distinct n-gram, ordered by text.

    N-grams never span words, but may include the separator before and after a word.
    """
    is_letter = texts.are(np.strings.isalpha)
    symbols = np.where(is_letter, texts.codes, np.uint32(ord(" ")))
    key_type = np.uint32 if len(texts) << _FEATURE_BITS < 2**32 else np.uint64
    text_keys = (np.arange(len(texts), dtype=key_type) << _FEATURE_BITS).repeat(
        np.diff(texts.bounds)
    )
    # N-grams are indexed by their end position. np.roll wraps the chunk's trailing newline to
    # the front, where it acts as the separator before the first word.
    hashes = np.zeros_like(symbols)
    keys = []
    valid = is_letter
    for size in range(1, _MAX_NGRAM_LENGTH + 1):
        prefix_hashes = np.roll(hashes, 1)
        hashes = ((prefix_hashes ^ (prefix_hashes >> 15)) + symbols) * _HASH_MULTIPLIER
        if size == 2:
            valid = is_letter | np.roll(is_letter, 1)
        elif size > 2:
            valid = np.logical_and.reduce(
                [np.roll(is_letter, lag) for lag in range(1, size - 1)]
            )
        keys.append((text_keys | hashes >> (32 - _FEATURE_BITS))[valid])
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    unique_keys = unique_keys.astype(np.int64)
    return unique_keys >> _FEATURE_BITS, unique_keys & (_NUM_FEATURES - 1), counts


def _tf_idf(
    texts: CharacterBuffer, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalized, sublinear TF-IDF vectors as CSR row offsets, features and values."""
    text_ids, features, counts = _ngram_counts(texts)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    norms = np.sqrt(np.bincount(text_ids, values**2, len(texts)), dtype=np.float32)
    return (
        text_ids.searchsorted(np.arange(len(texts) + 1)),
        features,
        values / norms[text_ids],
    )


def _sparse_rows(
    texts: pa.Array, idf: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    rows = []
    for chunk in iter_text_chunks(texts, lower=True):
        offsets, features, values = _tf_idf(chunk, idf)
        features = features.astype(np.int32)
        rows += [
            (features[start:end], values[start:end]) for start, end in pairwise(offsets)
        ]
    return rows


def _logits(texts: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of logits per text and a mask of the texts that contain a letter."""
    weights = np.zeros((len(model.languages), _NUM_FEATURES), np.float32)
    weights[:, model.features] = model.weights
    logits = np.zeros((len(texts), len(weights)))
    has_letter = np.zeros(len(texts), bool)
    start = 0
    for chunk in iter_text_chunks(texts, lower=True):
        offsets, features, values = _tf_idf(chunk, model.idf)
        nonempty = np.flatnonzero(np.diff(offsets))
        sums = [
            np.add.reduceat(values * row[features], offsets[nonempty])
            for row in weights
        ]
        logits[start + nonempty] = np.transpose(sums)
        has_letter[start + nonempty] = True
        start += len(chunk)
    return logits, has_letter


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _fit_ftrl(
    rows: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    n_classes: int,
    learner: FtrlConfig,
) -> np.ndarray:
    """Fit online FTRL-Proximal on the softmax loss and return one row of weights per feature."""

    def compute_weights(z: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(z, -learner.l1, learner.l1) - z
        return soft_thresholded / (
            (learner.beta + grad_norm) / learner.alpha + learner.l2
        )

    # Per-weight state: the adjusted gradient sum (z) and the L2 norm of all past gradients.
    z_sums, grad_norms = np.zeros((2, _NUM_FEATURES, n_classes), np.float32)
    rng, updates = np.random.default_rng(0), 0
    while rows and updates < learner.least_updates:
        for row_index in rng.permutation(len(rows)):
            features, values = rows[row_index]
            z, grad_norm = z_sums.take(features, axis=0), grad_norms.take(
                features, axis=0
            )
            weights = compute_weights(z, grad_norm)
            errors = _softmax(values @ weights)
            errors[labels[row_index]] -= 1
            gradient = np.outer(values, errors)
            new_grad_norm = np.sqrt(grad_norm**2 + gradient**2)
            z_sums[features] = (
                z + gradient - (new_grad_norm - grad_norm) / learner.alpha * weights
            )
            grad_norms[features] = new_grad_norm
        updates += len(rows)
    return compute_weights(z_sums, grad_norms)
