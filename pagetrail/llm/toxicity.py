"""Sentence-level toxicity detection from document labels, using multiple-instance learning.

A sentence's toxicity probability is a logistic function of its words, word stems and bigrams. A
document is toxic if any of its sentences is, so its score is the noisy-or of the sentence scores.
Fitting this to document labels trains the sentence model, which then locates the toxic sentences.

Weights are non-negative, so benign text cannot mask toxic content. A sentence with no weighted
features scores zero, so benign text adds nothing to the score regardless of its length.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from pagetrail.llm.support.characters import (
    CharacterBuffer,
    SpanHashes,
    hash_to_buckets,
    iter_text_chunks,
    sanitize_text,
    find_runs,
)
from pagetrail.llm.support.rows import pack_columns, unpack_columns
from pagetrail.llm.support.sampling import SampleLimit, sample_labelled_texts
from pagetrail.plans.sizes import ensure_parallelism

DEFAULT_SAMPLE_BOUND = SampleLimit(rows=20_000, text_bytes=48 << 20)

_FEATURE_BITS = 23
_STEM_LENGTHS = (4, 5, 6, 7)
# A sentence ends at a break character, or at end punctuation followed by whitespace.
_SENTENCE_BREAKS = "\n。！？"
_SENTENCE_END_PUNCTUATION = ".!?"

# Feature selection thresholds: the minimum ratio of a feature's density in toxic documents to its
# density in clean ones, and the minimum log-likelihood ratio of that difference against chance.
_MIN_DENSITY_RATIO = 3.0
_MIN_EVIDENCE = 4.0
# Probability of a toxic label that no sentence explains. This absorbs label noise.
_LEAK_PROBABILITY = 0.005
_TRAINING_STEPS = 300
_LEARNING_RATE = 0.2

_PREDICTION_SCHEMA = """struct<
    score: double, offending: array<struct<start: bigint, length: bigint, score: double>>
>"""


@dataclass(frozen=True)
class ToxicityModel:
    """Sentence-level model: the hashed features with non-zero weight, their weights, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_limit: SampleLimit = DEFAULT_SAMPLE_BOUND,
    l1: float = 0.3,
) -> ToxicityModel:
    """Fit the sentence model to ``labels`` (``doc_id, label``; 1 is toxic) on a bounded sample.

    Null labels and labels with no matching document are ignored. If either class has no examples,
    the model predicts nothing as toxic. A larger ``l1`` penalty produces a sparser model.
    """
    sample = sample_labelled_texts(docs, labels, sample_limit)
    texts = sample["text"]
    is_toxic = sample["label"].to_numpy() == 1
    candidates = _select_candidate_features(texts, is_toxic)
    if not len(candidates):
        return ToxicityModel(candidates, np.zeros(0), 0.0)
    weights, bias = _fit_noisy_or(
        _Bags.of(texts, candidates), is_toxic, len(candidates), l1
    )
    return ToxicityModel(candidates[weights > 0], weights[weights > 0], bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if ``score >= 0.5``) and ``offending`` to every row.

    ``offending`` lists, in order, the sentences that score 0.5 or more, each with its ``start``
    (zero-based character offset), ``length`` and ``score``. If only the combined score reaches the
    threshold, it lists the highest-scoring sentences. A null, empty or wordless text scores 0.

    Scores depend only on the full ``text``, so duplicate rows get the same score. Other columns
    pass through unless they share a name with a result column. Empty input produces empty output.
    """

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = np.zeros(1 << _FEATURE_BITS, np.float32)
        weights[model.features] = model.weights
        for texts in batches:
            predictions = [
                _predict_batch(chunk, weights, model.bias)
                for chunk in iter_text_chunks(texts, lower=True)
            ]
            yield pa.concat_arrays(predictions)

    score = col("verdict.score")
    return unpack_columns(
        pack_columns(ensure_parallelism(docs), verdict=predict_udf(sanitize_text())),
        score=score,
        predicted=(score >= 0.5).cast("int"),
        offending=col("verdict.offending"),
    )


@dataclass(frozen=True)
class _Sentences:
    """Sentences in a batch of texts. ``features`` has a column per word and a row per feature type."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    of_word: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: CharacterBuffer) -> "_Sentences":
        is_terminator = texts.among(_SENTENCE_END_PUNCTUATION) & np.roll(
            texts.are(np.strings.isspace), -1
        )
        boundaries = np.flatnonzero(is_terminator | texts.among(_SENTENCE_BREAKS))
        starts, ends = find_runs(texts.are(np.strings.isalnum))
        next_boundary = np.repeat(
            boundaries, np.diff(starts.searchsorted(boundaries), prepend=0)
        )
        is_first_word = np.diff(next_boundary, prepend=-1) != 0

        hasher = SpanHashes(texts.codes)
        words = hasher.of(starts, ends)
        stems = [
            hasher.of(starts, np.minimum(ends, starts + size)) for size in _STEM_LENGTHS
        ]
        bigrams = words + np.where(
            is_first_word, np.uint64(0), np.roll(words, 1) * np.uint64(1_000_003)
        )
        hashes_by_kind = enumerate([words, bigrams, *stems])
        features = np.stack(
            [
                hash_to_buckets(hashes, _FEATURE_BITS, kind)
                for kind, hashes in hashes_by_kind
            ]
        )

        sentence_ends = next_boundary[is_first_word]
        sentence_ends += ~np.strings.isspace(texts.codes[sentence_ends].view("U1"))
        return cls(
            texts.owners(starts[is_first_word]),
            starts[is_first_word],
            sentence_ends,
            is_first_word.cumsum() - 1,
            features,
        )


def _predict_batch(
    texts: CharacterBuffer, weights: np.ndarray, bias: float
) -> pa.StructArray:
    sentences = _Sentences.of(texts)
    weight_sums = np.bincount(
        sentences.of_word, weights[sentences.features].sum(axis=0)
    )
    # A hazard is -log(P(not toxic)), so the noisy-or reduces to a sum of hazards.
    hazards = np.where(weight_sums > 0, np.logaddexp(0, bias + weight_sums), 0)
    scores = 1 - np.exp(-np.bincount(sentences.owners, hazards, len(texts)))

    thresholds = np.zeros(len(texts))
    np.maximum.at(thresholds, sentences.owners, np.minimum(hazards, np.log(2)))
    is_offending = (scores[sentences.owners] >= 0.5) & (
        hazards >= thresholds[sentences.owners]
    )
    doc_indices = sentences.owners[is_offending]
    starts = sentences.starts[is_offending]
    lengths = sentences.ends[is_offending] - starts
    probabilities = -np.expm1(-hazards[is_offending])
    spans = pa.StructArray.from_arrays(
        [starts - texts.bounds[doc_indices], lengths, probabilities],
        ["start", "length", "score"],
    )
    offsets = doc_indices.searchsorted(np.arange(len(texts) + 1)).astype(np.int32)
    return pa.StructArray.from_arrays(
        [scores, pa.ListArray.from_arrays(offsets, spans)], ["score", "offending"]
    )


def _select_candidate_features(
    texts: pa.ChunkedArray, is_toxic: np.ndarray
) -> np.ndarray:
    counts = np.zeros((2, 1 << _FEATURE_BITS), np.int32)
    doc_offset = 0
    for chunk in iter_text_chunks(texts, lower=True):
        sentences = _Sentences.of(chunk)
        doc_indices = sentences.owners[sentences.of_word]
        keys = np.sort(doc_indices << _FEATURE_BITS | sentences.features, axis=None)
        doc_indices, features = np.divmod(
            keys[np.diff(keys, prepend=-1) != 0], 1 << _FEATURE_BITS
        )
        np.add.at(
            counts.ravel(),
            features + (is_toxic[doc_offset + doc_indices] << _FEATURE_BITS),
            np.int32(1),
        )
        doc_offset += len(chunk)

    clean_counts, toxic_counts = counts
    base_rate = (toxic_counts.sum() + 1) / (toxic_counts.sum() + clean_counts.sum() + 2)
    candidates = np.flatnonzero(toxic_counts > 1)
    n_toxic = toxic_counts[candidates]
    n_clean = clean_counts[candidates]
    log_likelihood_ratio = n_toxic * np.log(n_toxic / (n_toxic + n_clean) / base_rate)
    log_likelihood_ratio += n_clean * np.log(
        np.maximum(n_clean, 1) / (n_toxic + n_clean) / (1 - base_rate)
    )
    meets_density_ratio = (
        n_toxic * (1 - base_rate) >= _MIN_DENSITY_RATIO * n_clean * base_rate
    )
    return candidates[meets_density_ratio & (log_likelihood_ratio >= _MIN_EVIDENCE)]


@dataclass(frozen=True)
class _Bags:
    """Maps each candidate feature occurrence to its sentence, and each sentence to its document."""

    features: np.ndarray
    sentences: np.ndarray
    documents: np.ndarray

    @classmethod
    def of(cls, texts: pa.ChunkedArray, candidates: np.ndarray) -> "_Bags":
        candidate_index = np.full(1 << _FEATURE_BITS, -1, np.int32)
        candidate_index[candidates] = np.arange(len(candidates))
        occurrences = []
        doc_offset = 0
        sentence_offset = 0
        for chunk in iter_text_chunks(texts, lower=True):
            sentences = _Sentences.of(chunk)
            features = candidate_index[sentences.features]
            sentence_indices = sentences.of_word[np.nonzero(features >= 0)[1]]
            doc_indices = sentences.owners[sentence_indices] + doc_offset
            occurrences.append(
                np.stack(
                    [
                        features[features >= 0],
                        sentence_indices + sentence_offset,
                        doc_indices,
                    ]
                )
            )
            doc_offset += len(chunk)
            sentence_offset += len(sentences.owners)
        features, sentence_indices, doc_indices = np.concatenate(occurrences, axis=1)
        _, first_indices, sentence_indices = np.unique(
            sentence_indices, return_index=True, return_inverse=True
        )
        return cls(features, sentence_indices, doc_indices[first_indices])


def _fit_noisy_or(
    bags: _Bags, is_toxic: np.ndarray, feature_count: int, l1: float
) -> tuple[np.ndarray, float]:
    """Maximise the penalised likelihood of the labels with projected Adam steps.

    The bias is the last parameter.
    """
    parameters = np.append(np.zeros(feature_count), -5.0)
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, _TRAINING_STEPS + 1):
        logits = parameters[-1] + np.bincount(bags.sentences, parameters[bags.features])
        hazards = np.logaddexp(0, logits)
        doc_hazards = np.minimum(
            _LEAK_PROBABILITY + np.bincount(bags.documents, hazards, len(is_toxic)), 50
        )
        grad_doc_hazards = np.where(is_toxic, -1 / np.expm1(doc_hazards), 1.0)
        grad_logits = grad_doc_hazards[bags.documents] * -np.expm1(-hazards)
        grad_weights = np.bincount(
            bags.features, grad_logits[bags.sentences], feature_count
        )
        gradient = np.append(grad_weights + l1, grad_logits.sum())

        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 0.1)
        )
        parameters -= (
            _LEARNING_RATE * min(1, 2 * (1 - step / _TRAINING_STEPS)) * direction
        )
        np.maximum(parameters[:-1], 0, out=parameters[:-1])
    return parameters[:-1], float(parameters[-1])
