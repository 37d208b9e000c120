import math
import random
import re

import pytest

from pagetrail.llm.toxicity import score_toxicity, train_toxicity
from tests.comparing import collect_sorted_tuples
from tests.llm.samples import (
    LABELS_SCHEMA,
    SYLLABLES,
    TEXTS_SCHEMA,
    generate_text,
    with_conflicting_columns,
    words,
)


def generate_toxic_sentence(rng: random.Random, ending: str | None = None) -> str:
    # Synthetic test data: any word with the stem "grumf" represents an insult.
    toxic_word = "grumf" + (ending or rng.choice(SYLLABLES))
    return " ".join([*words(rng, 3), toxic_word, *words(rng, 3)]).capitalize() + "!"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(2)
    docs = [(None, "no id"), (900, None)]
    labels = [(900, 0), (901, 1)]
    for doc_id in range(400):
        toxic_sentence = generate_toxic_sentence(rng) if doc_id % 5 == 0 else ""
        docs.append(
            (
                doc_id,
                f"{generate_text(rng, 4)} {toxic_sentence} {generate_text(rng, 4)}",
            )
        )
        labels.append((doc_id, None if doc_id == 7 else int(doc_id % 5 == 0)))
    return train_toxicity(
        with_conflicting_columns(spark.createDataFrame(docs + docs[:20], TEXTS_SCHEMA)),
        spark.createDataFrame(labels + labels[:20] + [(None, 1)], LABELS_SCHEMA),
    )


def test_model_trained_on_document_labels_locates_toxic_sentences_in_unseen_texts(
    spark, model
):
    rng = random.Random(3)
    docs = []
    toxic_sentences = {}
    for doc_id in range(120):
        toxic_sentences[doc_id] = [
            generate_toxic_sentence(rng, ending="zuzé") for _ in range(doc_id % 3)
        ]
        parts = [
            "İ😀 " + generate_text(rng, 3),
            *toxic_sentences[doc_id],
            generate_text(rng, 3),
        ]
        docs.append((doc_id, rng.choice(" \n").join(parts)))
    for row in score_toxicity(
        spark.createDataFrame(docs, TEXTS_SCHEMA), model
    ).collect():
        detected_sentences = [
            row.text[span.start :][: span.length] for span in row.offending
        ]
        assert (row.predicted, detected_sentences) == (
            bool(toxic_sentences[row.doc_id]),
            toxic_sentences[row.doc_id],
        )


def compute_reference_features(sentence: str) -> list[int]:
    """Return the hashed unigram, bigram and stem features of a sentence."""
    features = []
    previous_hash = 0
    modulus = 2**64
    multiplier = 0xD6E8FEB86659FD93
    for word in re.findall(r"[^\W_]+", sentence.lower()):
        word_hash, *stem_hashes = (
            sum(
                ord(c) * 0x9E3779B97F4A7C15 ** (2 + i)
                for i, c in enumerate(word[:length])
            )
            for length in (None, 4, 5, 6, 7)
        )
        for feature_type, hash_value in enumerate(
            [word_hash, word_hash + previous_hash * 1_000_003, *stem_hashes]
        ):
            hash_value = (hash_value + feature_type) * multiplier % modulus
            features.append(
                (hash_value ^ hash_value >> 32) * multiplier % modulus >> 41
            )
        previous_hash = word_hash
    return features


def test_scores_match_reference_noisy_or_of_sentence_scores(spark, model):
    rng = random.Random(5)
    weights = dict(zip(model.features, model.weights, strict=True))
    mild_syllables = [*SYLLABLES, "grum"]
    docs_df = spark.createDataFrame(
        [(n, generate_text(rng, n % 4, mild_syllables)) for n in range(60)],
        TEXTS_SCHEMA,
    )
    rows = collect_sorted_tuples(score_toxicity(docs_df, model), "text", "score")
    for text, score in rows:
        weight_sums = [
            sum(weights.get(f, 0) for f in compute_reference_features(sentence))
            for sentence in text.split(". ")
        ]
        non_toxic_prob = math.prod(
            1 / (1 + math.exp(model.bias + total)) for total in weight_sums if total
        )
        assert score == pytest.approx(1 - non_toxic_prob, abs=1e-5)
    assert len({round(score, 2) for _, score in rows}) > 3


def test_sentence_scores_combine_by_noisy_or(spark, model):
    texts = ["Ba grum ko.", "Ba grum ko. Ba grum ko."]
    scored_df = score_toxicity(
        spark.createDataFrame(list(enumerate(texts)), TEXTS_SCHEMA), model
    )
    (_, single_score), (_, repeated_score) = collect_sorted_tuples(
        scored_df, "doc_id", "score"
    )
    assert 0 < single_score < 0.9 and repeated_score == pytest.approx(
        1 - (1 - single_score) ** 2
    )


def test_handles_edge_cases_and_detects_toxicity_at_end_of_long_text(spark, model):
    rng = random.Random(4)
    long_text = generate_text(rng, 8000)
    rows = [
        (1, None),
        (2, ""),
        (2, ""),
        (3, "?!"),
        (4, long_text),
        (None, f"{long_text} {generate_toxic_sentence(rng)}"),
    ]
    scored_df = score_toxicity(
        with_conflicting_columns(spark.createDataFrame(rows, TEXTS_SCHEMA)), model
    )
    actual = collect_sorted_tuples(scored_df, "doc_id", "predicted", "score", "verdict")
    assert [row[:2] for row in actual] == [
        (1, 0),
        (2, 0),
        (2, 0),
        (3, 0),
        (4, 0),
        (None, 1),
    ]
    assert {row[2:] for row in actual[:4]} == {(0.0, "mine")}


def test_scores_text_with_invalid_utf8(spark, model):
    # Synthetic test data: deliberately invalid UTF-8.
    docs_df = spark.sql(
        "SELECT 1 AS doc_id, concat(CAST(X'FFC0' AS STRING), ' grumfba') AS text"
    )
    assert collect_sorted_tuples(score_toxicity(docs_df, model), "predicted") == [(1,)]


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_training_data_yields_zero_scores(spark, label):
    docs_df = spark.createDataFrame(
        [(doc_id, "ba ko ba") for doc_id in range(9)], TEXTS_SCHEMA
    )
    labels_df = spark.createDataFrame(
        [(doc_id, label) for doc_id in range(9)], LABELS_SCHEMA
    )
    assert set(
        collect_sorted_tuples(
            score_toxicity(docs_df, train_toxicity(docs_df, labels_df)), "score"
        )
    ) == {(0.0,)}
