import math
import random
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from pagetrail.llm.language import (
    FtrlConfig,
    fit_temperature,
    identify_language,
    inverse_document_frequencies,
    train_language_model,
)
from tests.comparing import collect_sorted_tuples
from tests.llm.samples import (
    SYLLABLES,
    TEXTS_SCHEMA,
    generate_text,
    with_conflicting_columns,
)

SCHEMA = f"{TEXTS_SCHEMA}, lang string"
# Synthetic languages. The first two share an alphabet, so unigrams cannot distinguish them.
SYLLABLES_BY_LANGUAGE = {
    "aa": SYLLABLES,
    "bb": [syllable[::-1] for syllable in SYLLABLES],
    "cc": "жа ди ко лю мы не".split(),
}


def generate_corpus(seed: int, size: int) -> list[tuple]:
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES_BY_LANGUAGE), weights=[6, 3, 1], k=size)
    return [
        (doc_id, generate_text(rng, 2, SYLLABLES_BY_LANGUAGE[lang]), lang)
        for doc_id, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def training(spark):
    edge_cases = [
        (900, None, "xx"),
        (901, "123", "yy"),
        (902, "ba ko", None),
        (None, "ba ko", "aa"),
    ]
    return with_conflicting_columns(
        spark.createDataFrame(generate_corpus(1, 200) + edge_cases * 2, SCHEMA)
    )


@pytest.fixture(scope="module")
def model(training):
    return train_language_model(training)


def test_identifies_language_of_unseen_texts(spark, model):
    rows = identify_language(
        spark.createDataFrame(generate_corpus(2, 200), SCHEMA), model
    ).collect()
    assert model.languages == ("aa", "bb", "cc")
    assert all(row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in rows)


def test_handles_edge_cases_and_long_mixed_language_text(spark, model):
    rng = random.Random(3)
    long_text = (
        generate_text(rng, 50)
        + generate_text(rng, 8000, SYLLABLES_BY_LANGUAGE["cc"]).upper()
    )
    rows = [(1, None), (2, ""), (2, ""), (3, "12 + 3 😀"), (None, long_text)]
    predictions = identify_language(
        with_conflicting_columns(spark.createDataFrame(rows, TEXTS_SCHEMA)), model
    )
    *non_alpha_rows, long_text_row = collect_sorted_tuples(
        predictions, "doc_id", "lang_pred", "score", "guess"
    )
    assert [row[1:] for row in non_alpha_rows] == [("und", 0.0, "mine")] * 4
    assert long_text_row[:2] == (None, "cc")


def test_distinguishes_300_languages(spark):
    # Each synthetic language has two unique characters.
    rows = [
        (
            3 * n + extra_chars,
            chr(0x4E00 + n) * (1 + extra_chars) + chr(0x5E00 + n),
            f"l{n}",
        )
        for n in range(300)
        for extra_chars in range(3)
    ]
    docs = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    predictions = identify_language(
        docs, train_language_model(docs.where("doc_id % 3 > 0"))
    )
    assert collect_sorted_tuples(predictions, "doc_id", "lang_pred") == [
        (row[0], row[2]) for row in rows
    ]


def compute_reference_features(text: str) -> Counter:
    """Count the hashed character n-grams (n = 1 to 3) of the space-padded words."""
    counts = Counter()
    for word in re.findall(r"[^\W\d_]+", text.lower()):
        ngrams = [
            f" {word} "[i : i + n] for n in (1, 2, 3) for i in range(len(word) + 3 - n)
        ]
        for ngram in filter(str.strip, ngrams):
            hash_value = 0
            for character in ngram:
                hash_value = (
                    ((hash_value ^ hash_value >> 15) + ord(character))
                    * 0x9E3779B1
                    % 2**32
                )
            counts[hash_value >> 16] += 1
    return counts


def test_scores_match_reference_tf_idf_and_softmax(spark, model):
    train_features = [
        compute_reference_features(text) for _, text, _ in generate_corpus(1, 200)
    ] + 2 * [compute_reference_features("ba ko")]
    doc_freqs = Counter(feature for features in train_features for feature in features)
    weights = dict(zip(model.features, model.weights.T, strict=True))
    for row in identify_language(
        spark.createDataFrame(generate_corpus(4, 30), SCHEMA), model
    ).collect():
        tf_idf = {
            feature: (1 + math.log(count))
            * (1 + math.log(203 / (1 + doc_freqs[feature])))
            for feature, count in compute_reference_features(row.text).items()
        }
        logits = sum(
            value * weights.get(feature, 0) for feature, value in tf_idf.items()
        )
        exp_logits = np.exp(logits / math.hypot(*tf_idf.values()) / model.temperature)
        assert row.lang_pred == model.languages[exp_logits.argmax()]
        assert row.score == pytest.approx(exp_logits.max() / exp_logits.sum(), abs=1e-5)


def test_breaks_language_ties_alphabetically(spark, model):
    zero_weight_model = replace(model, weights=0 * model.weights)
    predictions = identify_language(
        spark.createDataFrame([(1, "жади")], TEXTS_SCHEMA), zero_weight_model
    )
    assert collect_sorted_tuples(predictions, "lang_pred", "score") == [
        ("aa", pytest.approx(1 / 3))
    ]


def test_score_is_independent_of_adjacent_rows(spark, model):
    rows = list(enumerate(["ba", "ко", "ba", "", "ba", "ab ab", "ba"]))
    predictions = identify_language(
        spark.createDataFrame(rows, TEXTS_SCHEMA).coalesce(1), model
    ).collect()
    assert len({row.score for row in predictions if row.text == "ba"}) == 1


def test_stronger_l1_penalty_gives_sparser_model(training, model):
    sparse_model = train_language_model(training, learner=FtrlConfig(l1=0.5))
    assert 0 < len(sparse_model.features) < len(model.features) / 2


def test_document_frequencies_count_documents_not_occurrences(spark):
    docs = spark.createDataFrame(
        list(enumerate(["a a a", "a", "A b", "c"])), TEXTS_SCHEMA
    )
    idf_values = np.unique(inverse_document_frequencies(docs))
    assert idf_values == pytest.approx(
        [1 + math.log(5 / (1 + doc_freq)) for doc_freq in (3, 1, 0)]
    )


def test_calibration_recovers_the_temperature_of_overconfident_logits():
    rng = np.random.default_rng(0)
    true_logits = rng.normal(size=(5000, 3))
    labels = (true_logits + rng.gumbel(size=true_logits.shape)).argmax(axis=1)
    assert fit_temperature(3 * true_logits, labels) == pytest.approx(3, rel=0.1)
