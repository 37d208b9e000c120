import math
import random
from itertools import pairwise

import numpy as np
import pytest

from pagetrail.llm import quality
from pagetrail.sources.scratch import materialize
from tests.comparing import collect_sorted_tuples
from tests.llm.samples import (
    LABELS_SCHEMA,
    TEXTS_SCHEMA,
    generate_text,
    with_conflicting_columns,
)

RANKED_SCHEMA = "doc_id bigint, strength double"
# Synthetic corruptions used to generate low-quality text.
TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", " ## "),
    lambda text: f"{text[:9]} " * 40,
]


def test_pairwise_ranker_rejects_unseen_corrupted_text_and_handles_edge_cases(spark):
    rng, docs = random.Random(1), []
    for doc_id in range(400):
        text = generate_text(rng, rng.randint(4, 12))
        docs.append(
            (doc_id, text if doc_id % 4 else rng.choice(TEXT_CORRUPTIONS)(text))
        )
    long_text = (
        generate_text(rng, 20) + TEXT_CORRUPTIONS[1](generate_text(rng, 6000)).upper()
    )
    edge_cases = [(500, None), (501, ""), (501, ""), (502, long_text), (None, "\n \n")]
    label_rows = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(250)]
    labels_df = spark.createDataFrame(
        [*label_rows, *label_rows[:9], (300, None), (None, 1), (999, 0)], LABELS_SCHEMA
    )

    docs_df = with_conflicting_columns(
        spark.createDataFrame(docs + edge_cases, TEXTS_SCHEMA)
    )
    features_df = materialize(quality.quality_features(docs_df))
    ranker = quality.train_ranker(
        features_df, quality.sample_preference_pairs(labels_df)
    )
    ranked_df = materialize(quality.with_strength(features_df, ranker))
    predictions = quality.classify_by_strength(
        ranked_df, quality.best_reject_share(ranked_df, labels_df)
    )
    rows = collect_sorted_tuples(predictions, "doc_id", "predicted", "score")
    assert [row[:2] for row in rows[:400]] == [(n, int(n % 4 > 0)) for n in range(400)]
    assert [row[0] for row in rows[400:]] == [500, 501, 501, 502, None]
    assert rows[400][1:] == rows[401][1:] and rows[403][1] == 0
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5) for _, predicted, score in rows
    )


def test_bradley_terry_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(20_000, 3))
    first_wins = rng.logistic(size=len(differences)) < differences @ true_weights
    winner_minus_loser = np.where(first_wins[:, None], differences, -differences)
    assert quality.fit_bradley_terry(winner_minus_loser, l2=1.0) == pytest.approx(
        true_weights, abs=0.1
    )


def test_preference_pairs_are_capped_and_put_positive_document_first(spark):
    labels_df = spark.createDataFrame(
        [(doc_id, doc_id % 2) for doc_id in range(500)], LABELS_SCHEMA
    )
    pairs = collect_sorted_tuples(
        quality.sample_preference_pairs(labels_df, max_pairs=60)
    )
    assert len(pairs) == 60 and {
        (winner % 2, loser % 2) for winner, loser in pairs
    } == {(1, 0)}
    assert quality.sample_preference_pairs(labels_df.where("label = 1")).isEmpty()


@pytest.mark.parametrize(
    ("share", "rejected"), [(0, 0), (0.2, 2), (0.4, 2), (0.5, 5), (0.99, 9)]
)
def test_quantile_threshold_keeps_ties(spark, share, rejected):
    strengths = [-3.0, -1.0, 0.5, 0.5, 0.5, 1.0, 2.0, 3.0, 4.0, 5.0]
    predictions = quality.classify_by_strength(
        spark.createDataFrame(list(enumerate(strengths)), RANKED_SCHEMA), share
    )
    assert collect_sorted_tuples(predictions, "doc_id", "predicted") == [
        (n, int(n >= rejected)) for n in range(10)
    ]


def test_close_and_extreme_strengths_are_ranked_and_scored_exactly(spark):
    strengths = [-900.0, -300.0, *(1 + n / 1e6 for n in range(6)), 250.0, 900.0]
    predictions = quality.classify_by_strength(
        spark.createDataFrame(list(enumerate(strengths)), RANKED_SCHEMA), 0.5
    )
    assert collect_sorted_tuples(predictions, "strength", "predicted") == [
        (s, int(s > 1.0000025)) for s in strengths
    ]
    assert (
        len(
            {
                score
                for (score,) in collect_sorted_tuples(
                    predictions.where("strength < 2"), "score"
                )
            }
        )
        == 8
    )


def compute_reference_statistics(text: str) -> list[float]:
    """Compute the expected quality features, assuming repeated bigrams use identical whitespace."""
    words = text.split()
    lines = [line for line in text.split("\n") if line]
    bigrams = list(pairwise(words))
    non_space_chars = len("".join(words))
    letters = sum(map(str.isalpha, text))
    digits = sum(map(str.isdigit, text))
    periods, commas = text.count("."), text.count(",")
    counts = [
        periods,
        commas,
        sum(not word[0].isalpha() for word in words),
        sum(word[0].isalpha() and len(word) <= 3 for word in words),
        len(words) - len(set(words)),
        len(bigrams) - len(set(bigrams)),
        sum(first == second for first, second in bigrams),
    ]
    return [
        math.log1p(len(words)),
        letters / len(words),
        math.log1p(len(words) / len(lines)),
        letters / non_space_chars,
        digits / non_space_chars,
        (non_space_chars - letters - digits - periods - commas) / non_space_chars,
        sum(map(str.isupper, text)) / letters,
        *(count / len(words) for count in counts),
        1 - len(set(lines)) / len(lines),
        sum(line.endswith(".") for line in lines) / len(lines),
    ]


def test_features_and_strengths_match_reference_implementation(spark):
    rng = random.Random(2)
    texts = [
        transform(generate_text(rng, 9)) for transform in (str, *TEXT_CORRUPTIONS[:2])
    ] + ["a, 12 b.\n\nx\nx"]
    features_df = quality.quality_features(
        spark.createDataFrame(list(enumerate(texts)), TEXTS_SCHEMA)
    )
    sorted_df = materialize(features_df).orderBy("doc_id")
    expected = np.array([compute_reference_statistics(text) for text in texts])
    assert np.array([row.features for row in sorted_df.collect()]) == pytest.approx(
        expected, rel=1e-6
    )
    knot_values = [np.array([0, 1000.0 * feature_index]) for feature_index in range(16)]
    ranked_df = quality.with_strength(
        sorted_df, quality.Ranker((np.array([0, 10]),) * 16, tuple(knot_values))
    )
    assert [row[1] for row in collect_sorted_tuples(ranked_df)] == pytest.approx(
        100 * expected @ range(16), rel=1e-6
    )
