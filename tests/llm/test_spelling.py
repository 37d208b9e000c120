"""Test spelling clusters against a reference that enumerates every single-character edit."""

import random
import re
from collections import Counter

import pytest

from pagetrail.llm import jobs
from pagetrail.llm.spelling import (
    GramConfig,
    build_gram_dictionary,
    max_grams_affected,
    spelling_groups,
    variable_grams,
)
from tests.comparing import collect_sorted_tuples
from tests.llm.samples import with_conflicting_columns


def compute_reference_clusters(
    tokens: list[str], min_length=7, min_count=2, dominance_ratio=10
) -> list[tuple]:
    counts = {
        w: k
        for w, k in Counter(tokens).items()
        if w and len(w) >= min_length and k >= min_count
    }
    alphabet = {"", *"".join(counts)}
    neighbours = {}
    corrections = {}
    for word in counts:
        splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
        edits = {
            prefix + char + suffix[k:]
            for prefix, suffix in splits
            for char in alphabet
            for k in (0, 1)
        }
        neighbours[word] = (edits - {word}) & counts.keys()
        best = min(
            neighbours[word],
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        corrections[word] = (
            best if best and counts[best] >= dominance_ratio * counts[word] else None
        )

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if corrections[word] else word

    return [
        (
            w,
            corrections[w],
            find_root(w),
            counts[w],
            len(neighbours[w]),
            counts.get(corrections[w]),
        )
        for w in sorted(counts)
    ]


def create_words_df(spark, tokens: list[str | None]):
    return spark.createDataFrame([(word,) for word in tokens], "word string")


def test_grams_are_extended_while_frequent():
    grams = variable_grams(
        "^banana$", {"an": 9, "ana": 9, "na": 9}, shortest=2, longest=4
    )
    assert grams == ["^b", "ba", "anan", "nan", "ana$", "na$", "a$", "$"]
    assert max_grams_affected(grams) == 4


def test_dictionary_keeps_only_most_frequent_grams(spark):
    words_df = create_words_df(spark, ["aab", "aac", "aad", "xy"])
    assert build_gram_dictionary(words_df, GramConfig(rare=2)) == {
        "^a": 3,
        "aa": 3,
        "^aa": 3,
    }
    assert build_gram_dictionary(words_df, GramConfig(rare=0, dictionary_size=2)) == {
        "^a": 3,
        "aa": 3,
    }


@pytest.mark.parametrize(
    "grams",
    [GramConfig(), GramConfig(1, 4, 2), GramConfig(3, 9, 0, dictionary_size=40)],
)
def test_finds_all_single_edit_neighbours_for_any_gram_config(spark, as_if_huge, grams):
    rng, alphabet = random.Random(1), "aab^$é😀"
    vocabulary = [
        "".join(rng.choices(alphabet, k=length)) for length in [*range(1, 40)] * 3
    ]
    for _ in range(1500):
        word = rng.choice(vocabulary)
        position = rng.randint(0, len(word))
        char = rng.choice(["", *alphabet])
        vocabulary.append(word[:position] + char + word[position + rng.randint(0, 1) :])
    tokens = [word for word in vocabulary for _ in range(rng.choice([1, 1, 2, 5, 11]))]
    clusters_df = spelling_groups(create_words_df(spark, tokens), 1, 1, 2, grams)
    assert collect_sorted_tuples(clusters_df) == compute_reference_clusters(
        tokens, 1, 1, 2
    )


def test_handles_ties_chains_thresholds_and_edge_cases(spark):
    long_word = "ab" * 5000
    counts = {
        "spelling": 200,
        "speling": 20,
        "spelingg": 2,
        "spellings": 21,
        "spellin": 1,
    }
    counts |= {
        "tied-one": 30,
        "tied-onf": 30,
        "tied-on": 3,
        "short": 9,
        long_word: 20,
        long_word[1:]: 2,
    }
    tokens = [*Counter(counts).elements(), None, None, "", ""]
    assert collect_sorted_tuples(
        spelling_groups(with_conflicting_columns(create_words_df(spark, tokens)))
    ) == [
        (long_word, None, long_word, 20, 1, None),
        (long_word[1:], long_word, long_word, 2, 1, 20),
        ("speling", "spelling", "spelling", 20, 2, 200),
        ("spelingg", "speling", "spelling", 2, 1, 20),
        ("spelling", None, "spelling", 200, 2, None),
        ("spellings", None, "spellings", 21, 1, None),
        ("tied-on", "tied-one", "tied-one", 3, 2, 30),
        ("tied-one", None, "tied-one", 30, 2, None),
        ("tied-onf", None, "tied-onf", 30, 2, None),
    ]


def test_job_clusters_words_across_all_documents(spark, sample_dir):
    texts = [
        text
        for (text,) in collect_sorted_tuples(
            jobs.read(spark, sample_dir, "documents"), "text"
        )
    ]
    lowered = "\n".join(texts).encode().lower().decode()
    expected = compute_reference_clusters(re.findall("[a-zÀ-ÿ]+", lowered))
    assert collect_sorted_tuples(jobs.spelling_variants(spark, sample_dir)) == expected
