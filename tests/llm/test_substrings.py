"""Test substring deduplication against a reference that indexes every window of every text."""

import hashlib
import random
import re
from collections import Counter

import pytest

from pagetrail.llm import jobs
from pagetrail.llm.substrings import remove_repeated_passages, window_lengths
from tests.comparing import collect_sorted_tuples
from tests.llm.samples import TEXTS_SCHEMA, with_conflicting_columns, words


def compute_reference_dedup(
    rows: list[tuple], window: int
) -> list[tuple[int, int, list[str]]]:
    """Return the document ID, original word count and retained words for each row."""
    tokenized = [
        (doc_id, re.findall(r"[^ \t-\r]+", text or "")) for doc_id, text in rows
    ]
    min_doc_ids, results = {}, []

    def iter_windows(tokens: list[str]):
        return (
            (start, " ".join(tokens[start : start + window]))
            for start in range(len(tokens) - window + 1)
        )

    for doc_id, tokens in tokenized:
        for _, passage in iter_windows(tokens if doc_id is not None else []):
            min_doc_ids[passage] = min(doc_id, min_doc_ids.get(passage, doc_id))
    for doc_id, tokens in tokenized:
        duplicate_starts = [
            start
            for start, passage in iter_windows(tokens)
            if doc_id is not None and min_doc_ids[passage] < doc_id
        ]
        removed_positions = {
            i for start in duplicate_starts for i in range(start, start + window)
        }
        results.append(
            (
                doc_id,
                len(tokens),
                [word for i, word in enumerate(tokens) if i not in removed_positions],
            )
        )
    return results


def generate_overlapping_texts(
    rng: random.Random, window: int
) -> list[tuple[int, str]]:
    """Generate texts from slices of earlier ones, with many slices close to the window length."""
    texts = [
        words(rng, 4 * window, ["a", "b"]),
        ["la"] * 3 * window,
        ["la", "di"] * window,
    ]
    for _ in range(120):
        tokens = []
        for source in rng.choices(texts, k=rng.randint(1, 3)):
            length = rng.choice([window - 1, window, window + 1, 3 * window])
            start = rng.randrange(max(1, len(source) - length + 1))
            tokens += source[start : start + length] + words(
                rng, rng.choice([0, 1, window])
            )
        texts.append(tokens)
    return list(
        zip(rng.sample(range(-60, 200), len(texts)), map(" ".join, texts), strict=True)
    )


def test_lengths_double_up_to_window_size():
    assert window_lengths(50) == [13, 26, 50]
    assert window_lengths(64, 4) == [4, 8, 16, 32, 64]
    assert window_lengths(3, 9) == [1, 2, 3]


@pytest.mark.parametrize(("window", "doublings"), [(50, 2), (9, 4), (2, 1)])
def test_dedup_matches_brute_force_reference(spark, as_if_huge, window, doublings):
    rows = generate_overlapping_texts(random.Random(window), window)
    result_df = remove_repeated_passages(
        spark.createDataFrame(rows, TEXTS_SCHEMA), window, doublings
    )
    actual = collect_sorted_tuples(result_df, "doc_id", "n_words", "text", "n_removed")
    assert [
        (doc_id, n_words, text.split(), n_removed)
        for doc_id, n_words, text, n_removed in actual
    ] == [
        (doc_id, n_words, retained_words, n_words - len(retained_words))
        for doc_id, n_words, retained_words in sorted(
            compute_reference_dedup(rows, window)
        )
    ]


def test_handles_edge_cases_and_preserves_remaining_whitespace(spark):
    long_text = " ".join(f"w{i}" for i in range(150_000))
    cases = [
        (1, "a b c", "a b c", 0),
        (1, "a b c", "a b c", 0),
        (1, "x y z a b c x y z", "x y z a b c x y z", 0),
        (2, "\n own\ta  b\r\nc \x0bend ", "\n own\tend ", 3),
        (2, "a b c d", "d", 3),
        (2, "a b c d", "d", 3),
        (3, "A b c a\xa0b c", "A b c a\xa0b c", 0),
        # This window occurs in document 2's original text, though not in its deduplicated text.
        (4, "b c d", "", 3),
        (5, "a b", "a b", 0),
        (6, None, None, 0),
        (7, "", "", 0),
        (None, "a b c p q r", "a b c p q r", 0),
        (8, f"p q r {long_text}", f"p q r {long_text}", 0),
        (9, f"first {long_text} last", "first last", 150_000),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame([case[:2] for case in cases], TEXTS_SCHEMA)
    )
    result_df = remove_repeated_passages(
        docs_df.withColumn("version", docs_df["cuts"]), window=3
    )
    assert result_df.columns == [
        *docs_df.columns,
        "version",
        "n_words",
        "n_removed",
        "kept",
    ]
    assert Counter(
        collect_sorted_tuples(
            result_df, "doc_id", "text", "n_removed", "cuts", "version"
        )
    ) == Counter(
        (doc_id, text, n_removed, "mine", "mine")
        for doc_id, _, text, n_removed in cases
    )


def test_texts_without_duplicate_passages_are_unchanged(spark):
    rows = [
        (doc_id, " ".join(f"{doc_id}.{n}" for n in range(60))) for doc_id in range(3)
    ]
    actual = (
        remove_repeated_passages(spark.createDataFrame(rows, TEXTS_SCHEMA))
        .orderBy("doc_id")
        .collect()
    )
    assert actual == [(*row, 60, 0, [(0, 60)]) for row in rows]


def test_job_hashes_every_document_and_shuffles_texts_once(
    spark, sample_dir, as_if_huge
):
    rows = collect_sorted_tuples(
        jobs.read(spark, sample_dir, "documents"), "doc_id", "text"
    )
    result_df = jobs.substring_dedup(spark, sample_dir)
    assert sorted(result_df.collect()) == [
        (
            doc_id,
            n_words,
            n_words - len(retained_words),
            hashlib.sha256(" ".join(retained_words).encode()).hexdigest(),
        )
        for doc_id, n_words, retained_words in compute_reference_dedup(rows, 50)
    ]
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert (
        len(re.findall(r"ReusedExchange \[[^]]*text#[^]]*\], Exchange hash", plan)) == 2
    )
