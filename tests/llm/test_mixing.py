import struct
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pagetrail.llm import jobs, mixing
from tests.comparing import collect_sorted_tuples
from tests.llm.samples import with_conflicting_columns

SOURCES_SCHEMA = "source string, source_size bigint, weight double"
DOCS_SCHEMA = "doc_id bigint, text string, source string"


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark):
    sources = [
        ("a", 10, 1.0),
        ("b", 100, 1.0),
        ("c", 400, 1.0),
        ("d", 490, 1.0),
        ("e", 0, 0.5),
    ]
    rates = mixing.repetition_rates(
        spark.createDataFrame([*sources, ("f", 0, None)], SOURCES_SCHEMA)
    )
    assert [row[1] for row in collect_sorted_tuples(rates, "source", "target")] == [
        30,
        300,
        335,
        335,
        0,
        0,
    ]


def test_oversized_budget_caps_every_weighted_source_at_max_repeats(spark):
    sources = spark.createDataFrame(
        [("a", 10, 1.0), ("b", 50, 9.0), ("c", 9, 0.0)], SOURCES_SCHEMA
    )
    rates = mixing.repetition_rates(sources, budget_share=10, max_repeats=2)
    assert collect_sorted_tuples(rates, "source", "rate") == [
        ("a", 2.0),
        ("b", 2.0),
        ("c", 0.0),
    ]


def test_copy_counts_use_seeded_stochastic_rounding(spark, as_if_huge):
    rows = [(doc_id, "a b", "hot" if doc_id % 4 else None) for doc_id in range(8000)]
    docs = spark.createDataFrame(rows, DOCS_SCHEMA)
    rates = jobs.source_rates(docs, mixing.word_count())
    resampled = collect_sorted_tuples(
        mixing.resample_documents(docs, rates), "doc_id", "copy"
    )
    copies = Counter(doc_id for doc_id, _ in resampled)
    rare_counts, hot_counts = (
        [copies[n] for n in range(8000) if bool(n % 4) == is_hot]
        for is_hot in (False, True)
    )
    assert (set(hot_counts), set(rare_counts)) == ({0, 1}, {2, 3}) and len(
        set(resampled)
    ) == len(resampled)
    assert (sum(hot_counts), sum(rare_counts)) == pytest.approx(
        (8000 / 3, 16000 / 3), rel=0.04
    )
    assert (
        collect_sorted_tuples(
            mixing.resample_documents(docs.repartition(3), rates), "doc_id", "copy"
        )
        == resampled
    )
    assert (
        collect_sorted_tuples(
            mixing.resample_documents(docs, rates, seed=1), "doc_id", "copy"
        )
        != resampled
    )


def test_best_sampling_attempt_reduces_target_error_for_skewed_document_sizes(spark):
    rows = [
        (doc_id, str(doc_id % 12), (doc_id // 12 + 1) ** 4) for doc_id in range(360)
    ]
    docs = spark.createDataFrame(
        [*rows, (360, "0", None)], "doc_id long, source string, size long"
    )
    sources = mixing.source_sizes(docs, col("size")).withColumn("weight", lit(1))
    rates = mixing.repetition_rates(sources, budget_share=0.5)

    def compute_errors(rates_df) -> list[float]:
        relative_error = F.abs(
            F.sum(col("copies") * col("size")) / F.max("target") - 1
        ).alias("miss")
        errors_df = (
            mixing.with_copy_counts(docs, rates_df)
            .groupBy("source")
            .agg(relative_error)
        )
        return [row[1] for row in collect_sorted_tuples(errors_df)]

    baseline_errors = compute_errors(rates)
    best_errors = compute_errors(
        mixing.select_sampling_attempts(docs, rates, col("size"))
    )
    assert max(best_errors) < 0.1 < 0.3 < max(baseline_errors)
    assert all(
        after <= before
        for before, after in zip(baseline_errors, best_errors, strict=True)
    )
    assert (
        compute_errors(
            mixing.select_sampling_attempts(docs, rates, col("size"), attempts=1)
        )
        == baseline_errors
    )
    assert (
        compute_errors(
            mixing.select_sampling_attempts(docs.repartition(5), rates, col("size"))
        )
        == best_errors
    )


def compute_reference_copy_count(doc_id: int, rate: float, attempt: int) -> int:
    hash_value = 42
    for part in (
        struct.pack("<i", 0),
        struct.pack("<i", attempt),
        struct.pack("<q", doc_id),
    ):
        hash_value = xxhash.xxh64_intdigest(part, hash_value)
    return int(rate) + ((hash_value >> 11) / 2**53 < rate % 1)


def test_copy_counts_match_reference_and_only_skewed_sources_retry_sampling(spark):
    sizes_by_source = {f"lumpy {n}": [1000] + [50] * 20 for n in range(400)} | {
        "large": [10] * 100_000
    }
    doc_ids, rows, expected, best_attempts = iter(range(10**6)), [], [], {}
    for source, sizes in sizes_by_source.items():
        docs, target = [(next(doc_ids), source, size) for size in sizes], 0.3 * sum(
            sizes
        )
        errors = []
        while len(errors) < 32 and (not errors or errors[-1] > 0.01 * target):
            sampled_size = sum(
                size * compute_reference_copy_count(doc_id, 0.3, len(errors))
                for doc_id, _, size in docs
            )
            errors.append(abs(sampled_size - target))
        best_attempts[source] = errors.index(min(errors))
        rows += docs
        expected += [
            (
                doc_id,
                size,
                compute_reference_copy_count(doc_id, 0.3, best_attempts[source]),
            )
            for doc_id, _, size in docs
        ]

    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    rates = mixing.source_sizes(docs, col("size"))
    rates = rates.withColumns({"target": col("source_size") * 0.3, "rate": lit(0.3)})
    counts_df = mixing.with_copy_counts(
        docs, mixing.select_sampling_attempts(docs, rates, col("size"))
    )
    assert collect_sorted_tuples(counts_df, "doc_id", "size", "copies") == expected
    assert best_attempts["large"] == 0
    # A document that exceeds its source's target on its own is never sampled.
    assert not any(copies for _, size, copies in expected if size == 1000)


def test_copy_counts_handle_edge_cases(spark):
    rows = [(1, None, "a"), (2, " ", "a"), (3, "x\ty z", "b"), (3, "x\ty z", "b")]
    rows += [(4, "", "b"), (None, "w " * 100_000, None)]
    docs = with_conflicting_columns(spark.createDataFrame(rows, DOCS_SCHEMA))
    counts_df = mixing.with_copy_counts(
        docs, jobs.source_rates(docs, mixing.word_count())
    )
    assert collect_sorted_tuples(
        counts_df, "doc_id", "source_size", "target", "copies", "rate"
    ) == [
        *((doc_id, 0, 0.0, 0, "mine") for doc_id in (1, 2)),
        *((doc_id, 4, 12.0, 3, "mine") for doc_id in (3, 3, 4)),
        (None, 100_000, pytest.approx(99_992), 1, "mine"),
    ]
