import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import col

from pagetrail.llm import simhash
from tests.comparing import collect_sorted_tuples
from tests.llm.samples import (
    TEXTS_SCHEMA,
    generate_text,
    find_connected_components,
    with_conflicting_columns,
)

FINGERPRINTS_SCHEMA = "doc_id bigint, fingerprint bigint"


def compute_reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(1, len(words) - 3) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def compute_reference_clusters(
    fingerprints: dict[int, int], max_distance: int = 4
) -> dict[int, int]:
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return find_connected_components(fingerprints, edges)


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(1)
    article = generate_text(rng, 150)
    book = generate_text(rng, 8500)
    short_texts = [
        "one",
        "ONE\x0b",
        "a b c",
        "a b c d e",
        "É x",
        "é x",
        "a\u00a0b\x1cc",
        "x " * 9,
    ]
    long_texts = [article, article.upper(), article + " More.", book, article + book]
    return dict(enumerate([None, "", " \n", *short_texts, *long_texts], start=-2))


def test_fingerprints_and_clusters_match_reference(spark, texts):
    rows = [*texts.items(), (1, texts[1]), (None, "one")]
    result_df = simhash.near_duplicate_groups(
        with_conflicting_columns(spark.createDataFrame(rows, TEXTS_SCHEMA))
    )
    fingerprints = {
        doc_id: compute_reference_fingerprint(text) for doc_id, text in texts.items()
    }
    clusters = compute_reference_clusters(fingerprints)
    expected = sorted(
        (doc_id, to_signed_int64(fingerprints[doc_id]), clusters[doc_id])
        for doc_id, _ in rows[:-1]
    )
    expected.append((None, to_signed_int64(compute_reference_fingerprint("one")), None))
    assert (
        collect_sorted_tuples(result_df, "doc_id", "fingerprint", "component_id")
        == expected
    )


def test_dedup_keeps_one_document_per_cluster_and_preserves_columns(spark, texts):
    rows = [*texts.items(), *texts.items(), (None, "one"), (None, "two")]
    docs_df = with_conflicting_columns(spark.createDataFrame(rows, TEXTS_SCHEMA))
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    clusters = compute_reference_clusters(
        {doc_id: compute_reference_fingerprint(text) for doc_id, text in texts.items()}
    )
    assert deduplicated_df.columns == docs_df.columns
    assert [row[0] for row in collect_sorted_tuples(deduplicated_df, "doc_id")] == [
        *sorted({*clusters.values()}),
        None,
        None,
    ]


@pytest.mark.parametrize(
    "options",
    [
        {"block_rows": 10},
        {"bands": 7},
        {"segment_bits": 8, "max_distance": 3, "block_rows": 150},
    ],
)
def test_clustering_handles_chains_dense_clusters_and_exact_duplicates(
    spark, as_if_huge, options
):
    rng = random.Random(2)

    def flip_random_bits(bits: int, count: int) -> int:
        return bits ^ sum(1 << bit for bit in rng.sample(range(64), count))

    values = [0, 2**64 - 1, 2**63]
    for _ in range(400):
        values.append(flip_random_bits(values[-1], rng.choice([1, 3, 4, 4, 4, 5, 30])))
    values += [flip_random_bits(values[50], rng.randint(1, 6)) for _ in range(200)] + [
        values[9]
    ] * 300
    fingerprints = dict(zip(rng.sample(range(5000), len(values)), values, strict=True))
    fingerprints_df = spark.createDataFrame(
        [(doc_id, to_signed_int64(bits)) for doc_id, bits in fingerprints.items()],
        FINGERPRINTS_SCHEMA,
    )
    actual = collect_sorted_tuples(
        simhash.fingerprint_groups(fingerprints_df, **options), "doc_id", "component_id"
    )
    assert actual == sorted(
        compute_reference_clusters(fingerprints, options.get("max_distance", 4)).items()
    )


def test_dense_cluster_includes_outliers_linked_to_a_single_member(spark):
    rng = random.Random(3)
    centre = rng.getrandbits(64)
    dense_cluster = [centre ^ low_bits for low_bits in range(512)]
    outliers = [
        member ^ sum(1 << bit for bit in rng.sample(range(9, 64), rng.choice([4, 5])))
        for member in rng.sample(dense_cluster, 60)
    ]
    fingerprints = dict(
        zip(rng.sample(range(5000), 572), dense_cluster + outliers, strict=True)
    )
    fingerprints_df = spark.createDataFrame(
        [(doc_id, to_signed_int64(bits)) for doc_id, bits in fingerprints.items()],
        FINGERPRINTS_SCHEMA,
    )
    actual = collect_sorted_tuples(
        simhash.fingerprint_groups(fingerprints_df, block_rows=32),
        "doc_id",
        "component_id",
    )
    assert actual == sorted(compute_reference_clusters(fingerprints).items())


def test_embedding_encodes_segment_bit_counts_in_unary(spark):
    fingerprints_df = spark.createDataFrame(
        [(1, to_signed_int64(0xF0A8_0000_0000_0E41))], FINGERPRINTS_SCHEMA
    )
    counts = fingerprints_df.select(
        simhash.segment_counts(col("fingerprint"), segment_bits=4)
    ).first()[0]
    assert counts == to_signed_int64(0xF031_0000_0000_0711)


def test_band_count_increases_with_table_size():
    bands = [simhash.choose_band_count(10**power, 4, 2) for power in (3, 7, 9, 11)]
    assert bands[0] == 5 and bands == sorted(set(bands))
