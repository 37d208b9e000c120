import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise, product

import numpy as np
import pyarrow as pa

from pagetrail.llm.support.batches import (
    BATCH_BYTES,
    BATCH_BYTES_CONF_KEY,
    configure_arrow_batch_size,
)
from pagetrail.llm.support.characters import SpanHashes, iter_text_chunks
from pagetrail.llm.support.components import EDGE_SCHEMA, connected_components
from pagetrail.llm.support.sampling import SampleLimit, sample_labelled_texts
from pagetrail.llm.support.tiles import Tiling
from tests.building import settings
from tests.comparing import collect_sorted_tuples
from tests.llm.samples import LABELS_SCHEMA, TEXTS_SCHEMA, find_connected_components


def test_connected_components_of_path_star_and_random_graphs_across_partitions(
    spark, as_if_huge
):
    rng = random.Random(1)
    edges = list(pairwise(rng.sample(range(-40, 40), 80)))
    edges += [(500, leaf) for leaf in range(400, 500)]
    edges += [tuple(rng.sample(range(100, 220), 2)) for _ in range(90)]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges * 2], EDGE_SCHEMA
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = collect_sorted_tuples(connected_components(edges_df))
    labels = find_connected_components({node for edge in edges for node in edge}, edges)
    assert actual == sorted(
        (node, root) for node, root in labels.items() if node != root
    )


def count_pair_comparisons(tiled_df) -> tuple[Counter, list[int]]:
    """Return the comparison count for each ID pair and the row count of each tile."""
    tiles = defaultdict(lambda: ([], []))
    pair_counts = Counter()
    for row in tiled_df.collect():
        tiles[row.cell, row.low_block, row.high_block][row.is_high].append(row.id)
    for (_, low_block, high_block), (low_ids, high_ids) in tiles.items():
        pairs = (
            combinations(low_ids, 2)
            if low_block == high_block
            else product(low_ids, high_ids)
        )
        pair_counts.update(tuple(sorted(pair)) for pair in pairs)
    return pair_counts, [
        len(low_ids) + len(high_ids) for low_ids, high_ids in tiles.values()
    ]


def test_each_pair_in_a_cell_is_compared_in_exactly_one_bounded_tile(spark, as_if_huge):
    cells = {row_id: min(row_id % 10, 2) for row_id in range(150)}
    df = spark.createDataFrame(list(cells.items()), "id bigint, cell int")
    pair_counts, tile_sizes = count_pair_comparisons(
        Tiling.of(df, ["cell"], "id", block_rows=20).tiles(df)
    )
    assert pair_counts == Counter(
        (a, b) for a, b in combinations(cells, 2) if cells[a] == cells[b]
    )
    assert max(tile_sizes) < 60


def test_known_group_is_compared_with_rest_of_cell_without_replication(
    spark, as_if_huge
):
    assignments = (
        [(0, 7)] * 400
        + [(0, 8)] * 5
        + [(0, None)] * 10
        + [(1, 7)] * 50
        + [(2, None)] * 30
    )
    rows = [(row_id, *assignment) for row_id, assignment in enumerate(assignments)]
    df = spark.createDataFrame(rows, "id bigint, cell int, known int")
    tiling = Tiling.of(df, ["cell"], "id", block_rows=20)
    pair_counts, tile_sizes = count_pair_comparisons(tiling.tiles(df, "known"))
    assert pair_counts == Counter(
        (a, b)
        for (a, cell, group), (b, other_cell, other_group) in combinations(rows, 2)
        if cell == other_cell and not group == other_group == 7
    )
    assert max(tile_sizes) < 60 and sum(tile_sizes) < 2 * len(rows)


def test_sample_respects_limits_and_keeps_minority_class_for_any_partitioning(spark):
    rows = [(doc_id, f"{doc_id:010}") for doc_id in range(1000)]
    docs_df = spark.createDataFrame(rows + rows[:5] * 50, TEXTS_SCHEMA)
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id < 5)) for doc_id in range(1000)], LABELS_SCHEMA
    )
    row_limited = sample_labelled_texts(
        docs_df, labels_df, SampleLimit(rows=50, text_bytes=10_000)
    )
    byte_limited = sample_labelled_texts(
        docs_df.repartition(3), labels_df, SampleLimit(rows=50, text_bytes=305)
    )
    assert Counter(row_limited["label"].to_pylist()) == {0: 45, 1: 5}
    assert byte_limited == row_limited.slice(0, 30)


def test_sample_skips_only_texts_exceeding_remaining_byte_budget(spark):
    texts = ["x" * 900, "y" * 900, "z" * 2000, *(f"{i:02}" for i in range(40))]
    docs_df = spark.createDataFrame(list(enumerate(texts)), TEXTS_SCHEMA)
    sample = sample_labelled_texts(
        docs_df, docs_df.selectExpr("doc_id", "1 label"), SampleLimit(99, 1000)
    )
    assert Counter(map(len, sample["text"].to_pylist())) == {900: 1, 2: 40}


def test_arrow_batch_size_is_set_unless_already_configured(spark):
    with settings(spark, {BATCH_BYTES_CONF_KEY: "9m"}):
        configure_arrow_batch_size(spark)
        assert spark.conf.get(BATCH_BYTES_CONF_KEY) == "9m"
        spark.conf.unset(BATCH_BYTES_CONF_KEY)
        configure_arrow_batch_size(spark)
        assert spark.conf.get(BATCH_BYTES_CONF_KEY) == BATCH_BYTES


def test_chunks_contain_whole_texts_and_lowercasing_preserves_offsets():
    texts = ["İß😀", "", "x" * 200_000, "end"]
    chunks = list(iter_text_chunks(pa.array(texts), lower=True))
    assert [size - 1 for chunk in chunks for size in np.diff(chunk.bounds)] == list(
        map(len, texts)
    )
    assert (
        all(len(chunk.codes) == chunk.bounds[-1] for chunk in chunks)
        and len(chunks) > 1
    )


def test_equal_spans_have_equal_hashes_across_chunks():
    def hash_span(text: str, start: int) -> int:
        code_points = next(iter_text_chunks(pa.array([text]))).codes
        return SpanHashes(code_points).of(np.array([start]), np.array([start + 4]))[0]

    assert (
        hash_span("word", 0) == hash_span("a long word here", 7) != hash_span("wrod", 0)
    )
