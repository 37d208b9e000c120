import random
from collections import defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pagetrail.llm import packing
from pagetrail.llm.tokens import tokenise_into_chunks
from tests.comparing import collect_sorted_tuples
from tests.llm.samples import (
    TEXTS_SCHEMA,
    generate_text,
    get_tokenizer_path,
    with_conflicting_columns,
)

CHUNKS_SCHEMA = "doc_id bigint, start bigint, length bigint"


def numbers(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def count_tokens_per_sequence(slots: list[packing.Slot]) -> np.ndarray:
    """Return the number of tokens that the slots assign to each sequence."""
    token_counts = np.zeros(
        max((slot.first_sequence + slot.sequences for slot in slots), default=0), int
    )
    for slot in slots:
        sequence_ids = slot.first_sequence + np.arange(slot.pieces) % slot.sequences
        np.add.at(token_counts, sequence_ids, slot.length)
    return token_counts


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_concatenated_chunks_match_tokenizer_output_for_full_text(spark, name):
    rng = random.Random(1)
    # Synthetic fuzz input: random strings of characters that tokenizers treat specially.
    fragments = [
        *" \t\n\r\x0b\x0c\x1c\x85\u00a0\u2003\u0301'sSeΣİ1.😀\0中",
        "<|endoftext|>",
        "ll",
    ]
    fuzz_texts = ["".join(rng.choices(fragments, k=40)) for _ in range(200)]
    texts = dict(
        enumerate(
            [None, "", " ", "a " * 63, "a " * 64, generate_text(rng, 3000), *fuzz_texts]
        )
    )
    docs = with_conflicting_columns(
        spark.createDataFrame(list(texts.items()), TEXTS_SCHEMA)
    )
    tokens_by_doc, totals = defaultdict(list), {}
    for doc_id, start, length, total, ids in collect_sorted_tuples(
        tokenise_into_chunks(docs, get_tokenizer_path(name), end_id=2, window=64)
    ):
        assert (start, length) == (
            len(tokens_by_doc[doc_id]),
            len(numbers(ids)),
        ) and 0 < length <= 64
        tokens_by_doc[doc_id] += numbers(ids)
        totals[doc_id] = total
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    for doc_id, text in texts.items():
        assert tokens_by_doc[doc_id] == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            2,
        ]
        assert totals[doc_id] == len(tokens_by_doc[doc_id])


def test_every_chunk_can_be_read_back_from_its_sequence(spark, as_if_huge):
    rng = random.Random(2)
    rows = [(doc_id, generate_text(rng, rng.randint(0, 16))) for doc_id in range(400)]
    docs = spark.createDataFrame(
        [*rows, *[(7, "Ba ko ti.")] * 200, (None, None)], TEXTS_SCHEMA
    )
    chunks_df = tokenise_into_chunks(docs, get_tokenizer_path(), end_id=2, window=128)
    packed_df = packing.pack_pieces(
        with_conflicting_columns(chunks_df), 128, length_classes=64, lanes=4
    )
    sequences = {
        row[0]: row
        for row in packing.assemble_sequences(packed_df, 0, window=128).collect()
    }

    assert collect_sorted_tuples(
        packed_df, *chunks_df.columns
    ) == collect_sorted_tuples(chunks_df)
    token_counts = defaultdict(int)
    layout = collect_sorted_tuples(packed_df, "sequence_id", "offset", "length", "ids")
    for sequence_id, offset, length, ids in layout:
        assert (
            offset == token_counts[sequence_id]
            and offset in sequences[sequence_id].offsets
        )
        assert numbers(sequences[sequence_id].ids)[offset : offset + length] == numbers(
            ids
        )
        token_counts[sequence_id] += length
    assert (
        list(token_counts) == list(range(len(sequences)))
        and max(token_counts.values()) == 128
    )
    assert sum(token_counts.values()) > 0.97 * 128 * len(token_counts)


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    rows = [(size, 0, size, np.full(size, 7, "<u4").tobytes()) for size in (3, 4)]
    packed_df = spark.createDataFrame(
        rows, "sequence_id int, offset int, length int, ids binary"
    )
    sequences = collect_sorted_tuples(
        packing.assemble_sequences(packed_df, 1, window=6), "sequence_id", "ids"
    )
    assert [numbers(ids) for _, ids in sequences] == [[7, 7, 7, 1, 1, 1], [7, 7, 7, 7]]


def test_assemble_sequences_propagates_null_ids_and_handles_empty_input(spark):
    rows = [(0, 0, 1, b"\7\0\0\0"), (0, 1, 2, None)]
    packed_df = spark.createDataFrame(
        rows, "sequence_id int, offset int, length int, ids binary"
    )
    assert packing.assemble_sequences(packed_df, 1).collect() == [(0, 3, [0, 1], None)]
    assert packing.assemble_sequences(packed_df.limit(0), 1).collect() == []


def find_min_sequence_count(
    lengths: list[int], window: int, loads: tuple[int, ...] = ()
) -> int:
    """Return the minimum sequence count by trying every chunk-to-sequence assignment."""
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = {
        tuple(sorted([*loads[:i], load + first, *loads[i + 1 :]]))
        for i, load in enumerate([*loads, 0])
        if load + first <= window
    }
    return min(
        find_min_sequence_count(rest, window, candidate) for candidate in candidates
    )


def test_small_inputs_pack_within_one_sequence_of_optimal():
    rng, extra_sequences = random.Random(5), []
    for _ in range(150):
        lengths = sorted(rng.choices(range(1, 17), k=9), reverse=True)
        slots = packing.plan_slots(np.bincount(lengths, minlength=17))
        extra_sequences.append(
            len(count_tokens_per_sequence(slots)) - find_min_sequence_count(lengths, 16)
        )
    assert set(extra_sequences) <= {0, 1} and np.mean(extra_sequences) < 0.1


def test_rejects_oversized_and_null_length_chunks(spark):
    chunks_df = spark.createDataFrame(
        [(1, 0, 9), (2, 0, None), (3, 0, 8)], CHUNKS_SCHEMA
    )
    with pytest.raises(ValueError, match="2 pieces"):
        packing.pack_pieces(chunks_df, window=8)


@settings(deadline=None, database=None, derandomize=True, max_examples=150)
@given(
    counts=st.lists(st.sampled_from([0, 0, 1, 2, 7, 300]), min_size=1, max_size=40),
    depth=st.integers(1, 4),
    classes=st.integers(1, 50),
)
def test_packs_any_histogram_exactly_without_overflow(counts, depth, classes):
    slots = packing.plan_slots(np.array([0, *counts]), depth, classes)
    packed_counts = [0] * (len(counts) + 1)
    for slot in slots:
        assert slot.first_piece == packed_counts[slot.length]
        packed_counts[slot.length] += slot.pieces
    assert packed_counts[1:] == counts and all(
        0 < load <= len(counts) for load in count_tokens_per_sequence(slots)
    )


def test_least_squares_packs_most_of_a_large_corpus_with_little_padding():
    lengths = (
        np.random.default_rng(3).lognormal(6.8, 0.8, 300_000).astype(int) % 4096 + 1
    )
    slots = packing.plan_slots(np.bincount(lengths, minlength=4097))
    solver_packed_tokens = sum(
        slot.length * slot.pieces for slot in slots if not slot.is_residual
    )
    assert (
        solver_packed_tokens > 0.9 * lengths.sum()
        and count_tokens_per_sequence(slots).mean() > 0.99 * 4096
    )


def test_packing_patterns_are_complete_and_solution_is_optimal():
    patterns = packing.filling_combinations(12, 3)
    all_combinations = combinations_with_replacement(range(12, -1, -1), 3)
    assert sorted(map(tuple, patterns)) == sorted(
        row for row in all_combinations if sum(row) == 12
    )

    histogram = np.append(0, np.random.default_rng(4).integers(0, 100, 12))
    repeats = packing.solve_repeats(patterns, histogram)
    packing_matrix = np.array([np.bincount(row, minlength=13)[1:] for row in patterns])
    gradient = packing_matrix @ (repeats @ packing_matrix - histogram[1:])
    assert (
        repeats.min() >= 0
        and gradient.min() > -1e-4
        and np.allclose(gradient[repeats > 0], 0)
    )
