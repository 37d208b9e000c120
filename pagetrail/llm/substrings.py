"""Substring deduplication by window doubling: keep a long passage only in its first document.

A window of words can be a duplicate only if its sub-windows are. Short windows are therefore
compared first, and only those that also occur in another document are extended to twice their
length, level by level, until no candidates remain or the full length is reached.

A single sub-window is enough to rule out a window. This *witness* is the minimizer, the sub-window
with the lowest hash, so equal windows have equal witnesses at any position and no duplicate is
missed. Adjacent windows usually share a witness and are collapsed into one row, called a *run*.
With the defaults, the first level therefore shuffles one row per thirteen words.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    isnotnull,
    isnull,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from pagetrail.llm.support.batches import split_batches
from pagetrail.llm.support.characters import SpanHashes, expand_ranges, sanitize_text
from pagetrail.llm.support.rows import pack_columns, unpack_columns
from pagetrail.plans.joins import lookup_join, salted_lookup_join
from pagetrail.plans.sizes import ensure_parallelism
from pagetrail.sources.scratch import materialize

WINDOW_WORDS = 50
DOUBLINGS = 2

_DOCUMENT_KEYS = ["id", "version"]
_TEXT_BATCH_BYTES = 4 << 20
_POSITION_MASK = np.uint64(2**32 - 1)


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, doublings: int = DOUBLINGS
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace and matched exactly using 64-bit hashes. Duplicates are
    detected in the input text, before any removal. Each word is removed with its trailing
    whitespace, and the rest of ``text`` is unchanged. Returns every row, adding ``n_words``,
    ``n_removed`` and ``kept``, the zero-based ``start, end`` spans of the retained words. Existing
    columns with these names are overwritten, and all others pass through.

    A null text stays null and has zero words. Texts shorter than a window are unchanged, as are
    passages repeated only within one ``doc_id``, so duplicate rows get the same result. Rows with a
    null id are excluded from matching. Each text is read in full by a single task, regardless of
    length. Empty input gives empty output. ``doublings`` affects performance only.
    """
    if window < 2 or doublings < 1:
        raise ValueError(
            "It takes a window of two words or more, and at least one doubling."
        )
    packed = pack_columns(
        ensure_parallelism(docs),
        id=col("doc_id").cast("long"),
        version=F.hash("text"),
        text=col("text"),
    )
    spans = _find_repeated_spans(
        packed.select(*_DOCUMENT_KEYS, "text"), window_lengths(window, doublings)
    )
    sorted_spans = sort_array(collect_set(struct("start", "end")))
    spans_to_remove = spans.groupBy(*_DOCUMENT_KEYS).agg(sorted_spans.alias("cuts"))

    n_words = coalesce(regexp_count("text", lit(r"\S+")), lit(0))
    annotated = (
        lookup_join(packed, spans_to_remove, _DOCUMENT_KEYS, "left")
        .withColumn("n_words", n_words)
        .withColumn("kept", _spans_between(coalesce("cuts", array()), col("n_words")))
        .withColumn("words", when(isnotnull("cuts"), _words_with_whitespace("text")))
    )
    n_kept = aggregate(
        "kept", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return unpack_columns(
        annotated,
        doc_id=col("id"),
        text=when(isnull("cuts"), col("text")).otherwise(_kept_text()),
        n_words=col("n_words").cast("long"),
        n_removed=(col("n_words") - n_kept).cast("long"),
        kept=col("kept"),
    )


def window_lengths(window: int, doublings: int = DOUBLINGS) -> list[int]:
    """Return the window length in words for each level, capped at ``window``."""
    min_length = math.ceil(window / 2**doublings)
    return sorted(
        {min(window, min_length * 2**level) for level in range(doublings + 1)}
    )


def _find_repeated_spans(texts: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Return ``id, version, start, end`` for full-length windows also found under a smaller id."""
    first_level_col, *later_level_cols = map(_witness_column_name, lengths[:-1])
    runs = _build_window_runs(texts.dropna(), lengths)
    filtered_runs = materialize(_filter_first_level(runs, first_level_col))

    # Identical runs have identical windows, so only the one with the smallest id needs more checks.
    run_min_ids = filtered_runs.groupBy("words").agg(F.min("id").alias("holder"))
    joined_runs = materialize(
        salted_lookup_join(filtered_runs, run_min_ids, ["words"], "id").drop("words")
    )
    candidates = joined_runs.where("id = holder")
    for witness_col in later_level_cols:
        if candidates.isEmpty():
            break
        candidates = materialize(_filter_shared_witnesses(candidates, witness_col))

    windows = _expand_full_windows(texts, candidates, lengths[-1])
    window_min_ids = windows.groupBy("words").agg(F.min("id").alias("holder"))
    duplicate_runs, duplicate_windows = (
        df.where("holder < id").select(*_DOCUMENT_KEYS, "start", "end")
        for df in (joined_runs, lookup_join(windows, window_min_ids, ["words"]))
    )
    return duplicate_runs.union(duplicate_windows)


def _witness_column_name(length: int) -> str:
    return f"witness_{length}"


def _filter_first_level(runs: DataFrame, witness_col: str) -> DataFrame:
    """Keep runs whose shortest witness repeats, in one shuffle since this level sees every run.

    When a witness occurs several times in a batch, only the first occurrence is compared across
    batches. The rest are known duplicates and are salted with their own ``lane`` to avoid hot keys.
    """
    window_spec = Window.partitionBy(witness_col, "lane")
    is_repeated = col("repeats") | (
        F.min("id").over(window_spec) < F.max("id").over(window_spec)
    )
    candidates = runs.withColumn("repeats", is_repeated).where("repeats")
    return candidates.drop("repeats", "lane", witness_col)


def _filter_shared_witnesses(runs: DataFrame, witness_col: str) -> DataFrame:
    is_shared = (F.min("id") < F.max("id")).alias("repeats")
    shared_witnesses = (
        runs.groupBy(witness_col).agg(is_shared).where("repeats").select(witness_col)
    )
    return salted_lookup_join(runs, shared_witnesses, [witness_col], "id").drop(
        witness_col
    )


def _build_window_runs(texts: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Build one row per run of full-length windows that share witnesses, with a hash per level.

    A run covers the words from ``start`` to ``end``, and ``words`` is the hash of that span.
    """
    window, sub_lengths = lengths[-1], lengths[-2::-1]

    def process_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = _Words.of(batch["text"])
        row_indices, starts = expand_ranges(
            words.bounds[:-1], words.bounds[1:] - window + 1
        )
        positions = words.witnesses(starts, window, sub_lengths[0])
        run_offsets = np.flatnonzero(np.diff(positions, prepend=-1))
        ends = (
            starts[run_offsets] + np.diff(run_offsets, append=len(starts)) + window - 1
        )
        row_indices = row_indices[run_offsets]
        starts = starts[run_offsets]
        positions = positions[run_offsets]

        columns = words.spans(batch, row_indices, starts, ends)
        for outer_length, length in zip(
            [sub_lengths[0], *sub_lengths], sub_lengths, strict=False
        ):
            positions = words.witnesses(positions, outer_length, length)
            columns[_witness_column_name(length)] = words.hashes.of(
                positions, positions + length
            )
        _, first_indices, inverse = np.unique(
            columns[_witness_column_name(lengths[0])], True, return_inverse=True
        )
        is_duplicate = positions != positions[first_indices][inverse]
        is_repeated = np.isin(inverse, inverse[is_duplicate])
        return _to_record_batch(
            columns
            | {"lane": np.where(is_duplicate, positions, 0), "repeats": is_repeated}
        )

    witness_schema = ", ".join(
        f"{_witness_column_name(length)} bigint" for length in sub_lengths
    )
    return _with_sanitized_text(texts).mapInArrow(
        lambda batches: map(process_batch, split_batches(batches, _TEXT_BATCH_BYTES)),
        f"{_Words.SPANS}, {witness_schema}, lane bigint, repeats boolean",
    )


def _expand_full_windows(texts: DataFrame, runs: DataFrame, window: int) -> DataFrame:
    """Expand ``runs`` into one ``id, version, start, end, words`` row per window."""

    def process_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = _Words.of(batch["text"])
        run_spans = batch["wanted"]
        row_indices = run_spans.value_parent_indices().to_numpy()
        start, end = (
            words.bounds[row_indices] + field.to_numpy()
            for field in run_spans.flatten().flatten()
        )
        run_indices, starts = expand_ranges(
            start, np.minimum(end, words.bounds[row_indices + 1]) - window + 1
        )
        return _to_record_batch(
            words.spans(batch, row_indices[run_indices], starts, starts + window)
        )

    run_spans = collect_set(struct("start", "end")).alias("wanted")
    candidate_texts = lookup_join(
        texts, runs.groupBy(*_DOCUMENT_KEYS).agg(run_spans), _DOCUMENT_KEYS
    )
    return _with_sanitized_text(candidate_texts).mapInArrow(
        lambda batches: map(process_batch, split_batches(batches, _TEXT_BATCH_BYTES)),
        _Words.SPANS,
    )


def _with_sanitized_text(texts: DataFrame) -> DataFrame:
    return texts.withColumn("text", sanitize_text())


@dataclass(frozen=True)
class _Words:
    """The concatenated words of a batch of texts. Text ``i`` starts at offset ``bounds[i]``."""

    SPANS = "id bigint, version int, start int, end int, words bigint"

    hashes: SpanHashes
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Words":
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        words = tokens.filter(is_word).dictionary_encode()
        vocabulary = words.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
        bounds = np.append(0, is_word.cumsum())[token_lists.offsets.to_numpy()]
        return cls(SpanHashes(word_hashes[words.indices.to_numpy()]), bounds)

    def witnesses(
        self, starts: np.ndarray, outer_length: int, length: int
    ) -> np.ndarray:
        """Return the position of the leftmost ``length``-word minimizer in each outer window."""
        if length == outer_length or not len(starts):
            return starts
        positions = np.arange(self.bounds[-1] - length + 1)
        hashes = self.hashes.of(positions, positions + length)
        rolling_min = hashes & ~_POSITION_MASK | positions.view(np.uint64)
        width, n_subwindows = 1, outer_length - length + 1
        while width < n_subwindows:
            step = min(width, n_subwindows - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        return (rolling_min[starts] & _POSITION_MASK).view(np.int64)

    def spans(
        self,
        batch: pa.RecordBatch,
        row_indices: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> dict[str, pa.Array | np.ndarray]:
        """Build the ``SPANS`` columns for word spans in the given rows of the batch."""
        return {
            **{name: batch[name].take(row_indices) for name in _DOCUMENT_KEYS},
            "start": (starts - self.bounds[row_indices]).astype(np.int32),
            "end": (ends - self.bounds[row_indices]).astype(np.int32),
            "words": self.hashes.of(starts, ends),
        }


def _to_record_batch(columns: dict[str, pa.Array | np.ndarray]) -> pa.RecordBatch:
    """Build a record batch, reinterpreting uint64 hashes as int64 as Spark has no unsigned types."""
    arrays = {name: pa.array(column) for name, column in columns.items()}
    signed = {
        name: a.view(pa.int64()) for name, a in arrays.items() if a.type == pa.uint64()
    }
    return pa.record_batch(arrays | signed)


def _spans_between(removed_spans: Column, n_words: Column) -> Column:
    """Return the complement of ``removed_spans``, which may overlap but need sorted starts and ends."""
    gaps = zip_with(
        array_prepend(removed_spans["end"], 0),
        array_append(removed_spans["start"], n_words),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    return F.filter(gaps, lambda gap: gap["start"] < gap["end"])


def _words_with_whitespace(text_col: str) -> Column:
    return regexp_extract_all(text_col, lit(r"\S+\s*"), 0)


def _kept_text() -> Column:
    def slice_words(span: Column) -> Column:
        return F.slice("words", span["start"] + 1, span["end"] - span["start"])

    leading_whitespace = regexp_extract("text", r"^\s*", 0)
    return concat(
        leading_whitespace, array_join(flatten(transform("kept", slice_words)), "")
    )
