"""Cross-tokenizer alignment: match tokens from two vocabularies by their byte offsets.

Distilling a model into one with a different tokenizer requires the text spans whose boundaries
both tokenizers share (*groups*) and the pairs of overlapping tokens (*links*). Tokenizer A is a
byte-level ``tokenizers`` file. Tokenizer B is a SentencePiece model that prepends a space to its
input, so the same space is prepended for A.

    aligned = materialize(align_tokens(docs, "a.json", "b.model"))
    with_link_support(aligned, count_links(aligned))
"""

import os
import re
from collections.abc import Iterable, Iterator
from functools import partial
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    shiftright,
    split,
    struct,
    substring_index,
    transform,
    when,
)
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pagetrail.llm.support.batches import split_batches
from pagetrail.llm.support.characters import expand_ranges, sanitize_text
from pagetrail.llm.support.memory import create_word_cache, encode_with_cache
from pagetrail.plans.joins import lookup_join
from pagetrail.plans.sizes import ensure_parallelism
from pagetrail.sources.scratch import materialize

# Number of most frequent links whose counts are broadcast (tens of megabytes).
MAX_COMMON_LINKS = 500_000

_ALIGNED_SCHEMA = "doc_id bigint, ids_a array<int>, ids_b array<int>, groups string, links array<bigint>"
_ID_BITS = 32
# Tokenize in large batches to deduplicate more words; align in small ones to fit the CPU cache.
_TOKENIZE_BATCH_BYTES = 2 << 20
_ALIGN_BATCH_BYTES = 1 << 17
_WORDS_PER_CALL = 4096
_SPACE_AFTER_WORD = re.compile(r" (?<=\S )(?!\Z)")
_NEVER_MATCH = re.compile(r"\A(?!)")
_PROBE_TEXT = "  Two  wörds,\tthen \n it's 12 more  été... 語 "


def align_tokens(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Align each row's full ``text`` and return ``row_id, doc_id, ids_a, ids_b, groups, links``.

    The text is split into groups at the byte offsets where both an A token and a B token end.
    ``groups`` encodes their ids as ``a1,a2|b1;a3|b2,b3``; parse it with :func:`parse_groups`.
    ``links`` has one integer per pair of overlapping tokens; decode it with :func:`decode_link`.
    Special-token strings are treated as plain text.

    A text has no tokens if it is null or empty, or fails to round-trip through either tokenizer.
    Every row is aligned, including duplicates and rows with a null id. ``row_id`` identifies rows
    once the result is materialized. Other columns are ignored. Empty input gives an empty result.

    If no token spans a word and the space after it, each word is tokenized once and cached, which
    gives the same result several times faster. Executors do not need either tokenizer file.
    """
    # The broadcast is the size of the two vocabularies. Each worker reuses its copy across tasks.
    broadcast_pair = docs.sparkSession.sparkContext.broadcast(
        _load_tokenizer_pair(path_a, path_b)
    )

    def align_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer parallelism because each task has only one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for batch in split_batches(batches, _TOKENIZE_BATCH_BYTES):
            batch = batch.append_column(
                "ids", _tokenize_by_word(broadcast_pair.value, batch["text"])
            )
            # Arrow would otherwise retain its peak memory allocation for the worker's lifetime.
            pa.default_memory_pool().release_unused()
            for sub_batch in split_batches([batch], _ALIGN_BATCH_BYTES):
                yield _align_batch(broadcast_pair.value, sub_batch)

    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    aligned = ensure_parallelism(texts).mapInArrow(align_partition, _ALIGNED_SCHEMA)
    return aligned.select(monotonically_increasing_id().alias("row_id"), "*")


def parse_groups(groups: Column) -> Column:
    """Parse ``groups`` into an array of structs with the token id arrays ``a`` and ``b``."""

    def parse_group(group: Column) -> Column:
        a, b = (split(substring_index(group, "|", side), ",") for side in (1, -1))
        return struct(a.cast("array<int>").alias("a"), b.cast("array<int>").alias("b"))

    return transform(array_remove(split(groups, ";"), ""), parse_group)


def decode_link(link: Column) -> Column:
    """Decode a packed link into a struct of ``id_a`` and ``id_b``."""
    id_a = shiftright(link, _ID_BITS)
    id_b = link.bitwiseAND(2**_ID_BITS - 1)
    return struct(id_a.alias("id_a"), id_b.alias("id_b"))


def count_links(aligned: DataFrame) -> DataFrame:
    """Count all ``links`` and return a materialized table of ``link, id_a, id_b, count, is_best``.

    ``is_best`` flags the most frequent ``id_a`` for each ``id_b``, including ties. Those rows map
    B's vocabulary to A's. The number of rows per ``id_b`` is bounded by A's vocabulary size.
    """
    counts = aligned.select(explode("links").alias("link")).groupBy("link").count()
    decoded = counts.withColumn("ids", decode_link(col("link"))).select(
        "link", "ids.*", "count"
    )
    is_best = col("count") == F.max("count").over(Window.partitionBy("id_b"))
    return materialize(decoded.withColumn("is_best", is_best))


def with_link_support(
    aligned: DataFrame, counts: DataFrame, common_links: int = MAX_COMMON_LINKS
) -> DataFrame:
    """Replace ``links`` with ``n_links, n_best, count_sum`` in the materialized ``aligned`` table.

    ``n_best`` is the number of a row's links flagged as best in ``counts``, and ``count_sum`` sums
    its link counts. All three are 0 without links. Links missing from ``counts`` add to neither.

    The ``common_links`` most frequent links use a broadcast join. Only the rest are shuffled, so
    the shuffle has no hot keys. The parameter affects performance only, not the result.
    """
    lookup = counts.select("link", "count", "is_best")
    common_counts = broadcast(lookup.orderBy(desc("count"), "link").limit(common_links))
    occurrences = aligned.select("row_id", explode("links").alias("link")).join(
        common_counts, "link", "left"
    )
    partial_sums = materialize(
        occurrences.groupBy(
            "row_id", when(isnull("count"), col("link")).alias("link")
        ).agg(
            count("*").alias("n_links"),
            count_if("is_best").alias("n_best"),
            F.sum("count").alias("count_sum"),
        )
    )
    rare_sums = lookup_join(
        partial_sums.dropna(subset=["link"]), lookup, ["link"]
    ).select(
        "row_id",
        when(col("is_best"), col("n_links")).alias("n_best"),
        (col("n_links") * col("count")).alias("count_sum"),
    )
    metric_columns = ["n_links", "n_best", "count_sum"]
    totals = (
        partial_sums.unionByName(rare_sums, allowMissingColumns=True)
        .groupBy("row_id")
        .agg(*(F.sum(name).alias(name) for name in metric_columns))
    )
    joined = aligned.drop("links", *metric_columns).join(totals, "row_id", "left")
    return joined.withColumns({name: coalesce(name, lit(0)) for name in metric_columns})


def _load_tokenizer_pair(path_a: str, path_b: str) -> SimpleNamespace:
    """Load both tokenizers along with token metadata, a text split pattern and a word cache."""
    tokenizer_a = Tokenizer.from_file(path_a)
    tokenizer_b = SentencePieceProcessor(model_file=path_b)
    tokenizer_a.no_truncation()
    tokenizer_a.no_padding()
    vocabs = _byte_level_tokens(tokenizer_a), _sentence_pieces(tokenizer_b)
    pair = SimpleNamespace(
        a=tokenizer_a,
        b=tokenizer_b,
        tokens=[pa.array(vocab, pa.binary()) for vocab in vocabs],
        sizes=[np.array(list(map(len, vocab))) for vocab in vocabs],
        names=pa.array(map(str, range(max(map(len, vocabs))))),
        cut=_SPACE_AFTER_WORD,
        memory=create_word_cache(pa.struct({"a": pa.binary(), "b": pa.binary()})),
    )
    decoded = (token.decode(errors="replace") for vocab in vocabs for token in vocab)
    spans_words = any(re.search(r"\S ", token) for token in decoded)
    probe = pa.array([_PROBE_TEXT])
    if spans_words or _tokenize_by_word(pair, probe) != _ids(pair, probe):
        pair.cut = _NEVER_MATCH
    return pair


def _byte_level_tokens(tokenizer: Tokenizer) -> list[bytes]:
    """Return each token's bytes. Visible Latin-1 maps to itself; U+0100 and up encode the rest."""
    remapped_bytes = [
        byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(remapped_bytes, 256))
    tokens = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(tokenizer.get_vocab_size())
    )
    return [
        token.translate(byte_decoder).encode("latin-1", "replace") for token in tokens
    ]


def _sentence_pieces(model: SentencePieceProcessor) -> list[bytes]:
    return [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in enumerate(model.id_to_piece(list(range(len(model)))))
    ]


def _ids(pair: SimpleNamespace, texts: pa.Array) -> pa.StructArray:
    """Encode each text as packed ids in ``a`` and ``b``, or null where it does not round-trip."""
    # This setting is lost during pickling.
    pair.a.encode_special_tokens = True
    raw_texts = texts.to_numpy(zero_copy_only=False).tolist()
    prefixed_texts = [f" {text}" for text in raw_texts]
    ids_a = [
        encoding.ids
        for encoding in pair.a.encode_batch_fast(
            prefixed_texts, add_special_tokens=False
        )
    ]

    def pack_ids(encoded: list[list[int]], vocab: pa.Array) -> pa.Array:
        ids = pa.array(encoded, pa.list_(pa.int32()))
        decoded = _join_strings(vocab.take(ids.values), ids.offsets, b"")
        packed = _join_strings(
            ids.values.view(pa.binary(4)).cast(pa.binary()), ids.offsets, b""
        )
        return pc.if_else(
            pc.equal(decoded, pa.array(prefixed_texts, pa.binary())), packed, None
        )

    sides = map(pack_ids, (ids_a, pair.b.encode(raw_texts, num_threads=1)), pair.tokens)
    return pa.StructArray.from_arrays(list(sides), ["a", "b"])


def _tokenize_by_word(pair: SimpleNamespace, texts: pa.Array) -> pa.StructArray:
    word_lists = pa.array(map(pair.cut.split, texts.to_pylist()), pa.list_(pa.string()))
    words = word_lists.flatten().dictionary_encode()
    encoded = encode_with_cache(
        pair.memory, words.dictionary, partial(_ids, pair), _WORDS_PER_CALL
    )
    sides = [
        _join_strings(side.take(words.indices), word_lists.offsets, b"")
        for side in encoded.flatten()
    ]
    return pa.StructArray.from_arrays(sides, ["a", "b"])


def _align_batch(pair: SimpleNamespace, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Align a batch's texts as one concatenated sequence. Groups never cross text boundaries."""
    has_tokens = pc.and_(*(side.is_valid() for side in batch["ids"].flatten()))
    id_lists = [
        _unpack_ids(pc.if_else(has_tokens, side, b""))
        for side in batch["ids"].flatten()
    ]
    ids_a, ids_b = (side.values.to_numpy() for side in id_lists)
    ends_a = pair.sizes[0][ids_a].cumsum()
    ends_b = pair.sizes[1][ids_b].cumsum()

    # Build a hash table from B's end offsets to indices, and probe it with A's sorted end offsets.
    matches_b = pc.index_in(ends_a, pa.array(ends_b)).fill_null(-1).to_numpy()
    is_group_end = matches_b >= 0
    group_offsets_a = np.append(0, np.flatnonzero(is_group_end) + 1)
    group_offsets_b = np.append(0, matches_b[is_group_end] + 1)
    groups_a = _join_strings(pair.names.take(ids_a), group_offsets_a, ",")
    groups_b = _join_strings(pair.names.take(ids_b), group_offsets_b, ",")
    groups = pc.binary_join_element_wise(groups_a, groups_b, "|")

    # Within a group, an A token's links start at the B token in which the previous A token ended.
    last_overlap_b = matches_b.copy()
    last_overlap_b[~is_group_end] = ends_b.searchsorted(ends_a[~is_group_end])
    link_a, link_b = expand_ranges(
        np.append(0, last_overlap_b + is_group_end)[:-1], last_overlap_b + 1
    )
    links = ids_a[link_a].astype(np.int64) << _ID_BITS | ids_b[link_b]

    text_starts = id_lists[0].offsets.to_numpy()
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "ids_a": id_lists[0],
            "ids_b": id_lists[1],
            "groups": _join_strings(
                groups, group_offsets_a.searchsorted(text_starts), ";"
            ),
            "links": pa.ListArray.from_arrays(link_a.searchsorted(text_starts), links),
        }
    )


def _join_strings(
    parts: pa.Array, offsets: pa.Array | np.ndarray, separator: bytes | str
) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(offsets, parts), separator)


def _unpack_ids(packed: pa.Array) -> pa.ListArray:
    ids = np.frombuffer(b"".join(packed.to_pylist()), np.int32)
    offsets = np.append(0, pc.binary_length(packed).to_numpy().cumsum()) // ids.itemsize
    return pa.ListArray.from_arrays(offsets, ids)
