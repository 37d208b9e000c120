"""Tokenises documents and splits them into chunks that fit a context window."""

import re
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from pagetrail.llm.support.batches import split_batches
from pagetrail.llm.support.characters import sanitize_text
from pagetrail.llm.support.memory import create_word_cache, encode_with_cache
from pagetrail.plans.sizes import ensure_parallelism

ID_BYTES = 4

_CHUNK_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_TEXT_BATCH_BYTES = 6 << 20
_WORDS_PER_CALL = 256
# Unicode normalisation does not change these characters, so words made of them are safe to split.
_LETTER, _MARK = "[A-Za-zÀ-ÖØ-öø-ÿ]", "[.,;:!?#$%&*]"
_PROBE_TEXT = "  TWO  Wörds,\tthen\nit's 12 more!! Été... a;: b?# c$% d&* "


def tokenise_into_chunks(
    docs: DataFrame, tokenizer_path: str, end_id: int, window: int
) -> DataFrame:
    """Tokenise each row's full ``text`` into chunks: ``doc_id, start, length, doc_tokens, ids``.

    Each document is encoded as its tokens followed by ``end_id``, then split every ``window`` ids
    if it does not fit in one chunk. ``ids`` holds little-endian unsigned 32-bit integers. A null or
    empty text yields only ``end_id``. Every row is treated as a document, including duplicates and
    rows with a null id. Other columns are ignored, and empty input produces empty output.

    ``tokenizer_path`` is a ``tokenizers`` JSON file that only needs to exist on the driver. If the
    tokenizer encodes lower-cased words independently, each word is encoded once and cached, which
    produces the same ids several times faster.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = (
        _encode_by_word if _supports_word_encoding(tokenizer) else _encode_full_text
    )
    # The broadcast size depends on the vocabulary, not the corpus. Each worker process reuses its
    # copy across tasks, which also preserves the word cache.
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(
        _create_encoder(tokenizer)
    )

    def tokenise_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end_bytes = end_id.to_bytes(ID_BYTES, "little")
        for batch in split_batches(batches, _TEXT_BATCH_BYTES):
            encoded_docs = [
                ids.as_py() + end_bytes
                for ids in encode(broadcast_encoder.value, batch["text"])
            ]
            yield _split_into_chunks(batch["doc_id"], encoded_docs, window)
            # Otherwise Arrow retains its peak memory allocation for the lifetime of the worker.
            pa.default_memory_pool().release_unused()

    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    return ensure_parallelism(texts).mapInArrow(tokenise_batches, _CHUNK_SCHEMA)


def _create_encoder(tokenizer: Tokenizer) -> SimpleNamespace:
    return SimpleNamespace(tokenizer=tokenizer, memory=create_word_cache(pa.binary()))


def _supports_word_encoding(tokenizer: Tokenizer) -> bool:
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    if any(re.search(rf"\s|^{_LETTER}*{_MARK}*$", content) for content in added_tokens):
        return False
    encoder = _create_encoder(tokenizer)
    probe = pa.array([_PROBE_TEXT])
    return _encode_by_word(encoder, probe) == _encode_full_text(encoder, probe)


def _encode_full_text(encoder: SimpleNamespace, texts: pa.Array) -> pa.Array:
    encodings = (
        encoder.tokenizer.encode(text.as_py(), add_special_tokens=False)
        for text in texts
    )
    return pa.array(
        [np.array(encoding.ids, "<u4").tobytes() for encoding in encodings], pa.binary()
    )


def _encode_by_word(encoder: SimpleNamespace, texts: pa.Array) -> pa.Array:
    def normalise_and_encode(words: pa.Array) -> pa.Array:
        # Cache "Word," as "word" and "," so there are far fewer distinct words to encode.
        is_plain_word = pc.match_substring_regex(words, f"^{_LETTER}+{_MARK}*$")
        normalised = pc.replace_substring_regex(
            pc.utf8_lower(words), f"{_MARK}+$", r" \0"
        )
        return _encode_with_word_dedup(
            pc.if_else(is_plain_word, normalised, words), encode_cached
        )

    def encode_cached(words: pa.Array) -> pa.Array:
        encode = partial(_encode_words, encoder.tokenizer)
        return encode_with_cache(encoder.memory, words, encode, _WORDS_PER_CALL)

    return _encode_with_word_dedup(texts.cast(pa.string()), normalise_and_encode)


def _encode_with_word_dedup(
    texts: pa.Array, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Encode each distinct word once, then concatenate the token ids for each text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    encoded_words = encode(words.dictionary).take(words.indices)
    return pc.binary_join(
        pa.ListArray.from_arrays(word_lists.offsets, encoded_words), b""
    )


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    """Return each word's token ids, batched because per-call overhead costs as much as one word."""
    word_list = words.to_numpy(zero_copy_only=False).tolist()
    encoding = tokenizer.encode(" ".join(word_list), add_special_tokens=False)
    word_bounds = np.cumsum([0, *(len(word) + 1 for word in word_list)])
    id_bounds = np.searchsorted([start for start, _ in encoding.offsets], word_bounds)
    ids = np.array(encoding.ids, "<u4").tobytes()
    byte_ranges = pairwise((ID_BYTES * id_bounds).tolist())
    return pa.array([ids[start:end] for start, end in byte_ranges], pa.binary())


def _split_into_chunks(
    doc_ids: pa.Array, encoded_docs: list[bytes], window: int
) -> pa.RecordBatch:
    token_counts = np.array([len(ids) // ID_BYTES for ids in encoded_docs])
    positions = [
        (row, start)
        for row, count in enumerate(token_counts)
        for start in range(0, count, window)
    ]
    row_indices, starts = np.array(positions).T
    ids = [
        encoded_docs[row][ID_BYTES * start : ID_BYTES * (start + window)]
        for row, start in positions
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(row_indices),
            "start": starts,
            "length": np.minimum(window, token_counts[row_indices] - starts),
            "doc_tokens": token_counts[row_indices],
            "ids": pa.array(ids, pa.binary()),
        }
    )
