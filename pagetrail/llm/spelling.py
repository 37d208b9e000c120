"""Group spelling variants under their canonical forms using a variable-length gram index.

The index follows Li, Wang and Yang, "VGRAM" (2007). Four steps find words at edit distance 1:

1. Grams are counted over all words, and the dictionary is pruned to the frequent ones.
2. Each word is decomposed into grams. The gram at each position is extended while it is in the
   dictionary, so common substrings produce long grams and rare ones produce short grams.
3. An edit affects only the grams that cover it, which bounds how many can differ. Each word probes
   the posting lists of its two rarest non-overlapping grams, and keeps the candidates whose number
   of missing grams is within the bound in both directions.
4. The remaining candidates are verified by character signature, in which an edit changes at most
   two bits, and then by edit distance.

There are no false negatives, regardless of the dictionary's contents.
"""

import zlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, chain
from operator import xor
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bitwise_not,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    inline,
    length,
    levenshtein,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    struct,
    substring,
    translate,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pagetrail.functions.columns import evaluate_once
from pagetrail.llm.support.characters import sanitize_text
from pagetrail.plans.chains import fold_from_roots
from pagetrail.plans.joins import lookup_join, salted_lookup_join
from pagetrail.plans.sizes import ensure_parallelism
from pagetrail.sources.scratch import materialize

MIN_LENGTH = 7
MIN_COUNT = 2
# A canonical form must be at least this many times as frequent as its variant.
DOMINANCE = 10

_START, _END = "^", "$"
# Index only this many offsets at each end, so very long words are not replicated per character.
_INDEXED_AFFIX_LENGTH = 8
_POSTING_LIST_KEYS = ["size", "offset", "gram"]
_DECOMPOSED_SCHEMA = """
    word string, n bigint, size int, letters bigint, mask bigint, affected int,
    entries array<struct<offset: int, gram: int>>, probes array<struct<offset: int, gram: int>>
"""


@dataclass(frozen=True)
class GramConfig:
    """Settings for gram decomposition. They affect performance only, not the result.

    The dictionary keeps the grams that occur more than ``rare`` times among the distinct words. It
    is broadcast, so it is pruned further to the ``dictionary_size`` most frequent.
    """

    shortest: int = 2
    longest: int = 7
    rare: int = 32
    dictionary_size: int = 250_000


def extract_words(docs: DataFrame) -> DataFrame:
    """Tokenize the full ``text`` into ``doc_id, word`` rows.

    A token is a run of A to Z, a to z and U+00C0 to U+00FF. Only ASCII letters are lower-cased.
    Null text produces no rows.
    """
    tokens = regexp_extract_all("text", lit(r"[A-Za-z\u00C0-\u00FF]+"), 0)
    # ASCII fast path: translate() is correct for every token, but several times slower.
    lowercased = when(octet_length("run") == length("run"), lower("run")).otherwise(
        translate("run", ascii_uppercase, ascii_lowercase)
    )
    exploded = ensure_parallelism(docs.select("doc_id", "text")).select(
        "doc_id", explode(tokens).alias("run")
    )
    return exploded.select("doc_id", evaluate_once(lowercased).alias("word"))


def spelling_groups(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    dominance: float = DOMINANCE,
    config: GramConfig = GramConfig(),
) -> DataFrame:
    """Compute ``word, form, root, n, n_near, form_n`` from one row per ``word`` occurrence.

    Only words with at least ``min_length`` code points and a count ``n`` of at least ``min_count``
    are included. ``n_near`` counts the neighbours one insertion, deletion or substitution away.
    The most frequent neighbour is the word's ``form`` if its count ``form_n`` is at least
    ``dominance`` times ``n``; otherwise both are null. Ties go to the first in code point order.
    ``root`` is found by following ``form`` transitively, and is the word itself if it has no form.

    Words are compared exactly, at any length. Duplicate rows count as additional occurrences. Null
    and empty words are dropped and other columns are ignored. Empty input produces an empty result.
    """
    if dominance <= 1:
        raise ValueError(
            "dominance must be above 1, or two words could be each other's form."
        )
    words = materialize(
        occurrences.select(sanitize_text("word").alias("word"))
        .where(length("word") >= max(min_length, 1))
        .groupBy("word")
        .agg(count("*").alias("n"))
        .where(col("n") >= min_count)
    )
    most_frequent = F.min(struct((-col("near_n")).alias("rank"), "near", "near_n"))
    is_dominant = col("best.near_n") >= dominance * col("n")
    similar_words = find_similar_words(words, config)
    match_stats = similar_words.groupBy("word").agg(
        count("*").alias("n_near"), most_frequent.alias("best")
    )
    forms = materialize(
        words.join(match_stats, "word", "left")
        .withColumn("best", when(is_dominant, col("best")))
        .select("word", "n", coalesce("n_near", lit(0)), "best.near", "best.near_n")
        .toDF("word", "n", "n_near", "form", "form_n")
    )
    with_roots = salted_lookup_join(forms, _find_roots(forms), ["form"], "word", "left")
    root = coalesce("root", "word").alias("root")
    return with_roots.select("word", "form", root, "n", "n_near", "form_n")


def find_similar_words(
    words: DataFrame, config: GramConfig = GramConfig()
) -> DataFrame:
    """Return ``word, near, near_n`` in both directions for each pair at edit distance 1.

    ``words`` is a materialized DataFrame of distinct ``word, n``. Posting lists are keyed by word
    length, offset and gram. Each pair is found by probing with its longer word, or with the one
    that sorts last if the lengths are equal.
    """
    decomposed = materialize(
        _decompose(words, build_gram_dictionary(words, config), config)
    )

    def prefix_columns(prefix: str) -> list[Column]:
        names = ("word", "n", "letters", "mask", "affected")
        return [col(name).alias(f"{prefix}_{name}") for name in names]

    def is_within_bound(source: str, target: str) -> Column:
        # Grams can hash to the same bit, but collisions only undercount the missing grams.
        missing_grams = col(f"{source}_mask").bitwiseAND(bitwise_not(f"{target}_mask"))
        return bit_count(missing_grams) <= col(f"{source}_affected")

    def make_pair(source: str, target: str) -> Column:
        near = col(f"{target}_word").alias("near")
        near_n = col(f"{target}_n").alias("near_n")
        return struct(col(f"{source}_word").alias("word"), near, near_n)

    is_longer = (F.size("entries") == 0).alias("is_longer")
    index = decomposed.select("size", inline("entries"), *prefix_columns("listed"))
    probes = decomposed.select(
        "size", inline("probes"), *prefix_columns("own"), is_longer
    )
    return (
        salted_lookup_join(probes, index, _POSTING_LIST_KEYS, "own_word")
        .where(is_within_bound("own", "listed") & is_within_bound("listed", "own"))
        .where(bit_count(col("own_letters").bitwiseXOR(col("listed_letters"))) <= 2)
        .where(col("is_longer") | (col("own_word") > col("listed_word")))
        .where(levenshtein("own_word", "listed_word", 1) == 1)
        .select("own_word", "own_n", "listed_word", "listed_n")
        .distinct()
        .select(inline(array(make_pair("own", "listed"), make_pair("listed", "own"))))
    )


def build_gram_dictionary(
    words: DataFrame, config: GramConfig = GramConfig()
) -> dict[str, int]:
    """Return the frequent grams, which decomposition extends, with their counts over all words."""
    last_start = length("padded") - col("length") + 1
    frequent_grams = (
        ensure_parallelism(
            words.select(concat(lit(_START), "word", lit(_END)).alias("padded"))
        )
        .withColumn(
            "length", explode(lit(list(range(config.shortest, config.longest))))
        )
        .where(last_start >= 1)
        .withColumn("start", explode(sequence(lit(1), last_start)))
        .groupBy(substring("padded", col("start"), col("length")).alias("gram"))
        .count()
        .where(col("count") > config.rare)
        # Break ties by shorter length, so the substrings of a retained gram are retained too.
        .orderBy(desc("count"), length("gram"), "gram")
        .limit(config.dictionary_size)
        .toArrow()
    )
    return dict(zip(*frequent_grams.to_pydict().values(), strict=True))


def variable_grams(
    padded: str, frequent_grams: Mapping[str, int], shortest: int, longest: int
) -> list[str]:
    """Return the shortest infrequent gram at each position, subject to the length bounds."""
    grams, end = [], 0
    for start in range(len(padded)):
        limit = min(start + longest, len(padded))
        # The previous gram was frequent up to its last character, as are that prefix's substrings.
        end = min(max(end, start + shortest), limit)
        while end < limit and padded[start:end] in frequent_grams:
            end += 1
        grams.append(padded[start:end])
    return grams


def max_grams_affected(grams: list[str]) -> int:
    """Return the most grams one edit can affect, i.e. the maximum overlap at any position."""
    coverage_deltas = [1] * len(grams) + [0]
    for start, gram in enumerate(grams):
        coverage_deltas[start + len(gram)] -= 1
    return max(accumulate(coverage_deltas))


def _decompose(
    words: DataFrame, frequent_grams: dict[str, int], config: GramConfig
) -> DataFrame:
    """Decompose each word into grams for matching words of the same ``size`` or one shorter."""
    broadcast_grams = words.sparkSession.sparkContext.broadcast(frequent_grams)
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(_DECOMPOSED_SCHEMA)))

    def decompose_word(word: str, n: int) -> Iterator[tuple]:
        char_signature = reduce(xor, [1 << ord(char) % 63 for char in word], 0)
        longest = None
        for size in (len(word), len(word) - 1):
            # Two non-overlapping grams must fit, or a single edit could affect every gram.
            max_gram_length = min(config.longest, size // 2 + 1)
            if max_gram_length != longest:
                longest = max_gram_length
                grams = variable_grams(
                    f"{_START}{word}{_END}",
                    broadcast_grams.value,
                    config.shortest,
                    longest,
                )
                hashes = [zlib.crc32(gram.encode()) >> 1 for gram in grams]
                filter_fields = (
                    char_signature,
                    sum({1 << h % 63 for h in hashes}),
                    max_grams_affected(grams),
                )
                indexed_offsets, left, right = _posting_list_offsets(
                    grams, longest, broadcast_grams.value
                )
            # A deletion shifts the grams after it, but not those before it.
            probes = [(left, hashes[left]), (right + size - len(word), hashes[right])]
            entries = (
                [(offset, hashes[offset]) for offset in indexed_offsets]
                if size == len(word)
                else []
            )
            yield word, n, size, *filter_fields, entries, probes

    def decompose_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = chain.from_iterable(map(decompose_word, *batch.to_pydict().values()))
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    return ensure_parallelism(words.select("word", "n")).mapInArrow(
        decompose_batches, _DECOMPOSED_SCHEMA
    )


def _posting_list_offsets(
    grams: list[str], longest: int, frequent_grams: Mapping[str, int]
) -> tuple[set[int], int, int]:
    """Return the offsets to index and, of those, the two with the rarest non-overlapping grams."""
    offsets = range(len(grams) - longest + 1)
    prefix_offsets = offsets[:_INDEXED_AFFIX_LENGTH]
    suffix_offsets = offsets[-_INDEXED_AFFIX_LENGTH:]
    _, left, right = min(
        (
            frequent_grams.get(grams[left], 0) + frequent_grams.get(grams[right], 0),
            left,
            right,
        )
        for left in prefix_offsets
        for right in range(
            max(left + len(grams[left]), suffix_offsets.start), suffix_offsets.stop
        )
    )
    return {*prefix_offsets, *suffix_offsets}, left, right


def _find_roots(forms: DataFrame) -> DataFrame:
    """Return ``form, root`` for every word that is the ``form`` of another word."""
    referenced_forms = forms.select(col("form").alias("word"))
    chains = lookup_join(forms, referenced_forms, ["word"], "left_semi").select(
        "word", "form", "word"
    )
    roots = fold_from_roots(
        chains.toDF("node", "parent", "value"), lambda ancestor, descendant: ancestor
    )
    return roots.toDF("form", "root")
