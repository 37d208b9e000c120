"""Jobs that run the operators with production settings on the tables in a data directory.

``documents`` has ``doc_id, text, lang, source, n_chars``; ``labels`` has ``doc_id, quality, toxic``
for a subset of them; ``embeddings`` has ``vec_id, embedding``; and ``conversations`` has ``conv_id,
turn, role, text``. Classifiers exclude a fixed fold of the labels from training and flag it as
``held_out``, so their accuracy can be measured from the output.
"""

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    get,
    isnull,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    trim,
    when,
)

from pagetrail.llm import (
    alignment,
    boilerplate,
    collisions,
    language,
    mixing,
    neighbours,
    packing,
    quality,
    quotations,
    simhash,
    spelling,
    substrings,
    tokens,
    toxicity,
)
from pagetrail.llm.support.batches import configure_arrow_batch_size
from pagetrail.plans.folds import ordinal
from pagetrail.plans.sizes import ensure_parallelism
from pagetrail.plans.timeline import Timeline
from pagetrail.sources.folders import Folder
from pagetrail.sources.scratch import materialize
from pagetrail.sources.tables import table_path

__all__ = [
    "language_predictions",
    "line_dedup",
    "packed_documents",
    "quality_scores",
    "simhash_groups",
    "source_mix",
    "spelling_variants",
    "substring_dedup",
    "threaded_chats",
    "token_alignment",
    "toxicity_scores",
    "vector_groups",
    "vector_neighbours",
]

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
PAD_TOKEN_ID = 0
ALIGNED_TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
# Weights are assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (1, 2, 3)
# Vectors whose id is a multiple of this are the queries for the nearest-neighbour search.
QUERY_MODULUS = 100


@dataclass(frozen=True)
class HoldoutFold:
    """Holdout split: documents where the CRC-32 of the id string mod ``folds`` is ``remainder``."""

    folds: int
    remainder: int

    @property
    def column(self) -> Column:
        fold = crc32(col("doc_id").cast("string").cast("binary")) % self.folds
        return fold.eqNullSafe(self.remainder).alias("held_out")

    def training(self, rows: DataFrame) -> DataFrame:
        return rows.where(~self.column)


TOXICITY_FOLD = HoldoutFold(5, 0)
LANGUAGE_FOLD = HoldoutFold(4, 2)
QUALITY_FOLD = HoldoutFold(3, 1)


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Configure the session's Arrow batch size and read a table from ``data_dir``."""
    configure_arrow_batch_size(spark)
    return spark.read.parquet(table_path(data_dir, name))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources from each document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "source")
    return boilerplate.remove_boilerplate(docs).select(
        "doc_id", "text", "lines_removed"
    )


def build_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the sentence-level toxicity model on the ``toxic`` labels in ``data_dir``."""
    labels = _load_training_labels(spark, data_dir, "toxic", TOXICITY_FOLD)
    return toxicity.train_toxicity(read(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the positions of its offending sentences."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return toxicity.score_toxicity(docs, build_toxicity_model(spark, data_dir)).select(
        "doc_id", TOXICITY_FOLD.column, "score", "predicted", "offending"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's most likely language and its probability from the text alone."""
    docs = read(spark, data_dir, "documents")
    model = language.train_language_model(LANGUAGE_FOLD.training(docs))
    return language.identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", LANGUAGE_FOLD.column, "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality and classify at the quantile threshold that best fits the labels."""
    labels = _load_training_labels(spark, data_dir, "quality", QUALITY_FOLD)
    features = materialize(quality.quality_features(read(spark, data_dir, "documents")))
    ranker = quality.train_ranker(features, quality.sample_preference_pairs(labels))
    ranked = materialize(quality.with_strength(features, ranker))
    return quality.classify_by_strength(
        ranked, quality.best_reject_share(ranked, labels)
    ).select("doc_id", QUALITY_FOLD.column, "score", "predicted", "strength")


def threaded_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as dialogues in reply order, with quoted text removed."""
    return quotations.format_chats(read(spark, data_dir, "conversations"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return simhash.near_duplicate_groups(read(spark, data_dir, "documents")).select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the ten nearest neighbours of every hundredth vector id."""
    embeddings = read(spark, data_dir, "embeddings")
    queries = embeddings.where(col("vec_id") % QUERY_MODULUS == 0)
    return neighbours.nearest_neighbours(queries, embeddings)


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edge count and group at a cosine similarity of 0.95 or more."""
    return collisions.embedding_groups(read(spark, data_dir, "embeddings"))


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each piece's position in the training sequences and a checksum of its token ids.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    return packing.pack_pieces(_tokenize_into_pieces(docs, tokenizer_dir).drop("ids"))


def write_sequences(
    docs: DataFrame, folder: Folder, tokenizer_dir: str | None = None
) -> None:
    """Write the padded token ``sequences`` of ``docs``, and their layout as ``pieces``."""
    packed = materialize(
        packing.pack_pieces(_tokenize_into_pieces(docs, tokenizer_dir))
    )
    (folder / "sequences").write(packing.assemble_sequences(packed, PAD_TOKEN_ID))
    (folder / "pieces").write(packing.number_copies(packed.drop("ids")))


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the layout that packs all documents into sequences of at most 4,096 tokens."""
    return packing_layout(read(spark, data_dir, "documents"), tokenizer_dir)


def document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize ``doc_id, source, size`` (word count) so mixing scans the text only once."""
    return materialize(
        ensure_parallelism(docs).select(
            "doc_id", "source", mixing.word_count().alias("size")
        )
    )


def source_rates(docs: DataFrame, size: Column) -> DataFrame:
    """Compute rates and sampling attempts for ``SOURCE_WEIGHTS``. The null source sorts last."""
    sizes = materialize(mixing.source_sizes(docs, size))
    keyed_sizes = sizes.withColumns({"everyone": lit(0), "unnamed": isnull("source")})
    ranked = (
        Timeline.of(keyed_sizes, ["everyone"], ["unnamed", "source"])
        .scan(place=ordinal())
        .rows
    )
    weight = get(
        lit(list(SOURCE_WEIGHTS)), (col("place") % len(SOURCE_WEIGHTS)).cast("int")
    )
    rates = mixing.repetition_rates(ranked.withColumn("weight", weight))
    return materialize(mixing.select_sampling_attempts(docs, rates, size))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document adds to the mix, with its source's size and target."""
    doc_sizes = document_sizes(read(spark, data_dir, "documents"))
    sampled_words = (col("copies") * col("size")).alias("taken")
    return mixing.with_copy_counts(
        doc_sizes, source_rates(doc_sizes, col("size"))
    ).select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def token_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Summarize each document's alignment between two tokenizers and its links' corpus support."""
    paths = (_tokenizer_path(tokenizer_dir, name) for name in ALIGNED_TOKENIZER_FILES)
    groups = col("groups")
    n_groups = octet_length(groups) - octet_length(replace(groups, lit("|")))
    summaries = materialize(
        alignment.align_tokens(read(spark, data_dir, "documents"), *paths).select(
            "row_id",
            "doc_id",
            F.size("ids_a").cast("long").alias("n_a"),
            F.size("ids_b").cast("long").alias("n_b"),
            n_groups.cast("long").alias("n_groups"),
            when(groups == "", "").otherwise(sha2(groups, 256)).alias("groups_sha256"),
            "links",
        )
    )
    return alignment.with_link_support(
        summaries, alignment.count_links(summaries)
    ).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents; return word counts and a remaining-text hash."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s\s+|[\t-\r]", " ")
    )
    return substrings.remove_repeated_passages(docs).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each longer word in the documents to a much more frequent word at edit distance 1."""
    return spelling.spelling_groups(
        spelling.extract_words(read(spark, data_dir, "documents"))
    )


def _tokenize_into_pieces(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    path = _tokenizer_path(tokenizer_dir, TOKENIZER_FILE)
    pieces = tokens.tokenise_into_chunks(docs, path, EOS_TOKEN_ID, packing.WINDOW)
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select("doc_id", "start", "length", checksum, "doc_tokens", "ids")


def _tokenizer_path(tokenizer_dir: str | None, name: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _load_training_labels(
    spark: SparkSession, data_dir: str, name: str, fold: HoldoutFold
) -> DataFrame:
    labels = read(spark, data_dir, "labels").select("doc_id", col(name).alias("label"))
    return fold.training(labels)
