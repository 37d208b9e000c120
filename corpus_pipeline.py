"""Pipeline that turns crawled documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages
except the last return the ``documents`` schema. Each result is materialized before the next stage
reads it, so losing an executor never forces more than one stage to be recomputed.

Every stage processes texts of any length without truncation, drops columns outside the
``documents`` schema, and returns no rows for empty input.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from pagetrail.llm import boilerplate, jobs, mixing, packing, simhash, toxicity
from pagetrail.sources.folders import Folder
from pagetrail.sources.scratch import materialize_with_cleanup, scratch_scope

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or more. Null and empty texts are kept.

    The model is trained on the labels in ``sf_dir``. Duplicate rows are kept or dropped together,
    and nulls in other columns do not affect the result.
    """
    scored_df = toxicity.score_toxicity(
        _select_document_columns(docs), jobs.build_toxicity_model(spark, sf_dir)
    )
    return _select_document_columns(scored_df.where("predicted = 0"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove cross-site boilerplate from each text and update ``n_chars``. No rows are dropped.

    The most widely shared copy of a republished article is preserved so that the next stage can
    keep one copy; ties go to the smallest id. Null texts stay null, and null sources are treated
    as a single site.
    """
    cleaned_df = boilerplate.remove_boilerplate(
        _select_document_columns(docs), copy_share=boilerplate.COPY_SHARE
    )
    n_chars = when(col("lines_removed") > 0, length("text")).otherwise(col("n_chars"))
    return _select_document_columns(cleaned_df.withColumn("n_chars", n_chars))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each SimHash group.

    Null, empty and blank texts form one group, and duplicate rows collapse to one. Rows with a
    null id belong to no group and are kept.
    """
    return simhash.drop_near_duplicates(
        _select_document_columns(docs), shingle_words=4, max_distance=4
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target. Copies keep the original document id.

    Null is treated as a separate source. Null and empty texts have zero weight but are sampled
    like any other. Within a source, rows with the same id (including null) share a random draw.
    """
    docs = _select_document_columns(docs)
    return _select_document_columns(
        mixing.resample_documents(
            docs, jobs.source_rates(jobs.document_sizes(docs), col("size"))
        )
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences. Return one row per piece, keyed by ``doc_id, start, copy``.

    A null or empty text produces a single piece containing only the end-of-document token.
    """
    return packing.number_copies(jobs.packing_layout(docs))


PIPELINE_STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    return _run_stages(PIPELINE_STAGES, spark, sf_dir)


def write_training_set(spark: SparkSession, sf_dir: str, out_dir: str) -> None:
    """Like :func:`run`, but write the token ``sequences`` and their ``pieces`` to a new folder."""
    output_folder = Folder(spark, str(out_dir))
    if output_folder.exists():
        raise FileExistsError(f"{out_dir} exists. Use a new output folder.")
    with scratch_scope():
        mixed_df = _run_stages(PIPELINE_STAGES[:-1], spark, sf_dir)
        output_folder.publish(lambda staging: jobs.write_sequences(mixed_df, staging))


def _run_stages(
    stages: Sequence[tuple[str, Stage]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    """Return the last stage's materialized result, deleting intermediate tables once consumed."""
    if not stages:
        return jobs.read(spark, sf_dir, "documents")
    *upstream_stages, (_, last_stage) = stages
    return materialize_with_cleanup(
        lambda: last_stage(spark, _run_stages(upstream_stages, spark, sf_dir), sf_dir)
    )


def _select_document_columns(df: DataFrame) -> DataFrame:
    return df.select(*DOCUMENT_COLUMNS)
