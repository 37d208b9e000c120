"""Size-limited sampling of labelled texts for classifier training."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length

from pagetrail.llm.support.characters import sanitize_text
from pagetrail.llm.support.rows import uniform
from pagetrail.plans.joins import lookup_join
from pagetrail.sources.scratch import materialize, scratch_scope

_SEED = 11


@dataclass(frozen=True)
class SampleLimit:
    """Upper limits on the data collected for training, regardless of the number of labelled rows.

    Texts are added in priority order and never truncated. A text is skipped if it exceeds the
    remaining ``text_bytes`` budget.
    """

    rows: int
    text_bytes: int


def sample_balanced_labels(labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct ``doc_id, label`` rows with a ``priority`` (lowest first).

    Classes are sampled evenly, so rare classes are kept in full. The sample depends only on row
    values. Rows with nulls are dropped, and a document with several labels counts toward each.
    """
    valid_labels = labels.select("doc_id", "label").dropna()
    with_counts = lookup_join(
        valid_labels, materialize(valid_labels.groupBy("label").count()), ["label"]
    )
    # A row's priority is its expected rank in its class, so few rows pass the filter.
    priority = uniform(_SEED, "doc_id", "label") * col("count")
    prioritized = with_counts.select("doc_id", "label", priority.alias("priority"))
    candidates = prioritized.where(col("priority") < 2 * max_rows).distinct()
    return candidates.orderBy("priority", "doc_id", "label").limit(max_rows)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, limit: SampleLimit
) -> pa.Table:
    """Collect a deterministic, class-balanced sample of ``text, label`` rows within ``limit``."""
    sampled_labels = sample_balanced_labels(labels, limit.rows)
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    size = octet_length("text")
    labelled_texts = (
        texts.join(broadcast(sampled_labels), "doc_id")
        .where(size <= limit.text_bytes)
        .groupBy("priority", "label")
        .agg(F.min("text").alias("text"))
    )
    with scratch_scope():
        candidates = materialize(labelled_texts.withColumn("size", size))
        sizes = candidates.select("priority", "size").toArrow().sort_by("priority")
        within_budget = _within_budget_mask(sizes["size"].to_pylist(), limit.text_bytes)
        if not all(within_budget):
            selected_keys = docs.sparkSession.createDataFrame(
                sizes.filter(within_budget)
            )
            candidates = candidates.join(
                broadcast(selected_keys), ["priority", "size"], "left_semi"
            )
        sample = candidates.toArrow().sort_by("priority").select(["text", "label"])
    # Collecting and sorting made copies whose memory the Arrow pool would otherwise retain.
    pa.default_memory_pool().release_unused()
    return sample


def _within_budget_mask(sizes: list[int], budget: int) -> list[bool]:
    mask = []
    for size in sizes:
        mask.append(size <= budget)
        budget -= size if size <= budget else 0
    return mask
