"""Sample data for the operator tests. All text is synthetic, built from random syllables."""

import os
import random
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from pagetrail.llm.jobs import TOKENIZER_FILE

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
TEXTS_SCHEMA = "doc_id bigint, text string"
LABELS_SCHEMA = "doc_id bigint, label int"
VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"

SYLLABLES = "ba be da do ki ko la li ma mi na no ra ri sa so ta tu".split()

# Column names that the operators use internally, plus two that need quoting.
_CONFLICTING_COLUMN_NAMES = """
    row key _key _salt document site line lines cuts size rate draw score verdict guess label node
    root vector count lane number identity message parent fingerprint features a.b `odd`
""".split()


def words(
    rng: random.Random, count: int, syllables: list[str] = SYLLABLES
) -> list[str]:
    return ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(count)]


def generate_sentence(rng: random.Random, syllables: list[str] = SYLLABLES) -> str:
    return " ".join(words(rng, rng.randint(5, 12), syllables)).capitalize() + "."


def generate_text(
    rng: random.Random, num_sentences: int, syllables: list[str] = SYLLABLES
) -> str:
    return " ".join(generate_sentence(rng, syllables) for _ in range(num_sentences))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = (
        lit("mine").alias(name)
        for name in _CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    )
    return df.select("*", *extra_columns)


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    labels, edges = {node: node for node in nodes}, list(edges)
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def get_tokenizer_path(filename: str = TOKENIZER_FILE) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / filename)
