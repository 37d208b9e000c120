import random
import re
import zlib
from collections import Counter
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from pagetrail.sources.scratch import materialize
from tests.comparing import collect_sorted_tuples
from tests.llm.conftest import TABLE_SCHEMAS
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.llm.test_toxicity import generate_toxic_sentence


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = {doc_id: generate_text(rng, 6) for doc_id in range(200)} | {
        200: generate_text(rng, 3000)
    }
    toxic_texts = {
        doc_id: f"{generate_text(rng, 5)} {generate_toxic_sentence(rng)}"
        for doc_id in range(300, 340)
    }
    duplicate_texts = {doc_id: clean_texts[7].upper() for doc_id in range(400, 403)}
    texts = (
        {doc_id: f"Accept cookies\n{text}" for doc_id, text in clean_texts.items()}
        | toxic_texts
        | duplicate_texts
    )
    rows = [
        (doc_id, text, "aa", f"site {doc_id % 6}", len(text))
        for doc_id, text in texts.items()
    ]
    rows += [rows[0], (500, None, None, None, None), (501, "", None, None, 0)]
    rows += [(None, "No id.", "aa", "site 0", 6)]
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(doc_id, None, int(doc_id in toxic_texts)) for doc_id in texts]
    spark.createDataFrame(labels, TABLE_SCHEMAS["labels"]).write.parquet(
        str(tmp_path / "labels.parquet")
    )

    results = [docs]
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        results.append(
            materialize(
                stage(spark, with_conflicting_columns(results[-1]), str(tmp_path))
            )
        )
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    input_ids, non_toxic_ids, cleaned_ids, deduplicated_ids, resampled_ids = (
        Counter(row[0] for row in collect_sorted_tuples(result, "doc_id"))
        for result in results[:-1]
    )
    assert (
        input_ids - non_toxic_ids == Counter(list(toxic_texts))
        and cleaned_ids == non_toxic_ids
    )
    assert collect_sorted_tuples(results[3], "doc_id", "text", "n_chars") == [
        *((doc_id, text, len(text)) for doc_id, text in clean_texts.items()),
        (500, None, None),
        (None, "No id.", 6),
    ]
    assert resampled_ids.keys() < deduplicated_ids.keys() and set(
        resampled_ids.values()
    ) == {1, 2, 3}
    assert (
        Counter(
            row[0]
            for row in collect_sorted_tuples(results[-1].where("start = 0"), "doc_id")
        )
        == resampled_ids
    )
    assert collect_sorted_tuples(
        corpus_pipeline.run(spark, str(tmp_path))
    ) == collect_sorted_tuples(results[-1])

    corpus_pipeline.write_training_set(spark, str(tmp_path), tmp_path / "out")
    chunks_df, sequences_df = (
        spark.read.parquet(f"{tmp_path}/out/{name}") for name in ("pieces", "sequences")
    )
    assert collect_sorted_tuples(chunks_df) == collect_sorted_tuples(results[-1])
    assert (
        max(
            Counter(
                collect_sorted_tuples(chunks_df, "doc_id", "start", "copy")
            ).values()
        )
        == 1
    )
    ids_by_sequence = dict(collect_sorted_tuples(sequences_df, "sequence_id", "ids"))
    for chunk in chunks_df.collect():
        chunk_bytes = ids_by_sequence[chunk.sequence_id][4 * chunk.offset :][
            : 4 * chunk.length
        ]
        assert zlib.crc32(chunk_bytes) == chunk.ids_crc32
    with pytest.raises(FileExistsError):
        corpus_pipeline.write_training_set(spark, str(tmp_path), tmp_path / "out")


def test_line_dedup_shuffles_text_once_and_never_materializes_it(
    spark, sample_dir, as_if_huge, capsys
):
    written_paths = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, path: str) -> None:
        writer._df.explain("formatted")
        written_paths.append(Path(path))
        original_write(writer, path)

    docs = materialize(
        spark.read.parquet(f"{sample_dir}/documents.parquet").repartition(16)
    )
    with patch.object(DataFrameWriter, "parquet", record_and_write):
        corpus_pipeline.drop_shared_lines(spark, docs, sample_dir).explain("formatted")
    shuffle_and_write_inputs = re.findall(
        r"\) (?:Exchange|WriteFiles)\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert (
        sum(
            bool(re.search(r"\b(text|row)#", columns))
            for columns in shuffle_and_write_inputs
        )
        == 1
    )
    assert [path for path in written_paths if path.exists()] == written_paths[-1:]


def test_keeps_one_copy_of_each_widely_duplicated_article(spark, empty_dir):
    rng = random.Random(2)
    articles = {
        base_id: f"{generate_text(rng, 5)}\n{generate_text(rng, 5)}"
        for base_id in (100, 200)
    }
    unique_texts = {doc_id: generate_text(rng, 6) for doc_id in range(8)}
    duplicate_texts = {
        base_id + n: text for base_id, text in articles.items() for n in range(8)
    }
    texts = {
        doc_id: f"Accept cookies\n{text}"
        for doc_id, text in (unique_texts | duplicate_texts).items()
    }
    rows = [
        (doc_id, text, "aa", f"site {doc_id % 8}", len(text))
        for doc_id, text in texts.items()
    ]
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    for stage in (
        corpus_pipeline.drop_shared_lines,
        corpus_pipeline.drop_near_duplicates,
    ):
        docs = materialize(stage(spark, docs, empty_dir))
    assert (
        dict(collect_sorted_tuples(docs, "doc_id", "text")) == unique_texts | articles
    )


def test_removes_long_shared_passage_from_short_distinct_documents(spark, empty_dir):
    rng = random.Random(3)
    passage = " ".join(words(rng, 60))
    unique_texts = {doc_id: " ".join(words(rng, 40)) for doc_id in range(30)}
    texts = {doc_id: f"{text}\n{passage}" for doc_id, text in unique_texts.items()}
    rows = [
        (doc_id, text, "aa", f"site {doc_id % 10}", len(text))
        for doc_id, text in texts.items()
    ]
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    cleaned_df = corpus_pipeline.drop_shared_lines(spark, docs, empty_dir)
    assert dict(collect_sorted_tuples(cleaned_df, "doc_id", "text")) == unique_texts


def test_keeps_shared_passage_only_in_most_widely_duplicated_document(spark, empty_dir):
    rng = random.Random(4)
    passage = " ".join(words(rng, 60))
    unique_texts = {base_id: " ".join(words(rng, 40)) for base_id in range(0, 60, 10)}
    texts = {
        base_id + n: f"{text}\n{passage}"
        for base_id, text in unique_texts.items()
        for n in range(2)
    }
    texts[32] = texts[30]
    rows = [
        (doc_id, text, "aa", f"site {doc_id}", len(text))
        for doc_id, text in texts.items()
    ]
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    for stage in (
        corpus_pipeline.drop_shared_lines,
        corpus_pipeline.drop_near_duplicates,
    ):
        docs = materialize(stage(spark, docs, empty_dir))
    assert dict(collect_sorted_tuples(docs, "doc_id", "text")) == unique_texts | {
        30: texts[30]
    }


def test_empty_input_produces_no_chunks(spark, empty_dir):
    assert corpus_pipeline.run(spark, empty_dir).collect() == []
