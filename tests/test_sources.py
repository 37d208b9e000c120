"""Test schema validation on read, and atomic, idempotent writes."""

import shutil
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from pagetrail.jobs.scrolls import scroll_section_tracking
from pagetrail.plans.timeline import Timeline
from pagetrail.sources.folders import COMMIT_MARKER_FILE, Folder, IncompleteFolder
from pagetrail.sources.parts import AppendTable
from pagetrail.sources.runs import OutputConflict, Run
from pagetrail.sources.scratch import (
    materialize_with_cleanup,
    materialize,
    new_scratch_folder,
    scratch_scope,
)
from pagetrail.sources.tables import SchemaMismatch, read_table
from tests.building import make_arrow_table, append_file, make_scroll, write_tables
from tests.comparing import collect_sorted_tuples
from tests.stopping import InjectedFailure, stop_before_publishing

KEY_VALUE_SCHEMA = "key int, value string"


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path / "table"))


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(list(rows), KEY_VALUE_SCHEMA).coalesce(1)


def test_schema_error_reports_missing_and_mistyped_columns(spark, tmp_path):
    append_file(tmp_path, "interactions", [make_scroll(1, 1.0)])
    invalid_sections = spark.sql(
        "SELECT 1L AS layout_id, 0 AS section_ord, 'a' AS section_id, '5' AS top"
    )
    invalid_sections.write.parquet(str(tmp_path / "sections.parquet"))
    with pytest.raises(
        SchemaMismatch, match="top is string, expected double.*height is missing"
    ):
        scroll_section_tracking(spark, str(tmp_path))


@pytest.mark.parametrize("good_files", [1, 40])
@pytest.mark.parametrize("problem", ["is missing", "is string"])
def test_schema_error_reports_invalid_file_among_valid_files(
    spark, tmp_path, good_files, problem
):
    append_file(tmp_path, "sections", [])
    for event_id in range(good_files):
        append_file(tmp_path, "interactions", [make_scroll(event_id, 1.0)])
    invalid_table = make_arrow_table(
        "interactions", [make_scroll(99, 1.0)]
    ).drop_columns("scroll_y")
    invalid_table = (
        invalid_table
        if problem == "is missing"
        else invalid_table.append_column("scroll_y", [["1"]])
    )
    pq.write_table(invalid_table, tmp_path / "interactions.parquet" / "0020x.parquet")
    with pytest.raises(
        SchemaMismatch, match=f"0020x.parquet: column scroll_y {problem}"
    ):
        scroll_section_tracking(spark, str(tmp_path))


def test_schema_validation_accepts_partition_directories_and_spaces_in_path(
    spark, tmp_path
):
    links = spark.sql("SELECT 1L AS layout_id, 0 AS link_ord, '#a b%' AS href")
    links.write.partitionBy("href").parquet(str(tmp_path / "my data" / "links.parquet"))
    assert collect_sorted_tuples(
        read_table(spark, str(tmp_path / "my data"), "links")
    ) == [(1, 0, "#a b%")]


def test_missing_table_error_reports_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="Table links"):
        read_table(spark, str(tmp_path), "links")


def test_read_table_ignores_extra_columns_and_revalidates_changed_table(
    spark, tmp_path
):
    links = spark.sql(
        "SELECT 'x' AS extra, '#a' AS href, 0 AS link_ord, 1L AS layout_id"
    )
    links.write.parquet(str(tmp_path / "links.parquet"))
    assert collect_sorted_tuples(read_table(spark, str(tmp_path), "links")) == [
        (1, 0, "#a")
    ]
    links.drop("href").write.mode("overwrite").parquet(str(tmp_path / "links.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "links")


def test_append_is_atomic_and_idempotent(spark, folder, pairs):
    table = AppendTable(folder, KEY_VALUE_SCHEMA)
    assert collect_sorted_tuples(table.read()) == []
    table.append(1, pairs((1, "a")))
    with stop_before_publishing("part=2"), pytest.raises(InjectedFailure):
        table.append(2, pairs((2, "lost")))
    assert collect_sorted_tuples(spark.read.parquet(folder.path)) == [(1, "a", 1)]
    table.append(2, pairs((2, "b")))
    table.append(2, pairs((2, "again")))
    assert collect_sorted_tuples(table.read()) == [(1, "a"), (2, "b")]
    assert collect_sorted_tuples(table.read(before=2)) == [(1, "a")]


@pytest.mark.parametrize("lacking", [COMMIT_MARKER_FILE, "*.parquet"])
def test_partially_committed_partition_is_rejected(folder, pairs, lacking):
    table = AppendTable(folder, KEY_VALUE_SCHEMA)
    table.append(1, pairs((1, "a")))
    shutil.copytree(
        table.part(1).path, table.part(2).path, ignore=shutil.ignore_patterns(lacking)
    )
    with pytest.raises(IncompleteFolder, match="part=2"):
        table.read()
    with pytest.raises(IncompleteFolder, match="part=2"):
        table.append(2, pairs((2, "b")))


def test_rerun_with_changed_inputs_or_parameters_raises_output_conflict(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path / "in", links=[(1, 0, "#a")])

    def copy_links(**parameters):
        run = Run(spark, data_dir, tmp_path / "out", **parameters)
        return collect_sorted_tuples(run.write("copy", run.read("links")))

    assert copy_links(size=1) == copy_links(size=1) == [(1, 0, "#a")]
    with pytest.raises(OutputConflict):
        copy_links(size=2)
    append_file(data_dir, "links", [(1, 1, "#b")])
    with pytest.raises(OutputConflict):
        copy_links(size=1)


def test_scratch_scope_removes_only_its_own_tables(spark):
    def get_table_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    unscoped_dir = get_table_dir(materialize(spark.range(1)))
    with scratch_scope():
        scoped_dir = get_table_dir(materialize(spark.range(1)))
        assert scoped_dir.exists() and scoped_dir.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert unscoped_dir.exists() and not scoped_dir.exists()


def test_materialize_with_cleanup_removes_intermediate_tables(spark, tmp_path):
    with patch("pagetrail.sources.scratch.shared_folder", return_value=str(tmp_path)):
        with scratch_scope():
            result = materialize_with_cleanup(
                lambda: materialize(materialize(spark.range(3))).where("id > 1")
            )
            assert (
                collect_sorted_tuples(result) == [(2,)]
                and len(list(tmp_path.glob("*/*/*"))) == 1
            )
    assert not list(tmp_path.glob("*/*/*"))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_folder(session)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        Timeline.of(SimpleNamespace(sparkSession=session), ["key"], ["step"])
