"""Test that upserts rewrite, and lookups read, only the buckets containing their keys."""

import random
import shutil
from pathlib import Path

import pytest

from pagetrail.jobs.replay import state_restore, state_snapshot, theme_store_upsert
from pagetrail.operators.theme_store import ThemeStore
from pagetrail.sources.buckets import BUCKETS_SETTING, BucketedTable
from pagetrail.sources.folders import Folder
from tests.building import make_event, make_df, settings, read_stored_rows, write_tables
from tests.comparing import assert_matches_sql, collect_sorted_tuples
from tests.stopping import InjectedFailure, stop_before_publishing

KEY_VALUE_SCHEMA = "key bigint, value string"
DARK_THEME_ROWS = [(visitor_id, "saved-theme", "dark") for visitor_id in range(300)]


@pytest.fixture(autouse=True)
def sixteen_buckets(spark):
    with settings(spark, {BUCKETS_SETTING: "16"}):
        yield


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: BucketedTable(
        Folder(spark, str(tmp_path)), KEY_VALUE_SCHEMA, ["key"], by=["key"]
    )


@pytest.fixture
def pairs(spark):
    return (
        lambda mapping: spark.createDataFrame(list(mapping.items()), KEY_VALUE_SCHEMA)
        .coalesce(1)
        .cache()
    )


def list_bucket_dirs(table_dir: Path) -> set[str]:
    return {
        str(bucket_dir.relative_to(table_dir))
        for bucket_dir in table_dir.glob("part=*/bucket=*")
    }


def test_upserts_match_dict_updates_and_keep_directory_count_bounded(
    tmp_path, open_table, pairs
):
    rng = random.Random(1)
    table = open_table()
    expected = {}
    assert (
        collect_sorted_tuples(table.read())
        == collect_sorted_tuples(table.matching(pairs({1: "x"})))
        == []
    )
    for version, num_rows in enumerate([0, 200, 1, 3, 0, 200, 1, 2, 1]):
        updates = dict.fromkeys(rng.sample(range(250), num_rows), f"update {version}")
        table.upsert(version, pairs(updates))
        expected |= updates
    assert collect_sorted_tuples(table.read()) == sorted(expected.items())
    assert len(list_bucket_dirs(tmp_path)) == 16 + 1


def test_failed_upsert_is_not_visible_and_earlier_runs_are_preserved(
    spark, tmp_path, open_table, pairs
):
    open_table().upsert(1, pairs({1: "old", 2: "old"}))
    first_run_dirs = list_bucket_dirs(tmp_path)
    with stop_before_publishing("part=2"), pytest.raises(InjectedFailure):
        open_table().upsert(2, pairs({1: "lost", 2: "lost"}))
    assert collect_sorted_tuples(open_table().read()) == [(1, "old"), (2, "old")]

    table = open_table()
    with settings(spark, {BUCKETS_SETTING: "5"}):
        for version, value in [
            (2, "b"),
            (3, "c"),
            (4, "d"),
            (4, "repeat"),
            (2, "repeat"),
        ]:
            table.upsert(version, pairs({1: value}))
    assert collect_sorted_tuples(table.read()) == [(1, "d"), (2, "old")]
    assert (
        first_run_dirs < list_bucket_dirs(tmp_path)
        and not (tmp_path / "part=2").exists()
    )

    assert len(stale_dirs := table.stale_folders()) == 2
    for stale_dir in stale_dirs:
        shutil.rmtree(stale_dir)
    assert collect_sorted_tuples(table.read()) == [(1, "d"), (2, "old")]


def test_single_toggle_rewrites_one_bucket_and_rerun_is_idempotent(spark, tmp_path):
    events = [make_event(1, "theme_toggle", visitor_id=7)] * 2
    data_dir = write_tables(
        tmp_path / "in", interactions=events, saved_state=DARK_THEME_ROWS
    )
    with stop_before_publishing("store/part=1"), pytest.raises(InjectedFailure):
        state_snapshot(spark, data_dir, tmp_path / "out")
    mtimes_per_run = []
    for _ in range(2):
        changes_df = state_snapshot(spark, data_dir, tmp_path / "out")
        assert collect_sorted_tuples(changes_df) == [
            (7, "saved-icon", None, "sun"),
            (7, "saved-theme", "dark", "light"),
        ]
        mtimes_per_run.append(
            {file: file.stat().st_mtime_ns for file in (tmp_path / "out").rglob("*")}
        )
    assert mtimes_per_run[0] == mtimes_per_run[1]
    assert len(list_bucket_dirs(tmp_path / "out" / "store")) == 16 + 1


def test_sequential_overlapping_batches_match_single_upsert(
    spark, awkward_dir, tmp_path
):
    events, saved_state = (
        read_stored_rows(awkward_dir, name) for name in ("interactions", "saved_state")
    )
    for day, rows in enumerate([events[:500], events[300:900], events[800:]]):
        data_dir = write_tables(
            tmp_path / str(day), interactions=rows, saved_state=saved_state
        )
        state_snapshot(spark, data_dir, tmp_path / "out")
    store = ThemeStore(Folder(spark, str(tmp_path / "out" / "store")))
    assert_matches_sql(store.read(), theme_store_upsert, awkward_dir)


def test_store_applies_last_write_wins(spark, tmp_path):
    store = ThemeStore(Folder(spark, str(tmp_path)))
    store.upsert(
        0,
        make_df(spark, "saved_state", [(1, "saved-theme", "blue"), (1, "note", None)]),
    )
    writes = [(1, 2, True, False), (1, 1, False, True)]
    schema = "visitor_id int, step int, dark boolean, sun boolean"
    store.snapshot(1, spark.createDataFrame(writes, schema), ["step"])
    assert collect_sorted_tuples(store.read(), "key", "value") == [
        ("note", None),
        ("saved-icon", "moon"),
        ("saved-theme", "dark"),
    ]
    assert collect_sorted_tuples(
        store.restore(spark.sql("SELECT 1 AS visitor_id"))
    ) == [(1, True, False)]


def test_restore_prunes_buckets_of_other_visitors(spark, tmp_path, capsys):
    events = [make_event(1, "theme_toggle", visitor_id=7)]
    data_dir = write_tables(
        tmp_path / "in", interactions=events, saved_state=DARK_THEME_ROWS
    )
    store_dir = tmp_path / "out" / "store"
    with pytest.raises(FileNotFoundError, match="no theme store"):
        state_restore(spark, data_dir, store_dir)
    state_snapshot(spark, data_dir, tmp_path / "out")
    # Corrupt part 0 so that reading it fails. This visitor's bucket was rewritten to part 1.
    for file in store_dir.glob("part=0/bucket=*/*.parquet"):
        file.write_bytes(b"unreadable")

    restored_df = state_restore(spark, data_dir, store_dir)
    restored_df.explain("formatted")
    assert "dynamicpruningexpression(bucket" in capsys.readouterr().out
    assert collect_sorted_tuples(restored_df) == [(7, False, True)]
