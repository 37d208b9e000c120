"""Test replay against a row-by-row reference model, and the tables that replay jobs write."""

import math
from collections import defaultdict
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col

from pagetrail.jobs import replay as jobs
from pagetrail.operators.replay import STATE_COLUMNS, STATES_SCHEMA, Snapshot, replay
from pagetrail.operators.theme import state_restore, state_snapshot
from pagetrail.plans.sizes import TASK_ROWS_SETTING
from pagetrail.sources.buckets import BucketedTable
from pagetrail.sources.folders import Folder
from pagetrail.sources.schemas import VISIT_KEYS
from pagetrail.sources.tables import read_table
from tests.building import (
    timestamp_at,
    make_event,
    make_df,
    make_scroll,
    settings,
    read_stored_rows,
    write_tables,
)
from tests.comparing import assert_matches_sql, collect_sorted_tuples
from tests.measuring import count_table_scans
from tests.stopping import InjectedFailure, stop_before_publishing


def compute_reference_states(events, saved_state):
    store = {(row["visitor_id"], row["key"]): row["value"] for row in saved_state}
    theme_toggled = defaultdict(bool)
    page_states = defaultdict(
        lambda: {
            "menu": False,
            "service": set(),
            "portfolio": set(),
            "y": 0.0,
            "slide": 0,
        }
    )
    for _, row in sorted({(row["ts"], row["event_id"]): row for row in events}.items()):
        visitor_id = row["visitor_id"]
        target = row["target"]
        y = row["scroll_y"]
        state = page_states[visitor_id, row["visit_id"]]
        match row["action"].split("_"):
            case ["theme", "toggle"]:
                theme_toggled[visitor_id] ^= True
            case ["menu", "open"]:
                state["menu"] = True
            case ["menu", "close"] | ["nav", "click"]:
                state["menu"] = False
            case ["service" | "portfolio" as family, "open"] if target is not None:
                state[family].add(target)
            case ["service" | "portfolio" as family, "close"]:
                state[family].clear()
            case ["scroll"] if y is not None and not math.isnan(y):
                state["y"] = y
            case ["scroll", "top"]:
                state["y"] = 0.0
            case ["slide", "next"]:
                state["slide"] += 1
            case ["slide", "prev"]:
                state["slide"] -= 1
            case ["slide", "goto"] if target is not None:
                state["slide"] = target
        theme = store.get((visitor_id, "saved-theme"))
        icon = store.get((visitor_id, "saved-icon"))
        yield (
            row["event_id"],
            "dark" if (theme == "dark") != theme_toggled[visitor_id] else "light",
            (
                "sun"
                if bool(theme and icon == "sun") != theme_toggled[visitor_id]
                else "moon"
            ),
            state["menu"],
            ",".join(map(str, sorted(state["service"]))),
            ",".join(map(str, sorted(state["portfolio"]))),
            state["y"],
            state["slide"] % 3,
        )


def test_replay_matches_reference_model(spark, awkward_dir):
    expected = compute_reference_states(
        read_stored_rows(awkward_dir, "interactions"),
        read_stored_rows(awkward_dir, "saved_state"),
    )
    states = jobs.click_state_replay(spark, awkward_dir)
    assert collect_sorted_tuples(states, "event_id", *STATE_COLUMNS) == sorted(expected)


def compute_reference_tab_themes(events, saved_state):
    store = {(row["visitor_id"], row["key"]): row["value"] for row in saved_state}
    tab_states, dark_by_visitor = {}, {}
    for _, row in sorted({(row["ts"], row["event_id"]): row for row in events}.items()):
        visitor_id = row["visitor_id"]
        visit_key = (row["visitor_id"], row["visit_id"])
        if visit_key not in tab_states:
            theme = store.get((visitor_id, "saved-theme"))
            icon = store.get((visitor_id, "saved-icon"))
            dark, sun = tab_states[visit_key] = (
                theme == "dark",
                bool(theme) and icon == "sun",
            )
            diverges = dark_by_visitor.setdefault(visitor_id, dark) != dark
            yield *visit_key, "dark" if dark else "light", (
                "sun" if sun else "moon"
            ), diverges
        if row["action"] == "theme_toggle":
            dark_by_visitor[visitor_id] ^= True
            dark, sun = tab_states[visit_key] = (
                not tab_states[visit_key][0],
                not tab_states[visit_key][1],
            )
            store[visitor_id, "saved-theme"] = "dark" if dark else "light"
            store[visitor_id, "saved-icon"] = "sun" if sun else "moon"


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_tab_theme_inheritance_matches_browser_model(
    spark, as_if_huge, request, tables
):
    data_dir = request.getfixturevalue(tables)
    events = read_stored_rows(data_dir, "interactions")
    saved_state = read_stored_rows(data_dir, "saved_state")
    expected = sorted(compute_reference_tab_themes(events, saved_state))
    assert any(diverges for *_, diverges in expected)
    assert collect_sorted_tuples(jobs.tab_theme_replay(spark, data_dir)) == expected


def test_only_theme_persists_across_reloads(spark):
    events = [
        make_event(1, "theme_toggle"),
        make_event(2, "menu_open"),
        make_event(3, "service_open", target=10),
        make_event(4, "service_open", target=2),
        make_event(5, "portfolio_close"),
        make_event(6, "slide_prev"),
        make_scroll(7, 700.0),
        make_event(8, "resize", visit_id=2),
    ]
    store = make_df(
        spark, "saved_state", [(1, "saved-theme", "dark"), (1, "saved-icon", "moon")]
    )
    states = replay(make_df(spark, "interactions", events), Snapshot.from_store(store))
    assert collect_sorted_tuples(states, "event_id", *STATE_COLUMNS)[-2:] == [
        (7, "light", "sun", True, "2,10", "", 700.0, 2),
        (8, "light", "sun", False, "", "", 0.0, 0),
    ]


def test_icon_is_restored_only_with_saved_theme(spark):
    theme_icon_pairs = [(None, "sun"), ("", "sun"), ("dark", None), ("Dark", "sun")]
    store = [(n, "saved-theme", theme) for n, (theme, _) in enumerate(theme_icon_pairs)]
    store += [(n, "saved-icon", icon) for n, (_, icon) in enumerate(theme_icon_pairs)]
    restored = state_restore(
        spark.range(5).toDF("visitor_id"), make_df(spark, "saved_state", store)
    )
    assert collect_sorted_tuples(restored) == [
        (0, False, False),
        (1, False, False),
        (2, True, False),
        (3, False, True),
        (4, False, False),
    ]


def test_state_snapshot_applies_latest_write_and_preserves_other_rows(spark):
    store = [(1, "saved-theme", "blue"), (1, "note", None), (2, "saved-theme", "blue")]
    writes = spark.createDataFrame(
        [(1, 2, True, False), (1, 1, False, True)],
        "visitor_id long, step int, dark boolean, sun boolean",
    )
    assert collect_sorted_tuples(
        state_snapshot(make_df(spark, "saved_state", store), writes, ["step"])
    ) == [
        (1, "note", None),
        (1, "saved-icon", "moon"),
        (1, "saved-theme", "dark"),
        (2, "saved-theme", "blue"),
    ]


def test_theme_upsert_is_idempotent_after_failure(spark, tmp_path):
    initial_state = [{"visitor_id": 1, "key": "saved-theme", "value": "blue"}]
    toggles = [make_event(1, "theme_toggle")] * 2
    data_dir = write_tables(
        tmp_path / "in", interactions=toggles, saved_state=initial_state
    )
    with stop_before_publishing("saved_state.parquet"), pytest.raises(InjectedFailure):
        jobs.theme_store_upsert(spark, data_dir, tmp_path / "out")
    for _ in range(2):
        store = jobs.theme_store_upsert(spark, data_dir, tmp_path / "out")
        assert collect_sorted_tuples(store) == [
            (1, "saved-icon", "sun"),
            (1, "saved-theme", "dark"),
        ]
    assert read_stored_rows(data_dir, "saved_state") == initial_state


def test_partially_written_snapshot_is_never_used(spark, awkward_dir, tmp_path):
    with stop_before_publishing("themes"), pytest.raises(InjectedFailure):
        jobs.replay_from_snapshot(spark, awkward_dir, tmp_path, cut=timestamp_at(1800))
    assert not (tmp_path / "snapshot").exists()
    for _ in range(2):
        visits = jobs.replay_from_snapshot(
            spark, awkward_dir, tmp_path, cut=timestamp_at(1800)
        )
        assert_matches_sql(visits, jobs.replay_from_snapshot, awkward_dir)
    saved_visits = spark.read.parquet(str(tmp_path / "snapshot" / "visits"))
    assert (
        not saved_visits.isEmpty()
        and saved_visits.where(col("ts") >= timestamp_at(1800)).isEmpty()
    )


def test_snapshots_can_be_chained(spark, awkward_dir, tmp_path):
    events = read_table(spark, awkward_dir, "interactions")
    ts = col("ts")
    snapshot = Snapshot.from_store(read_table(spark, awkward_dir, "saved_state"))
    for index, in_period in enumerate(
        [
            ts < timestamp_at(600),
            (ts >= timestamp_at(600)) & (ts < timestamp_at(40_000)),
        ]
    ):
        folder = Folder(spark, str(tmp_path / str(index)))
        snapshot.save_after(events.where(in_period), folder)
        snapshot = Snapshot.load(folder)
    visits = snapshot.visits_after(events.where(ts >= timestamp_at(40_000)))
    result = visits.select(
        *VISIT_KEYS, col("event_id").alias("last_event_id"), *STATE_COLUMNS
    )
    assert_matches_sql(result, jobs.replay_from_snapshot, awkward_dir)


def test_saved_theme_breaks_timestamp_ties_across_tabs_by_event_id(spark, tmp_path):
    events = [
        make_event(n, "theme_toggle", second, visit_id=n)
        for n, second in [(9, 0), (3, 5), (2, 5)]
    ]
    folder = Folder(spark, str(tmp_path))
    initial_snapshot = Snapshot.from_store(
        make_df(spark, "saved_state", [(1, "saved-theme", "light")])
    )
    initial_snapshot.save_after(make_df(spark, "interactions", events), folder)
    assert collect_sorted_tuples(Snapshot.load(folder).themes) == [(1, True, True)]


def test_repair_is_idempotent_and_matches_full_replay(spark, awkward_dir, tmp_path):
    table = BucketedTable(
        Folder(spark, f"{tmp_path}/states"), STATES_SCHEMA, ["event_id"], VISIT_KEYS
    )
    for _ in range(2):
        corrections = jobs.late_event_repair(spark, awkward_dir, tmp_path)
        assert_matches_sql(corrections, jobs.late_event_repair, awkward_dir)
        assert_matches_sql(
            table.read().drop("ts"), jobs.click_state_replay, awkward_dir
        )


def test_repair_scans_interactions_three_times_and_saved_state_once(spark, tmp_path):
    events = [
        make_event(n, "theme_toggle", delay=900 * (n < 600), visitor_id=n % 600)
        for n in range(4800)
    ]
    data_dir = write_tables(
        tmp_path, interactions=events, saved_state=[(1, "saved-theme", "dark")]
    )
    with settings(spark, {TASK_ROWS_SETTING: "500"}):
        scans = count_table_scans(lambda: jobs.late_event_repair(spark, data_dir))
    assert (scans["interactions"], scans["saved_state"]) == (3, 1)


def test_repair_does_not_scan_corrections_to_find_affected_buckets(spark, tmp_path):
    events = [
        make_event(n, "theme_toggle", delay=900 * (n == 0), visitor_id=n % 20)
        for n in range(60)
    ]
    data_dir = write_tables(tmp_path / "in", interactions=events + events[::7])
    out_dir = tmp_path / "out"
    df_class, scanned_files = type(spark.range(0)), []
    original_collect = df_class.collect
    with patch.object(
        df_class,
        "collect",
        lambda df: scanned_files.extend(df.inputFiles()) or original_collect(df),
    ):
        jobs.late_event_repair(spark, data_dir, out_dir)
    assert not [file for file in scanned_files if "/corrections/" in file]
    table = BucketedTable(
        Folder(spark, f"{out_dir}/states"), STATES_SCHEMA, ["event_id"], VISIT_KEYS
    )
    assert_matches_sql(table.read().drop("ts"), jobs.click_state_replay, data_dir)
    assert len(table.stale_folders()) == 1


@pytest.mark.parametrize(
    "stopped", [False, True], ids=["in one run", "stopped before the merge"]
)
def test_repair_merges_corrections_with_duplicates_and_null_visit_ids(
    spark, tmp_path, stopped
):
    events = [
        make_event(1, "theme_toggle", delay=900),
        make_event(2, None, visit_id=None),
    ] * 2
    data_dir = write_tables(tmp_path / "in", interactions=events)
    out_dir = tmp_path / "out"
    original_upsert = BucketedTable.upsert

    def fail_before_merge(table, version, df, **kwargs):
        if version == 1:
            raise InjectedFailure
        original_upsert(table, version, df, **kwargs)

    if stopped:
        with (
            patch.object(BucketedTable, "upsert", fail_before_merge),
            pytest.raises(InjectedFailure),
        ):
            jobs.late_event_repair(spark, data_dir, out_dir)
    jobs.late_event_repair(spark, data_dir, out_dir)
    table = BucketedTable(
        Folder(spark, f"{out_dir}/states"), STATES_SCHEMA, ["event_id"], VISIT_KEYS
    )
    assert collect_sorted_tuples(table.read(), "event_id", "theme") == [
        (1, "dark"),
        (2, "dark"),
    ]


@pytest.mark.parametrize(
    "late_visitors", [(), (0,), range(30)], ids=["none", "few", "most"]
)
def test_repair_matches_sql_with_visitor_skew(
    spark, tmp_path, as_if_huge, late_visitors
):
    visitor_ids = [0] * 80 + list(range(1, 41)) * 4
    events = [
        make_event(
            n,
            "theme_toggle",
            delay=900 * (n % 3 == 0 and visitor_id in late_visitors),
            visitor_id=visitor_id,
        )
        for n, visitor_id in enumerate(visitor_ids)
    ]
    data_dir = write_tables(tmp_path, interactions=events + events[::7])
    assert_matches_sql(
        jobs.late_event_repair(spark, data_dir), jobs.late_event_repair, data_dir
    )


def test_repair_skips_rows_with_null_visitor_id_or_received_at(spark, tmp_path):
    events = [
        make_event(1, "menu_open", delay=900),
        make_event(1, "menu_open", delay=900),
        make_event(2, None, visit_id=None),
        make_event(3, "slide_next"),
        make_event(4, "menu_open", delay=900, visitor_id=None),
        make_event(5, "menu_open", visitor_id=2, received_at=None),
    ]
    corrections = jobs.late_event_repair(
        spark, write_tables(tmp_path, interactions=events)
    )
    assert collect_sorted_tuples(
        corrections, "event_id", "repair", "menu_open", "slide"
    ) == [
        (1, "insert", True, 0),
        (3, "update", True, 1),
    ]


def test_repair_returns_no_corrections_for_empty_log(spark, tmp_path):
    assert jobs.late_event_repair(spark, write_tables(tmp_path)).isEmpty()
