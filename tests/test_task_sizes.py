"""Test that the row count per sort task stays bounded regardless of event log size."""

import pytest
from pyspark.sql.functions import col, floor, greatest, lit, spark_partition_id

from pagetrail.catalog import JOBS
from pagetrail.operators.edges import interval_edges
from pagetrail.operators.handlers import mark_blocked
from pagetrail.operators.intervals import build_section_spans
from pagetrail.operators.replay import Snapshot, replay
from pagetrail.plans.cuts import HOT_ROWS_SETTING, SLICE_COLUMN, find_range_bounds
from pagetrail.plans.folds import ordinal
from pagetrail.plans.joins import hint_build_side
from pagetrail.plans.sizes import DEFAULT_TASK_ROWS, TASK_ROWS_SETTING
from pagetrail.plans.timeline import Timeline
from pagetrail.sources.folders import Folder
from pagetrail.sources.tables import read_table
from pagetrail.streaming.feed import Feed
from tests.building import make_event, make_scroll, settings, write_tables
from tests.comparing import collect_sorted_tuples
from tests.measuring import (
    measure_rows_per_shuffle_sort_task,
    measure_rows_per_any_sort_task,
    measure_rows_per_window_task,
)

TASK_ROWS = 400


@pytest.fixture
def small_tasks(spark):
    with settings(spark, {TASK_ROWS_SETTING: str(TASK_ROWS)}):
        yield


@pytest.fixture
def large_splits(spark):
    """Let one task read many files, as happens when files far outnumber cores."""
    with settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        yield


@pytest.fixture(scope="module")
def long_log_dir(spark, tmp_path_factory) -> str:
    """Write two hours of events for 600 visitors on one page, including a few late events."""
    actions = [
        "scroll",
        "theme_toggle",
        "scroll",
        "service_open",
        "scroll",
        "menu_open",
        "scroll",
    ]
    events = [
        make_event(
            n,
            actions[n % 7],
            delay=900 * (n % 97 == 0),
            visitor_id=n % 600,
            target=n % 3,
        )
        | {"scroll_y": float(n * 37 % 1013)}
        for n in range(7200)
    ]
    return write_tables(
        tmp_path_factory.mktemp("long_log"),
        interactions=events,
        layouts=[(1, 1, 800)],
        sections=[(1, 0, "home", 0.0, 500.0), (1, 1, "about", 500.0, 500.0)],
        page_elements=[
            (1, 0, 0, "section", ["theme-btn"], {}),
            (1, 1, 1, "section", [], {}),
        ],
        reveal_rules=[{"rule_id": 1, "paths": [[{"tag": "section"}]]}],
    )


@pytest.fixture(scope="module")
def reloading_dir(spark, tmp_path_factory) -> str:
    """Write 2,000 visits by one visitor, each opening the menu and then toggling the theme."""
    events = [
        make_event(n, "theme_toggle" if n % 2 else "menu_open", visit_id=n // 2)
        for n in range(4000)
    ]
    return write_tables(tmp_path_factory.mktemp("reloading"), interactions=events)


def assert_reloads_stitched_with_bounded_tasks(
    spark, job_name: str, data_dir: str
) -> None:
    results = []
    rows_per_task = measure_rows_per_shuffle_sort_task(
        lambda: results.append(JOBS[job_name](spark, data_dir)) or results[0]
    )
    assert 0 < rows_per_task < 1.5 * TASK_ROWS
    states = collect_sorted_tuples(results[0], "event_id", "theme", "menu_open")
    assert states == [
        (n, "dark" if n % 4 in (1, 2) else "light", True) for n in range(4000)
    ]


def assert_correct_with_bounded_tasks(spark, job_name: str, data_dir: str) -> None:
    job, results = JOBS[job_name], []
    rows_per_task = measure_rows_per_window_task(
        lambda: results.append(job(spark, data_dir)) or results[0]
    )
    assert 0 < rows_per_task < 1.5 * TASK_ROWS
    with settings(spark, {TASK_ROWS_SETTING: str(DEFAULT_TASK_ROWS)}):
        single_task_result = collect_sorted_tuples(job(spark, data_dir))
    assert (
        single_task_result and collect_sorted_tuples(results[0]) == single_task_result
    )


def get_max_partition_rows(df) -> int:
    return max(
        row_count
        for _, row_count in collect_sorted_tuples(
            df.groupBy(spark_partition_id()).count()
        )
    )


@pytest.mark.parametrize("size", [4_000, 40_000])
def test_partition_size_stays_bounded_as_input_grows(spark, small_tasks, size):
    df = spark.range(size).withColumn("key", floor(col("id") / 10))
    numbered = Timeline.of(df, ["key"], ["id"]).once("id").scan(place=ordinal()).rows
    assert (
        numbered._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    assert collect_sorted_tuples(numbered, "id", "place") == [
        (n, n % 10) for n in range(size)
    ]
    assert get_max_partition_rows(numbered) < 2 * TASK_ROWS


def test_oversized_group_is_split_even_when_small_fraction_of_input(spark, small_tasks):
    df = spark.range(40_000).withColumn("key", greatest("id", lit(2_999)))
    with settings(spark, {HOT_ROWS_SETTING: "1000"}):
        timeline = Timeline.of(df, ["key"], ["id"])
    assert timeline.cuts is not None
    numbered = timeline.scan(place=ordinal()).rows
    assert collect_sorted_tuples(numbered, "id", "place") == [
        (n, n * (n < 3_000)) for n in range(40_000)
    ]


def test_mark_blocked_distributes_skewed_layout_across_partitions(
    spark, long_log_dir, as_if_huge
):
    table_names = ("interactions", "layouts", "page_elements")
    no_coalesce_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, no_coalesce_conf):
        marked = mark_blocked(
            *(read_table(spark, long_log_dir, name) for name in table_names)
        )
        blocked = marked.where("blocked")
        assert collect_sorted_tuples(blocked, "event_id") == [
            (n,) for n in range(7200) if n % 7 in (3, 5)
        ]
        assert get_max_partition_rows(blocked) < blocked.count() / 3


def test_page_aware_replay_has_bounded_task_size(spark, long_log_dir, small_tasks):
    assert_correct_with_bounded_tasks(spark, "page_aware_replay", long_log_dir)


def test_reveal_play_counts_has_bounded_task_size(spark, long_log_dir, small_tasks):
    assert_correct_with_bounded_tasks(spark, "reveal_play_counts", long_log_dir)


def test_many_sections_in_small_file_are_not_broadcast(spark, tmp_path, small_tasks):
    sections = [
        (layout_id, 0, "home", 0.0, 500.0) for layout_id in range(2 * TASK_ROWS)
    ]
    events = [make_scroll(1, 900.0), make_scroll(2, 100.0)]
    data_dir = write_tables(tmp_path, interactions=events, sections=sections)
    spans = build_section_spans(read_table(spark, data_dir, "sections"))
    edges = interval_edges(read_table(spark, data_dir, "interactions"), spans)
    assert "Broadcast" not in edges._jdf.queryExecution().executedPlan().toString()
    assert collect_sorted_tuples(edges, "event_id", "edge") == [
        (1, "leave"),
        (2, "enter"),
    ]


def test_interval_edges_has_bounded_task_size(spark, long_log_dir, small_tasks):
    assert_correct_with_bounded_tasks(spark, "interval_edges", long_log_dir)


def test_click_state_replay_has_bounded_task_size(spark, long_log_dir, small_tasks):
    assert_correct_with_bounded_tasks(spark, "click_state_replay", long_log_dir)


def test_stream_replay_of_large_batch_has_bounded_task_size(
    spark, long_log_dir, small_tasks
):
    assert_correct_with_bounded_tasks(spark, "stream_replay", long_log_dir)


def test_replay_before_and_after_snapshot_has_bounded_task_size(
    spark, long_log_dir, small_tasks
):
    assert_correct_with_bounded_tasks(spark, "replay_from_snapshot", long_log_dir)


def test_replay_with_snapshot_larger_than_log_has_bounded_task_size(
    spark, long_log_dir, small_tasks
):
    previous_state = spark.sql("""
        SELECT id AS visitor_id, 1L AS visit_id, true AS dark, true AS sun, false AS menu_open,
            '' AS open_services, '4' AS open_portfolio, 0D AS position, 2L AS slide
        FROM range(15000)
    """)
    states = replay(
        read_table(spark, long_log_dir, "interactions"),
        Snapshot(previous_state, previous_state),
    )
    assert measure_rows_per_window_task(lambda: states) < 1.5 * TASK_ROWS
    resumed_states = collect_sorted_tuples(
        states, "event_id", "open_portfolio", "slide"
    )
    assert resumed_states == [(n, "4", 2) for n in range(7200)]


def test_repair_of_all_visitors_has_bounded_task_size(spark, tmp_path, small_tasks):
    events = [
        make_event(n, "theme_toggle", delay=900 * (n < 600), visitor_id=n % 600)
        for n in range(4800)
    ]
    data_dir = write_tables(tmp_path, interactions=events)
    assert_correct_with_bounded_tasks(spark, "late_event_repair", data_dir)


@pytest.mark.parametrize("last_height", [500.0, 1e7], ids=["usual", "very_tall"])
def test_skewed_layout_joins_sections_without_sorting(
    spark, tmp_path, small_tasks, last_height
):
    sections = [
        (layout_id, 0, "home", 0.0, 500.0) for layout_id in range(2 * TASK_ROWS)
    ]
    sections.append((1, 1, "about", 500.0, last_height))
    events = [
        make_scroll(n, 100.0 if n // 400 % 2 else 900.0, visitor_id=n % 400)
        for n in range(4000)
    ]
    data_dir = write_tables(tmp_path, interactions=events, sections=sections)
    edges = JOBS["interval_edges"](spark, data_dir)
    assert 0 < measure_rows_per_shuffle_sort_task(lambda: edges) < 1.5 * TASK_ROWS
    assert collect_sorted_tuples(edges, "event_id", "section_ord", "edge") == [
        (n, section_ord, "leave" if section_ord == n // 400 % 2 else "enter")
        for n in range(4000)
        for section_ord in (0, 1)
    ]


@pytest.mark.parametrize(
    ("size", "keys", "join"),
    [
        (0, 1, "BroadcastHashJoin"),
        (300, 300, "BroadcastHashJoin"),
        (4_000, 4_000, "ShuffledHashJoin"),
        (4_000, 1, "SortMergeJoin"),
        (40_000, 40_000, "SortMergeJoin"),
    ],
)
def test_uses_hash_join_only_if_every_build_partition_fits_in_task(
    spark, small_tasks, size, keys, join
):
    build_side = (
        spark.range(40_000)
        .where(col("id") < size)
        .select((col("id") % keys).alias("id"))
    )
    joined = spark.range(10**9).join(hint_build_side(build_side, ["id"]), "id")
    assert join in joined._jdf.queryExecution().executedPlan().toString()


def test_hot_key_slices_stay_well_below_task_size(spark):
    df = spark.range(12 * DEFAULT_TASK_ROWS).withColumn("key", col("id") % 2)
    slice_counts = (
        find_range_bounds(df, ["key"], ["id"]).slice(df).groupBy(SLICE_COLUMN).count()
    )
    assert (
        max(row_count for _, row_count in collect_sorted_tuples(slice_counts))
        < DEFAULT_TASK_ROWS / 4
    )


def test_replay_of_visitor_with_many_reloads_has_bounded_task_size(
    spark, reloading_dir, small_tasks, as_if_huge
):
    assert_reloads_stitched_with_bounded_tasks(
        spark, "click_state_replay", reloading_dir
    )


def test_repair_state_comparison_has_bounded_task_size(spark, tmp_path, small_tasks):
    events = [
        make_event(n, "theme_toggle", delay=900 * (n < 600), visitor_id=n % 600)
        for n in range(4800)
    ]
    data_dir = write_tables(tmp_path, interactions=events)
    job = JOBS["late_event_repair"]
    results = []
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        rows_per_task = measure_rows_per_shuffle_sort_task(
            lambda: results.append(job(spark, data_dir)) or results[0]
        )
    assert 0 < rows_per_task < 1.5 * TASK_ROWS
    assert collect_sorted_tuples(results[0], "event_id", "repair", "theme") == [
        (n, "insert" if n < 600 else "update", "light" if n // 600 % 2 else "dark")
        for n in range(4800)
    ]


def test_stream_replay_of_visitor_with_many_reloads_has_bounded_task_size(
    spark, reloading_dir, small_tasks, as_if_huge
):
    assert_reloads_stitched_with_bounded_tasks(spark, "stream_replay", reloading_dir)


def assert_stream_state_saved_with_bounded_tasks(
    spark, base_dir, visitors: int
) -> None:
    """Replay one visit of toggles per visitor, buffering the last ten minutes for a second run."""
    events = [
        make_event(n, "theme_toggle", visitor_id=n % visitors) for n in range(4000)
    ]
    job = JOBS["stream_replay"]
    job_args = (spark, write_tables(base_dir, interactions=events))
    rows_per_task = measure_rows_per_any_sort_task(
        lambda: job(*job_args, base_dir / "out", Feed(complete=False))
    )
    assert 0 < rows_per_task < 1.5 * TASK_ROWS
    assert collect_sorted_tuples(
        job(*job_args, base_dir / "out"), "event_id", "theme"
    ) == [(n, "light" if n // visitors % 2 else "dark") for n in range(4000)]


def test_saving_stream_state_for_large_batch_has_bounded_task_size(
    spark, tmp_path, small_tasks, large_splits
):
    assert_stream_state_saved_with_bounded_tasks(spark, tmp_path, visitors=2000)


def test_saving_stream_state_for_long_visit_has_bounded_task_size(
    spark, tmp_path, small_tasks, large_splits, as_if_huge
):
    assert_stream_state_saved_with_bounded_tasks(spark, tmp_path, visitors=1)


def test_saving_snapshot_for_visitor_with_many_reloads_has_bounded_task_size(
    spark, reloading_dir, tmp_path, small_tasks, large_splits, as_if_huge
):
    events = read_table(spark, reloading_dir, "interactions")
    folder = Folder(spark, str(tmp_path))
    initial_snapshot = Snapshot.from_store(
        read_table(spark, reloading_dir, "saved_state")
    )
    events_except_last = events.where("event_id < 3999")
    rows_per_task = measure_rows_per_any_sort_task(
        lambda: initial_snapshot.save_after(events_except_last, folder) or events
    )
    assert 0 < rows_per_task < 1.5 * TASK_ROWS
    saved_snapshot = Snapshot.load(folder)
    assert collect_sorted_tuples(saved_snapshot.themes) == [(1, True, True)]
    assert collect_sorted_tuples(
        saved_snapshot.visits, "visit_id", "event_id", "menu_open"
    ) == [(visit_id, min(2 * visit_id + 1, 3998), True) for visit_id in range(2000)]
