"""Streaming jobs must match their reference SQL regardless of batch boundaries or restarts."""

from itertools import pairwise
from threading import Timer
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from pagetrail import streaming
from pagetrail.operators.intervals import build_section_spans
from pagetrail.plans.joins import SALT_COLUMN
from pagetrail.sources.folders import Folder
from pagetrail.sources.tables import SchemaMismatch, read_table
from pagetrail.streaming import scrolls
from pagetrail.streaming.feed import Feed, FeedError
from tests.building import (
    make_arrow_table,
    timestamp_at,
    append_file,
    make_event,
    make_scroll,
    read_stored_rows,
    write_tables,
)
from tests.comparing import collect_sorted_tuples
from tests.stopping import InjectedFailure, stop_before_publishing
from tests.test_beacons import build_payload

ONE_FILE_PER_BATCH_FEED = Feed(files_per_batch=1)
INCOMPLETE_FEED = Feed(files_per_batch=1, complete=False)
ORDER_SENSITIVE_JOBS = [
    "stream_replay",
    "stream_interval_edges",
    "stream_activity_sessions",
    "stream_nav_followups",
]

# Where to inject a failure in each job: a write partway through its second micro-batch.
FAILURE_POINTS = {
    "stream_replay": "themes/part=2",
    "stream_theme_store": "store/part=2",
    "stream_interval_edges": "last_scrolls/part=2",
    "stream_section_traffic": "hourly_traffic/part=2",
    "stream_activity_sessions": "sessions/part=2",
    "stream_nav_followups": "follow_ups/part=2",
}


@pytest.fixture(scope="module")
def deliveries(awkward_dir):
    """Split the events into batches by arrival order, with duplicates spanning each boundary."""
    events = read_stored_rows(awkward_dir, "interactions")
    events.sort(key=lambda row: (row["received_at"], row["event_id"]))

    def find_duplicate_index(start, action):
        return next(
            n
            for n in range(start, len(events))
            if events[n]["event_id"] == events[n - 1]["event_id"]
            and events[n]["action"] == action
        )

    boundaries = sorted(
        [find_duplicate_index(250, "scroll"), find_duplicate_index(700, "theme_toggle")]
    )
    return [
        events[start:end][::-1]
        for start, end in pairwise([0, *boundaries, len(events)])
    ]


def test_stream_static_join_salts_skewed_layout(spark, awkward_dir, as_if_huge):
    spans = build_section_spans(read_table(spark, awkward_dir, "sections"))
    tagged = scrolls.tag_scrolls(
        Feed().read(spark, awkward_dir, "interactions"), spans
    ).rows
    plan = tagged._jdf.queryExecution().analyzed().toString()
    assert tagged.isStreaming and "Deduplicate" in plan and "Watermark" not in plan
    assert any(
        "Join LeftOuter" in line and SALT_COLUMN in line for line in plan.splitlines()
    )


def test_polling_file_sink_fails_on_file_with_missing_column(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in")
    stream = Feed(poll_seconds=1).read(spark, data_dir, "interactions")
    invalid_table = make_arrow_table(
        "interactions", [make_scroll(1, 5.0)]
    ).drop_columns("scroll_y")
    pq.write_table(invalid_table, tmp_path / "broken.parquet")
    input_path = f"{data_dir}/interactions.parquet/broken.parquet"
    Timer(2, (tmp_path / "broken.parquet").rename, [input_path]).start()
    with pytest.raises(
        SchemaMismatch, match="broken.parquet: column scroll_y is missing"
    ):
        stream.append_to(Folder(spark, str(tmp_path / "out")), "copy")


@pytest.mark.parametrize("column", ["scroll_y", "action", "layout_id"])
def test_new_file_with_missing_column_blocks_commit_until_fixed(
    spark, tmp_path, column
):
    job = streaming.stream_interval_match
    out_dir = tmp_path / "out"
    data_dir = write_tables(tmp_path / "in", sections=[(1, 0, "home", 0.0, 99.0)])
    valid_table = make_arrow_table(
        "interactions", [make_scroll(1, 5.0), make_scroll(2, None)]
    )
    input_path = f"{data_dir}/interactions.parquet/broken.parquet"
    original_tag_scrolls = scrolls.tag_scrolls

    def write_invalid_file_then_tag(events, spans):
        pq.write_table(valid_table.drop_columns(column), input_path)
        return original_tag_scrolls(events, spans)

    with patch.object(scrolls, "tag_scrolls", write_invalid_file_then_tag):
        with pytest.raises(
            SchemaMismatch, match=f"broken.parquet: column {column} is missing"
        ):
            job(spark, data_dir, out_dir)
    assert not [*out_dir.glob("*/commits/0"), *out_dir.glob("*/_spark_metadata/0")]
    pq.write_table(valid_table, input_path)
    assert collect_sorted_tuples(
        job(spark, data_dir, out_dir), "event_id", "section_ord"
    ) == [(1, 0), (2, -1)]


def test_buffers_out_of_order_events_and_quarantines_late_events(spark, tmp_path):
    data_dir = str(tmp_path / "in")
    out_dir = tmp_path / "out"
    append_file(data_dir, "saved_state", [])
    append_file(data_dir, "interactions", [make_event(2, "menu_close")])
    assert streaming.stream_replay(spark, data_dir, out_dir, INCOMPLETE_FEED).isEmpty()

    delayed_events = [
        make_event(1, "menu_open", delay=600),
        make_event(3, "theme_toggle", 0, delay=601),
    ]
    append_file(data_dir, "interactions", delayed_events)
    states = streaming.stream_replay(spark, data_dir, out_dir)
    assert collect_sorted_tuples(states, "event_id", "menu_open", "theme") == [
        (1, True, "light"),
        (2, False, "light"),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(str(out_dir / "late_events")), "event_id"
    ) == [(3,)]

    append_file(data_dir, "interactions", [make_event(9000, "menu_open")])
    with pytest.raises(FeedError, match="declared complete"):
        streaming.stream_replay(spark, data_dir, out_dir)


def test_job_can_start_with_empty_source_directory(spark, tmp_path):
    (tmp_path / "interactions.parquet").mkdir()
    job_args = (spark, str(tmp_path), tmp_path / "out")
    assert streaming.stream_nav_followups(*job_args, INCOMPLETE_FEED).isEmpty()
    append_file(tmp_path, "interactions", [make_event(1, "nav_click", target=2)])
    assert collect_sorted_tuples(streaming.stream_nav_followups(*job_args)) == [
        (1, 1, 2, 0, None)
    ]


def test_file_arriving_behind_watermark_fails_every_run(spark, tmp_path):
    job_args = (spark, str(tmp_path), tmp_path / "out")
    append_file(tmp_path, "interactions", [make_scroll(90_000, 5.0)])
    streaming.stream_nav_followups(*job_args, INCOMPLETE_FEED)
    append_file(tmp_path, "interactions", [make_scroll(1, 5.0)])
    for feed in (INCOMPLETE_FEED, Feed()):
        with pytest.raises(FeedError, match="0001.parquet came after its events' turn"):
            streaming.stream_nav_followups(*job_args, feed)


def test_complete_single_batch_feed_recovers_from_failure_then_rejects_new_files(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path / "in", interactions=[make_event(1, "menu_open")])
    job_args = (spark, data_dir, tmp_path / "out")
    with stop_before_publishing("event_states/part=1"), pytest.raises(InjectedFailure):
        streaming.stream_replay(*job_args)
    for _ in range(2):
        assert collect_sorted_tuples(
            streaming.stream_replay(*job_args), "event_id", "menu_open"
        ) == [(1, True)]
    append_file(data_dir, "interactions", [make_event(9000, "menu_open")])
    with pytest.raises(FeedError, match="declared complete"):
        streaming.stream_replay(*job_args)


@pytest.mark.parametrize("name", streaming.__all__)
def test_reads_file_with_month_old_modification_time(spark, tmp_path, name):
    job = getattr(streaming, name)
    data_dir = write_tables(tmp_path / "in", sections=[(1, 0, "about", 0.0, 99.0)])
    assert job(spark, data_dir, tmp_path / "out", INCOMPLETE_FEED).isEmpty()
    events = [
        make_event(1, "theme_toggle"),
        make_event(2, "nav_click"),
        make_scroll(3, 5.0),
    ]
    append_file(data_dir, "interactions", events, days_back=30)
    append_file(
        data_dir, "beacons", [(1, timestamp_at(0), build_payload())], days_back=30
    )
    assert not job(spark, data_dir, tmp_path / "out").isEmpty()


def test_new_file_with_missing_column_fails_every_run_before_batch_is_processed(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path / "in")
    processed_batches = []
    stream = Feed(poll_seconds=1).read(spark, data_dir, "interactions")

    def process_batch(batch, batch_number):
        processed_batches.append(batch_number)
        assert batch_number == 1
        invalid_table = make_arrow_table(
            "interactions", [make_scroll(1, 5.0)]
        ).drop_columns("scroll_y")
        pq.write_table(invalid_table, f"{data_dir}/interactions.parquet/broken.parquet")

    with pytest.raises(
        SchemaMismatch, match="broken.parquet: column scroll_y is missing"
    ):
        stream.run(Folder(spark, str(tmp_path / "out")), process_batch)
    assert processed_batches == [1]
    with pytest.raises(SchemaMismatch, match="broken.parquet"):
        streaming.stream_interval_match(spark, data_dir)


def test_gap_of_exactly_thirty_minutes_continues_session(spark, tmp_path):
    append_file(tmp_path, "interactions", [])
    append_file(
        tmp_path,
        "interactions",
        [make_event(1, "x", 0), make_event(2, "x", 2400, visitor_id=2)],
    )
    last_batch = [
        make_event(3, "x", 1800, delay=600, visit_id=2),
        make_event(4, "x", 3600.000001),
    ]
    append_file(tmp_path, "interactions", last_batch)
    sessions = streaming.stream_activity_sessions(
        spark, str(tmp_path), feed=ONE_FILE_PER_BATCH_FEED
    )
    assert collect_sorted_tuples(
        sessions, "visitor_id", "started_at", "events", "visits"
    ) == [
        (1, timestamp_at(0), 2, 2),
        (1, timestamp_at(3600.000001), 1, 1),
        (2, timestamp_at(2400), 1, 1),
    ]


def test_click_is_buffered_until_follow_up_window_closes(spark, tmp_path):
    first_batch = [
        make_event(5, "nav_click", 0),
        make_scroll(4, None, second=0),
        make_scroll(9, 1.0, second=602),
    ]
    append_file(tmp_path, "interactions", first_batch)
    append_file(tmp_path, "interactions", [make_scroll(6, 1.0, second=2, delay=600)])
    follow_ups = streaming.stream_nav_followups(
        spark, str(tmp_path), feed=ONE_FILE_PER_BATCH_FEED
    )
    assert collect_sorted_tuples(
        follow_ups, "event_id", "scrolls", "last_scroll_id"
    ) == [(5, 2, 6)]
