"""Test beacon ingestion against a line-by-line validator. The malformed lines are synthetic."""

import json
import re
from datetime import UTC, datetime

import pytest

from pagetrail.jobs.log import beacon_ingest, beacon_log_merge
from pagetrail.sources.beacons import EVENT_FIELDS, REQUIRED_FIELDS, parse_beacons
from pagetrail.sources.tables import read_table, table_schema
from pagetrail.streaming import stream_beacon_ingest
from pagetrail.streaming.feed import Feed
from tests.building import (
    timestamp_at,
    append_file,
    make_event,
    make_df,
    read_stored_rows,
    write_tables,
)
from tests.comparing import collect_sorted_tuples
from tests.stopping import InjectedFailure, stop_before_publishing

INTEGER_BITS = {"target": 32, "viewport_w": 32}


def build_payload(event_id=1, **members):
    """Build a payload from ``members`` given as raw JSON text; ``None`` omits a field."""
    fields = {"event_id": event_id, "ts": '"2025-03-03T09:15:00.250Z"', "visitor_id": 2}
    fields |= {"visit_id": 3, "action": '"scroll"'} | members
    return (
        "{" + ", ".join(f'"{k}": {v}' for k, v in fields.items() if v is not None) + "}"
    )


VALID_PAYLOADS = [
    build_payload(
        1, scroll_y="1e2", target="null", layout_id=2**63 - 1, viewport_w=-(2**31)
    ),
    build_payload(
        2,
        ts='"2025-03-03T11:15:00+02:00"',
        scroll_y="0.1234567890123456789",
        action='""',
    ),
    build_payload(3, ts='"2024-02-29T23:59-0530"', scroll_y=10**30),
    build_payload(
        4, extra='{"action": 1, "k": 1, "k": [2]}', Target='"x"', _marker="[1]"
    ),
    f" {build_payload(5)}\n",
    build_payload(6, ts='"20250303T091500Z"'),
    build_payload(7, ts='"20250303T0915+02"'),
    build_payload(8, ts='"20250303T091500,5-0130"'),
    build_payload(9, extra='[{"k":' * 600 + '"]"' + "}]" * 600, action=r'"a\"\u00e9"'),
    build_payload(10, extra="9" * 1500, scroll_y="0." + "3" * 1500),
    build_payload(11, **{"n" * 60_000: 1}),
    build_payload(1, action='"resent"'),
]
INVALID_PAYLOADS = {
    None: "no payload",
    "": "not one JSON object",
    "null": "not one JSON object",
    "42": "not one JSON object",
    f"[{build_payload()}]": "not one JSON object",
    build_payload()[:-1]: "not one JSON object",
    build_payload() + " junk": "not one JSON object",
    build_payload() + build_payload(): "not one JSON object",
    build_payload() + ',{"_marker": 0}]': "not one JSON object",
    f'{build_payload()}],"fenced":[{build_payload()}': "not one JSON object",
    f"{build_payload()},{build_payload()}": "not one JSON object",
    build_payload().replace('"', "'"): "not one JSON object",
    build_payload(scroll_y="NaN"): "not one JSON object",
    build_payload(None, Event_id=1): "event_id is missing",
    build_payload(action="null"): "action is missing",
    build_payload(action=7): "action is invalid",
    build_payload('"1"'): "event_id is invalid",
    build_payload("1.0"): "event_id is invalid",
    build_payload(2**63): "event_id is invalid",
    build_payload(target=2**31): "target is invalid",
    build_payload(target='""'): "target is invalid",
    build_payload(target='{"k": 1, "k": 2}'): "target is invalid",
    build_payload(layout_id="true"): "layout_id is invalid",
    build_payload(scroll_y='"NaN"'): "scroll_y is invalid",
    build_payload(ts='"2025-03-03"'): "ts is invalid",
    build_payload(ts='"2025-03-03T09:15:00"'): "ts is invalid",
    build_payload(ts='"2025-02-30T09:15:00Z"'): "ts is invalid",
    build_payload(ts=1741000000): "ts is invalid",
    build_payload(ts='"2025-0303T091500Z"'): "ts is invalid",
    build_payload(ts='"20250303T09:1500Z"'): "ts is invalid",
    build_payload(extra="[" * 1200 + "]" * 1199): "not one JSON object",
    build_payload(extra="[" * 1200 + "1," + "]" * 1200): "not one JSON object",
    build_payload(extra="9" * 1500) + "{}": "not one JSON object",
    build_payload(target="9" * 1500): "target is invalid",
    build_payload(target="[" * 1200 + "]" * 1200): "target is invalid",
}


def parse_and_validate(payload):
    """Return the event's field values in order, or ``None`` if the payload is invalid."""
    try:
        members = json.loads(payload, parse_constant=int)
        values = {name: members.get(name) for name in EVENT_FIELDS}
        assert all(values[name] is not None for name in REQUIRED_FIELDS)
        assert isinstance(values["action"], str)
        assert re.search(r"T.*[Z+-]", values["ts"])
        assert type(values["scroll_y"]) in (int, float, type(None))
        for name in values.keys() - {"ts", "action", "scroll_y"}:
            bound = 2 ** (INTEGER_BITS.get(name, 64) - 1)
            value = values[name]
            assert value is None or (type(value) is int and -bound <= value < bound)
        values["ts"] = datetime.fromisoformat(values["ts"]).astimezone(UTC)
        values["scroll_y"] = (
            None if values["scroll_y"] is None else float(values["scroll_y"])
        )
    except (AssertionError, AttributeError, TypeError, ValueError):
        return None
    return tuple(values.values())


def compute_reference_validation(data_dir):
    """Yield each line with its expected status and parsed fields, in arrival order."""
    seen_event_ids = set()
    lines = read_stored_rows(data_dir, "beacons")
    for line in sorted(lines, key=lambda line: (line["received_at"], line["line_id"])):
        if fields := parse_and_validate(line["payload"]):
            yield line, "repeat" if fields[0] in seen_event_ids else "accepted", fields
            seen_event_ids.add(fields[0])
        else:
            yield line, "rejected", (None,) * len(EVENT_FIELDS)


@pytest.fixture(scope="module", params=["ordinary", "odd"])
def data_dir(request, spark, sample_dir, tmp_path_factory):
    if request.param == "ordinary":
        return sample_dir
    lines = [
        (100 - n, timestamp_at(n // 2), payload)
        for n, payload in enumerate([*INVALID_PAYLOADS, *VALID_PAYLOADS])
    ]
    events = [make_event(2, "stored")] * 2
    return write_tables(
        tmp_path_factory.mktemp("lines"), beacons=lines, interactions=events
    )


def test_invalid_payloads_get_expected_rejection_reasons(spark):
    beacons_df = make_df(
        spark,
        "beacons",
        [
            (n, timestamp_at(0), payload)
            for n, payload in enumerate([*VALID_PAYLOADS, *INVALID_PAYLOADS])
        ],
    )
    reasons = [
        reason
        for _, reason in collect_sorted_tuples(
            parse_beacons(beacons_df), "line_id", "reason"
        )
    ]
    assert (
        dict(zip([*VALID_PAYLOADS, *INVALID_PAYLOADS], reasons, strict=True))
        == dict.fromkeys(VALID_PAYLOADS) | INVALID_PAYLOADS
    )


def test_ingest_validates_and_routes_each_line_exactly_once(spark, data_dir, tmp_path):
    validated_lines = list(compute_reference_validation(data_dir))
    for _ in range(2):
        result_df = beacon_ingest(spark, data_dir, tmp_path)
    assert collect_sorted_tuples(
        result_df, "line_id", "status", *EVENT_FIELDS
    ) == sorted(
        (line["line_id"], status, *fields) for line, status, fields in validated_lines
    )
    assert collect_sorted_tuples(
        read_table(spark, str(tmp_path), "interactions")
    ) == sorted(
        (*fields, line["received_at"])
        for line, status, fields in validated_lines
        if status == "accepted"
    )
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "quarantine")), "line_id", "payload"
    ) == sorted(
        (line["line_id"], line["payload"])
        for line, status, _ in validated_lines
        if status == "rejected"
    )


def test_merge_resumes_after_failure_and_is_idempotent(spark, data_dir, tmp_path):
    columns = (
        "event_id",
        "ts",
        "visitor_id",
        "visit_id",
        "action",
        "viewport_w",
        "received_at",
    )
    events = {
        fields[0]: dict(zip(EVENT_FIELDS, fields, strict=True))
        | line
        | {"is_new": True}
        for line, status, fields in compute_reference_validation(data_dir)
        if status == "accepted"
    }
    for row in read_stored_rows(data_dir, "interactions"):
        events[row["event_id"]] = row | {"is_new": False}
    expected = sorted(
        tuple(row[name] for name in (*columns, "is_new")) for row in events.values()
    )

    with stop_before_publishing("part=1"), pytest.raises(InjectedFailure):
        beacon_log_merge(spark, data_dir, tmp_path)
    first_run_files = set((tmp_path / "log" / "part=0").iterdir())
    for _ in range(2):
        assert (
            collect_sorted_tuples(beacon_log_merge(spark, data_dir, tmp_path))
            == expected
        )
    assert set((tmp_path / "log" / "part=0").iterdir()) == first_run_files


def test_incremental_merge_ingests_new_lines(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", beacons=[(1, timestamp_at(0), build_payload(1))]
    )
    beacon_log_merge(spark, data_dir, tmp_path / "out")
    append_file(
        data_dir,
        "beacons",
        [
            (2, timestamp_at(1), build_payload(1, action='"x"')),
            (3, timestamp_at(1), build_payload(2)),
        ],
    )
    merged_df = beacon_log_merge(spark, data_dir, tmp_path / "out")
    assert collect_sorted_tuples(merged_df, "event_id", "action") == [
        (1, "scroll"),
        (2, "scroll"),
    ]


def test_stream_keeps_first_line_per_event_across_batches_and_restart(
    spark, data_dir, tmp_path
):
    validated_lines = list(compute_reference_validation(data_dir))
    for batch in (validated_lines[:9], validated_lines[9:-2], validated_lines[-2:]):
        append_file(tmp_path, "beacons", [line for line, _, _ in reversed(batch)])
    arguments = (spark, str(tmp_path), tmp_path / "out", Feed(files_per_batch=1))
    with stop_before_publishing("events/part=2"), pytest.raises(InjectedFailure):
        stream_beacon_ingest(*arguments)

    assert collect_sorted_tuples(
        stream_beacon_ingest(*arguments), "line_id", *EVENT_FIELDS
    ) == sorted(
        (line["line_id"], *fields)
        for line, status, fields in validated_lines
        if status == "accepted"
    )
    events_df = spark.read.parquet(str(tmp_path / "out" / "events"))
    quarantine_df = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert events_df.drop("part").schema == table_schema("interactions")
    assert collect_sorted_tuples(quarantine_df, "line_id", "payload") == sorted(
        (line["line_id"], line["payload"])
        for line, status, _ in validated_lines
        if status == "rejected"
    )


def test_stream_keeps_earliest_line_when_files_are_read_out_of_order(spark, tmp_path):
    append_file(
        tmp_path,
        "beacons",
        [
            (2, timestamp_at(5), build_payload(1)),
            (3, timestamp_at(5), build_payload(2)),
        ],
    )
    append_file(
        tmp_path,
        "beacons",
        [
            (1, timestamp_at(5), build_payload(1)),
            (4, timestamp_at(5), build_payload(2)),
        ],
    )
    ingested_df = stream_beacon_ingest(
        spark, str(tmp_path), feed=Feed(files_per_batch=1)
    )
    assert collect_sorted_tuples(ingested_df, "event_id", "line_id") == [(1, 1), (2, 3)]
