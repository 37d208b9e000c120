"""Streaming ingestion of raw event lines."""

from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

from pagetrail.functions.columns import select_result_columns
from pagetrail.sources import beacons
from pagetrail.sources.parts import AppendTable
from pagetrail.sources.schemas import SCHEMAS
from pagetrail.sources.scratch import resolve_output_folder
from pagetrail.streaming.backlog import Backlog, with_file
from pagetrail.streaming.feed import Feed

_ACCEPTED_SCHEMA = "event_id bigint, line_id bigint"


def stream_beacon_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, feed: Feed = Feed()
) -> DataFrame:
    """Append each event's first valid line to ``events``, and invalid lines to ``quarantine``.

    ``accepted_lines`` records each event's source line and also serves as the deduplication state:
    a duplicate can arrive days later with different values, and Spark's built-in deduplication
    would keep an arbitrary line of a batch rather than the first. If an event's first line is in an
    available but unprocessed file, the event is deferred to that file's batch.
    """
    folder = resolve_output_folder(spark, out_dir)
    events = AppendTable(folder / "events", SCHEMAS["interactions"])
    accepted = AppendTable(folder / "accepted_lines", _ACCEPTED_SCHEMA)
    quarantine = AppendTable(
        folder / "quarantine", f"{SCHEMAS['beacons']}, reason string"
    )
    stream = feed.read(spark, data_dir, "beacons").transform(with_file)
    backlog = Backlog(stream)
    is_one_batch = stream.is_one_batch(folder)

    def process_batch(lines: DataFrame, batch_number: int) -> None:
        parsed = beacons.parse_beacons(lines)
        quarantine.append(batch_number, beacons.get_rejected_lines(parsed))
        backlog_lines = None if is_one_batch else backlog.overtaken_by(lines)
        candidates = (
            parsed
            if backlog_lines is None
            else parsed.union(beacons.parse_beacons(backlog_lines))
        )
        new_events = beacons.find_new_events(
            candidates, accepted.read(before=batch_number)
        )
        if backlog_lines is not None:
            new_events = new_events.join(parsed, "line_id", "left_semi")
        newly_accepted = accepted.append(
            batch_number, new_events.sortWithinPartitions("event_id")
        )
        events.append(batch_number, parsed.join(newly_accepted, "line_id", "left_semi"))

    with closing(backlog):
        stream.run(folder, process_batch)
    ingested = accepted.read().join(events.read(), "event_id").drop("received_at")
    return select_result_columns(ingested, "*")
