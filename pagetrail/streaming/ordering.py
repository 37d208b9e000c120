"""Reorders a stream of events by event time.

An on-time event arrives within ten minutes of its event time. Once all arrivals up to time t have
been read, every on-time event before t minus ten minutes has been received. That cutoff is the
*frontier*, a custom watermark: events before it are emitted and the rest are buffered.

Emitted events are passed to the batch operators. A per-key stateful function would have to process
all of a hot visitor's events in one task, and Spark's built-in watermark would silently drop the
rows of a file that is read out of order.
"""

from collections.abc import Callable
from contextlib import closing
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros, when

from pagetrail.functions.events import ALLOWED_LATENESS, is_late
from pagetrail.functions.times import micros
from pagetrail.sources.folders import Folder
from pagetrail.sources.parts import AppendTable
from pagetrail.sources.schemas import SCHEMAS
from pagetrail.sources.scratch import materialize, scratch_scope
from pagetrail.streaming.backlog import FILE_COLUMN, Backlog, with_file
from pagetrail.streaming.feed import FeedError, Stream

# Sentinel frontiers, in microseconds, before and after every event.
_START, _END = -(2**63), 2**63 - 1


@dataclass(frozen=True)
class OrderedBatch:
    """The on-time events before ``frontier`` not emitted in an earlier batch, including duplicates.

    ``waiting`` holds the buffered on-time events at or after ``frontier``.
    """

    number: int
    events: DataFrame
    waiting: DataFrame
    frontier: int

    @property
    def is_last(self) -> bool:
        return self.frontier == _END

    def has_passed(self, timestamp: Column) -> Column:
        return unix_micros(timestamp) < self.frontier


def run_in_order(
    stream: Stream,
    folder: Folder,
    handler: Callable[[OrderedBatch], None],
    look_ahead: timedelta = timedelta(0),
) -> None:
    """Run ``stream`` and call ``handler`` with each :class:`OrderedBatch` in event-time order.

    After a restart, a batch may be retried with the same number and events, so ``handler`` should
    write numbered parts to stay idempotent. ``look_ahead`` buffers each event until that much
    subsequent event time has also been received. Late events go to ``late_events`` in ``folder``.

    Existing files may be in any order. A file that arrives after the frontier has passed its events
    raises :class:`FeedError` before its batch is committed, so every rerun fails as well.
    """
    buffer = AppendTable(folder / "state" / "waiting", SCHEMAS["interactions"])
    late_events = AppendTable(folder / "late_events", buffer.schema)
    end_marker = folder / "state" / "end"
    backlog = Backlog(stream)
    is_one_batch = stream.is_one_batch(folder)

    def get_frontier(batch_number: int) -> int:
        """Read the frontier stored with the events that were still buffered after this batch."""
        return (
            buffer.part(batch_number).seal().note["frontier"]
            if batch_number
            else _START
        )

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        previous_frontier = get_frontier(batch_number - 1)
        on_time = batch_df.where(~is_late())
        if previous_frontier == _END or end_marker.exists():
            raise FeedError("More files arrived after the input was declared complete.")
        if buffer.part(batch_number).exists():
            frontier = get_frontier(batch_number)
        elif is_one_batch:
            frontier = _END
        else:
            delay = ALLOWED_LATENESS + look_ahead
            frontier = _advance_frontier(
                previous_frontier, on_time, backlog.first_arrival(batch_df), delay
            )
        buffer.retire(keep=[batch_number - 1])
        late_events.append(batch_number, batch_df.where(is_late()))
        pending = buffer.read_latest(before=batch_number).unionByName(
            on_time.drop(FILE_COLUMN)
        )
        buffered = buffer.append(
            batch_number,
            pending.where(~_is_before_frontier(frontier)),
            frontier=frontier,
        )
        ready = pending.where(_is_before_frontier(frontier))
        handler(
            OrderedBatch(
                batch_number,
                ready if frontier == _END else materialize(ready),
                buffered,
                frontier,
            )
        )

    with closing(backlog):
        stream.transform(with_file).run(folder, process_batch)
    last_batch_number = max(buffer.numbers(), default=0)
    if stream.feed.ends and get_frontier(last_batch_number) != _END:
        end_marker.publish()
        remaining = buffer.read_latest(before=last_batch_number + 1)
        with scratch_scope():
            handler(
                OrderedBatch(last_batch_number + 1, remaining, remaining.limit(0), _END)
            )


def _advance_frontier(
    frontier: int, on_time: DataFrame, backlog_start: int | None, delay: timedelta
) -> int:
    """Return the frontier after a batch, never passing events that unprocessed files may hold."""
    max_received_at, late_file = on_time.agg(
        F.max(unix_micros("received_at")),
        F.min(when(_is_before_frontier(frontier), col(f"{FILE_COLUMN}.file_path"))),
    ).first()
    if late_file is not None:
        raise FeedError(
            f"{late_file} came after its events' turn. Rerun with a new output folder."
        )
    if max_received_at is None:
        return frontier
    processed_until = (
        max_received_at
        if backlog_start is None
        else min(max_received_at, backlog_start)
    )
    return max(frontier, processed_until - micros(delay))


def _is_before_frontier(frontier: int) -> Column:
    return lit(True) if frontier == _END else unix_micros("ts") < frontier
