"""Streaming jobs for sessionization and for counting the scrolls that follow a menu click."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pagetrail.functions.events import IDLE_TIMEOUT, is_action
from pagetrail.functions.times import add_duration
from pagetrail.operators import sessions
from pagetrail.operators.followers import count_followers
from pagetrail.operators.log import scrolls_of
from pagetrail.sources.parts import AppendTable
from pagetrail.sources.scratch import resolve_output_folder
from pagetrail.streaming.feed import Feed
from pagetrail.streaming.ordering import OrderedBatch, run_in_order

FOLLOW_UP_WINDOW = timedelta(seconds=2)

_FOLLOW_UPS_SCHEMA = "event_id bigint, layout_id bigint, target bigint, scrolls bigint, last_scroll_id bigint"


def stream_activity_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, feed: Feed = Feed()
) -> DataFrame:
    """Sessionize each visitor's on-time events and append the closed sessions to ``sessions``.

    A session spans reloads and tabs, and closes after more than 30 minutes of inactivity.
    """
    folder = resolve_output_folder(spark, out_dir)
    closed_sessions = AppendTable(folder / "sessions", sessions.SESSIONS_SCHEMA)
    session_visits = AppendTable(
        folder / "state" / "shares", sessions.SESSION_VISITS_SCHEMA
    )

    def process_batch(batch: OrderedBatch) -> None:
        batch_number = batch.number
        session_visits.retire(keep=[batch_number - 1])
        open_visits = session_visits.read_latest(before=batch_number).join(
            closed_sessions.read_latest(before=batch_number),
            list(sessions.SESSION_KEYS),
            "left_anti",
        )
        batch_sessions = sessions.aggregate_sessions(
            session_visits.append(
                batch_number, sessions.sessionize_visits(batch.events, open_visits)
            )
        )
        if not batch.is_last:
            batch_sessions = batch_sessions.where(
                batch.has_passed(add_duration("ended_at", IDLE_TIMEOUT))
            )
        closed_sessions.append(batch_number, batch_sessions)

    run_in_order(feed.read(spark, data_dir, "interactions"), folder, process_batch)
    return closed_sessions.read()


def stream_nav_followups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, feed: Feed = Feed()
) -> DataFrame:
    """Append each on-time menu click to ``follow_ups`` with the scroll count of the next 2 seconds.

    A click with no subsequent scroll indicates a link that does not move the page.
    """
    folder = resolve_output_folder(spark, out_dir)
    follow_ups = AppendTable(folder / "follow_ups", _FOLLOW_UPS_SCHEMA)

    def process_batch(batch: OrderedBatch) -> None:
        clicks = batch.events.where(is_action("nav_click"))
        scrolls = scrolls_of(batch.events.unionByName(batch.waiting))
        scroll_counts = count_followers(
            clicks, scrolls, FOLLOW_UP_WINDOW, keep=["layout_id", "target"]
        )
        aliases = {
            "scrolls": col("followers"),
            "last_scroll_id": col("last_follower_id"),
        }
        follow_ups.append(batch.number, scroll_counts.withColumns(aliases))

    stream = feed.read(spark, data_dir, "interactions")
    clicks_and_scrolls = stream.transform(
        lambda df: df.where(is_action("nav_click", "scroll"))
    )
    run_in_order(clicks_and_scrolls, folder, process_batch, look_ahead=FOLLOW_UP_WINDOW)
    return follow_ups.read()
