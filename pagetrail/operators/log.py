"""Common filters and timelines over the interaction log, which may contain duplicate rows."""

from pyspark.sql import DataFrame

from pagetrail.functions.events import is_action
from pagetrail.plans.timeline import Timeline
from pagetrail.sources.schemas import EVENT_ORDER, VISIT_KEYS


def scrolls_of(log: DataFrame) -> DataFrame:
    """Return the scroll events, including duplicates."""
    return log.where(is_action("scroll"))


def deduplicate_events(log: DataFrame, *columns: str) -> DataFrame:
    """Return ``event_id`` and ``columns`` once per event. Assumes duplicates are exact copies."""
    return log.select("event_id", *columns).distinct()


def build_raw_visit_timeline(log: DataFrame, *columns: str) -> Timeline:
    """Return each visit's rows in event order, with their IDs, timestamps and ``columns``."""
    return Timeline.of(
        log.select(*VISIT_KEYS, *EVENT_ORDER, *columns), VISIT_KEYS, EVENT_ORDER
    )


def build_visit_timeline(log: DataFrame, *columns: str) -> Timeline:
    """Like :func:`build_raw_visit_timeline`, but deduplicated by ``event_id``."""
    return build_raw_visit_timeline(log, *columns).once("event_id")


def build_visitor_timeline(log: DataFrame, *columns: str) -> Timeline:
    """Like :func:`build_visit_timeline`, but with each visitor's visits merged into one sequence."""
    events = log.select(*VISIT_KEYS, *EVENT_ORDER, *columns)
    return Timeline.of(events, ["visitor_id"], EVENT_ORDER).once("event_id")
