"""Sessionize each visitor's events by inactivity timeout, in one batch or incrementally.

Sessions are stored as per-visit partial aggregates. These can be merged across batches and give an
exact distinct visit count without collecting all of a session's visits into a single row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from pagetrail.functions.columns import null_to_false
from pagetrail.functions.events import IDLE_TIMEOUT, is_action
from pagetrail.functions.times import micros, micros_between
from pagetrail.plans.folds import last_non_null, previous_non_null
from pagetrail.plans.timeline import Timeline
from pagetrail.sources.schemas import EVENT_ORDER, VISIT_KEYS

SESSION_KEYS = ("visitor_id", "started_at")
SESSION_VISITS_SCHEMA = """
    visitor_id bigint, started_at timestamp, visit_id bigint, ended_at timestamp,
    events bigint, theme_toggles bigint
"""
SESSIONS_SCHEMA = """
    visitor_id bigint, started_at timestamp, ended_at timestamp,
    events bigint, visits bigint, theme_toggles bigint
"""


def sessionize_visits(
    log: DataFrame, previous_visits: DataFrame | None = None
) -> DataFrame:
    """Return one row per session and visit. ``started_at`` identifies the session by its start.

    ``previous_visits`` holds the per-visit aggregates of sessions that ``log`` may continue. They
    are merged into the result.
    """
    df = log.select(
        *VISIT_KEYS,
        *EVENT_ORDER,
        lit(None).cast("timestamp").alias("started_at"),
        lit(1).alias("events"),
        is_action("theme_toggle").cast("int").alias("theme_toggles"),
    )
    if previous_visits is not None:
        df = df.unionByName(previous_visits.withColumnRenamed("ended_at", "ts"), True)

    same_session = null_to_false(
        micros_between("ts_before", "ts") <= micros(IDLE_TIMEOUT)
    )
    return (
        Timeline.of(df, ["visitor_id"], EVENT_ORDER)
        .once("event_id")
        .scan(ts_before=previous_non_null("ts"))
        .scan(
            started_at=last_non_null(
                coalesce("started_at", when(~same_session, col("ts")))
            )
        )
        .rows.groupBy(*SESSION_KEYS, "visit_id")
        .agg(
            F.max("ts").alias("ended_at"),
            F.sum("events").alias("events"),
            F.sum("theme_toggles").alias("theme_toggles"),
        )
    )


def aggregate_sessions(session_visits: DataFrame) -> DataFrame:
    """Roll up per-visit aggregates into one row per session."""
    return session_visits.groupBy(*SESSION_KEYS).agg(
        F.max("ended_at").alias("ended_at"),
        F.sum("events").alias("events"),
        count("*").alias("visits"),
        F.sum("theme_toggles").alias("theme_toggles"),
    )
