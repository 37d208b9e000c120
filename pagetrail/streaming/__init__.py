"""Streaming jobs. Each reads a table's files as they arrive and returns its output so far.

A job checkpoints its progress in its output folder. Rerunning it with the same folder resumes an
interrupted run or processes newly arrived files, without losing or duplicating rows. Results do
not depend on micro-batch boundaries.
"""

from pagetrail.streaming.activity import stream_activity_sessions, stream_nav_followups
from pagetrail.streaming.ingest import stream_beacon_ingest
from pagetrail.streaming.replay import stream_replay, stream_theme_store
from pagetrail.streaming.scrolls import (
    stream_interval_edges,
    stream_interval_match,
    stream_section_traffic,
)

__all__ = [
    "stream_activity_sessions",
    "stream_beacon_ingest",
    "stream_interval_edges",
    "stream_interval_match",
    "stream_nav_followups",
    "stream_replay",
    "stream_section_traffic",
    "stream_theme_store",
]
