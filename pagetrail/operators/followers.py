"""Counts the events that follow other events within a time window, without a range join."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from pagetrail.functions.columns import explode_structs
from pagetrail.functions.times import add_duration
from pagetrail.plans.folds import last_non_null, running_count
from pagetrail.plans.timeline import Timeline
from pagetrail.sources.schemas import VISIT_KEYS

# Tie-break order for equal timestamps, which makes both window bounds inclusive.
_OPENS, _FOLLOWER, _CLOSES = 0, 1, 2


def count_followers(
    anchors: DataFrame,
    followers: DataFrame,
    window: timedelta,
    keep: Sequence[str] = (),
) -> DataFrame:
    """For each anchor event, count its visit's distinct ``followers`` in ``[ts, ts + window]``.

    Returns ``event_id``, the ``keep`` columns, ``followers`` and ``last_follower_id``. A running
    count of followers is read at both bounds of each window, so overlapping windows add no cost.
    """

    def build_boundary(ts: Column, kind: int) -> Column:
        return struct(ts.alias("ts"), lit(kind).alias("kind"))

    boundaries = explode_structs(
        build_boundary(col("ts"), _OPENS),
        build_boundary(add_duration("ts", window), _CLOSES),
    )
    sweep_events = anchors.select(
        *VISIT_KEYS, "event_id", *keep, boundaries
    ).unionByName(
        followers.select(*VISIT_KEYS, "event_id", "ts", lit(_FOLLOWER).alias("kind")),
        True,
    )
    is_follower = col("kind") == _FOLLOWER
    is_window_end = col("kind") == _CLOSES
    return (
        Timeline.of(sweep_events, VISIT_KEYS, ["ts", "kind", "event_id"])
        .once("kind", "event_id")
        .scan(
            seen=running_count(is_follower),
            last=last_non_null(when(is_follower, col("event_id"))),
        )
        .rows.where(~is_follower)
        .groupBy(*VISIT_KEYS, "event_id", *keep)
        .agg(
            (F.max("seen") - F.min("seen")).alias("followers"),
            F.max(when(is_window_end, col("last"))).alias("last"),
        )
        .withColumn("last_follower_id", when(col("followers") > 0, col("last")))
        .select("event_id", *keep, "followers", "last_follower_id")
    )
