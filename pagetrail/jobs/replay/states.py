"""Full page state replays: single-pass, incremental from a snapshot, and late-event repair."""

from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, struct, when

from pagetrail.functions.events import is_late
from pagetrail.operators.handlers import mark_blocked
from pagetrail.operators.replay import (
    STATE_COLUMNS,
    STATES_SCHEMA,
    Snapshot,
    find_state_corrections,
    replay,
    replay_without,
)
from pagetrail.page import LIGHT, MOON
from pagetrail.plans.joins import hint_keys_build_side, lookup_join
from pagetrail.plans.timeline import Timeline
from pagetrail.sources.buckets import BucketedTable
from pagetrail.sources.runs import Run
from pagetrail.sources.schemas import EVENT_ORDER, VISIT_KEYS
from pagetrail.sources.scratch import materialize

DEFAULT_CUTOFF = datetime(2025, 2, 17, 16, tzinfo=UTC)


def click_state_replay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the theme, menu state, open dialogs, scroll position and slide after each event.

    The theme is initialised from the visitor's stored settings and persists across visits; all
    other state resets with each visit. Writes the result as ``event_states``.
    """
    run = Run(spark, data_dir, out_dir)
    states = replay(
        run.read("interactions"), Snapshot.from_store(run.read("saved_state"))
    )
    return run.write("event_states", states.drop("ts"))


def page_aware_replay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay events against each page's actual elements and flag differences from the base replay.

    A click is ``blocked``, and has no effect, if its page lacks the dialog or a control that its
    handler needs. A page without a theme button shows the light theme, but the visitor's theme is
    preserved for other pages. Writes the result as ``event_states``.
    """
    run = Run(spark, data_dir, out_dir)
    log = run.read("interactions")
    initial_state = Snapshot.from_store(run.read("saved_state"))
    layouts = run.read("layouts")
    elements = run.read("page_elements")
    states = replay_without(
        log,
        initial_state,
        lambda events: mark_blocked(events, layouts, elements),
        ignored="blocked",
    )
    theme_overrides = {
        name: when(col("themeless"), default).otherwise(col(name))
        for name, default in {"theme": LIGHT, "icon": MOON}.items()
    }
    differs = (struct(*STATE_COLUMNS) != col("in_full")).alias("differs")
    comparison = states.withColumns(theme_overrides).select(
        "event_id", "blocked", *STATE_COLUMNS, differs
    )
    return run.write("event_states", comparison)


def replay_from_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cut: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Compute each visit's final state incrementally, so old events are replayed only once.

    The first pass saves the state at ``cut`` as ``snapshot``. The second reads only the snapshot
    and the remaining events, and writes ``visit_states``. The result matches a single-pass replay.
    """
    run = Run(spark, data_dir, out_dir, cut=cut)
    log = run.read("interactions")
    initial_state = Snapshot.from_store(run.read("saved_state"))
    before_cutoff = col("ts") < cut
    snapshot_folder = run.publish(
        "snapshot",
        lambda folder: initial_state.save_after(log.where(before_cutoff), folder),
    )
    visits = Snapshot.load(snapshot_folder).visits_after(log.where(~before_cutoff))
    return run.write(
        "visit_states",
        visits.select(
            *VISIT_KEYS, col("event_id").alias("last_event_id"), *STATE_COLUMNS
        ),
    )


def late_event_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute and apply corrections to a replay that excluded late-arriving events.

    A late event is an ``insert``; an on-time event whose state it changes is an ``update``. The
    on-time states are written to the bucketed table ``states``. Upserting the ``corrections``
    rewrites only the affected visits' buckets and makes the table match a full replay.
    """
    run = Run(spark, data_dir, out_dir)
    log = run.read("interactions")
    initial_state = Snapshot.from_store(run.read("saved_state"))
    states_table = BucketedTable(
        run.publish("states"), STATES_SCHEMA, ["event_id"], by=VISIT_KEYS
    )

    # Compute the initial themes and log statistics once and reuse them in both replays.
    initial_state = Snapshot(materialize(initial_state.themes))
    affected_visitors, stats = _find_late_visitors(log)
    timeline = Timeline.of_counted(
        log, ["visitor_id"], EVENT_ORDER, stats.rows, stats.busiest
    )
    states_table.upsert(0, replay(log.where(~is_late()), initial_state, timeline))

    # Only visitors with a late event can have incorrect state.
    affected_visitors = hint_keys_build_side(affected_visitors, stats.affected_visitors)
    stored_states = lookup_join(states_table.read(), affected_visitors, ["visitor_id"])
    events = lookup_join(log, affected_visitors, ["visitor_id"])
    if timeline.cuts is not None and stats.affected_rows < stats.rows / 2:
        # With skewed visitor keys a replay scans its input twice, so materialize a small subset.
        events = materialize(events)
    recomputed_states = replay(
        events, initial_state, timeline.sized_for(stats.affected_rows)
    )
    corrections = find_state_corrections(
        stored_states, recomputed_states, stats.affected_rows
    )

    # If an earlier run wrote the corrections, the write is skipped and no metrics are observed.
    already_written = (run.folder / "corrections").exists()
    observation = Observation()
    corrections = run.write(
        "corrections", states_table.noting_buckets(corrections, observation)
    )
    states_table.upsert(1, corrections, **({} if already_written else observation.get))
    return corrections.select("event_id", "repair", *STATE_COLUMNS)


class _LogStats(NamedTuple):
    """Total rows, maximum rows per visitor, and counts of late-event visitors and their rows."""

    rows: int = 0
    busiest: int = 0
    affected_visitors: int = 0
    affected_rows: int = 0


def _find_late_visitors(log: DataFrame) -> tuple[DataFrame, _LogStats]:
    """Return the materialized ids of visitors with late events, and log stats from the same pass."""
    visitors = log.groupBy("visitor_id").agg(
        count("*").alias("rows"), bool_or(is_late()).alias("late")
    )
    observed = visitors.observe(
        observation := Observation(),
        F.sum("rows").alias("rows"),
        F.max("rows").alias("busiest"),
        count_if("late").alias("affected_visitors"),
        F.sum(when(col("late"), col("rows"))).alias("affected_rows"),
    )
    affected_visitors = materialize(observed.where("late").select("visitor_id"))
    return affected_visitors, _LogStats(
        **{name: value or 0 for name, value in observation.get.items()}
    )
