"""Jobs that compact or sample the event log into datasets that other jobs can still read."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnull,
    struct,
    when,
    xxhash64,
)

from pagetrail.functions.columns import null_to_false
from pagetrail.functions.events import is_action
from pagetrail.operators.flags import threshold_flags
from pagetrail.operators.intervals import (
    interval_match,
    build_section_spans,
    split_into_disjoint_intervals,
)
from pagetrail.page import SCROLL_THRESHOLDS
from pagetrail.plans.folds import next_non_null, ordinal, previous_non_null
from pagetrail.plans.joins import lookup_join
from pagetrail.plans.timeline import Timeline
from pagetrail.sources.runs import Run
from pagetrail.sources.schemas import EVENT_ORDER, VISIT_KEYS


def scroll_log_compaction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact the log by keeping only the first of consecutive scrolls with the same state.

    A scroll's state is its layout, flags and sections. ``stands_for`` is the run length: the
    retained event plus the scrolls dropped after it. Writes the retained events, with all their
    columns, to ``interactions.parquet``.
    """
    run = Run(spark, data_dir, out_dir)
    log = run.read("interactions")
    matched = interval_match(
        log,
        split_into_disjoint_intervals(build_section_spans(run.read("sections"))),
        how="left",
    )
    state = struct(
        is_action("scroll").alias("scroll"), "layout_id", *SCROLL_THRESHOLDS, "cover"
    )
    event_states = threshold_flags(matched).select(*log.columns, state.alias("look"))

    # A run ends at the next retained event, or one position past the visit's last event.
    is_retained = col("kept")
    position = col("place")
    compacted = (
        Timeline.of(log, VISIT_KEYS, EVENT_ORDER)
        .over(event_states)
        .once("event_id")
        .scan(
            place=ordinal(),
            look_before=previous_non_null("look"),
            next_id=next_non_null("event_id"),
        )
        .with_columns(
            kept=~null_to_false(
                is_action("scroll") & (col("look") == col("look_before"))
            )
        )
        .where(is_retained | isnull("next_id"))
        .scan(
            run_end=next_non_null(
                when(is_retained, position).otherwise(position + 1)
            ).otherwise(position + 1)
        )
        .rows.where(is_retained)
        .select(*log.columns, (col("run_end") - position).alias("stands_for"))
    )
    return run.write("interactions.parquet", compacted).select(
        "event_id", "action", "stands_for"
    )


def visitor_history_sample(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, share: float = 0.1
) -> DataFrame:
    """Return event, visit and stored row counts for a deterministic ``share`` of visitors.

    Sampling keeps each visitor's full history, so replays on the sample remain correct. Writes the
    sampled visitors' rows to ``interactions.parquet`` and ``saved_state.parquet``.
    """
    run = Run(spark, data_dir, out_dir, share=share)
    log = run.read("interactions")
    saved_state = run.read("saved_state")
    events = run.write("interactions.parquet", log.where(_is_sampled(share)))
    sampled_state = lookup_join(
        saved_state.where(_is_sampled(share)), events, ["visitor_id"], "left_semi"
    )
    stored_rows = run.write("saved_state.parquet", sampled_state)
    stored_row_counts = stored_rows.groupBy("visitor_id").agg(
        count("*").alias("stored_rows")
    )
    return (
        events.groupBy(*VISIT_KEYS)
        .agg(count_distinct("event_id").alias("events"))
        .groupBy("visitor_id")
        .agg(F.sum("events").alias("events"), count("*").alias("visits"))
        .join(stored_row_counts, "visitor_id", "left")
        .fillna(0, ["stored_rows"])
    )


def _is_sampled(share: float) -> Column:
    """Return a sampling predicate on the ``visitor_id`` hash, stable across reruns and new data."""
    return xxhash64("visitor_id") / 2.0**64 + 0.5 < share
