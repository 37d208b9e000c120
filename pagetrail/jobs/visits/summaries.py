"""Visit-level summaries, with one row per page load."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from pagetrail.functions.columns import nan_to_null, explode_structs
from pagetrail.functions.events import is_dialog_request, is_action
from pagetrail.operators.intervals import interval_match, build_section_spans
from pagetrail.operators.log import scrolls_of, build_visit_timeline
from pagetrail.plans.folds import running_count
from pagetrail.plans.joins import lookup_join
from pagetrail.plans.timeline import Timeline
from pagetrail.sources.runs import Run
from pagetrail.sources.schemas import EVENT_ORDER, VISIT_KEYS
from pagetrail.sources.scratch import materialize
from pagetrail.sources.tables import read_table


def visit_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the visit table with each visit's time range, page and activity metrics.

    The page comes from the layout of the visit's first event. Writes the result as ``visits``.
    """
    run = Run(spark, data_dir, out_dir)
    events = run.read("interactions")
    metrics = {
        "events": count("*"),
        "scrolls": count_if(is_action("scroll")),
        "theme_toggles": count_if(is_action("theme_toggle")),
        "dialog_opens": count_if(is_dialog_request()),
        "deepest_y": F.max(when(is_action("scroll"), nan_to_null("scroll_y"))),
    }
    visit_metrics = (
        build_visit_timeline(events, "layout_id", "action", "scroll_y")
        .rows.groupBy(*VISIT_KEYS)
        .agg(
            F.min(struct(*EVENT_ORDER, "layout_id")).alias("first"),
            F.max("ts").alias("ended_at"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .withColumns(
            {"started_at": col("first.ts"), "layout_id": col("first.layout_id")}
        )
    )
    section_counts = (
        interval_match(scrolls_of(events), build_section_spans(run.read("sections")))
        .groupBy(*VISIT_KEYS)
        .agg(count_distinct("section_id").alias("sections_seen"))
    )
    summary = visit_metrics.join(section_counts, list(VISIT_KEYS), "left").fillna(
        0, ["sections_seen"]
    )
    visits = lookup_join(summary, run.read("layouts"), ["layout_id"], "left").select(
        *VISIT_KEYS, "started_at", "ended_at", "page_id", *metrics, "sections_seen"
    )
    return run.write("visits", visits)


def overlapping_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each visitor's overlapping visits, where assuming one theme per visitor may be wrong.

    Avoids a self-join. A visit's overlap count is the number of visits started by its end minus
    the number finished before its start. A sweep over each visitor's boundaries computes both.
    """
    visits = materialize(
        read_table(spark, data_dir, "interactions")
        .groupBy(*VISIT_KEYS)
        .agg(
            F.min("ts").alias("started_at"),
            F.max("ts").alias("ended_at"),
            bool_or(is_action("theme_toggle")).alias("toggles"),
        )
    )
    is_end = col("is_end")
    has_toggles = col("toggles")

    def build_boundary(ts_column: str, is_visit_end: bool) -> Column:
        return struct(col(ts_column).alias("at"), lit(is_visit_end).alias("is_end"))

    def count_overlaps(started_column: str, finished_column: str) -> Column:
        return F.sum(when(is_end, col(started_column)).otherwise(-col(finished_column)))

    # Starts sort before ends at the same timestamp, so visits that share only a boundary overlap.
    boundaries = visits.select(
        "*",
        explode_structs(
            build_boundary("started_at", False), build_boundary("ended_at", True)
        ),
    )
    return (
        Timeline.of(boundaries, ["visitor_id"], ["at", "is_end", "visit_id"])
        .scan(
            begun=running_count(~is_end),
            finished=running_count(is_end),
            toggling_begun=running_count(has_toggles & ~is_end),
            toggling_finished=running_count(has_toggles & is_end),
        )
        .rows.groupBy(*VISIT_KEYS, "started_at", "ended_at", "toggles")
        .agg(
            (count_overlaps("begun", "finished") - 1).alias("other_visits"),
            count_overlaps("toggling_begun", "toggling_finished").alias(
                "toggling_visits"
            ),
        )
        .where(col("other_visits") > 0)
        .withColumn(
            "toggling_visits", col("toggling_visits") - has_toggles.cast("long")
        )
        .drop("toggles")
    )
