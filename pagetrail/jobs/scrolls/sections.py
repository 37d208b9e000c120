"""Section engagement metrics: dwell time, reach, clicks and distinct visitors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from pagetrail.functions.columns import select_result_columns
from pagetrail.functions.events import active_micros, is_action
from pagetrail.functions.times import utc_day
from pagetrail.operators.intervals import (
    interval_match,
    section_ord_or_sentinel,
    build_section_spans,
)
from pagetrail.operators.log import scrolls_of, build_visit_timeline
from pagetrail.operators.state import scroll_position
from pagetrail.page import CLICK_ACTIONS
from pagetrail.plans.folds import next_non_null
from pagetrail.plans.joins import lookup_join
from pagetrail.sources.runs import Run
from pagetrail.sources.schemas import EVENT_ORDER, SECTION_KEYS, VISIT_KEYS
from pagetrail.sources.scratch import materialize
from pagetrail.sources.tables import read_table

# 2**14 registers: at most 16 kB per sketch, for a standard error of 0.8%.
_SKETCH_BITS = 14
_WEEK_DAYS = 7


def section_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total dwell time in microseconds and the visit count for each section.

    An event lasts until the visit's next event, unless the visitor was inactive in between. Its
    full duration is attributed to every section containing the scroll position after the event.
    """
    log = read_table(spark, data_dir, "interactions")
    spans = build_section_spans(read_table(spark, data_dir, "sections"))
    event_durations = (
        build_visit_timeline(log, "layout_id", "action", "scroll_y")
        .scan(position=scroll_position(), next_ts=next_non_null("ts"))
        .rows.withColumn("held_us", active_micros("ts", "next_ts"))
    )
    dwell_totals = (
        interval_match(event_durations, spans, "position")
        .groupBy(*SECTION_KEYS)
        .agg(
            F.sum("held_us").alias("dwell_us"),
            count_distinct(*VISIT_KEYS).alias("visits"),
        )
    )
    all_sections = spans.join(dwell_totals, list(SECTION_KEYS), "left").fillna(
        0, ["dwell_us", "visits"]
    )
    return select_result_columns(
        all_sections, *SECTION_KEYS, "section_id", "dwell_us", "visits"
    )


def section_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the visits that scrolled into each section of a layout and those that exited there.

    A visit's exit is attributed to every section containing its last scroll.
    """
    log = read_table(spark, data_dir, "interactions")
    spans = build_section_spans(read_table(spark, data_dir, "sections"))

    # One scan yields a row per visit and section, plus one per visit and layout for unmatched events.
    is_scroll = is_action("scroll")
    events = log.withColumn("scroll_y", when(is_scroll, col("scroll_y")))
    visit_sections = materialize(
        interval_match(events, spans, how="left")
        .groupBy(*VISIT_KEYS, *SECTION_KEYS)
        .agg(F.max(when(is_scroll, struct(*EVENT_ORDER))).alias("last_here"))
    )
    layout_visits = visit_sections.groupBy("layout_id").agg(
        count_distinct(*VISIT_KEYS).alias("layout_visits")
    )
    last_scrolls = visit_sections.groupBy(*VISIT_KEYS).agg(
        F.max("last_here").alias("last")
    )
    reach_counts = (
        lookup_join(visit_sections, last_scrolls, VISIT_KEYS)
        .groupBy(*SECTION_KEYS)
        .agg(
            count("*").alias("reached"),
            count_if(expr("last_here = last")).alias("exits"),
        )
    )

    count_cols = ["layout_visits", "reached", "exits"]
    all_sections = (
        lookup_join(spans, layout_visits, ["layout_id"], "left")
        .join(reach_counts, list(SECTION_KEYS), "left")
        .fillna(0, count_cols)
    )
    share = try_divide("reached", "layout_visits").alias("reach_share")
    return select_result_columns(all_sections, *SECTION_KEYS, *count_cols, share)


def click_section_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks and distinct visitors per section and action.

    Clicks have no position, so each uses the visit's scroll position just before it. Clicks outside
    all sections are counted under ``section_ord`` -1.
    """
    log = read_table(spark, data_dir, "interactions")
    spans = build_section_spans(read_table(spark, data_dir, "sections"))
    clicks = (
        build_visit_timeline(log, "layout_id", "action", "scroll_y")
        .scan(position=scroll_position().before())
        .rows.where(is_action(*CLICK_ACTIONS) & col("layout_id").isNotNull())
    )
    counts = (
        interval_match(clicks, spans, "position", how="left")
        .groupBy("layout_id", section_ord_or_sentinel(), "action")
        .agg(
            count("*").alias("click_count"),
            count_distinct("visitor_id").alias("visitors"),
        )
    )
    return select_result_columns(
        counts, *SECTION_KEYS, "action", "click_count", "visitors"
    )


def approx_section_visitors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct visitors per section id for each UTC day and its trailing 7-day window.

    Writes ``daily_sketches``, one HyperLogLog sketch per day and section id. Weekly estimates
    come from merging the daily sketches, without rescanning the log.
    """
    run = Run(spark, data_dir, out_dir)
    named_spans = build_section_spans(run.read("sections")).where(
        col("section_id").isNotNull()
    )
    sketches = (
        interval_match(scrolls_of(run.read("interactions")), named_spans)
        .groupBy(utc_day("ts").alias("day"), "section_id")
        .agg(hll_sketch_agg("visitor_id", _SKETCH_BITS).alias("sketch"))
    )
    return estimate_visitors_from_sketches(run.write("daily_sketches", sketches))


def estimate_visitors_from_sketches(sketches: DataFrame) -> DataFrame:
    """Compute the result of :func:`approx_section_visitors` from its stored sketches alone."""
    daily_estimate = when(col("age") == 0, hll_sketch_estimate("sketch"))
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(_WEEK_DAYS - 1))))
        .groupBy(date_add("day", "age").alias("day"), "section_id")
        .agg(
            F.max(daily_estimate).alias("day_visitors"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("week_visitors"),
        )
        .where(col("day_visitors").isNotNull())
    )
