"""Jobs that measure carousel usage and clicks that have no effect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    max_by,
    struct,
    when,
)

from pagetrail.functions import events
from pagetrail.functions.events import is_action
from pagetrail.operators.carousel import count_slides
from pagetrail.operators.log import build_visit_timeline, build_raw_visit_timeline
from pagetrail.operators.state import (
    carousel_slide,
    latch_state,
    menu_state,
    fixed_size_cursor,
)
from pagetrail.page import DIALOG_ACTIONS, MENU_ACTIONS, SLIDE_ACTIONS
from pagetrail.plans.folds import next_non_null, ordinal, running_count
from pagetrail.plans.joins import lookup_join
from pagetrail.sources.schemas import EVENT_ORDER, VISIT_KEYS
from pagetrail.sources.tables import read_table


def carousel_slide_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often visitors navigated to each slide and its total dwell time, per layout.

    Dwell time runs until the next slide change or the visit's last event. Intervals longer than
    the idle timeout count as zero.
    """
    log_df = read_table(spark, data_dir, "interactions")
    slide_changed = col("slide") != col("slide_before")
    return (
        build_visit_timeline(log_df, "layout_id", "action", "target")
        .scan(
            slide=carousel_slide(),
            slide_before=carousel_slide().before(),
            next=next_non_null("ts"),
        )
        .where(slide_changed | isnull("next"))
        .scan(until=next_non_null("ts"))
        .rows.where(slide_changed & col("layout_id").isNotNull())
        .groupBy("layout_id", "slide")
        .agg(
            count("*").alias("arrivals"),
            count_if(is_action("slide_goto")).alias("jumps"),
            F.sum(events.active_micros("ts", "until")).alias("shown_us"),
        )
    )


def carousel_tours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each visit's progress through its page's carousel, for any number of slides.

    The carousel starts on slide 0. ``completed_by`` is the first click after which every slide had
    been shown, or null. Jumps with a null target and pages without slides are excluded.
    """
    log_df, layouts_df, elements_df = (
        read_table(spark, data_dir, name)
        for name in ("interactions", "layouts", "page_elements")
    )
    slide_counts_df = count_slides(layouts_df, elements_df)
    group_keys = [*VISIT_KEYS, "page_id", "slides"]
    step = events.slide_step()
    jump = events.slide_jump()
    click = struct(*EVENT_ORDER)
    slide_views_df = (
        build_raw_visit_timeline(
            log_df.where(step.isNotNull() | jump.isNotNull()),
            "layout_id",
            "action",
            "target",
        )
        .transform(
            lambda clicks_df: lookup_join(clicks_df, slide_counts_df, ["layout_id"])
        )
        .once("event_id")
        .scan("page_id", slide=fixed_size_cursor(step, jump, col("slides")))
        .rows.groupBy(*group_keys, "slide")
        .agg(
            count("*").alias("clicks"),
            F.min(click).alias("first"),
            F.max(click).alias("last"),
        )
    )
    is_new_slide = col("slide") != 0
    slides_seen = count_if(is_new_slide) + 1
    completion_click = coalesce(F.max(when(is_new_slide, col("first"))), F.min("first"))
    return slide_views_df.groupBy(*group_keys).agg(
        F.sum("clicks").alias("click_count"),
        max_by("slide", "last").alias("final_slide"),
        slides_seen.alias("slides_seen"),
        when(slides_seen == col("slides"), completion_click["event_id"]).alias(
            "completed_by"
        ),
    )


def no_effect_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count no-op clicks per layout and action, which can indicate a confusing control.

    Only actions that can be no-ops are reported; arrows and menu links always have an effect.
    """
    log_df = read_table(spark, data_dir, "interactions")
    clicks_df = log_df.where(is_action(*MENU_ACTIONS, *DIALOG_ACTIONS, *SLIDE_ACTIONS))
    is_open_event = events.opens_dialog()
    is_close_event = events.closes_dialogs()
    # Menu and carousel clicks have no dialog family, so they share the null subgroup.
    state_timeline = (
        build_visit_timeline(clicks_df, "layout_id", "action", "target")
        .with_columns(family=events.dialog_family())
        .scan(
            "family",
            menu_was_open=menu_state().before(),
            slide=carousel_slide(),
            slide_before=carousel_slide().before(),
            any_was_open=latch_state(is_open_event, is_close_event).before(),
            closings=running_count(is_close_event),
        )
        .scan("action", "closings", "target", repeats=ordinal())
    )
    is_noop = (
        when(is_action("menu_open"), col("menu_was_open"))
        .when(is_action("menu_close"), ~col("menu_was_open"))
        .when(is_action("slide_goto"), col("slide") == col("slide_before"))
        .when(is_close_event, ~col("any_was_open"))
        .when(events.is_dialog_request(), ~is_open_event | (col("repeats") > 0))
    )
    return (
        state_timeline.rows.where(is_noop.isNotNull() & col("layout_id").isNotNull())
        .groupBy("layout_id", "action")
        .agg(count("*").alias("click_count"), count_if(is_noop).alias("no_effect"))
    )
