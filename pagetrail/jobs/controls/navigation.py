"""Navigation metrics for the menu, its links, the back-to-top button and responsive breakpoints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, isnull, lit, struct, when

from pagetrail.functions.columns import select_result_columns
from pagetrail.functions.events import closes_menu, is_action, opens_menu
from pagetrail.functions.times import micros_between
from pagetrail.operators import flags
from pagetrail.operators.intervals import covers, build_section_spans
from pagetrail.operators.links import resolve_link_destinations
from pagetrail.operators.log import deduplicate_events, build_visit_timeline
from pagetrail.operators.state import menu_state, scroll_position
from pagetrail.page import MENU_ACTIONS, SCROLL_THRESHOLDS
from pagetrail.plans.folds import next_non_null, last_non_null, previous_non_null
from pagetrail.plans.joins import lookup_join
from pagetrail.sources.schemas import EVENT_ORDER, VISIT_KEYS
from pagetrail.sources.tables import read_table


def menu_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each interval the menu was open, with its duration, closing action and repeat opens.

    An episode groups a visit's open events that share the same next close event, or have none.
    """
    log_df = read_table(spark, data_dir, "interactions")
    return (
        build_visit_timeline(log_df.where(is_action(*MENU_ACTIONS)), "action")
        .scan(close=next_non_null(when(closes_menu(), struct(*EVENT_ORDER, "action"))))
        .rows.where(opens_menu())
        .groupBy(*VISIT_KEYS, "close")
        .agg(F.min(struct(*EVENT_ORDER)).alias("open"), count("*").alias("opens"))
        .select(
            col("open.event_id").alias("open_event_id"),
            *VISIT_KEYS,
            col("close.action").alias("closed_by"),
            micros_between("open.ts", "close.ts").alias("open_us"),
            (col("opens") - 1).alias("repeat_opens"),
        )
    )


def nav_click_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each menu click ``landed`` in its target section, and how long it took.

    The other outcomes are ``no_link``, ``no_section`` and ``missed``. A scroll is attributed only
    to the latest preceding click, so that click is forward-filled instead of joining each scroll
    to every click.
    """
    log_df = read_table(spark, data_dir, "interactions")
    destinations_df = resolve_link_destinations(
        read_table(spark, data_dir, "links"),
        build_section_spans(read_table(spark, data_dir, "sections")),
    ).withColumn("linked", lit(True))
    is_click = is_action("nav_click")
    attributed_df = (
        build_visit_timeline(
            log_df.where(is_action("nav_click", "scroll")),
            "layout_id",
            "action",
            "target",
            "scroll_y",
        )
        .scan(
            click=last_non_null(
                when(is_click, struct(*EVENT_ORDER, "layout_id", "target"))
            )
        )
        .rows.where(is_click | (col("layout_id") == col("click.layout_id")))
        .select(
            col("click.event_id").alias("event_id"),
            "layout_id",
            col("click.target").alias("link_ord"),
            when(~is_click, col("scroll_y")).alias("scroll_y"),
            micros_between("click.ts", "ts").alias("after_us"),
        )
    )
    clicks_df = (
        lookup_join(attributed_df, destinations_df, ["layout_id", "link_ord"], "left")
        .groupBy("event_id", "linked", "section_ord")
        .agg(F.min(when(covers("scroll_y"), col("after_us"))).alias("took_us"))
    )
    outcome = (
        when(isnull("linked"), "no_link")
        .when(isnull("section_ord"), "no_section")
        .when(isnull("took_us"), "missed")
        .otherwise("landed")
    )
    return select_result_columns(
        clicks_df, "event_id", outcome.alias("outcome"), "section_ord", "took_us"
    )


def scroll_top_button_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute back-to-top button appearances, presses and mean scroll depth at press, per layout.

    ``hidden_presses`` counts presses made while the button should not have been visible.
    """
    log_df = read_table(spark, data_dir, "interactions")
    was_visible, is_visible = (
        col(y) > SCROLL_THRESHOLDS["show_top"] for y in ("from_y", "to_y")
    )
    is_press = is_action("scroll_top")
    return (
        build_visit_timeline(log_df, "layout_id", "action", "scroll_y")
        .scan(from_y=scroll_position().before(), to_y=scroll_position())
        .rows.where(col("layout_id").isNotNull())
        .groupBy("layout_id")
        .agg(
            count_if(is_visible & ~was_visible).alias("appearances"),
            count_if(is_press).alias("presses"),
            count_if(is_press & ~was_visible).alias("hidden_presses"),
            avg(when(is_press, col("from_y"))).alias("mean_from_y"),
        )
    )


def breakpoint_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which of the page's two width breakpoints applied at each event."""
    events_df = deduplicate_events(
        read_table(spark, data_dir, "interactions"), "viewport_w"
    )
    return select_result_columns(
        flags.breakpoint_flags(events_df), "event_id", "viewport_w", *flags.BREAKPOINTS
    )


def breakpoint_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events where a resize or rotation crossed a breakpoint, with the menu's open state."""
    log_df = read_table(spark, data_dir, "interactions")
    return (
        build_visit_timeline(log_df, "action", "viewport_w")
        .with_columns(to_band=flags.width_band("viewport_w"))
        .scan(from_band=previous_non_null("to_band"), menu_open=menu_state())
        .rows.where(col("from_band") != col("to_band"))
        .select("event_id", *VISIT_KEYS, "from_band", "to_band", "menu_open")
    )
