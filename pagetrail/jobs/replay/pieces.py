"""Jobs that compute a single component of page state without a full replay.

Each job reads and shuffles only the events that can change its component, and returns the state
after each of those events.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, when

from pagetrail.functions import events
from pagetrail.functions.columns import comma_joined
from pagetrail.operators import state
from pagetrail.operators.carousel import count_slides
from pagetrail.operators.log import (
    build_visit_timeline,
    build_raw_visit_timeline,
    build_visitor_timeline,
)
from pagetrail.operators.theme import state_restore, filter_theme_toggles
from pagetrail.page import CAROUSEL_SLIDES, DIALOG_ACTIONS, MENU_ACTIONS, SLIDE_ACTIONS
from pagetrail.plans.folds import previous_non_null
from pagetrail.plans.joins import lookup_join
from pagetrail.plans.timeline import Timeline
from pagetrail.sources.schemas import VISIT_KEYS
from pagetrail.sources.tables import read_table


def toggle_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``dark`` and ``sun`` flags after each theme toggle, starting from saved state."""
    toggles = filter_theme_toggles(read_table(spark, data_dir, "interactions"))
    restored = state_restore(toggles, read_table(spark, data_dir, "saved_state"))
    flags = {flag: state.toggle_state(lit(True), col(flag)) for flag in ("dark", "sun")}
    return (
        build_visitor_timeline(restored, *flags)
        .scan(**flags)
        .rows.select("event_id", *VISIT_KEYS, *flags)
    )


def latch_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether the menu is open after each event that opens or closes it."""
    visits = _load_visit_events(spark, data_dir, MENU_ACTIONS).scan(
        menu_open=state.menu_state()
    )
    return visits.rows.select("event_id", *VISIT_KEYS, "menu_open")


def open_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open dialogs in a dialog family after each event for that family."""
    opened_dialogs = when(events.opens_dialog(), array("target"))
    return (
        _load_visit_events(spark, data_dir, DIALOG_ACTIONS)
        .with_columns(family=events.dialog_family())
        .scan(
            "family",
            dialogs=state.open_set(opened_dialogs, events.closes_dialogs()).then(
                comma_joined
            ),
        )
        .rows.select("event_id", *VISIT_KEYS, "family", "dialogs")
    )


def carried_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scroll position before and after each scroll or back-to-top click."""
    position = state.carried_position(col("scroll_y"), events.is_action("scroll_top"))
    return (
        _load_visit_events(spark, data_dir, ("scroll", "scroll_top"))
        .scan(from_y=position.before(), to_y=position)
        .rows.select("event_id", *VISIT_KEYS, "from_y", "to_y")
    )


def cyclic_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the slide index before and after each carousel click.

    The index wraps at the page's slide count, which defaults to three if unknown. If a visit moves
    to a page with a different slide count, the index carries over modulo the new count.
    """
    log, layouts, elements = (
        read_table(spark, data_dir, name)
        for name in ("interactions", "layouts", "page_elements")
    )
    slide_counts = count_slides(layouts, elements)
    num_slides = coalesce("slides", lit(CAROUSEL_SLIDES))
    slide_index = state.cyclic_cursor(
        events.slide_step(), events.slide_jump(), num_slides
    )
    return (
        build_raw_visit_timeline(
            log.where(events.is_action(*SLIDE_ACTIONS)), "layout_id", "action", "target"
        )
        .transform(
            lambda clicks: lookup_join(clicks, slide_counts, ["layout_id"], "left")
        )
        .once("event_id")
        .scan(to_slide=slide_index)
        .scan(from_slide=previous_non_null("to_slide").otherwise(0))
        .rows.select("event_id", *VISIT_KEYS, "from_slide", "to_slide")
    )


def _load_visit_events(
    spark: SparkSession, data_dir: str, actions: tuple[str, ...]
) -> Timeline:
    log = read_table(spark, data_dir, "interactions")
    return build_visit_timeline(
        log.where(events.is_action(*actions)), "action", "target", "scroll_y"
    )
