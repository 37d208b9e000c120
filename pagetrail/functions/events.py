"""Expressions for how an interaction event affects page state. Actions are matched exactly."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from pagetrail.functions.columns import nan_to_null
from pagetrail.functions.times import micros, micros_between
from pagetrail.page import DIALOG_FAMILIES

# Maximum difference between the browser and collector timestamps for an event to be on time.
ALLOWED_LATENESS = timedelta(minutes=10)
# A visitor is considered idle when the gap between events exceeds this.
IDLE_TIMEOUT = timedelta(minutes=30)


def is_action(*actions: str) -> Column:
    return col("action").isin(*actions)


def is_late() -> Column:
    """Return whether arrival is more than ``ALLOWED_LATENESS`` before or after the event time."""
    return F.abs(micros_between("ts", "received_at")) > micros(ALLOWED_LATENESS)


def active_micros(start: Column | str, end: Column | str) -> Column:
    """Return the gap in microseconds, or 0 if ``end`` is null or it exceeds ``IDLE_TIMEOUT``."""
    gap_us = micros_between(start, end)
    return when(gap_us <= micros(IDLE_TIMEOUT), gap_us).otherwise(0)


def new_scroll_position() -> Column:
    """Return the scroll position after the event, or null if it does not scroll the page."""
    return when(is_action("scroll"), nan_to_null("scroll_y")).when(
        is_action("scroll_top"), 0.0
    )


def opens_menu() -> Column:
    return is_action("menu_open")


def closes_menu() -> Column:
    return is_action("menu_close", "nav_click")


def dialog_family() -> Column:
    """Return the name of the dialog family the event opens or closes, or null for other events."""
    return coalesce(
        *(
            when(is_action(f.open_action, f.close_action), f.name)
            for f in DIALOG_FAMILIES
        )
    )


def is_dialog_request() -> Column:
    return is_action(*(family.open_action for family in DIALOG_FAMILIES))


def opens_dialog() -> Column:
    """Return whether the event opens a dialog. A request with a null target is a no-op."""
    return is_dialog_request() & col("target").isNotNull()


def closes_dialogs() -> Column:
    return is_action(*(family.close_action for family in DIALOG_FAMILIES))


def slide_step() -> Column:
    return when(is_action("slide_next"), 1).when(is_action("slide_prev"), -1)


def slide_jump() -> Column:
    return when(is_action("slide_goto"), col("target"))
