"""Restore, toggle and save the theme that a browser persists between visits.

Flag rows have columns ``visitor_id, dark, sun``; store rows have ``visitor_id, key, value``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    create_map,
    explode,
    lit,
    max_by,
    pmod,
    struct,
    when,
)

from pagetrail.functions.columns import null_to_false
from pagetrail.functions.events import is_action
from pagetrail.operators.flags import state_labels
from pagetrail.page import DARK, ICON_KEY, SUN, THEME_KEY
from pagetrail.plans.joins import lookup_join


def filter_theme_toggles(log: DataFrame) -> DataFrame:
    """Return the theme toggle events, including duplicates."""
    return log.where(is_action("theme_toggle"))


def get_stored_labels(saved_state: DataFrame) -> DataFrame:
    """Pivot the store to ``visitor_id, theme, icon`` for visitors who have either key."""

    def pivot_value(key: str) -> Column:
        return F.max(when(col("key") == key, col("value")))

    return (
        saved_state.where(col("key").isin(THEME_KEY, ICON_KEY))
        .groupBy("visitor_id")
        .agg(pivot_value(THEME_KEY).alias("theme"), pivot_value(ICON_KEY).alias("icon"))
    )


def get_stored_flags(saved_state: DataFrame) -> DataFrame:
    """Return the flags at page load. The icon is ignored unless a non-empty theme is stored."""
    theme, icon = col("theme"), col("icon")
    return get_stored_labels(saved_state).select(
        "visitor_id",
        null_to_false(theme == DARK).alias("dark"),
        null_to_false((theme != "") & (icon == SUN)).alias("sun"),
    )


def state_restore(visitors: DataFrame, saved_state: DataFrame) -> DataFrame:
    """Join the initial ``dark`` and ``sun`` flags on ``visitor_id``, defaulting to false."""
    restored = lookup_join(
        visitors, get_stored_flags(saved_state), ["visitor_id"], "left"
    )
    return restored.fillna(False, ["dark", "sun"])


def apply_toggles(flag: str, toggle_count: Column | str) -> Column:
    """Return the value of ``flag`` after ``toggle_count`` toggles."""
    return col(flag) != (pmod(toggle_count, lit(2)) == 1)


def compute_toggled_flags(log: DataFrame, saved_state: DataFrame) -> DataFrame:
    """Return the final flags of each visitor who toggled. Toggles commute, so a count is enough."""
    toggle_count = count_distinct("event_id").alias("toggles")
    counts = filter_theme_toggles(log).groupBy("visitor_id").agg(toggle_count)
    flags = (apply_toggles(flag, "toggles").alias(flag) for flag in ("dark", "sun"))
    return state_restore(counts, saved_state).select("visitor_id", *flags)


def flags_to_store_rows(flags: DataFrame) -> DataFrame:
    """Unpivot each row of flags into two key-value rows for the store."""
    settings = create_map(lit(THEME_KEY), "theme", lit(ICON_KEY), "icon")
    return state_labels(flags).select(
        "visitor_id", explode(settings).alias("key", "value")
    )


def get_latest_writes(writes: DataFrame, order_by: Sequence[str] = ()) -> DataFrame:
    """Return each visitor's latest flags. Without ``order_by``, expects one write per visitor."""
    if not order_by:
        return writes
    latest = max_by(struct("dark", "sun"), struct(*order_by)).alias("last")
    return writes.groupBy("visitor_id").agg(latest).select("visitor_id", "last.*")


def state_snapshot(
    saved_state: DataFrame, writes: DataFrame, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the full store after upserting the result of :func:`get_latest_writes`.

    All other rows are preserved, even if invalid.
    """
    updates = flags_to_store_rows(
        get_latest_writes(writes, order_by)
    ).withColumnRenamed("value", "new_value")
    merged = saved_state.join(updates, ["visitor_id", "key"], "full")
    return merged.select(
        "visitor_id", "key", coalesce("new_value", "value").alias("value")
    )
