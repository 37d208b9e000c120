"""Per-row flags and labels: scroll thresholds, width breakpoints and stored theme strings."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from pagetrail.functions.columns import null_to_false, nan_to_null
from pagetrail.page import (
    DARK,
    LIGHT,
    MEDIUM_WIDTH,
    MOON,
    NARROW_WIDTH,
    SCROLL_THRESHOLDS,
    SUN,
)

BREAKPOINTS = {f"max_{width}": width for width in (NARROW_WIDTH, MEDIUM_WIDTH)}
THEME_LABELS = {"theme": ("dark", DARK, LIGHT), "icon": ("sun", SUN, MOON)}


def threshold_flags(
    df: DataFrame,
    column: str = "scroll_y",
    thresholds: Mapping[str, float] = SCROLL_THRESHOLDS,
) -> DataFrame:
    """Add a ``column > threshold`` flag for each threshold. Null and NaN yield false."""
    value = nan_to_null(column)
    return df.withColumns(
        {name: null_to_false(value > limit) for name, limit in thresholds.items()}
    )


def breakpoint_flags(
    df: DataFrame, column: str = "viewport_w", limits: Mapping[str, int] = BREAKPOINTS
) -> DataFrame:
    """Add a ``column <= limit`` flag for each limit. Null yields false."""
    return df.withColumns(
        {name: null_to_false(col(column) <= limit) for name, limit in limits.items()}
    )


def width_band(column: str) -> Column:
    """Bucket a width into ``narrow``, ``medium`` or ``wide`` by breakpoint, preserving nulls."""
    width = col(column)
    return (
        when(width <= NARROW_WIDTH, "narrow")
        .when(width <= MEDIUM_WIDTH, "medium")
        .when(width.isNotNull(), "wide")
    )


def state_labels(
    df: DataFrame, labels: Mapping[str, tuple[str, str, str]] = THEME_LABELS
) -> DataFrame:
    """Add columns that map boolean flags to the strings the browser stores.

    ``labels`` maps each new column to ``(flag column, label if true, label otherwise)``.
    """
    return df.withColumns(
        {
            name: when(col(flag), on).otherwise(off)
            for name, (flag, on, off) in labels.items()
        }
    )
