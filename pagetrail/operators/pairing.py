"""Positional joins, used to pair a page's n-th trigger with its n-th dialog."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, first, lit, struct, when

from pagetrail.functions.columns import any_of, explode_structs
from pagetrail.functions.elements import has_class
from pagetrail.page import DIALOG_FAMILIES
from pagetrail.plans.folds import ordinal
from pagetrail.plans.timeline import Timeline


def positional_pair(
    left: DataFrame, right: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Pair each group's n-th ``left`` row with its n-th ``right`` row, sorted by ``order_by``.

    Returns one row per left row: ``keys``, a zero-based ``position``, and each side's non-key
    columns as the structs ``left`` and ``right``. Unmatched left rows have a null ``right``;
    unmatched right rows are dropped. Both sides are numbered and paired in one shuffle.
    """

    def tag_side(df: DataFrame, side: str) -> DataFrame:
        value_cols = [column for column in df.columns if column not in keys]
        return df.select(
            *keys, *order_by, lit(side).alias("side"), struct(*value_cols).alias(side)
        )

    combined = tag_side(left, "left").unionByName(
        tag_side(right, "right"), allowMissingColumns=True
    )
    return (
        Timeline.of(combined, keys, order_by)
        .scan("side", position=ordinal())
        .rows.groupBy(*keys, "position")
        .agg(first("left", True).alias("left"), first("right", True).alias("right"))
        .where(col("left").isNotNull())
    )


def find_dialog_elements(elements: DataFrame, *columns: str) -> DataFrame:
    """Return one row per element and matching dialog ``family`` and ``role`` (trigger or dialog).

    Each row retains the element's ``page_id``, ``elem_ord`` and ``columns``.
    """

    def tag_role(family: str, role: str, class_name: str) -> Column:
        family_role = struct(lit(family).alias("family"), lit(role).alias("role"))
        return when(has_class(class_name), family_role)

    triggers = [tag_role(f.name, "trigger", f.trigger_class) for f in DIALOG_FAMILIES]
    dialogs = [tag_role(f.name, "dialog", f.dialog_class) for f in DIALOG_FAMILIES]
    classes = [
        name for f in DIALOG_FAMILIES for name in (f.trigger_class, f.dialog_class)
    ]
    return (
        elements.where(any_of(map(has_class, classes)))
        .select("page_id", "elem_ord", *columns, explode_structs(*triggers, *dialogs))
        .where(col("role").isNotNull())
    )


def pair_triggers_with_dialogs(dialog_elements: DataFrame) -> DataFrame:
    """Return ``page_id, family, position, trigger_ord, dialog_ord`` for each trigger."""
    triggers, dialogs = (
        dialog_elements.where(col("role") == role) for role in ("trigger", "dialog")
    )
    return positional_pair(
        triggers, dialogs, ["page_id", "family"], ["elem_ord"]
    ).select(
        "page_id",
        "family",
        "position",
        col("left.elem_ord").alias("trigger_ord"),
        col("right.elem_ord").alias("dialog_ord"),
    )
