"""Determines which clicks a page can handle, based on its libraries, controls and dialogs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    bool_or,
    col,
    concat_ws,
    count_if,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from pagetrail.functions.columns import all_of, any_of, null_to_false, explode_structs
from pagetrail.functions.elements import attribute, has_class, has_tag
from pagetrail.functions.events import is_action
from pagetrail.page import (
    ACTION_DEPENDENCIES,
    CAROUSEL_LIBRARY,
    DIALOG_FAMILIES,
    FEATURES,
    REVEAL_LIBRARY,
)
from pagetrail.plans.joins import lookup_join, salted_lookup_join


def mark_blocked(log: DataFrame, layouts: DataFrame, elements: DataFrame) -> DataFrame:
    """Add ``blocked``, which is true if the page lacks the handler or dialog the event requires.

    Also adds ``themeless``: the page has no theme button, so it never applies the stored theme.
    Both flags are false for pages that are unknown or were not captured.
    """

    def count_with_class(class_name: str) -> Column:
        return count_if(has_class(class_name))

    unhandled_actions = [
        when(~all_of(count_with_class(name) > 0 for name in required_classes), action)
        for action, required_classes in ACTION_DEPENDENCIES.items()
    ]
    dialog_counts = [
        least(
            count_with_class(family.trigger_class),
            count_with_class(family.dialog_class),
        ).alias(family.name)
        for family in DIALOG_FAMILIES
    ]
    page_handlers = elements.groupBy("page_id").agg(
        array_compact(array(*unhandled_actions)).alias("unhandled"), *dialog_counts
    )
    layout_handlers = lookup_join(
        layouts.select("layout_id", "page_id"), page_handlers, ["page_id"]
    )

    target = col("target")
    no_dialog = any_of(
        is_action(family.open_action)
        & ~null_to_false((target >= 0) & (target < col(family.name)))
        for family in DIALOG_FAMILIES
    )
    no_handler = array_contains("unhandled", col("action"))
    return salted_lookup_join(
        log, layout_handlers, ["layout_id"], by="event_id", how="left"
    ).select(
        *log.columns,
        (isnotnull("page_id") & (no_handler | no_dialog)).alias("blocked"),
        null_to_false(array_contains("unhandled", "theme_toggle")).alias("themeless"),
    )


def dependency_aggregates() -> dict[str, Column]:
    """Return a page-level aggregate per dependency: ``dependency, provider_ord, main_ord, status``.

    A library is ``late`` if it loads after ``main_ord``, the last script that is neither library.
    """

    def attribute_matches(name: str, pattern: str) -> Column:
        # Without additional flags, Java's case-insensitive matching applies only to ASCII letters.
        return null_to_false(attribute(name).rlike(f"(?is){pattern}"))

    is_script = has_tag("script") & attribute_matches("src", ".")
    is_style = (
        has_tag("link")
        & attribute_matches("rel", r"^stylesheet\z")
        & attribute_matches("href", ".")
    )
    scripts = {
        "carousel_script": is_script & attribute_matches("src", CAROUSEL_LIBRARY),
        "reveal_script": is_script & attribute_matches("src", REVEAL_LIBRARY),
    }
    styles = {
        "carousel_style": is_style & attribute_matches("href", CAROUSEL_LIBRARY),
        "page_style": is_style & ~attribute_matches("href", CAROUSEL_LIBRARY),
    }
    main_ord = F.max(when(is_script & ~any_of(scripts.values()), col("elem_ord")))

    def build_status(name: str, is_provider: Column) -> Column:
        provider_ord = F.min(when(is_provider, col("elem_ord")))
        is_late = lit(name in scripts) & (provider_ord > main_ord)
        status = (
            when(provider_ord.isNull(), "missing").when(is_late, "late").otherwise("ok")
        )
        ordinals = provider_ord.alias("provider_ord"), main_ord.alias("main_ord")
        return struct(lit(name).alias("dependency"), *ordinals, status.alias("status"))

    return {
        name: build_status(name, is_provider)
        for name, is_provider in (scripts | styles).items()
    }


def find_feature_blockers(elements: DataFrame) -> DataFrame:
    """Return ``page_id, feature, blockers``: unmet requirements of each feature and earlier ones."""
    requirements = [feature.need for feature in FEATURES if feature.need]
    dependencies = dependency_aggregates()

    def is_met(requirement: str) -> Column:
        if requirement in dependencies:
            return dependencies[requirement]["status"] == "ok"
        return bool_or(has_class(requirement))

    def build_blockers(index: int) -> Column:
        unmet = (when(~col(f.need), f.need) for f in FEATURES[: index + 1] if f.need)
        name = lit(FEATURES[index].name)
        return struct(name.alias("feature"), concat_ws(",", *unmet).alias("blockers"))

    pages = elements.groupBy("page_id").agg(
        *(is_met(requirement).alias(requirement) for requirement in requirements)
    )
    return pages.select(
        "page_id", explode_structs(*map(build_blockers, range(len(FEATURES))))
    )
