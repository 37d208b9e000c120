"""Jobs that select, pair and resolve the ancestry of captured page elements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from pagetrail.functions.columns import select_result_columns
from pagetrail.functions.elements import (
    attribute,
    attribute_contains,
    has_class,
    has_tag,
)
from pagetrail.operators.ancestry import add_nearest_ancestors
from pagetrail.operators.pairing import find_dialog_elements, pair_triggers_with_dialogs
from pagetrail.operators.selectors import in_document_order, match_selectors
from pagetrail.page import REQUIRED_CONTROLS
from pagetrail.plans.folds import ordinal
from pagetrail.sources.tables import read_table


def element_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the elements matching the section, menu link, about link and item selectors."""
    is_menu = has_class("nav-items")
    selectors = {
        "sections": [[has_tag("section")]],
        "menu_links": [[is_menu, has_tag("a")]],
        "about_links": [[is_menu, has_tag("a") & attribute_contains("href", "about")]],
        "items": [
            [has_tag("section"), has_class("facts"), has_tag("li")],
            [has_tag("ul"), has_tag("li")],
            [has_class("img-card")],
        ],
    }
    matched = match_selectors(read_table(spark, data_dir, "page_elements"), selectors)
    return select_result_columns(matched, "selector", "page_id", "elem_ord", "tag")


def element_select_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first matching element and the match count per page and control selector.

    The page script binds only the first match, so ``matches`` other than 1 means the control is
    missing or has duplicates that are ignored.
    """
    selectors = {"header": has_tag("header")}
    selectors |= {
        f".{name}": has_class(name) for name in (*REQUIRED_CONTROLS, "navigation")
    }
    match_aggs = [
        struct(
            lit(selector).alias("selector"),
            F.min(when(condition, col("elem_ord"))).alias("elem_ord"),
            count_if(condition).alias("matches"),
        )
        for selector, condition in selectors.items()
    ]
    elements = read_table(spark, data_dir, "page_elements")
    pages = elements.groupBy("page_id").agg(array(*match_aggs).alias("findings"))
    return select_result_columns(pages, "page_id", inline("findings"))


def positional_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each trigger with the dialog it opens, using the position recorded in click events."""
    pairs = pair_triggers_with_dialogs(
        find_dialog_elements(read_table(spark, data_dir, "page_elements"))
    )
    return select_result_columns(pairs, *pairs.columns)


def element_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each element's parent, depth, sibling index and nearest enclosing section."""
    elements = read_table(spark, data_dir, "page_elements")
    section = when(has_tag("section"), struct("elem_ord", attribute("id").alias("id")))
    pages = in_document_order(
        elements.select("page_id", "elem_ord", "end_ord", section.alias("section"))
    )
    with_ancestors = add_nearest_ancestors(
        pages, parent=col("elem_ord"), section=col("section")
    )
    return select_result_columns(
        with_ancestors.scan("parent", child_no=ordinal()).rows,
        "page_id",
        "elem_ord",
        col("parent").alias("parent_ord"),
        col("parent_level").alias("depth"),
        "child_no",
        col("section.elem_ord").alias("section_elem_ord"),
        col("section.id").alias("section_id"),
    )
