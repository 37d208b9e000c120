"""Jobs that parse raw HTML and simulate the page script's initialisation on load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, explode

from pagetrail.functions.columns import select_result_columns
from pagetrail.functions.elements import attribute, has_class, has_tag
from pagetrail.operators.links import resolve_section_links
from pagetrail.operators.pairing import find_dialog_elements, pair_triggers_with_dialogs
from pagetrail.operators.rules import rule_assign, stagger_schedule
from pagetrail.operators.selectors import element_select, in_document_order
from pagetrail.plans.folds import ordinal, running_count
from pagetrail.sources import markup
from pagetrail.sources.runs import Run
from pagetrail.sources.scratch import materialize
from pagetrail.sources.tables import read_table


def element_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse each fetched page into elements in document order, with their nesting and classes.

    Writes the elements, including attributes, to ``page_elements.parquet`` for the jobs that read
    captured pages. Malformed markup is repaired rather than rejected.
    """
    run = Run(spark, data_dir, out_dir)
    elements = run.write(
        "page_elements.parquet", markup.element_scan(run.read("site_pages"))
    )
    classes = array_join("classes", " ").alias("classes")
    return select_result_columns(
        elements, "page_id", "elem_ord", "end_ord", "tag", classes
    )


def element_attribute_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per element attribute in the fetched pages, for id, link and asset lookups."""
    elements = markup.element_scan(read_table(spark, data_dir, "site_pages"))
    attributes = explode("attrs").alias("attr_name", "attr_value")
    return select_result_columns(elements, "page_id", "elem_ord", attributes)


def markup_repair_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unclosed elements, unmatched end tags and maximum nesting depth per fetched page."""
    return markup.count_nesting_repairs(read_table(spark, data_dir, "site_pages"))


def page_load_reveal_plan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute animation timing and options per element and matching rule in the fetched pages.

    Writes the result to ``reveal_plan``.
    """
    run = Run(spark, data_dir, out_dir)
    elements = markup.element_scan(run.read("site_pages"))
    schedule = stagger_schedule(
        rule_assign(elements, run.read("reveal_rules"), read_once=True)
    )
    options = ("start_ms", "duration_ms", "origin", "distance", "resets")
    return run.write(
        "reveal_plan",
        select_result_columns(schedule, "page_id", "elem_ord", "rule_id", *options),
    )


def page_load_dialog_wiring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Map each trigger in the fetched pages to the dialog it opens, or null if unmatched.

    The script pairs them by position only. Writes the result to ``dialog_wiring``.
    """
    run = Run(spark, data_dir, out_dir)
    elements = markup.element_scan(run.read("site_pages"))
    pairs = pair_triggers_with_dialogs(materialize(find_dialog_elements(elements)))
    return run.write("dialog_wiring", select_result_columns(pairs, *pairs.columns))


def page_load_menu_wiring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Map each section in the fetched pages to the menu link it highlights, or its lookup error.

    The scroll handler aborts at a page's first section that is not ``ok``, so only sections up to
    and including it are ``reached``. Writes the result to ``menu_wiring``.
    """
    run = Run(spark, data_dir, out_dir)
    is_section = has_tag("section")
    is_link = has_tag("a")
    is_menu = has_class("nav-items")
    elements = materialize(
        markup.element_scan(run.read("site_pages"))
        .where(is_section | is_link | is_menu)
        .withColumns({"section_id": attribute("id"), "href": attribute("href")})
        .drop("attrs")
    )
    pages = in_document_order(elements)
    links = (
        pages.over(element_select(elements, [is_menu, is_link]))
        .scan(link_ord=ordinal())
        .rows
    )
    sections = elements.where(is_section).select("page_id", "elem_ord", "section_id")
    menu_links = materialize(links.select("page_id", "link_ord", "href"))

    prior_error_count = running_count(col("status") != "ok").before()
    section_links = pages.over(
        resolve_section_links(sections, menu_links, ["page_id"])
    ).scan(
        section_ord=ordinal(), reached=prior_error_count.then(lambda count: count == 0)
    )
    columns = (
        "page_id",
        "section_ord",
        "section_id",
        "status",
        "link_ord",
        "href",
        "reached",
    )
    return run.write("menu_wiring", select_result_columns(section_links.rows, *columns))


def crawl_menu_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract links in ``nav`` elements of arbitrary crawled pages, numbered in document order."""
    elements = markup.element_scan(read_table(spark, data_dir, "pages"))
    candidates = materialize(
        elements.where(col("tag").isin("nav", "a")).select(
            "page_id", "elem_ord", "end_ord", "tag", attribute("href").alias("href")
        )
    )
    links = element_select(candidates, [has_tag("nav"), has_tag("a")])
    numbered_links = in_document_order(candidates).over(links).scan(link_ord=ordinal())
    return select_result_columns(
        numbered_links.rows, "page_id", "link_ord", "elem_ord", "href"
    )
