"""Jobs that apply entrance animation rules to the captured pages.

Per-element arrays hold at most one entry per rule or path, so they do not grow with page data.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    count_if,
    explode,
    greatest,
    isnotnull,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    when,
)

from pagetrail.functions.columns import comma_joined, select_result_columns
from pagetrail.functions.elements import has_tag
from pagetrail.operators import rules
from pagetrail.operators.ancestry import add_nearest_ancestors
from pagetrail.operators.edges import interval_edges
from pagetrail.operators.intervals import build_section_spans
from pagetrail.operators.log import scrolls_of
from pagetrail.operators.selectors import in_document_order
from pagetrail.plans.folds import running_count
from pagetrail.plans.joins import lookup_join
from pagetrail.plans.timeline import Timeline
from pagetrail.sources.schemas import EVENT_ORDER, VISIT_KEYS
from pagetrail.sources.scratch import materialize
from pagetrail.sources.tables import read_table


def rule_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per element and matching rule, with defaults applied to the rule's options."""
    options = ("delay_ms", "interval_ms", "duration_ms", "origin", "distance", "resets")
    return select_result_columns(
        _assign_reveal_rules(spark, data_dir).rows,
        "page_id",
        "elem_ord",
        "rule_id",
        *options,
    )


def stagger_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute animation start and end times, staggering each rule's elements in document order."""
    schedule = rules.stagger_schedule(_assign_reveal_rules(spark, data_dir))
    end_ms = (col("start_ms") + col("duration_ms")).alias("end_ms")
    return select_result_columns(
        schedule, "page_id", "elem_ord", "rule_id", "start_ms", end_ms
    )


def selector_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the elements and pages matched by each selector path.

    ``sole_count`` counts the elements that no other path in the rule matches, so 0 indicates an
    unused or redundant path.
    """
    reveal_rules = read_table(spark, data_dir, "reveal_rules")
    coverage = (
        rules.match_rule_paths(
            read_table(spark, data_dir, "page_elements"), reveal_rules
        )
        .rows.groupBy("page_id", "elem_ord", "rule_id")
        .agg(collect_list("path_no").alias("paths"))
        .withColumn("path_no", explode("paths"))
        .groupBy("rule_id", "path_no")
        .agg(
            F.count("*").alias("element_count"),
            count_distinct("page_id").alias("page_count"),
            count_if(size("paths") == 1).alias("sole_count"),
        )
    )
    all_paths = rules.explode_rule_paths(reveal_rules).join(
        coverage, ["rule_id", "path_no"], "left"
    )
    return select_result_columns(all_paths, *coverage.columns).fillna(0)


def reveal_rule_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find elements matched by multiple rules, with their delay range and distinct origin count."""
    rules_per_element = (
        _assign_reveal_rules(spark, data_dir)
        .rows.groupBy("page_id", "elem_ord")
        .agg(
            sort_array(collect_list("rule_id")).alias("rule_ids"),
            F.min("delay_ms").alias("min_delay_ms"),
            F.max("delay_ms").alias("max_delay_ms"),
            size(collect_set("origin")).alias("origins"),
        )
    )
    conflicts = rules_per_element.where(size("rule_ids") > 1)
    return select_result_columns(
        conflicts.withColumn("rule_ids", comma_joined(col("rule_ids"))), "*"
    )


def reveal_finish_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end time and rule of each page's last animation, to find overlong animations.

    Element counts are sufficient, because a rule finishes with its last element, or with its first
    if the interval is negative.
    """
    stagger_ms = greatest(lit(0), (col("count") - 1) * col("interval_ms"))
    finish_ms = col("delay_ms") + stagger_ms + col("duration_ms")
    finish_times = (
        _assign_reveal_rules(spark, data_dir)
        .rows.groupBy("page_id", "rule_id", "delay_ms", "interval_ms", "duration_ms")
        .count()
        .groupBy("page_id")
        .agg(
            F.sum("count").alias("animations"),
            F.max(finish_ms).alias("finish_ms"),
            min_by("rule_id", struct(-finish_ms, "rule_id")).alias("last_rule_id"),
        )
    )
    pages = read_table(spark, data_dir, "page_elements").select("page_id").distinct()
    return pages.join(finish_times, "page_id", "left").fillna(0, ["animations"])


def reveal_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays, replays and unplayed animations per page and rule.

    An animation plays whenever a visit scrolls into the innermost section containing its element,
    or only the first time if its rule does not reset. Animations outside all sections are excluded.
    Animations and entries are pre-aggregated per section and multiplied to avoid join fan-out.
    """
    section_keys = ["page_id", "section_ord"]
    animations = (
        _assign_reveal_rules(spark, data_dir)
        .rows.join(_enclosing_sections(spark, data_dir), ["page_id", "elem_ord"])
        .groupBy(*section_keys, "rule_id", "resets")
        .count()
    )
    count, visits = col("count"), col("visits")
    plays = when(col("resets"), col("entries")).otherwise(visits)
    return (
        animations.join(_section_entries(spark, data_dir), section_keys, "left")
        .fillna(0, ["entries", "visits"])
        .groupBy("page_id", "rule_id")
        .agg(
            F.sum(count).alias("animations"),
            F.sum(count * plays).alias("plays"),
            F.sum(count * (plays - visits)).alias("replays"),
            F.sum(when(visits == 0, count).otherwise(0)).alias("unplayed"),
        )
    )


def _assign_reveal_rules(spark: SparkSession, data_dir: str) -> Timeline:
    elements = read_table(spark, data_dir, "page_elements")
    return rules.rule_assign(elements, read_table(spark, data_dir, "reveal_rules"))


def _enclosing_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``page_id, elem_ord, section_ord`` for each section and each element inside one."""
    elements = read_table(spark, data_dir, "page_elements").drop("classes", "attrs")
    is_section = has_tag("section")
    section_ord = running_count(is_section).then(
        lambda count: when(is_section, count - 1)
    )
    with_sections = add_nearest_ancestors(
        in_document_order(elements).scan(own=section_ord), outer=col("own")
    ).rows
    innermost = coalesce("own", "outer").alias("section_ord")
    return with_sections.select("page_id", "elem_ord", innermost).dropna()


def _section_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``page_id, section_ord, entries, visits``, tracking state per visit and page."""
    layouts = read_table(spark, data_dir, "layouts").where(isnotnull("page_id"))
    scrolls = scrolls_of(read_table(spark, data_dir, "interactions"))
    page_views = lookup_join(scrolls, layouts, ["layout_id"]).select(
        "visitor_id",
        struct("visit_id", "page_id").alias("visit_id"),
        *EVENT_ORDER,
        "layout_id",
        "scroll_y",
    )
    spans = build_section_spans(read_table(spark, data_dir, "sections"))
    return (
        interval_edges(materialize(page_views), spans, initial=lit(False))
        .where(col("edge") == "enter")
        .groupBy(col("visit_id.page_id").alias("page_id"), "section_ord")
        .agg(F.count("*").alias("entries"), count_distinct(*VISIT_KEYS).alias("visits"))
    )
