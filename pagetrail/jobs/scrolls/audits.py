"""Audits that find layouts with incorrect menu highlighting and measure the affected traffic."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
)

from pagetrail.functions.columns import select_result_columns, explode_structs
from pagetrail.operators.intervals import (
    interval_match,
    build_section_spans,
    with_scroll_counts,
)
from pagetrail.operators.links import find_link_owners, materialize_linked_spans
from pagetrail.operators.log import scrolls_of
from pagetrail.plans.folds import next_non_null, running_sum
from pagetrail.plans.joins import lookup_join
from pagetrail.plans.timeline import Timeline
from pagetrail.sources.schemas import SECTION_KEYS
from pagetrail.sources.scratch import materialize
from pagetrail.sources.tables import read_table


def layout_geometry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ``gap`` and ``overlap`` between sections and count the scrolls within it.

    A sweep line counts the sections covering each position in the layout. An interval ends where
    that count changes between zero, one and more than one.
    """
    spans = build_section_spans(read_table(spark, data_dir, "sections"))
    scrolls = scrolls_of(read_table(spark, data_dir, "interactions"))

    def build_boundary(position_col: str, delta: int) -> Column:
        return struct(col(position_col).alias("lo"), lit(delta).alias("change"))

    def classify_coverage(section_count: Column) -> Column:
        return (
            when(section_count == 0, "gap")
            .when(section_count == 1, "single")
            .otherwise("overlap")
        )

    boundaries = spans.where(col("hi") > col("lo")).select(
        "layout_id", explode_structs(build_boundary("lo", 1), build_boundary("hi", -1))
    )
    net_change = F.sum("change").alias("change")
    gaps_and_overlaps = (
        Timeline.of(boundaries, ["layout_id"], ["lo"])
        .transform(lambda df: df.groupBy("layout_id", "lo").agg(net_change))
        .scan(covering=running_sum("change"))
        .with_columns(kind=classify_coverage(col("covering")))
        .where(col("kind") != classify_coverage(col("covering") - col("change")))
        .scan(hi=next_non_null("lo"))
        .rows.where((col("kind") != "single") & col("hi").isNotNull())
        .select("layout_id", "lo", "hi", "kind")
    )
    interval_counts = with_scroll_counts(materialize(gaps_and_overlaps), scrolls)
    return interval_counts.withColumnsRenamed({"lo": "from_y", "hi": "to_y"})


def highlight_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scrolls with an incorrect highlight for sections that share a link with a later one.

    The later section owns the highlight. ``unlit_scrolls`` counts scrolls in this section but not
    the owner, and ``lit_elsewhere`` counts those in the owner but not this section.
    """
    scrolls = scrolls_of(read_table(spark, data_dir, "interactions"))
    linked_spans = _load_linked_spans(spark, data_dir)
    owners = (
        find_link_owners(linked_spans)
        .drop("href")
        .withColumnsRenamed({"lo": "lit_lo", "hi": "lit_hi"})
    )

    def build_interval(name: str, lo: Column, hi: Column) -> Column:
        return struct(lit(name).alias("part"), lo.alias("lo"), hi.alias("hi"))

    def sum_scrolls(name: str) -> Column:
        return F.sum(when(col("part") == name, col("scrolls")))

    group_keys = (*SECTION_KEYS, "link_ord", "owner_ord")
    intervals = (
        lookup_join(linked_spans, owners, ["layout_id", "link_ord"])
        .where(col("section_ord") != col("owner_ord"))
        .select(
            *group_keys,
            explode_structs(
                build_interval("section", col("lo"), col("hi")),
                build_interval("owner", col("lit_lo"), col("lit_hi")),
                build_interval("both", greatest("lo", "lit_lo"), least("hi", "lit_hi")),
            ),
        )
    )
    mismatch_counts = (
        with_scroll_counts(intervals, scrolls)
        .groupBy(*group_keys)
        .agg(
            (sum_scrolls("section") - sum_scrolls("both")).alias("unlit_scrolls"),
            (sum_scrolls("owner") - sum_scrolls("both")).alias("lit_elsewhere"),
        )
    )
    return select_result_columns(
        mismatch_counts, *group_keys, "unlit_scrolls", "lit_elsewhere"
    )


def scroll_handler_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find layouts whose scroll handler throws on an unlinked section and skips all later ones.

    ``lost_scrolls`` counts the layout's scrolls that fall in the failing section or a skipped one.
    """
    scrolls = scrolls_of(read_table(spark, data_dir, "interactions"))
    linked_spans = _load_linked_spans(spark, data_dir)
    first_failures = (
        linked_spans.where(col("link_ord").isNull())
        .groupBy("layout_id")
        .agg(F.min("section_ord").alias("failing_ord"))
    )
    unhandled_spans = lookup_join(linked_spans, first_failures, ["layout_id"]).where(
        "section_ord >= failing_ord"
    )
    layouts = unhandled_spans.groupBy("layout_id", "failing_ord").agg(
        min_by("section_id", "section_ord").alias("section_id"),
        (count("*") - 1).alias("skipped_sections"),
    )
    affected_scrolls = lookup_join(scrolls, first_failures, ["layout_id"], "left_semi")
    scroll_counts = (
        interval_match(affected_scrolls, unhandled_spans, how="left")
        .select("layout_id", "event_id", col("section_ord").isNotNull().alias("lost"))
        .distinct()
        .groupBy("layout_id")
        .agg(count("*").alias("scrolls"), count_if("lost").alias("lost_scrolls"))
    )
    affected_layouts = layouts.join(scroll_counts, "layout_id", "left").fillna(
        0, ["scrolls", "lost_scrolls"]
    )
    return select_result_columns(
        affected_layouts, *layouts.columns, "scrolls", "lost_scrolls"
    )


def _load_linked_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    spans = build_section_spans(read_table(spark, data_dir, "sections"))
    return materialize_linked_spans(spans, read_table(spark, data_dir, "links"))
