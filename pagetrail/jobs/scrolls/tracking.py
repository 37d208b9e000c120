"""Jobs that reconstruct the state computed by the page's scroll handlers for each scroll event."""

from pyspark.sql import DataFrame, SparkSession

from pagetrail.functions.columns import nan_to_null, select_result_columns
from pagetrail.operators import edges, flags, highlights, intervals, links
from pagetrail.operators.intervals import section_ord_or_sentinel, build_section_spans
from pagetrail.operators.log import deduplicate_events, scrolls_of
from pagetrail.sources.tables import read_table


def scroll_section_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each scroll event to its section and add the sticky-header and back-to-top flags.

    Overlapping sections produce one row each. An unmatched scroll gets ``section_ord`` -1.
    """
    scrolls = _load_distinct_scrolls(
        spark, data_dir, "visitor_id", "layout_id", "scroll_y"
    )
    spans = build_section_spans(read_table(spark, data_dir, "sections"))
    matched = intervals.interval_match(
        flags.threshold_flags(scrolls), spans, how="left"
    )
    return select_result_columns(
        matched,
        "event_id",
        section_ord_or_sentinel(),
        "visitor_id",
        nan_to_null("scroll_y").alias("scroll_y"),
        "section_id",
        "sticky",
        "show_top",
    )


def threshold_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sticky-header and back-to-top flags for each scroll event.

    Only reads the event log, so it also works for layouts that have no measurements.
    """
    return flags.threshold_flags(
        _load_distinct_scrolls(spark, data_dir, "scroll_y")
    ).drop("scroll_y")


def interval_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scroll's relative position within its section as ``progress``, in (0, 1]."""
    scrolls = _load_distinct_scrolls(spark, data_dir, "layout_id", "scroll_y")
    matched = intervals.interval_match(
        scrolls, build_section_spans(read_table(spark, data_dir, "sections"))
    )
    progress = (matched["scroll_y"] - matched["lo"]) / (matched["hi"] - matched["lo"])
    return select_result_columns(
        matched, "event_id", "layout_id", "section_ord", progress.alias("progress")
    )


def first_contains_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each section to the first menu link in its layout whose href contains the section id.

    As on the page, an earlier substring match takes precedence over a later exact match.
    """
    section_links = links.first_contains_match(
        read_table(spark, data_dir, "sections"), read_table(spark, data_dir, "links")
    )
    return select_result_columns(
        section_links, "layout_id", "section_ord", "section_id", "link_ord", "href"
    )


def scroll_active_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each menu link matched to a section is highlighted after each scroll."""
    link_states = links.active_links(
        _load_distinct_scrolls(spark, data_dir, "layout_id", "scroll_y"),
        build_section_spans(read_table(spark, data_dir, "sections")),
        read_table(spark, data_dir, "links"),
    )
    return select_result_columns(link_states, "event_id", "link_ord", "href", "active")


def scroll_highlight_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the page's handler to find the menu links actually highlighted after each scroll.

    The handler stops at the first section without a link (``stopped_at``), so later links keep
    their previous state. ``differs`` flags the scrolls where this changed the result.
    """
    replayed = highlights.replay_highlights(
        scrolls_of(read_table(spark, data_dir, "interactions")),
        build_section_spans(read_table(spark, data_dir, "sections")),
        read_table(spark, data_dir, "links"),
    )
    return select_result_columns(replayed, *replayed.columns)


def active_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each menu link matched to a section, count the scrolls that left it highlighted."""
    scrolls = scrolls_of(read_table(spark, data_dir, "interactions"))
    spans = build_section_spans(read_table(spark, data_dir, "sections"))
    owners = links.find_link_owners(
        links.materialize_linked_spans(spans, read_table(spark, data_dir, "links"))
    )
    scroll_counts = intervals.with_scroll_counts(owners, scrolls)
    return select_result_columns(
        scroll_counts, "layout_id", "link_ord", "href", "owner_ord", "scrolls"
    )


def interval_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an ``enter`` or ``leave`` event whenever a scroll moves into or out of a section.

    Each visit starts in the home section, so a first scroll outside it emits a ``leave`` event.
    """
    scrolls = scrolls_of(read_table(spark, data_dir, "interactions"))
    spans = build_section_spans(read_table(spark, data_dir, "sections"))
    return select_result_columns(
        edges.interval_edges(scrolls, spans), *edges.EDGE_COLUMNS
    )


def _load_distinct_scrolls(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return deduplicate_events(
        scrolls_of(read_table(spark, data_dir, "interactions")), *columns
    )
