"""Derives each visit's section enter and leave events from its scrolls.

The page checks every section of the layout on every scroll. Doing the same here would multiply the
log by the number of sections, so scrolls are grouped into *runs*: consecutive scrolls of a visit on
one layout. Within a run, only the sections at the previous and current position can change, and a
range join finds them. Other sections are checked at most once per run, at its boundaries. Sections
after a layout's first few are checked only by runs that start or end inside them and, after each
such run, by the next run whose layout contains them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from pagetrail.functions.columns import null_to_false, explode_structs
from pagetrail.operators.intervals import covers, interval_match
from pagetrail.operators.log import build_visit_timeline
from pagetrail.page import HOME_SECTION
from pagetrail.plans.blocks import BLOCK_KEYS, enclosing_blocks, tiling_blocks
from pagetrail.plans.folds import (
    next_non_null,
    last_non_null,
    ordinal,
    previous_non_null,
)
from pagetrail.plans.joins import hint_build_side, lookup_join
from pagetrail.plans.timeline import Timeline
from pagetrail.sources.schemas import EVENT_ORDER, SECTION_KEYS, VISIT_KEYS
from pagetrail.sources.scratch import materialize

EDGE_COLUMNS = ("event_id", "section_ord", *VISIT_KEYS, "section_id", "edge")

# Number of leading sections that every run checks. Typical layouts have no more than this.
_MAX_ALWAYS_CHECKED = 16


def interval_edges(
    scrolls: DataFrame,
    spans: DataFrame,
    initial: Column | None = None,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Return an ``enter`` or ``leave`` row whenever a scroll moves a visit into or out of a section.

    The previous state comes from the visit's last check of the same ``section_ord``, on any layout.
    If there is none, it is ``initial``: a condition on the section, by default true for the home
    section. To process a log incrementally, pass :func:`get_latest_scrolls` of the previously
    processed scrolls as ``earlier``.
    """
    if initial is None:
        initial = col("section_id") == HOME_SECTION
    scrolls = scrolls.withColumn("is_new", lit(True))
    if earlier is not None:
        scrolls = scrolls.unionByName(earlier, allowMissingColumns=True)
    runs = _build_scroll_runs(scrolls)
    spans = hint_build_side(spans, ["layout_id"])

    is_inside = covers("first_y")
    run_start_edges = (
        _build_run_boundary_checks(runs, spans, initial)
        .where(
            col("is_new")
            & (is_inside != coalesce("inside_before", null_to_false(initial)))
        )
        .withColumn("edge", when(is_inside, "enter").otherwise("leave"))
    )
    return run_start_edges.select(*EDGE_COLUMNS).unionByName(
        _find_edges_within_runs(runs.rows, spans)
    )


def get_latest_scrolls(scrolls: DataFrame) -> DataFrame:
    """Return the latest scroll per visit and layout. Only these can affect later edges."""
    latest = F.max(struct(*EVENT_ORDER, "scroll_y")).alias("last")
    with_layout = scrolls.where(col("layout_id").isNotNull())
    return (
        with_layout.groupBy(*VISIT_KEYS, "layout_id")
        .agg(latest)
        .select(*VISIT_KEYS, "layout_id", "last.*")
    )


def _build_scroll_runs(scrolls: DataFrame) -> Timeline:
    """Return the scrolls that have a layout, with their previous position and run boundary flags."""
    with_layout = scrolls.where(col("layout_id").isNotNull())
    layout = col("layout_id")
    return (
        build_visit_timeline(with_layout, "layout_id", "scroll_y", "is_new")
        .scan(
            came_from=previous_non_null(struct("layout_id", "scroll_y")),
            next_layout=next_non_null("layout_id"),
        )
        .with_columns(
            starts_run=~layout.eqNullSafe(col("came_from.layout_id")),
            ends_run=~layout.eqNullSafe(col("next_layout")),
        )
    )


def _find_edges_within_runs(scrolls: DataFrame, spans: DataFrame) -> DataFrame:
    def build_probe(edge: str, inside_col: str, outside_col: str) -> Column:
        return struct(
            lit(edge).alias("edge"),
            col(inside_col).alias("in_y"),
            col(outside_col).alias("out_y"),
        )

    current_y = "scroll_y"
    previous_y = "came_from.scroll_y"
    probes = scrolls.where(~col("starts_run")).select(
        "event_id",
        *VISIT_KEYS,
        "layout_id",
        explode_structs(
            build_probe("enter", current_y, previous_y),
            build_probe("leave", previous_y, current_y),
        ),
    )
    return (
        interval_match(probes, spans, "in_y")
        .where(~covers("out_y"))
        .select(*EDGE_COLUMNS)
    )


def _build_run_boundary_checks(
    runs: Timeline, spans: DataFrame, initial: Column
) -> DataFrame:
    """Return one row per run and checked section, with the id and time of the run's first scroll.

    ``inside_before`` is the state of that ``section_ord`` after the visit's earlier runs, or null
    if none of them checked it.
    """
    is_always_checked = col("section_ord").between(0, _MAX_ALWAYS_CHECKED - 1)
    has_long_layouts = not spans.where(~is_always_checked).isEmpty()

    def build_checks(run_ends: DataFrame) -> DataFrame:
        run_summaries = run_ends.select(
            *VISIT_KEYS, "layout_id", "first.*", col("scroll_y").alias("last_y")
        )
        if not has_long_layouts:
            return lookup_join(run_summaries, spans, ["layout_id"])
        run_summaries = materialize(run_summaries)
        return lookup_join(
            run_summaries, spans.where(is_always_checked), ["layout_id"]
        ).unionByName(
            _select_relevant_checks(
                run_summaries, spans.where(~is_always_checked), initial
            )
        )

    first_scroll = struct(*EVENT_ORDER, "is_new", col("scroll_y").alias("first_y"))
    return (
        runs.where(col("starts_run") | col("ends_run"))
        .scan(first=last_non_null(when(col("starts_run"), first_scroll)))
        .where(col("ends_run"))
        .transform(build_checks)
        .scan("section_ord", inside_before=previous_non_null(covers("last_y")))
        .rows
    )


def _select_relevant_checks(
    runs: DataFrame, spans: DataFrame, initial: Column
) -> DataFrame:
    """Select each check where a visit is inside a section, plus the next check of that ordinal.

    The first check is also included if the visit may start inside that ordinal. In all other
    checks the visit was and remains outside the section, so they produce no edge.
    """
    endpoints = runs.withColumn(
        "y", explode(array_distinct(array("first_y", "last_y")))
    )
    matches = materialize(
        interval_match(endpoints, spans, "y").select(
            *VISIT_KEYS, *EVENT_ORDER, "section_ord"
        )
    )
    visit_layouts = runs.select(*VISIT_KEYS, "layout_id").distinct()
    # These rows have no timestamp, so they sort before all runs.
    initial_states = lookup_join(
        visit_layouts, spans.where(initial), ["layout_id"]
    ).select(*VISIT_KEYS, "section_ord")
    next_checks = _find_next_checks(
        matches.unionByName(initial_states.distinct(), allowMissingColumns=True),
        runs,
        spans,
    )
    checks = next_checks.union(matches.select(*next_checks.columns)).distinct()
    return lookup_join(
        lookup_join(runs, checks, [*VISIT_KEYS, "event_id"]), spans, SECTION_KEYS
    )


def _find_next_checks(
    events: DataFrame, runs: DataFrame, spans: DataFrame
) -> DataFrame:
    """For each event, find the visit's next run on a layout containing the event's ``section_ord``.

    Runs are indexed by the few blocks that cover their layout's ordinals, not by every ordinal.
    """
    blocks = materialize(_build_ordinal_blocks(spans))
    levels = lit(blocks.agg(collect_set("level")).first()[0])
    run_index = lookup_join(
        runs.select(*VISIT_KEYS, *EVENT_ORDER, "layout_id"), blocks, ["layout_id"]
    )
    probes = events.select("*", enclosing_blocks(col("section_ord"), levels))
    combined = materialize(
        probes.unionByName(run_index.drop("layout_id"), allowMissingColumns=True)
    )

    # Run rows have a null ordinal, so each run sorts before its own probe rows.
    is_run = isnull("section_ord")
    return (
        Timeline.of(combined, [*VISIT_KEYS, *BLOCK_KEYS], [*EVENT_ORDER, "section_ord"])
        .scan(run=next_non_null(when(is_run, struct(*EVENT_ORDER))))
        .rows.where(~is_run & isnotnull("run"))
        .groupBy(*VISIT_KEYS, "event_id", "section_ord")
        .agg(F.min("run").alias("run"))
        .select(*VISIT_KEYS, "run.event_id", "section_ord")
    )


def _build_ordinal_blocks(spans: DataFrame) -> DataFrame:
    """Return ``layout_id, level, block`` for the blocks that tile each contiguous ordinal range."""
    ordered_sections = Timeline.of(
        spans.select(*SECTION_KEYS), ["layout_id"], ["section_ord"]
    )
    return (
        ordered_sections.scan(place=ordinal())
        .rows.groupBy("layout_id", col("section_ord") - col("place"))
        .agg(F.min("section_ord").alias("first"), F.max("section_ord").alias("last"))
        .select("layout_id", tiling_blocks(col("first"), col("last")))
    )
