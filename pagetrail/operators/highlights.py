"""Reconstruct the menu highlights that were displayed to visitors.

The scroll handler stops at the first section without a link. Links that it never reaches retain
their previous state, even if it was set under another layout. Within a *run* (a visit's consecutive
scrolls on one layout) these stale links cannot change, so they are computed once per run. The
remaining links come from a range join, which avoids joining each scroll to every link in its layout.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from pagetrail.functions.columns import comma_joined, null_to_false
from pagetrail.operators.intervals import covers, interval_match
from pagetrail.operators.links import find_link_owners, materialize_linked_spans
from pagetrail.operators.log import build_visit_timeline
from pagetrail.page import HOME_SECTION
from pagetrail.plans.folds import next_non_null, last_non_null, previous_non_null
from pagetrail.plans.joins import lookup_join
from pagetrail.plans.timeline import Timeline
from pagetrail.sources.schemas import VISIT_KEYS
from pagetrail.sources.scratch import materialize


def replay_highlights(
    scrolls: DataFrame, spans: DataFrame, links: DataFrame
) -> DataFrame:
    """Return ``event_id, stopped_at, lit_links, differs`` per scroll whose layout has sections.

    ``differs`` is true if a handler that skips unlinked sections would highlight different links.
    Both handlers are replayed together, distinguished by the ``stops`` column.
    """
    linked_spans = materialize_linked_spans(spans, links)
    first_unlinked_ord = F.min(when(isnull("link_ord"), col("section_ord")))
    layouts = linked_spans.groupBy("layout_id").agg(
        first_unlinked_ord.alias("stopped_at")
    )
    is_after_stop = null_to_false(col("section_ord") > col("stopped_at"))
    stopping_owners = find_link_owners(
        lookup_join(linked_spans, layouts, ["layout_id"]).where(~is_after_stop)
    )
    owners = materialize(
        stopping_owners.withColumn("stops", lit(True))
        .union(find_link_owners(linked_spans).withColumn("stops", lit(False)))
        .select("layout_id", "link_ord", "stops", "lo", "hi")
    )

    runs = _build_scroll_runs(scrolls)
    written_links = (
        interval_match(
            lookup_join(runs.rows, layouts, ["layout_id"]), owners, how="left"
        )
        .groupBy("event_id", "run", "stopped_at")
        .agg(_highlighted_links().alias("written"))
    )
    stale_links = _find_stale_links(runs.where(col("ends_run")), owners, links)

    def highlights_for(handler: str) -> Column:
        link_arrays = array_compact(array(f"written.{handler}", f"stale.{handler}"))
        return sort_array(flatten(link_arrays))

    return lookup_join(written_links, stale_links, ["run"], "left").select(
        "event_id",
        "stopped_at",
        comma_joined(highlights_for("stopping")).alias("lit_links"),
        (highlights_for("stopping") != highlights_for("skipping")).alias("differs"),
    )


def _build_scroll_runs(scrolls: DataFrame) -> Timeline:
    """Group scrolls with a non-null layout into runs. ``run`` is the run's first event ID."""
    layout_id = col("layout_id")
    return (
        build_visit_timeline(
            scrolls.where(layout_id.isNotNull()), "layout_id", "scroll_y"
        )
        .scan(
            starts_run=previous_non_null(layout_id).then(
                lambda prev_id: ~layout_id.eqNullSafe(prev_id)
            ),
            ends_run=next_non_null(layout_id).then(
                lambda next_id: ~layout_id.eqNullSafe(next_id)
            ),
        )
        .scan(run=last_non_null(when(col("starts_run"), col("event_id"))))
        .transform(materialize)
    )


def _find_stale_links(
    run_ends: Timeline, owners: DataFrame, links: DataFrame
) -> DataFrame:
    """Return ``run, stale``: links highlighted at the start of a run and never written during it."""
    is_home_link = null_to_false(col("href").endswith(f"#{HOME_SECTION}")).alias(
        "starts_lit"
    )
    menu_links = links.select("layout_id", "link_ord", is_home_link)
    # A link can be stale only if it is highlighted initially or after one of the visit's runs.
    active_at_run_end = interval_match(run_ends.rows, owners).select(
        *VISIT_KEYS, "link_ord"
    )
    initially_active = lookup_join(
        run_ends.rows, menu_links.where("starts_lit"), ["layout_id"]
    )
    candidates = active_at_run_end.union(
        initially_active.select(*VISIT_KEYS, "link_ord")
    ).distinct()

    def compute_final_writes(df: DataFrame) -> DataFrame:
        run_links = lookup_join(
            lookup_join(df, candidates, VISIT_KEYS),
            menu_links,
            ["layout_id", "link_ord"],
        )
        per_handler = run_links.withColumn("stops", explode(lit([True, False])))
        with_owners = lookup_join(
            per_handler, owners, ["layout_id", "link_ord", "stops"], "left"
        )
        return with_owners.withColumn(
            "write", when(isnotnull("lo"), covers("scroll_y"))
        )

    return (
        run_ends.transform(compute_final_writes)
        .scan("link_ord", "stops", before=previous_non_null("write"))
        .rows.where(isnull("write") & coalesce("before", "starts_lit"))
        .groupBy("run")
        .agg(_highlighted_links().alias("stale"))
    )


def _highlighted_links() -> Column:
    """Collect a group's links per handler. Array size is bounded by the links in one output row."""
    stops = col("stops")
    link_ord = col("link_ord")
    return struct(
        collect_list(when(stops, link_ord)).alias("stopping"),
        collect_list(when(~stops, link_ord)).alias("skipping"),
    )
