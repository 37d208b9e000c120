"""Boundary tests for flags, intervals, links and edges, with hand-computed expected values."""

import pytest

from pagetrail.operators.edges import interval_edges
from pagetrail.operators.flags import breakpoint_flags, threshold_flags, width_band
from pagetrail.operators.intervals import (
    interval_match,
    build_section_spans,
    split_into_disjoint_intervals,
)
from pagetrail.operators.links import (
    active_links,
    first_contains_match,
    resolve_link_destinations,
)
from tests.building import make_event, make_df, make_scroll
from tests.comparing import collect_sorted_tuples

NAN = float("nan")
# Home is active for 50 < y <= 250, and about for 250 < y <= 350.
HOME_SECTION = (1, 0, "home", 100.0, 200.0)
ABOUT_SECTION = (1, 1, "about", 300.0, 100.0)


@pytest.fixture
def scrolls(spark):
    return lambda *positions: make_df(
        spark, "interactions", [make_scroll(n, y) for n, y in enumerate(positions)]
    )


@pytest.fixture
def spans(spark):
    return lambda *sections: build_section_spans(make_df(spark, "sections", sections))


@pytest.fixture
def links(spark):
    return lambda *hrefs: make_df(
        spark, "links", [(1, n, href) for n, href in enumerate(hrefs)]
    )


def collect_in_event_order(df, column):
    return [value for _, value in collect_sorted_tuples(df, "event_id", column)]


def test_thresholds_are_strict_and_ignore_nan(scrolls):
    flagged = threshold_flags(scrolls(-1.0, 0.0, 0.5, 500.0, 501.0, NAN, None))
    assert collect_in_event_order(flagged, "sticky") == [
        False,
        False,
        True,
        True,
        True,
        False,
        False,
    ]
    assert collect_in_event_order(flagged, "show_top") == [
        False,
        False,
        False,
        False,
        True,
        False,
        False,
    ]


def test_breakpoint_bounds_are_inclusive(spark):
    events = [
        make_event(n, "resize", viewport_w=w)
        for n, w in enumerate([730, 731, 1070, 1071, None])
    ]
    flagged = breakpoint_flags(make_df(spark, "interactions", events))
    assert collect_in_event_order(flagged, "max_730") == [
        True,
        False,
        False,
        False,
        False,
    ]
    assert collect_in_event_order(flagged, "max_1070") == [
        True,
        True,
        True,
        False,
        False,
    ]
    banded = flagged.withColumn("band", width_band("viewport_w"))
    assert collect_in_event_order(banded, "band") == [
        "narrow",
        "medium",
        "medium",
        "wide",
        None,
    ]


def test_interval_excludes_lower_bound_and_includes_upper_bound(scrolls, spans):
    points = scrolls(50.0, 50.5, 250.0, 251.0, 350.0, 351.0, NAN, None)
    section_ids = collect_in_event_order(
        interval_match(points, spans(HOME_SECTION, ABOUT_SECTION), how="left"),
        "section_id",
    )
    assert section_ids == [None, "home", "home", "about", "about", None, None, None]


def test_interval_match_includes_overlapping_sections_and_skips_empty_ones(
    scrolls, spans
):
    sections = spans(
        HOME_SECTION, (1, 1, "flat", 150.0, 0.0), (1, 2, "tall", -5e9, 1e12)
    )
    matched = interval_match(scrolls(100.0, -4e9, 9e10), sections)
    assert collect_sorted_tuples(matched, "event_id", "section_ord") == [
        (0, 0),
        (0, 2),
        (1, 2),
        (2, 2),
    ]


def test_intervals_around_nested_section_have_same_covering_sections(spans):
    intervals = (
        split_into_disjoint_intervals(spans(HOME_SECTION, (1, 1, "inner", 150.0, 50.0)))
        .orderBy("lo")
        .collect()
    )
    assert [(row.lo, row.hi, row.section_ord) for row in intervals] == [
        (50, 100, 0),
        (100, 150, 1),
        (150, 250, 0),
    ]
    assert intervals[0].cover == intervals[2].cover != intervals[1].cover


def test_section_matches_first_link_containing_its_id(spans, links):
    section_ids = ["about", "About", "", None, ".", "t-t", "😀x", "?x"]
    sections = spans(
        *((1, n, section_id, 0.0, 1.0) for n, section_id in enumerate(section_ids))
    )
    matched = first_contains_match(
        sections, links(None, "#about-team", "#about", "#😀x")
    )
    link_ords = [
        link_ord
        for _, link_ord in collect_sorted_tuples(matched, "section_ord", "link_ord")
    ]
    assert link_ords == [1, None, None, None, None, 1, 3, None]


def test_first_contains_match_handles_layout_with_many_links(spans, links):
    section_ids = [f"part-{n}" for n in range(400)] + ["😀x", "?x", "", None]
    hrefs = [f"#part-{n}" for n in range(350, 0, -1)] + ["#😀x", None]
    sections = spans(
        *((1, n, section_id, 0.0, 1.0) for n, section_id in enumerate(section_ids))
    )
    expected = [
        (
            n,
            next(
                (
                    k
                    for k, href in enumerate(hrefs)
                    if section_id and href and section_id in href
                ),
                None,
            ),
        )
        for n, section_id in enumerate(section_ids)
    ]
    matched = first_contains_match(sections, links(*hrefs))
    assert collect_sorted_tuples(matched, "section_ord", "link_ord") == expected


def test_link_resolves_to_exact_id_after_first_hash(spans, links):
    nav_links = links("/x#about", "#about-team", "about", "#x#home")
    destinations = resolve_link_destinations(
        nav_links, spans(HOME_SECTION, ABOUT_SECTION)
    )
    assert collect_sorted_tuples(destinations, "link_ord", "section_ord") == [
        (0, 1),
        (1, None),
        (2, None),
        (3, None),
    ]


def test_last_section_determines_active_state_of_shared_link(scrolls, spans, links):
    sections = spans((1, 0, "about", 100.0, 200.0), (1, 1, "about-team", 300.0, 100.0))
    link_states = active_links(
        scrolls(100.0, 300.0), sections, links("#about-team", "#about")
    )
    assert collect_sorted_tuples(link_states, "event_id", "link_ord", "active") == [
        (0, 0, False),
        (1, 0, True),
    ]


def test_visit_starts_in_home_section(scrolls, spans):
    edges = interval_edges(
        scrolls(100.0, 300.0, 320.0, 400.0), spans(HOME_SECTION, ABOUT_SECTION)
    )
    assert collect_sorted_tuples(edges, "event_id", "section_id", "edge") == [
        (1, "about", "enter"),
        (1, "home", "leave"),
        (3, "about", "leave"),
    ]


@pytest.mark.parametrize("first_ord", [0, 15, 5000])
def test_section_state_persists_across_layouts_without_that_section(
    spark, spans, first_ord
):
    layout_ids = [1, 2, 99, None, 1]
    events = [
        make_scroll(n, 300.0, layout_id=layout_id)
        for n, layout_id in enumerate(layout_ids)
    ]
    sections = spans(HOME_SECTION, ABOUT_SECTION, (2, 0, "home", 0.0, 900.0))
    sections = sections.withColumn("section_ord", sections["section_ord"] + first_ord)
    edges = interval_edges(make_df(spark, "interactions", events), sections)
    assert collect_sorted_tuples(edges, "event_id", "section_id", "edge") == [
        (0, "about", "enter"),
        (0, "home", "leave"),
        (1, "home", "enter"),
        (4, "home", "leave"),
    ]
