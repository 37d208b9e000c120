"""Tests for element selection, pairing and scheduling on small hand-written pages."""

import pytest
from pyspark.sql.functions import col, when

from pagetrail.functions.elements import attribute_contains, has_class, has_tag
from pagetrail.operators.ancestry import add_nearest_ancestors
from pagetrail.operators.pairing import positional_pair
from pagetrail.operators.rules import match_rule_paths, rule_assign, stagger_schedule
from pagetrail.operators.selectors import element_select, in_document_order
from pagetrail.sources.markup import element_scan
from pagetrail.sources.scratch import materialize
from tests.building import make_df
from tests.comparing import collect_sorted_tuples


@pytest.fixture
def page(spark):
    return lambda html: materialize(
        element_scan(make_df(spark, "site_pages", [(1, "url", html)]))
    )


def collect_ordinals(elements):
    return [ordinal for (ordinal,) in collect_sorted_tuples(elements, "elem_ord")]


def test_element_select_matches_whole_class_tokens_and_deduplicates_matches(page):
    elements = page("<a class='card wide' href=#x></a><b class=card-list></b><a></a>")
    assert collect_ordinals(element_select(elements, [has_class("card")])) == [0]
    assert collect_ordinals(
        element_select(elements, [attribute_contains("href", "x")])
    ) == [0]
    assert collect_ordinals(
        element_select(elements, [has_class("card")], [has_tag("a")])
    ) == [0, 2]
    assert collect_ordinals(element_select(elements, [has_tag("a")], first=True)) == [0]
    assert collect_ordinals(element_select(elements)) == []


def test_descendant_selectors_require_distinct_ancestors_in_order(page):
    elements = page("<div><nav><div><a></a></div></nav><a></a></div><nav><a>")
    div = has_tag("div")
    nav = has_tag("nav")
    link = has_tag("a")
    assert collect_ordinals(element_select(elements, [div, div])) == [2]
    assert collect_ordinals(element_select(elements, [nav, link])) == [3, 6]
    assert collect_ordinals(element_select(elements, [div, nav, link])) == [3]
    assert collect_ordinals(element_select(elements, [nav, nav, link])) == []


def test_positional_pair_keeps_unmatched_rows_from_left_side_only(spark):
    left = spark.createDataFrame(
        [(1, 30), (1, 10), (1, 20), (2, 5)], "page int, ord int"
    )
    right = spark.createDataFrame(
        [(1, 2), (1, 1), (2, 9), (2, 7), (3, 1)], "page int, ord int"
    )
    pairs = positional_pair(left, right, ["page"], ["ord"]).orderBy("page", "position")
    assert pairs.select("page", "position", "left.ord", "right.ord").collect() == [
        (1, 0, 10, 1),
        (1, 1, 20, 2),
        (1, 2, 30, None),
        (2, 0, 5, 7),
    ]


def test_rules_apply_defaults_and_stagger_start_times(spark, page):
    rules = [
        {
            "rule_id": 1,
            "paths": [[{"tag": "li"}]] * 2,
            "delay_ms": 500,
            "interval_ms": 200,
        },
        {"rule_id": 2, "paths": [[{"tag": "ul"}]], "duration_ms": 0, "resets": False},
        {"rule_id": 3, "paths": [[{"class_name": "li"}]]},
        {"rule_id": 4, "paths": []},
    ]
    elements = page("<ul><li><li><li></ul>")
    schedule = stagger_schedule(
        rule_assign(elements, make_df(spark, "reveal_rules", rules))
    )
    assert collect_sorted_tuples(
        schedule, "elem_ord", "rule_id", "start_ms", "duration_ms", "resets"
    ) == [
        (0, 2, 100, 0, False),
        (1, 1, 500, 2500, True),
        (2, 1, 700, 2500, True),
        (3, 1, 900, 2500, True),
    ]


def test_match_rule_paths_supports_long_paths(spark, page):
    rules = make_df(
        spark, "reveal_rules", [{"rule_id": 1, "paths": [[{"tag": "div"}] * 40]}]
    )
    assert collect_ordinals(match_rule_paths(page("<div>" * 42), rules).rows) == [
        39,
        40,
        41,
    ]


def test_nearest_ancestor_skips_closed_elements(page):
    pages = in_document_order(
        page("<form><form><b></b></form><i><u></u></i></form><s>")
    )
    ancestors_df = add_nearest_ancestors(
        pages, form=when(has_tag("form"), col("elem_ord"))
    ).rows
    assert collect_sorted_tuples(ancestors_df, "elem_ord", "form", "form_level") == [
        (0, None, 0),
        (1, 0, 1),
        (2, 1, 2),
        (3, 0, 1),
        (4, 0, 1),
        (5, None, 0),
    ]
