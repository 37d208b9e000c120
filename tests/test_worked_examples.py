"""Check each job against hand-computed results for one small site and its traffic.

A job and its reference SQL could share a logic error. These expected results are independent of both.
"""

from datetime import date

import pytest

from pagetrail.catalog import JOBS
from tests.building import timestamp_at, make_event, make_scroll, write_tables
from tests.comparing import collect_sorted_tuples

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400
NAN = float("nan")
MONDAY = date(2025, 2, 17)
TUESDAY = date(2025, 2, 18)

# Active scroll ranges: home (-50, 100], about (100, 300], team (200, 400] and contact (600, 800].
SECTIONS = [
    (1, 0, "home", 0.0, 150.0),
    (1, 1, "about", 150.0, 200.0),
    (1, 2, "team", 250.0, 200.0),
    (1, 3, "contact", 650.0, 200.0),
]
# Link 1 matches both about and team, and contact has no link.
LINKS = [(1, 0, "#home"), (1, 1, "#about-team"), (1, 2, "#about")]
LAYOUTS = [(1, 7, 730)]
SAVED_STATE = [
    (1, "saved-theme", "dark"),
    (1, "saved-icon", "moon"),
    (2, "saved-icon", "sun"),
]
SAVED_STATE += [(3, "saved-theme", "Dark"), (3, "saved-icon", "sun")]

OTHER_TAB = {"visit_id": 2}
NEXT_DAY = {"visitor_id": 2}
# An event's time offset in seconds defaults to its ID.
EVENT_LOG = [
    make_event(1, "menu_open", viewport_w=730),
    make_event(2, "menu_open", viewport_w=731),
    make_event(3, "nav_click", target=2),
    make_scroll(4, 100.0),
    make_scroll(5, 90.0),
    *[make_scroll(6, 250.0)] * 2,
    make_scroll(7, 700.0),
    make_event(8, "service_open", target=1),
    make_event(9, "service_open", target=0),
    make_event(10, "service_open", target=0),
    make_event(11, "service_close"),
    make_event(12, "slide_prev"),
    make_event(13, "slide_goto", target=5),
    make_event(14, "scroll_top"),
    make_event(15, "nav_click", target=1),
    make_scroll(16, 150.0),
    make_event(20, "theme_toggle", second=16, **OTHER_TAB),
    make_scroll(30, 500.0, second=SECONDS_PER_DAY, **NEXT_DAY),
    make_event(31, "scroll_top", second=SECONDS_PER_DAY + 1801, **NEXT_DAY),
    make_event(32, "nav_click", second=SECONDS_PER_DAY + 1803, delay=601, **NEXT_DAY),
    make_scroll(33, NAN, second=SECONDS_PER_DAY + 1804, layout_id=9, **NEXT_DAY),
]

# Page elements: the first section contains two cards, and only the second card has a dialog.
ELEMENTS = [
    (0, 6, "section", [], {"id": "home"}),
    (1, 2, "div", ["nav-items"], {}),
    (2, 2, "a", ["learn-more-btn"], {"href": "#about"}),
    (3, 5, "div", ["theme-btn"], {}),
    (4, 4, "a", ["learn-more-btn"], {"href": "#home"}),
    (5, 5, "p", ["service-modal"], {}),
    (6, 6, "p", ["scrollTotop-btn"], {}),
    (7, 7, "script", [], {"src": "site.js"}),
    (8, 8, "script", [], {"src": "Swiper.js"}),
    (9, 9, "link", [], {"rel": "STYLESHEET", "href": "site.css"}),
]
RULES = [
    {"rule_id": 1, "paths": [[{"tag": "a"}], [{"tag": "div"}, {}]], "delay_ms": 500}
    | {"interval_ms": -200, "origin": "top"},
    {"rule_id": 2, "paths": [[{"tag": "p"}], [{"tag": "nav"}]], "resets": False},
]

MENU_BLOCKERS = "carousel_script,scrollToTop-btn,nav-menu-btn"

# For jobs with many columns, a leading string lists the columns to compare.
EXPECTED_RESULTS = {
    "active_links": [(1, 0, "#home", 0, 2), (1, 1, "#about-team", 2, 1)],
    "unbound_handler_losses": [
        "feature blockers lost_events lost_visits",
        ("back_to_top", "carousel_script,scrollToTop-btn", 2, 2),
        ("carousel", "carousel_script", 2, 1),
        ("highlight", "carousel_script,scrollToTop-btn", 6, 2),
        ("menu_close", f"{MENU_BLOCKERS},nav-close-btn", 3, 2),
        ("menu_open", MENU_BLOCKERS, 2, 1),
        ("reveal", f"{MENU_BLOCKERS},nav-close-btn,reveal_script", 0, 0),
        ("theme", "carousel_script", 1, 1),
    ],
    "carried_position": [
        "event_id from_y to_y",
        *[
            (4, 0, 100),
            (5, 100, 90),
            (6, 90, 250),
            (7, 250, 700),
            (14, 700, 0),
            (16, 0, 150),
        ],
        *[(30, 0, 500), (31, 500, 0), (33, 0, 0)],
    ],
    "breakpoint_crossings": [(2, 1, 1, "narrow", "medium", True)],
    "broken_anchor_audit": [(7, 2, "about", 0, None)],
    "carousel_slide_exposure": [(1, 2, 1, 0, 4 * MICROS_PER_SECOND)],
    "class_typo_candidates": [("scrollToTop-btn", "scrollTotop-btn", 1, 1, 1)],
    "click_section_attribution": [
        (1, -1, "scroll_top", 1, 1),
        (1, 0, "menu_open", 2, 1),
        (1, 0, "nav_click", 3, 2),
        (1, 0, "theme_toggle", 1, 1),
        (1, 3, "scroll_top", 1, 1),
        (1, 3, "service_close", 1, 1),
        (1, 3, "service_open", 3, 1),
        (1, 3, "slide_goto", 1, 1),
        (1, 3, "slide_prev", 1, 1),
    ],
    "cyclic_cursor": [(12, 1, 1, 0, 2), (13, 1, 1, 2, 2)],
    "daily_theme_share": [(MONDAY, 1, 0, 1, 0.0), (TUESDAY, 2, 0, 0, 0.0)],
    "dead_trigger_clicks": [(8, 7, "service", 1, "no_dialog")],
    "dialog_co_opens": [(7, "service:0", "service:1", 1, 1.0)],
    "dialog_pairing_audit": [
        (7, "service", 2, 5, None, "detached"),
        (7, "service", 4, None, 5, "no_dialog"),
    ],
    "dialog_spells": [
        (8, "service", 1, 0, 11, 3 * MICROS_PER_SECOND),
        (9, "service", 0, 1, 11, 2 * MICROS_PER_SECOND),
    ],
    "element_ancestry": [
        "elem_ord parent_ord depth child_no section_id",
        (0, None, 0, 0, None),
        (1, 0, 1, 0, "home"),
        (2, 1, 2, 0, "home"),
        (3, 0, 1, 1, "home"),
        (4, 3, 2, 0, "home"),
        (5, 3, 2, 1, "home"),
        (6, 0, 1, 2, "home"),
        *((number, None, 0, number - 6, None) for number in (7, 8, 9)),
    ],
    "element_select": [
        ("about_links", 7, 2, "a"),
        ("menu_links", 7, 2, "a"),
        ("sections", 7, 0, "section"),
    ],
    "element_select_first": [
        *(
            (7, name, None, 0)
            for name in (".nav-close-btn", ".nav-menu-btn", ".navigation")
        ),
        (7, ".scrollToTop-btn", None, 0),
        (7, ".theme-btn", 3, 1),
        (7, "header", None, 0),
    ],
    "highlight_mismatch": [(1, 1, 1, 2, 1, 0)],
    "latch_state": [
        "event_id menu_open",
        *[(1, True), (2, True), (3, False), (15, False), (32, False)],
    ],
    "layout_geometry_audit": [
        (1, 200.0, 300.0, "overlap", 1),
        (1, 400.0, 600.0, "gap", 1),
    ],
    "log_quality_report": [
        (MONDAY, 18, 17, 0, 0, 0, 0, 0),
        (TUESDAY, 4, 4, 1, 0, 1, 1, 1),
    ],
    "menu_episodes": [(1, 1, 1, "nav_click", 2 * MICROS_PER_SECOND, 1)],
    "nav_click_landing": [
        (3, "landed", 1, 3 * MICROS_PER_SECOND),
        (15, "no_section", None, None),
        (32, "no_link", None, None),
    ],
    "no_effect_clicks": [
        (1, "menu_open", 2, 1),
        (1, "service_close", 1, 0),
        (1, "service_open", 3, 1),
        (1, "slide_goto", 1, 1),
    ],
    "open_set": ["event_id dialogs", (8, "1"), (9, "0,1"), (10, "0,1"), (11, "")],
    "overlapping_visits": [
        (1, 1, timestamp_at(1), timestamp_at(16), 1, 1),
        (1, 2, timestamp_at(16), timestamp_at(16), 1, 0),
    ],
    "page_script_failures": [(7, "scrollToTop-btn", 3, 3, 2)],
    "reveal_finish_times": [(7, 5, 3000, 1)],
    "reveal_play_counts": [(7, 1, 3, 3, 0, 0), (7, 2, 2, 2, 0, 0)],
    "reveal_rule_conflicts": [(7, 5, "1,2", 100, 500, 1)],
    "saved_state_audit": [
        (1, "dark", "moon", "mismatched", True),
        (2, None, "sun", "incomplete", False),
        (3, "Dark", "sun", "invalid", False),
    ],
    "script_dependency_audit": [
        (7, "carousel_script", 8, 7, "late", 3),
        (7, "carousel_style", None, 7, "missing", 3),
        (7, "page_style", 9, 7, "ok", 3),
        (7, "reveal_script", None, 7, "missing", 3),
    ],
    "scroll_depth_by_width": [("narrow", 5, 1, 0.5), ("narrow", 8, 1, 0.5)],
    "scroll_handler_failures": [(1, 3, "contact", 0, 6, 1)],
    "scroll_heatmap": [
        (1, 0, 1, 1, 0.5),
        (1, 100, 2, 1, 1.0),
        *((1, top, 1, 1, 0.5) for top in (200, 500, 700)),
    ],
    "scroll_log_compaction": [
        "event_id stands_for",
        *[(1, 1), (2, 1), (3, 1), (4, 2)],
        *((event_id, 1) for event_id in [*range(6, 17), 20, 30, 31, 32, 33]),
    ],
    "scroll_top_button_use": [(1, 1, 2, 1, 600.0), (9, 0, 0, 0, None)],
    "section_dwell": [
        (1, 0, "home", 10 * MICROS_PER_SECOND, 3),
        (1, 1, "about", MICROS_PER_SECOND, 1),
        (1, 2, "team", MICROS_PER_SECOND, 1),
        (1, 3, "contact", 7 * MICROS_PER_SECOND, 1),
    ],
    "section_reach": [
        (1, section, 3, 1, int(section == 1), 1 / 3) for section in range(4)
    ],
    "section_transitions": [(1, 0, 2, 1, 1.0), (1, 2, 3, 1, 1.0), (1, 3, 1, 1, 1.0)],
    "selector_coverage": [
        (1, 0, 2, 1, 0),
        (1, 1, 3, 1, 1),
        (2, 0, 2, 1, 2),
        (2, 1, 0, 0, 0),
    ],
    "state_labels": [(1, "dark", "moon"), (2, "light", "moon"), (3, "light", "sun")],
    "state_snapshot": [
        (1, "saved-icon", "moon", "sun"),
        (1, "saved-theme", "dark", "light"),
    ],
    "stream_section_traffic": [
        (timestamp_at(0), name, scrolls, 1)
        for name, scrolls in [("about", 2), ("contact", 1), ("home", 2), ("team", 1)]
    ],
    "theme_history": [
        (1, 0, "dark", timestamp_at(1), timestamp_at(16)),
        (1, 1, "light", timestamp_at(16), None),
        (2, 0, "light", timestamp_at(SECONDS_PER_DAY), None),
    ],
    "top_dialogs_per_page": [(7, 1, "service", 5, 1, 2)],
    "unusable_dialog_audit": [(7, "service", 0, 5, True, False)],
    "visit_summary": [
        (1, 1, timestamp_at(1), timestamp_at(16), 7, 16, 5, 0, 3, 700.0, 4),
        (1, 2, timestamp_at(16), timestamp_at(16), 7, 1, 0, 1, 0, None, 0),
        (
            2,
            1,
            timestamp_at(SECONDS_PER_DAY),
            timestamp_at(SECONDS_PER_DAY + 1804),
            7,
            4,
            2,
            0,
            0,
            500.0,
            0,
        ),
    ],
}

# Invariants that must hold for any input. ``{0}`` is the placeholder for the job's result.
INVARIANT_QUERIES = {
    "breakpoint_flags": "SELECT every(max_1070 OR NOT max_730) FROM {0}",
    "daily_theme_share": """
        SELECT known_visitors >= lag(known_visitors, 1, 0) OVER (ORDER BY day) FROM {0}""",
    "element_ancestry": """
        SELECT every(c.depth = p.depth + 1)
        FROM {0} c JOIN {0} p ON c.page_id = p.page_id AND c.parent_ord = p.elem_ord""",
    "layout_geometry_audit": """
        SELECT to_y <= lead(from_y, 1, 1e300) OVER (PARTITION BY layout_id ORDER BY from_y)
        FROM {0}""",
    "menu_episodes": "SELECT count_if(open_us IS NULL) < 2 FROM {0} GROUP BY visitor_id, visit_id",
    "overlapping_visits": "SELECT sum(other_visits) % 2 = 0 FROM {0} GROUP BY visitor_id",
    "scroll_depth_by_width": "SELECT round(sum(share), 9) = 1 FROM {0} GROUP BY width_band",
    "scroll_heatmap": "SELECT max(heat) = 1 FROM {0} GROUP BY layout_id",
    "scroll_section_tracking": "SELECT every(sticky OR NOT show_top) FROM {0}",
    "section_reach": "SELECT every(reached BETWEEN exits AND layout_visits) FROM {0}",
    "section_transitions": "SELECT round(sum(share), 9) = 1 FROM {0} GROUP BY layout_id, from_ord",
    "theme_history": "SELECT count_if(valid_to IS NULL) = 1 FROM {0} GROUP BY visitor_id",
}


@pytest.fixture(scope="module")
def site_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("site"),
        interactions=EVENT_LOG,
        saved_state=SAVED_STATE,
        layouts=LAYOUTS,
        sections=SECTIONS,
        links=LINKS,
        page_elements=[(7, *element) for element in ELEMENTS],
        reveal_rules=RULES,
    )


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_job_matches_hand_computed_result(spark, site_dir, name):
    expected = EXPECTED_RESULTS[name]
    columns, expected = (
        (expected[0].split(), expected[1:])
        if isinstance(expected[0], str)
        else ([], expected)
    )
    assert collect_sorted_tuples(JOBS[name](spark, site_dir), *columns) == expected


@pytest.mark.parametrize("name", INVARIANT_QUERIES)
def test_invariant_holds_on_edge_case_data(spark, awkward_dir, name):
    checks_df = spark.sql(
        INVARIANT_QUERIES[name].format("{result}"),
        result=JOBS[name](spark, awkward_dir),
    )
    assert {passed for (passed,) in checks_df.collect()} == {True}
