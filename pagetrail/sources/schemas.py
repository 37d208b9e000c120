"""Schemas for all input tables, and the grouping and sort keys used by the jobs."""

# A visit is one page load. Its ID is unique only within a visitor.
VISIT_KEYS = ("visitor_id", "visit_id")
# Event-time order, with the event ID breaking timestamp ties.
EVENT_ORDER = ("ts", "event_id")
SECTION_KEYS = ("layout_id", "section_ord")

_LOG_SCHEMA = """
    event_id bigint, ts timestamp, visitor_id bigint, visit_id bigint, layout_id bigint,
    action string, target int, scroll_y double, viewport_w int, received_at timestamp
"""

SCHEMAS = {
    "interactions": _LOG_SCHEMA,
    "screened_events": _LOG_SCHEMA,
    "visit_checks": "visitor_id bigint, visit_id bigint, checked_at timestamp, passed boolean",
    "beacons": "line_id bigint, received_at timestamp, payload string",
    "saved_state": "visitor_id bigint, key string, value string",
    "layouts": "layout_id bigint, page_id bigint, measured_w int",
    "sections": "layout_id bigint, section_ord int, section_id string, top double, height double",
    "links": "layout_id bigint, link_ord int, href string",
    "page_elements": """
        page_id bigint, elem_ord int, end_ord int, tag string,
        classes array<string>, attrs map<string, string>
    """,
    "site_pages": "page_id bigint, url string, html string",
    "pages": "page_id bigint, url string, html string",
    "reveal_rules": """
        rule_id bigint,
        paths array<array<struct<
            tag string, class_name string, attr_name string, attr_text string
        >>>,
        delay_ms bigint, interval_ms bigint, duration_ms bigint,
        origin string, distance string, resets boolean
    """,
}
