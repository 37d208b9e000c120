"""Scroll analytics jobs: section tracking, menu highlights, dwell time, depth and flow."""

from pagetrail.jobs.scrolls.audits import (
    highlight_mismatch,
    layout_geometry_audit,
    scroll_handler_failures,
)
from pagetrail.jobs.scrolls.depth import (
    approx_scroll_quantiles,
    scroll_depth_by_width,
    scroll_heatmap,
)
from pagetrail.jobs.scrolls.flow import (
    contact_reach_odds,
    section_flow_rank,
    section_transitions,
    top_section_paths,
)
from pagetrail.jobs.scrolls.sections import (
    approx_section_visitors,
    click_section_attribution,
    section_dwell,
    section_reach,
)
from pagetrail.jobs.scrolls.tracking import (
    active_links,
    first_contains_match,
    interval_edges,
    interval_match,
    scroll_active_links,
    scroll_highlight_replay,
    scroll_section_tracking,
    threshold_flags,
)

__all__ = [
    "active_links",
    "approx_scroll_quantiles",
    "approx_section_visitors",
    "click_section_attribution",
    "contact_reach_odds",
    "first_contains_match",
    "highlight_mismatch",
    "interval_edges",
    "interval_match",
    "layout_geometry_audit",
    "scroll_active_links",
    "scroll_depth_by_width",
    "scroll_handler_failures",
    "scroll_heatmap",
    "scroll_highlight_replay",
    "scroll_section_tracking",
    "section_dwell",
    "section_flow_rank",
    "section_reach",
    "section_transitions",
    "threshold_flags",
    "top_section_paths",
]
