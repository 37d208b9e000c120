"""Jobs that replay per-event page state and the theme persisted across visits."""

from pagetrail.jobs.replay.pieces import (
    carried_position,
    cyclic_cursor,
    latch_state,
    open_set,
    toggle_state,
)
from pagetrail.jobs.replay.states import (
    click_state_replay,
    late_event_repair,
    page_aware_replay,
    replay_from_snapshot,
)
from pagetrail.jobs.replay.themes import (
    daily_theme_share,
    saved_state_audit,
    state_labels,
    state_restore,
    state_snapshot,
    tab_theme_replay,
    theme_history,
    theme_store_upsert,
)

__all__ = [
    "carried_position",
    "click_state_replay",
    "cyclic_cursor",
    "daily_theme_share",
    "latch_state",
    "late_event_repair",
    "open_set",
    "page_aware_replay",
    "replay_from_snapshot",
    "saved_state_audit",
    "state_labels",
    "state_restore",
    "state_snapshot",
    "tab_theme_replay",
    "theme_history",
    "theme_store_upsert",
    "toggle_state",
]
