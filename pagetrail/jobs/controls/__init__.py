"""Usage metrics for the menu, dialogs, carousel and buttons."""

from pagetrail.jobs.controls.clicks import (
    carousel_slide_exposure,
    carousel_tours,
    no_effect_clicks,
)
from pagetrail.jobs.controls.dialogs import (
    dead_trigger_clicks,
    dialog_co_opens,
    dialog_spells,
    top_dialogs_per_page,
)
from pagetrail.jobs.controls.navigation import (
    breakpoint_crossings,
    breakpoint_flags,
    menu_episodes,
    nav_click_landing,
    scroll_top_button_use,
)

__all__ = [
    "breakpoint_crossings",
    "breakpoint_flags",
    "carousel_slide_exposure",
    "carousel_tours",
    "dead_trigger_clicks",
    "dialog_co_opens",
    "dialog_spells",
    "menu_episodes",
    "nav_click_landing",
    "no_effect_clicks",
    "scroll_top_button_use",
    "top_dialogs_per_page",
]
