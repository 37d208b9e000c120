"""Thresholds, CSS class names, actions and defaults shared by all hosted pages."""

from typing import NamedTuple

# Scroll positions in pixels. A section becomes active this far above its top edge. The sticky
# header and back-to-top button are enabled strictly beyond their thresholds.
SECTION_OFFSET = 50
SCROLL_THRESHOLDS = {"sticky": 0, "show_top": 500}

# Maximum viewport widths, in pixels, for the narrow and medium breakpoints.
NARROW_WIDTH = 730
MEDIUM_WIDTH = 1070

# The section highlighted before any scrolling, and the page's goal section.
HOME_SECTION = "home"
CONTACT_SECTION = "contact"

# Default slide count, and the CSS classes that identify carousels and their slides.
CAROUSEL_SLIDES = 3
CAROUSEL_CLASSES = ("client-swiper", "quote-reel")
SLIDE_CLASSES = ("swiper-slide", "quote")

# Browser storage keys for the two settings, and their values when the flag is true or false.
THEME_KEY = "saved-theme"
ICON_KEY = "saved-icon"
DARK, LIGHT = "dark", "light"
SUN, MOON = "sun", "moon"

# Defaults for options that a reveal animation's rule leaves unset.
REVEAL_DEFAULTS = {
    "delay_ms": 100,
    "interval_ms": 0,
    "duration_ms": 2500,
    "distance": "60px",
    "resets": True,
}

# CSS classes queried by the page script. The "porfolio-model" misspelling matches the pages.
SCRIPT_CLASSES = (
    "service-modal",
    "learn-more-btn",
    "modal-close-btn",
    "porfolio-model",
    "img-card",
    "portfolio-close-btn",
    "client-swiper",
    "theme-btn",
    "scrollToTop-btn",
    "nav-items",
    "nav-menu-btn",
    "nav-close-btn",
    "navigation",
)

# Controls that the script requires to finish loading, in binding order.
REQUIRED_CONTROLS = ("theme-btn", "scrollToTop-btn", "nav-menu-btn", "nav-close-btn")

# CSS classes required for each click action to have a handler. A missing control aborts the
# script, so a handler also depends on the controls that are bound before it.
_MENU_DEPENDENCIES = ("theme-btn", "scrollToTop-btn", "nav-menu-btn", "navigation")
ACTION_DEPENDENCIES = {
    "service_close": ("modal-close-btn",),
    "portfolio_close": ("portfolio-close-btn",),
    "theme_toggle": ("theme-btn",),
    "scroll_top": ("theme-btn", "scrollToTop-btn"),
    "menu_open": _MENU_DEPENDENCIES,
    "menu_close": (*_MENU_DEPENDENCIES, "nav-close-btn"),
    "nav_click": (*_MENU_DEPENDENCIES, "nav-close-btn"),
}

# URL substrings that identify the carousel and animation libraries.
CAROUSEL_LIBRARY = "swiper"
REVEAL_LIBRARY = "scrollreveal"

# Logged actions other than "scroll".
CLICK_ACTIONS = (
    "scroll_top",
    "theme_toggle",
    "menu_open",
    "menu_close",
    "nav_click",
    "service_open",
    "service_close",
    "portfolio_open",
    "portfolio_close",
    "slide_next",
    "slide_prev",
    "slide_goto",
)
MENU_ACTIONS = ("menu_open", "menu_close", "nav_click")
DIALOG_ACTIONS = ("service_open", "service_close", "portfolio_open", "portfolio_close")
SLIDE_ACTIONS = ("slide_next", "slide_prev", "slide_goto")
ACTIONS_WITH_TARGET = ("service_open", "portfolio_open", "slide_goto", "nav_click")


class Feature(NamedTuple):
    """A script feature. It throws and aborts the script if its dependency ``need`` is missing."""

    name: str
    need: str | None
    actions: tuple[str, ...]


# Listed in initialization order. A dependency is a library script or a control's CSS class.
FEATURES = (
    Feature("carousel", "carousel_script", SLIDE_ACTIONS),
    Feature("theme", "theme-btn", ("theme_toggle",)),
    Feature("back_to_top", "scrollToTop-btn", ("scroll_top",)),
    Feature("highlight", None, ("scroll",)),
    Feature("menu_open", "nav-menu-btn", ("menu_open",)),
    Feature("menu_close", "nav-close-btn", ("menu_close", "nav_click")),
    Feature("reveal", "reveal_script", ()),
)


class DialogFamily(NamedTuple):
    """A group of dialogs that close together. A page's n-th trigger opens its n-th dialog."""

    name: str
    trigger_class: str
    dialog_class: str
    close_class: str
    open_action: str
    close_action: str


SERVICE = DialogFamily(
    name="service",
    trigger_class="learn-more-btn",
    dialog_class="service-modal",
    close_class="modal-close-btn",
    open_action="service_open",
    close_action="service_close",
)
PORTFOLIO = DialogFamily(
    name="portfolio",
    trigger_class="img-card",
    dialog_class="porfolio-model",
    close_class="portfolio-close-btn",
    open_action="portfolio_open",
    close_action="portfolio_close",
)
DIALOG_FAMILIES = (SERVICE, PORTFOLIO)
