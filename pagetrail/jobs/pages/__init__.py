"""Jobs that analyse page content and the behaviour of the page script."""

from pagetrail.jobs.pages.animations import (
    reveal_finish_times,
    reveal_play_counts,
    reveal_rule_conflicts,
    rule_assign,
    selector_coverage,
    stagger_schedule,
)
from pagetrail.jobs.pages.audits import (
    broken_anchor_audit,
    class_typo_candidates,
    dialog_pairing_audit,
    page_script_failures,
    script_dependency_audit,
    unbound_handler_losses,
    unusable_dialog_audit,
)
from pagetrail.jobs.pages.loading import (
    crawl_menu_links,
    element_attribute_scan,
    element_scan,
    markup_repair_report,
    page_load_dialog_wiring,
    page_load_menu_wiring,
    page_load_reveal_plan,
)
from pagetrail.jobs.pages.structure import (
    element_ancestry,
    element_select,
    element_select_first,
    positional_pair,
)

__all__ = [
    "broken_anchor_audit",
    "class_typo_candidates",
    "crawl_menu_links",
    "dialog_pairing_audit",
    "element_ancestry",
    "element_attribute_scan",
    "element_scan",
    "element_select",
    "element_select_first",
    "markup_repair_report",
    "page_load_dialog_wiring",
    "page_load_menu_wiring",
    "page_load_reveal_plan",
    "page_script_failures",
    "positional_pair",
    "reveal_finish_times",
    "reveal_play_counts",
    "reveal_rule_conflicts",
    "rule_assign",
    "script_dependency_audit",
    "selector_coverage",
    "stagger_schedule",
    "unbound_handler_losses",
    "unusable_dialog_audit",
]
