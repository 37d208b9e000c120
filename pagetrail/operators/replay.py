"""Replay the log, from the start or from a snapshot, to compute the page state after each event.

Events and snapshots are both converted to *effects*: rows that describe an update to each state
field. Snapshot effects have a null timestamp, so they sort before the visitor's events and
initialize the state. This avoids a join, so the whole replay needs a single shuffle by visitor.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    isnotnull,
    isnull,
    max_by,
    split,
    struct,
    when,
)

from pagetrail.functions import events
from pagetrail.functions.columns import comma_joined, null_to_false
from pagetrail.operators.flags import state_labels
from pagetrail.operators.state import (
    carried_position,
    cyclic_cursor,
    latch_state,
    open_set,
    toggle_state,
)
from pagetrail.operators.theme import get_stored_flags
from pagetrail.page import CAROUSEL_SLIDES, DARK, PORTFOLIO, SERVICE, SUN
from pagetrail.plans.folds import Fold, next_non_null
from pagetrail.plans.joins import hint_build_side
from pagetrail.plans.sizes import repartition_for_sort
from pagetrail.plans.timeline import Timeline
from pagetrail.sources.folders import Folder
from pagetrail.sources.parts import overlay
from pagetrail.sources.schemas import EVENT_ORDER, VISIT_KEYS
from pagetrail.sources.scratch import materialize

_DIALOG_FAMILY_BY_COLUMN = {"open_services": SERVICE, "open_portfolio": PORTFOLIO}

STATE_COLUMNS = (
    "theme",
    "icon",
    "menu_open",
    *_DIALOG_FAMILY_BY_COLUMN,
    "position",
    "slide",
)
STATES_SCHEMA = """
    event_id bigint, ts timestamp, visitor_id bigint, visit_id bigint, theme string, icon string,
    menu_open boolean, open_services string, open_portfolio string, position double, slide bigint
"""
THEMES_SCHEMA = "visitor_id bigint, dark boolean, sun boolean"


class Snapshot(NamedTuple):
    """The state needed to resume a replay without reprocessing earlier events.

    ``themes`` has one row per visitor, since the theme persists across page loads. ``visits`` has
    the state after each visit's last event, since an idle tab can resume at any time.
    """

    themes: DataFrame
    visits: DataFrame | None = None

    @classmethod
    def from_store(cls, saved_state: DataFrame) -> "Snapshot":
        """Build the initial snapshot, before any events, from ``saved_state``."""
        return cls(get_stored_flags(saved_state))

    @classmethod
    def load(cls, folder: Folder) -> "Snapshot":
        return cls(
            (folder / "themes").read(THEMES_SCHEMA),
            (folder / "visits").read(STATES_SCHEMA),
        )

    def visits_after(self, log: DataFrame) -> DataFrame:
        """Replay the newer events in ``log`` and return the latest state of all visits, old or new."""
        next_event_id = next_non_null("event_id").per("visit_id")
        scanned = _build_effect_timeline(log, self).scan(
            **_state_folds(col), next_id=next_event_id
        )
        updated_visits = _extract_event_states(scanned.rows.where(isnull("next_id")))
        return (
            updated_visits
            if self.visits is None
            else overlay(self.visits, updated_visits, VISIT_KEYS)
        )

    def save_after(self, log: DataFrame, folder: Folder) -> None:
        """Write the next snapshot. Call inside :meth:`Folder.publish` to make the write atomic."""
        visits = (folder / "visits").write(self.visits_after(log))
        (folder / "themes").write(
            overlay(self.themes, get_latest_themes(visits), ["visitor_id"])
        )


def replay(
    log: DataFrame, start: Snapshot, visitors: Timeline | None = None
) -> DataFrame:
    """Return one row per distinct event with its IDs, timestamp and resulting ``STATE_COLUMNS``.

    All events must be later than those covered by ``start``. Replays over subsets of the same log
    can share its ``visitors`` timeline to avoid repeating hot key detection.
    """
    return _extract_event_states(
        _build_effect_timeline(log, start, visitors=visitors)
        .scan(**_state_folds(col))
        .rows
    )


def replay_without(
    log: DataFrame,
    start: Snapshot,
    annotate: Callable[[DataFrame], DataFrame],
    ignored: str,
) -> DataFrame:
    """Like :func:`replay`, but treat events flagged in the ``ignored`` column as no-ops.

    ``annotate`` adds that column to the log; every column it adds is passed through. ``in_full`` is
    a struct of the ``STATE_COLUMNS`` with all events applied. Both replays share one shuffle.
    """
    annotated = annotate(log)
    extra_cols = [name for name in annotated.columns if name not in log.columns]
    filtered_folds = _state_folds(
        lambda effect: when(~null_to_false(col(ignored)), col(effect))
    )
    scanned = _build_effect_timeline(log, start, annotated, extra_cols).scan(
        **_state_folds(col),
        **{f"own_{name}": fold for name, fold in filtered_folds.items()},
    )
    full_states = state_labels(scanned.rows.where(isnotnull("event_id")))
    filtered_cols = {name: col(f"own_{name}") for name in filtered_folds}
    states = state_labels(
        full_states.withColumn("in_full", struct(*STATE_COLUMNS)).withColumns(
            filtered_cols
        )
    )
    return states.select(
        "event_id", "ts", *VISIT_KEYS, *extra_cols, *STATE_COLUMNS, "in_full"
    )


def get_latest_states(
    states: DataFrame, keys: tuple[str, ...] = VISIT_KEYS
) -> DataFrame:
    """Return the latest row of the stored ``states`` per group of ``keys`` (per visit by default).

    An aggregation would first sort each task's entire file input, which is millions of rows.
    """
    scanned = Timeline.of(states, keys, EVENT_ORDER).scan(
        next_id=next_non_null("event_id")
    )
    return scanned.rows.where(isnull("next_id")).drop("next_id")


def get_latest_themes(states: DataFrame) -> DataFrame:
    """Return the latest theme flags for each visitor in the stored ``states``.

    Finding the latest timestamp first, then the highest event ID at that timestamp, avoids a sort.
    """
    # Use a struct for a null-safe join: null fields compare as equal, as grouping keys do.
    join_key = struct("visitor_id", "ts")
    latest_keys = (
        states.groupBy("visitor_id")
        .agg(F.max("ts").alias("ts"))
        .select(join_key.alias("_end"))
    )
    latest_states = states.join(
        hint_build_side(materialize(latest_keys), ["_end"]),
        join_key == col("_end"),
        "semi",
    )
    return latest_states.groupBy("visitor_id").agg(
        max_by(col("theme") == DARK, "event_id").alias("dark"),
        max_by(col("icon") == SUN, "event_id").alias("sun"),
    )


def find_state_corrections(
    stored: DataFrame, expected: DataFrame, estimated_rows: int = 0
) -> DataFrame:
    """Return the ``expected`` states that are missing or incorrect in ``stored``.

    ``repair`` is ``insert`` for missing rows and ``update`` for incorrect ones. The join sorts both
    sides; ``estimated_rows``, the approximate row count of ``expected``, keeps those tasks small.
    """
    existing = stored.select("event_id", struct(*STATE_COLUMNS).alias("old"))
    existing, expected = (
        repartition_for_sort(df, ["event_id"], estimated_rows)
        for df in (existing, expected)
    )
    repair = when(isnull("old"), "insert").when(
        col("old") != struct(*STATE_COLUMNS), "update"
    )
    compared = expected.join(existing, "event_id", "left").withColumn("repair", repair)
    return compared.where(col("repair").isNotNull()).drop("old")


def _build_effect_timeline(
    log: DataFrame,
    start: Snapshot,
    annotated: DataFrame | None = None,
    extra_cols: Sequence[str] = (),
    visitors: Timeline | None = None,
) -> Timeline:
    """Order each visitor's effects: those from ``start``, then those from deduplicated events."""
    effects = _build_event_effects(log if annotated is None else annotated, extra_cols)
    snapshot_effects = _build_theme_effects(start.themes)
    if start.visits is not None:
        snapshot_effects = snapshot_effects.unionByName(
            _build_visit_effects(start.visits), allowMissingColumns=True
        )
    visitors = (
        visitors or Timeline.of(log, ["visitor_id"], EVENT_ORDER)
    ).with_room_for(snapshot_effects)
    return visitors.over(
        effects.unionByName(snapshot_effects, allowMissingColumns=True)
    ).once("event_id")


def _state_folds(get_effect: Callable[[str], Column]) -> dict[str, Fold]:
    visit_folds = {
        "menu_open": latch_state(get_effect("set_menu"), ~get_effect("set_menu")),
        "position": carried_position(get_effect("set_position")),
        "slide": cyclic_cursor(
            get_effect("move_slide"), get_effect("set_slide"), CAROUSEL_SLIDES
        ),
    }
    for name in _DIALOG_FAMILY_BY_COLUMN:
        visit_folds[name] = open_set(
            get_effect(f"add_{name}"), get_effect(f"clear_{name}")
        ).then(comma_joined)
    return {
        "dark": toggle_state(get_effect("flip_dark")),
        "sun": toggle_state(get_effect("flip_sun")),
        **{name: fold.per("visit_id") for name, fold in visit_folds.items()},
    }


def _extract_event_states(scanned: DataFrame) -> DataFrame:
    """Return the event states from the ``scanned`` effects, excluding snapshot rows."""
    states = state_labels(scanned.where(isnotnull("event_id")))
    return states.select("event_id", "ts", *VISIT_KEYS, *STATE_COLUMNS)


def _build_event_effects(log: DataFrame, extra_cols: Sequence[str]) -> DataFrame:
    effects = {
        "flip_dark": events.is_action("theme_toggle"),
        "flip_sun": events.is_action("theme_toggle"),
        "set_menu": when(events.opens_menu(), True).when(events.closes_menu(), False),
        "set_position": events.new_scroll_position(),
        "move_slide": events.slide_step(),
        "set_slide": events.slide_jump(),
    }
    for name, family in _DIALOG_FAMILY_BY_COLUMN.items():
        opens_dialog = events.is_action(family.open_action) & col("target").isNotNull()
        effects[f"add_{name}"] = when(opens_dialog, array("target"))
        effects[f"clear_{name}"] = events.is_action(family.close_action)
    return log.withColumns(effects).select(
        *VISIT_KEYS, *EVENT_ORDER, *extra_cols, *effects
    )


def _build_theme_effects(themes: DataFrame) -> DataFrame:
    """Convert theme flags to effects. Flags default to false, so a stored true is one toggle."""
    return themes.where(col("dark") | col("sun")).select(
        "visitor_id", col("dark").alias("flip_dark"), col("sun").alias("flip_sun")
    )


def _build_visit_effects(visits: DataFrame) -> DataFrame:
    effects = {
        "set_menu": col("menu_open"),
        "set_position": col("position"),
        "set_slide": col("slide").cast("int"),
    }
    for name in _DIALOG_FAMILY_BY_COLUMN:
        effects[f"add_{name}"] = when(
            col(name) != "", split(name, ",").cast("array<int>")
        )
    return visits.withColumns(effects).select(*VISIT_KEYS, *effects)
