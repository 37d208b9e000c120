"""Streaming jobs that maintain page state."""

from pyspark.sql import DataFrame, SparkSession

from pagetrail.operators import theme
from pagetrail.operators.replay import (
    STATES_SCHEMA,
    Snapshot,
    get_latest_states,
    get_latest_themes,
    replay,
)
from pagetrail.operators.theme_store import ThemeStore
from pagetrail.plans.joins import lookup_join
from pagetrail.sources.buckets import BucketedTable
from pagetrail.sources.parts import AppendTable
from pagetrail.sources.schemas import VISIT_KEYS
from pagetrail.sources.scratch import materialize, resolve_output_folder
from pagetrail.sources.tables import read_table
from pagetrail.streaming.feed import Feed
from pagetrail.streaming.ordering import OrderedBatch, run_in_order


def stream_replay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, feed: Feed = Feed()
) -> DataFrame:
    """Append the page state after each on-time event to ``event_states``.

    Each batch is replayed from the stored state of only its own visitors and visits, and rewrites
    only the buckets of those visits and of the visitors who toggled the theme. Late events go to
    ``late_events``; one missed toggle inverts the theme until it is repaired.
    """
    folder = resolve_output_folder(spark, out_dir)
    saved_state = read_table(spark, data_dir, "saved_state")
    states = AppendTable(folder / "event_states", STATES_SCHEMA)
    visits = BucketedTable(
        folder / "state" / "visits", STATES_SCHEMA, VISIT_KEYS, by=VISIT_KEYS
    )
    themes = ThemeStore(folder / "state" / "themes")

    def load_previous_state(batch: OrderedBatch) -> Snapshot:
        if batch.number == 1:
            return Snapshot.from_store(saved_state)
        flags = theme.get_stored_flags(themes.matching(batch.events))
        return Snapshot(flags, visits.matching(batch.events))

    def process_batch(batch: OrderedBatch) -> None:
        # Write the event states first: once stored, a retry no longer needs the previous state.
        replayed = states.append(
            batch.number, replay(batch.events, load_previous_state(batch))
        )
        if not batch.is_last:
            latest_states = materialize(get_latest_states(replayed))
            visits.upsert(batch.number, latest_states)
            toggles = theme.filter_theme_toggles(batch.events)
            updated_themes = lookup_join(
                get_latest_themes(latest_states), toggles, ["visitor_id"], "left_semi"
            )
            themes.upsert(0, saved_state)
            themes.snapshot(batch.number, updated_themes)

    run_in_order(feed.read(spark, data_dir, "interactions"), folder, process_batch)
    return states.read().drop("ts")


def stream_theme_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, feed: Feed = Feed()
) -> DataFrame:
    """Maintain theme settings in the bucketed table ``store``, however late toggles arrive.

    Spark's state store retains toggle ids indefinitely, so each toggle appears in exactly one batch
    regardless of arrival order. A batch reads and rewrites its visitors' buckets as one numbered
    update, which makes retries idempotent.
    """
    folder = resolve_output_folder(spark, out_dir)
    store = ThemeStore(folder / "store")
    store.upsert(0, read_table(spark, data_dir, "saved_state"))

    def deduplicate_toggles(events: DataFrame) -> DataFrame:
        toggles = theme.filter_theme_toggles(events).select(
            "event_id", "visitor_id", "action"
        )
        return toggles.dropDuplicates(["event_id"])

    toggles = feed.read(spark, data_dir, "interactions").transform(deduplicate_toggles)
    toggles.run_stateful(
        folder, lambda batch_df, batch_number: store.flip(batch_number, batch_df)
    )
    return store.read()
