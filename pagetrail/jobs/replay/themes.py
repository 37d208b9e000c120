"""Jobs that restore, update and track the history of each visitor's light or dark theme."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, isnull, lag, lit, when

from pagetrail.functions.columns import null_to_false
from pagetrail.functions.events import is_action
from pagetrail.functions.times import utc_day
from pagetrail.operators import flags, theme
from pagetrail.operators.log import deduplicate_events, build_visitor_timeline
from pagetrail.operators.tabs import count_flips_before_load
from pagetrail.operators.theme_store import ThemeStore
from pagetrail.page import DARK, LIGHT, MOON, SUN
from pagetrail.plans.folds import next_non_null, ordinal
from pagetrail.plans.joins import semi_join_with_pushdown
from pagetrail.sources.folders import Folder
from pagetrail.sources.parts import AppendTable
from pagetrail.sources.runs import Run
from pagetrail.sources.schemas import VISIT_KEYS
from pagetrail.sources.scratch import materialize, resolve_output_folder
from pagetrail.sources.tables import read_table

_TOGGLE_SCHEMA = "event_id bigint, visitor_id bigint, action string"


def state_restore(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the initial ``dark`` and ``sun`` flags for each visitor in the log.

    Reads ``saved_state`` unless ``store_dir`` points to a store maintained by :func:`state_snapshot`
    or the streaming theme job. In that case, only the buckets for the log's visitors are read.
    """
    visitors = (
        read_table(spark, data_dir, "interactions").select("visitor_id").distinct()
    )
    if store_dir is None:
        return theme.state_restore(visitors, read_table(spark, data_dir, "saved_state"))
    store = ThemeStore(Folder(spark, str(store_dir)))
    if store.last_update() < 0:
        raise FileNotFoundError(f"There is no theme store at {store_dir}")
    return store.restore(materialize(visitors))


def state_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise stored settings, including malformed values, to theme and icon labels."""
    stored_flags = theme.get_stored_flags(read_table(spark, data_dir, "saved_state"))
    return flags.state_labels(stored_flags).select("visitor_id", "theme", "icon")


def theme_store_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply all toggles in the log to the stored settings.

    Upserts both keys for each visitor who toggled and leaves other rows unchanged. The result is
    written as a new ``saved_state.parquet``, so the input stays intact and reruns are idempotent.
    """
    run = Run(spark, data_dir, out_dir)
    saved_state = run.read("saved_state")
    updates = theme.compute_toggled_flags(run.read("interactions"), saved_state)
    return run.write("saved_state.parquet", theme.state_snapshot(saved_state, updates))


def state_snapshot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the log's toggles to a bucketed ``store`` and return the diff against ``saved_state``.

    The first run seeds the store from ``saved_state``. Each run appends unseen toggles to
    ``toggles`` and rewrites only the affected visitors' buckets. Successive logs, even overlapping
    ones, can therefore share an output folder, and reprocessing a log is idempotent. The result
    contains the old and new values for visitors who toggled in this log.
    """
    folder = resolve_output_folder(spark, out_dir)
    saved_state = read_table(spark, data_dir, "saved_state")
    store = ThemeStore(folder / "store")
    toggles_table = AppendTable(folder / "toggles", _TOGGLE_SCHEMA)
    store.upsert(0, saved_state)

    raw_toggles = theme.filter_theme_toggles(
        read_table(spark, data_dir, "interactions")
    )
    toggles = materialize(deduplicate_events(raw_toggles, "visitor_id", "action"))
    new_toggles = toggles.join(
        semi_join_with_pushdown(toggles_table.read(), toggles, ["event_id"]),
        "event_id",
        "left_anti",
    )
    if not new_toggles.isEmpty():
        toggles_table.append(
            len(toggles_table.numbers()) + 1,
            new_toggles.sortWithinPartitions("event_id"),
        )
    # Apply all pending parts, including any that an interrupted run appended but did not apply.
    for part_number in toggles_table.numbers()[store.last_update() :]:
        store.flip(part_number, toggles_table.read_parts([part_number]))
    return (
        store.matching(toggles)
        .join(
            saved_state.withColumnRenamed("value", "old_value"),
            ["visitor_id", "key"],
            "left",
        )
        .where(~col("value").eqNullSafe(col("old_value")))
        .select("visitor_id", "key", "old_value", col("value").alias("new_value"))
    )


def theme_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of each visitor's theme for point-in-time joins.

    Validity period 0 starts at the visitor's first event, and each toggle starts a new period.
    Writes the result as ``theme_history``.
    """
    run = Run(spark, data_dir, out_dir)
    log = run.read("interactions")
    # A first-seen row has a null event id, so it sorts before a toggle with the same timestamp.
    first_seen = log.groupBy("visitor_id").agg(F.min("ts").alias("ts"))
    period_starts = theme.filter_theme_toggles(log).unionByName(
        first_seen, allowMissingColumns=True
    )
    periods = (
        build_visitor_timeline(period_starts)
        .scan(spell_no=ordinal(), valid_to=next_non_null("ts"))
        .rows
    )
    history = theme.state_restore(periods, run.read("saved_state")).select(
        "visitor_id",
        "spell_no",
        when(theme.apply_toggles("dark", "spell_no"), DARK)
        .otherwise(LIGHT)
        .alias("theme"),
        col("ts").alias("valid_from"),
        "valid_to",
    )
    return run.write("theme_history", history)


def tab_theme_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit's theme and icon at page load, tracking state separately per tab.

    The other replays track one theme per visitor, which is correct unless tabs overlap.
    ``diverges`` flags the visits for which those replays use the wrong initial theme.
    """
    visits = count_flips_before_load(read_table(spark, data_dir, "interactions"))
    restored = theme.state_restore(visits, read_table(spark, data_dir, "saved_state"))
    flags_at_load = restored.withColumns(
        {flag: theme.apply_toggles(flag, "flips") for flag in ("dark", "sun")}
    )
    diverges = (col("earlier_toggles") - col("flips")) % 2 == 1
    return flags.state_labels(flags_at_load).select(
        *VISIT_KEYS, "theme", "icon", diverges.alias("diverges")
    )


def daily_theme_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of all visitors to date using the dark theme at the end of each UTC day.

    Visitors contribute deltas only on their active days, and a running sum carries them forward.
    Both windows run over one row per day, so partition size is bounded by the number of days.
    """
    toggle_event_id = when(is_action("theme_toggle"), col("event_id"))
    visitor_days = (
        read_table(spark, data_dir, "interactions")
        .groupBy("visitor_id", utc_day("ts").alias("day"))
        .agg(count_distinct(toggle_event_id).alias("toggles"))
    )
    visitor_window = Window.partitionBy("visitor_id").orderBy("day")
    daily_deltas = (
        theme.state_restore(visitor_days, read_table(spark, data_dir, "saved_state"))
        .withColumn(
            "is_dark",
            theme.apply_toggles("dark", F.sum("toggles").over(visitor_window)),
        )
        .withColumn("was_dark", lag("is_dark").over(visitor_window))
        .groupBy("day")
        .agg(
            count_if(isnull("was_dark")).alias("newcomers"),
            (count_if("is_dark") - count_if("was_dark")).alias("dark_gain"),
            count_if(col("toggles") % 2 == 1).alias("switched"),
        )
    )
    global_window = Window.orderBy("day")
    return daily_deltas.select(
        "day",
        F.sum("newcomers").over(global_window).alias("known_visitors"),
        F.sum("dark_gain").over(global_window).alias("dark_visitors"),
        "switched",
    ).withColumn("dark_share", col("dark_visitors") / col("known_visitors"))


def saved_state_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visitors whose stored settings are ``incomplete``, ``invalid`` or ``mismatched``.

    ``overwritten`` indicates whether a toggle in the log replaces those settings.
    """
    stored_theme, icon = col("theme"), col("icon")
    problem = (
        when(~null_to_false((stored_theme != "") & (icon != "")), "incomplete")
        .when(~stored_theme.isin(DARK, LIGHT) | ~icon.isin(SUN, MOON), "invalid")
        .when((stored_theme == DARK) != (icon == SUN), "mismatched")
    )
    toggles = theme.filter_theme_toggles(read_table(spark, data_dir, "interactions"))
    visitors_with_toggles = toggles.select(
        "visitor_id", lit(True).alias("overwritten")
    ).distinct()
    return (
        theme.get_stored_labels(read_table(spark, data_dir, "saved_state"))
        .withColumn("problem", problem)
        .where(col("problem").isNotNull())
        .join(visitors_with_toggles, "visitor_id", "left")
        .fillna(False, ["overwritten"])
    )
