"""Service and portfolio dialog metrics: popularity, duration, co-occurrence and dead clicks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
)

from pagetrail.functions import events
from pagetrail.functions.columns import (
    null_to_false,
    select_result_columns,
    explode_structs,
)
from pagetrail.functions.elements import has_class
from pagetrail.functions.times import micros_between
from pagetrail.operators.log import deduplicate_events, build_visit_timeline
from pagetrail.operators.pairing import find_dialog_elements, pair_triggers_with_dialogs
from pagetrail.page import DIALOG_ACTIONS, DIALOG_FAMILIES
from pagetrail.plans.folds import next_non_null, ordinal
from pagetrail.plans.joins import lookup_join
from pagetrail.sources.schemas import EVENT_ORDER, VISIT_KEYS
from pagetrail.sources.scratch import materialize
from pagetrail.sources.tables import read_table

TOP_DIALOGS = 3

_DIALOGS_PER_BLOCK = 128


def dialog_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per interval during which a dialog was open.

    Each row has the closing event, the duration, and how many dialogs of the same family were
    already open. Opening a dialog that is already open does not start a new interval.
    """
    log_df = read_table(spark, data_dir, "interactions")
    open_intervals = (
        build_visit_timeline(
            log_df.where(events.is_action(*DIALOG_ACTIONS)), "action", "target"
        )
        .with_columns(family=events.dialog_family())
        .scan(
            "family",
            close=next_non_null(when(events.closes_dialogs(), struct(*EVENT_ORDER))),
        )
        .where(events.opens_dialog())
        .with_columns(close_event_id=col("close.event_id"))
        .scan("family", "close_event_id", "target", earlier_opens=ordinal())
        .where(col("earlier_opens") == 0)
        .scan("family", "close_event_id", already_open=ordinal())
    )
    return select_result_columns(
        open_intervals.rows,
        col("event_id").alias("open_event_id"),
        "family",
        "target",
        "already_open",
        "close_event_id",
        micros_between("ts", "close.ts").alias("open_us"),
    )


def top_dialogs_per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three dialogs per page, ranked by the distinct visitors who opened them.

    A click is counted only if the page has both the trigger and the dialog.
    """
    trigger_pairs_df = pair_triggers_with_dialogs(
        find_dialog_elements(read_table(spark, data_dir, "page_elements"))
    )
    # Spark applies the per-page top-N limit before the shuffle, so this window processes few rows.
    rank_window = Window.partitionBy("page_id").orderBy(
        desc("visitors"), desc("opens"), "dialog_ord", "family"
    )
    ranked_df = (
        deduplicate_events(
            _load_dialog_requests(spark, data_dir),
            "page_id",
            "family",
            "target",
            "visitor_id",
        )
        .groupBy("page_id", "family", col("target").alias("position"))
        .agg(count_distinct("visitor_id").alias("visitors"), count("*").alias("opens"))
        .join(
            trigger_pairs_df.where(col("dialog_ord").isNotNull()),
            ["page_id", "family", "position"],
        )
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= TOP_DIALOGS)
    )
    return select_result_columns(
        ranked_df, "page_id", "place", "family", "dialog_ord", "visitors", "opens"
    )


def dead_trigger_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dialog clicks that the page cannot handle, labeled ``no_trigger`` or ``no_dialog``."""
    family_counts = [
        struct(
            lit(family.name).alias("family"),
            count_if(has_class(family.trigger_class)).alias("triggers"),
            count_if(has_class(family.dialog_class)).alias("dialogs"),
        ).alias(family.name)
        for family in DIALOG_FAMILIES
    ]
    page_counts_df = (
        read_table(spark, data_dir, "page_elements")
        .groupBy("page_id")
        .agg(*family_counts)
        .select(
            "page_id",
            explode_structs(*(col(family.name) for family in DIALOG_FAMILIES)),
        )
    )
    target = col("target")
    has_trigger = null_to_false((target >= 0) & (target < col("triggers")))
    problem = when(~has_trigger, "no_trigger").when(
        target >= col("dialogs"), "no_dialog"
    )
    dead_clicks_df = (
        lookup_join(
            _load_dialog_requests(spark, data_dir),
            page_counts_df,
            ["page_id", "family"],
        )
        .withColumn("problem", problem)
        .where(col("problem").isNotNull())
    )
    return select_result_columns(
        dead_clicks_df, "event_id", "page_id", "family", "target", "problem"
    ).distinct()


def dialog_co_opens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of a page's dialogs opened in the same visit, with their Jaccard index.

    Pairs are built with a self-join rather than by collecting each visit's dialogs. For visits
    with many dialogs, the join key is salted with a block number to spread the work across tasks.
    Every co-occurring pair appears in the result.
    """
    join_keys = ["page_id", *VISIT_KEYS]
    requests_df = _load_dialog_requests(spark, data_dir).where(
        col("target").isNotNull()
    )
    dialog_key = concat_ws(":", "family", "target").alias("dialog")
    visit_dialogs_df = materialize(
        requests_df.select(*join_keys, dialog_key).distinct()
    )
    multi_dialog_visits_df = (
        visit_dialogs_df.groupBy(*join_keys).count().where(col("count") > 1)
    )
    num_blocks = ceil(col("count") / _DIALOGS_PER_BLOCK)
    candidates_df = lookup_join(visit_dialogs_df, multi_dialog_visits_df, join_keys)
    salted_df = candidates_df.select(
        *join_keys, pmod(F.hash("dialog"), num_blocks), "dialog"
    )
    replicated_df = candidates_df.select(
        *join_keys, explode(sequence(lit(0), num_blocks - 1)), "dialog"
    )
    pairs_df = (
        salted_df.toDF(*join_keys, "block", "dialog_a")
        .join(
            replicated_df.toDF(*join_keys, "block", "dialog_b"), [*join_keys, "block"]
        )
        .where(col("dialog_a") < col("dialog_b"))
        .groupBy("page_id", "dialog_a", "dialog_b")
        .agg(count("*").alias("both_visits"))
    )
    visit_counts_df = visit_dialogs_df.groupBy("page_id", "dialog").count()
    for side in "ab":
        side_counts_df = visit_counts_df.toDF(
            "page_id", f"dialog_{side}", f"visits_{side}"
        )
        pairs_df = pairs_df.join(side_counts_df, ["page_id", f"dialog_{side}"])
    union_size = col("visits_a") + col("visits_b") - col("both_visits")
    jaccard = (col("both_visits") / union_size).alias("jaccard")
    return pairs_df.select("page_id", "dialog_a", "dialog_b", "both_visits", jaccard)


def _load_dialog_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load dialog request events on known pages, adding ``page_id`` and ``family``."""
    layouts_df = read_table(spark, data_dir, "layouts").where(
        col("page_id").isNotNull()
    )
    requests_df = read_table(spark, data_dir, "interactions").where(
        events.is_dialog_request()
    )
    return lookup_join(requests_df, layouts_df, ["layout_id"]).withColumn(
        "family", events.dialog_family()
    )
