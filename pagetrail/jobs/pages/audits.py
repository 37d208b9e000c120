"""Audits for defects in captured pages that make the page script fail or behave incorrectly."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    levenshtein,
    lit,
    size,
    struct,
    substr,
    when,
)

from pagetrail.functions.columns import any_of, select_result_columns, explode_structs
from pagetrail.functions.elements import attribute, has_class, has_tag
from pagetrail.functions.events import is_action
from pagetrail.operators.ancestry import first_descendant, add_nearest_ancestors
from pagetrail.operators.handlers import dependency_aggregates, find_feature_blockers
from pagetrail.operators.pairing import (
    find_dialog_elements,
    pair_triggers_with_dialogs,
    positional_pair,
)
from pagetrail.operators.selectors import in_document_order
from pagetrail.page import (
    DIALOG_FAMILIES,
    FEATURES,
    REQUIRED_CONTROLS,
    SCRIPT_CLASSES,
    DialogFamily,
)
from pagetrail.plans.counts import compute_partial_distinct_counts
from pagetrail.plans.joins import lookup_join
from pagetrail.sources.schemas import VISIT_KEYS
from pagetrail.sources.scratch import materialize
from pagetrail.sources.tables import read_table


def page_script_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages whose script fails on load due to a missing control, along with their traffic."""
    missing_controls = [
        when(~bool_or(has_class(name)), name) for name in REQUIRED_CONTROLS
    ]
    failing_pages = (
        read_table(spark, data_dir, "page_elements")
        .groupBy("page_id")
        .agg(array_compact(array(*missing_controls)).alias("lacking"))
        .where(size("lacking") > 0)
    )
    traffic = _page_traffic(spark, data_dir)
    return select_result_columns(
        failing_pages.join(traffic, "page_id", "left").fillna(
            0, ["visits", "visitors"]
        ),
        "page_id",
        get("lacking", 0).alias("stops_at"),
        size("lacking").alias("missing"),
        "visits",
        "visitors",
    )


def script_dependency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each page's two libraries and two stylesheets as ``ok``, ``missing`` or ``late``.

    A library is late if it loads after the page's own script, ``main_ord``: the last external
    script that is neither library. ``visits`` is the page's traffic, regardless of status.
    """
    pages = (
        read_table(spark, data_dir, "page_elements")
        .groupBy("page_id")
        .agg(array(*dependency_aggregates().values()).alias("dependencies"))
        .join(_page_traffic(spark, data_dir), "page_id", "left")
        .fillna(0, ["visits"])
    )
    return select_result_columns(pages, "page_id", inline("dependencies"), "visits")


def unbound_handler_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each script feature is initialised on each page, and the events lost if not.

    A missing library or control aborts the script, so it also blocks every later feature.
    ``blockers`` lists everything that must be fixed, in script execution order.
    """
    # Encode features by index until after the aggregation, as an index is smaller than a name.
    feature_index = coalesce(
        *(
            when(is_action(*f.actions), index)
            for index, f in enumerate(FEATURES)
            if f.actions
        )
    )
    events = (
        read_table(spark, data_dir, "interactions")
        .where(feature_index.isNotNull())
        .select(*VISIT_KEYS, "layout_id", feature_index.alias("feature"), "event_id")
    )
    partial_counts = compute_partial_distinct_counts(
        events, [*VISIT_KEYS, "layout_id", "feature"], "event_id", "events"
    )
    feature_usage = (
        lookup_join(
            partial_counts, read_table(spark, data_dir, "layouts"), ["layout_id"]
        )
        .groupBy("page_id", "feature")
        .agg(
            F.sum("events").alias("events"), count_distinct(*VISIT_KEYS).alias("visits")
        )
        .withColumn("feature", get(lit([f.name for f in FEATURES]), "feature"))
    )
    is_initialised = col("blockers") == ""
    loss_columns = (
        coalesce(when(~is_initialised, col(name)), lit(0)).alias(f"lost_{name}")
        for name in ("events", "visits")
    )
    return (
        find_feature_blockers(read_table(spark, data_dir, "page_elements"))
        .join(feature_usage, ["page_id", "feature"], "left")
        .select(
            "page_id",
            "feature",
            "blockers",
            is_initialised.alias("set_up"),
            *loss_columns,
        )
    )


def dialog_pairing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each trigger opens its expected dialog: the first one inside its parent element.

    The script pairs by position, so one missing element leaves all later triggers ``shifted``.
    Other verdicts are ``ok``, ``no_dialog`` (none paired) and ``detached`` (none in the parent).
    """
    elements = read_table(spark, data_dir, "page_elements").drop("tag", "attrs")
    pairs = pair_triggers_with_dialogs(
        find_dialog_elements(elements)
    ).withColumnRenamed("dialog_ord", "paired_ord")
    trigger_keys = ["page_id", "family", "trigger_ord"]
    status = (
        when(isnull("paired_ord"), "no_dialog")
        .when(isnull("beside_ord"), "detached")
        .when(col("paired_ord") == col("beside_ord"), "ok")
        .otherwise("shifted")
    )
    joined = pairs.join(_find_sibling_dialogs(elements), trigger_keys)
    return select_result_columns(
        joined, *trigger_keys, "paired_ord", "beside_ord", status.alias("verdict")
    )


def unusable_dialog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dialogs that cannot be opened (no trigger) or dismissed (no close button)."""
    elements = read_table(spark, data_dir, "page_elements").drop("tag", "attrs")
    classes = [
        c
        for f in DIALOG_FAMILIES
        for c in (f.trigger_class, f.dialog_class, f.close_class)
    ]
    close_buttons = {
        f.name: first_descendant(has_class(f.close_class)) for f in DIALOG_FAMILIES
    }
    candidates = in_document_order(
        elements.where(any_of(map(has_class, classes)))
    ).scan(**close_buttons)

    can_close = any_of(
        (col("family") == name) & isnotnull(name) for name in close_buttons
    )
    dialog_elements = materialize(
        find_dialog_elements(candidates.rows, *close_buttons).withColumn(
            "can_close", can_close
        )
    )
    dialogs, triggers = (
        dialog_elements.where(col("role") == role) for role in ("dialog", "trigger")
    )
    audited = select_result_columns(
        positional_pair(dialogs, triggers, ["page_id", "family"], ["elem_ord"]),
        "page_id",
        "family",
        "position",
        col("left.elem_ord").alias("dialog_ord"),
        col("right").isNotNull().alias("can_open"),
        "left.can_close",
    )
    return audited.where(~col("can_open") | ~col("can_close"))


def broken_anchor_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find in-page links whose fragment refers to a missing or duplicate element id."""
    elements = read_table(spark, data_dir, "page_elements")
    href = attribute("href")
    anchors = elements.where(
        has_tag("a") & href.startswith("#") & (href != "#")
    ).select("page_id", "elem_ord", substr(href, lit(2)).alias("fragment"))
    targets = elements.groupBy("page_id", attribute("id").alias("fragment")).agg(
        count("*").alias("targets"), F.min("elem_ord").alias("first_target_ord")
    )
    broken_anchors = (
        lookup_join(anchors, targets, ["page_id", "fragment"], "left")
        .fillna(0, ["targets"])
        .where(col("targets") != 1)
    )
    return select_result_columns(
        broken_anchors, "page_id", "elem_ord", "fragment", "targets", "first_target_ord"
    )


def class_typo_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find class names at Levenshtein distance 1 from a class that the script expects.

    ``pages_without`` counts the pages that have only the misspelling and so are likely broken.
    """
    class_name = col("found")
    # A single edit leaves half of a name intact, which filters out most tokens before the shuffle.
    is_candidate = any_of(
        class_name.startswith(name[: len(name) // 2])
        | class_name.endswith(name[len(name) // 2 :])
        for name in SCRIPT_CLASSES
    )
    class_counts = (
        read_table(spark, data_dir, "page_elements")
        .select("page_id", explode(array_distinct("classes")).alias("found"))
        .where(is_candidate)
        .groupBy("page_id", "found")
        .count()
    )
    is_exact_match = class_name.isin(*SCRIPT_CLASSES)
    exact_matches = class_counts.where(is_exact_match).toDF(
        "page_id", "wanted", "right_count"
    )
    return (
        class_counts.where(~is_exact_match)
        .withColumn("wanted", explode(lit(list(SCRIPT_CLASSES))))
        .where(levenshtein("found", "wanted") == 1)
        .join(exact_matches, ["page_id", "wanted"], "left")
        .groupBy("wanted", "found")
        .agg(
            F.sum("count").alias("element_count"),
            count("*").alias("page_count"),
            count_if(isnull("right_count")).alias("pages_without"),
        )
    )


def _page_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``page_id, visits, visitors`` for pages with at least one visit."""
    views = (
        read_table(spark, data_dir, "interactions")
        .select("layout_id", *VISIT_KEYS)
        .distinct()
    )
    return (
        lookup_join(views, read_table(spark, data_dir, "layouts"), ["layout_id"])
        .groupBy("page_id")
        .agg(
            count_distinct(*VISIT_KEYS).alias("visits"),
            count_distinct("visitor_id").alias("visitors"),
        )
    )


def _find_sibling_dialogs(elements: DataFrame) -> DataFrame:
    """Return ``page_id, family, trigger_ord, beside_ord`` for each trigger.

    Finds each element's first descendant dialog per family and propagates it to its children.
    """

    def build_trigger_struct(family: DialogFamily) -> Column:
        sibling_ord = col("parent")[family.name].alias("beside_ord")
        return when(
            has_class(family.trigger_class),
            struct(lit(family.name).alias("family"), sibling_ord),
        )

    first_dialogs = {
        f.name: first_descendant(has_class(f.dialog_class)) for f in DIALOG_FAMILIES
    }
    pages = in_document_order(elements).scan(**first_dialogs)
    return add_nearest_ancestors(pages, parent=struct(*first_dialogs)).rows.select(
        "page_id",
        col("elem_ord").alias("trigger_ord"),
        explode_structs(*map(build_trigger_struct, DIALOG_FAMILIES)),
    )
