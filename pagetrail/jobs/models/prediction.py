"""Models that predict a visit's future behaviour, both using a time-based train/test split."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, try_divide, when

from pagetrail.functions import events
from pagetrail.functions.columns import clamp
from pagetrail.operators.backoff import BackoffClassifier
from pagetrail.operators.intervals import (
    interval_match,
    build_section_spans,
    split_into_disjoint_intervals,
)
from pagetrail.operators.log import build_visit_timeline, build_raw_visit_timeline
from pagetrail.operators.state import menu_state, scroll_position
from pagetrail.page import CONTACT_SECTION
from pagetrail.plans.folds import (
    next_non_null,
    last_non_null,
    previous_non_null,
    running_count,
    running_min,
)
from pagetrail.plans.joins import lookup_join
from pagetrail.sources.runs import Run
from pagetrail.sources.scratch import materialize

DEFAULT_SPLIT = datetime(2025, 2, 24, tzinfo=UTC)

NEXT_ACTION = BackoffClassifier(
    features=(
        "last_action",
        "menu_open",
        "open_family",
        "section_id",
        "action_before_last",
    ),
    label="action",
    min_support=25,
)
CONTACT_REACH = BackoffClassifier(
    features=("has_contact", "length_class", "progress"),
    label="reaches",
    min_support=200,
)

_PROGRESS_STEPS = 4


def next_action_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    split: datetime = DEFAULT_SPLIT,
) -> DataFrame:
    """Return the actual and predicted action for each event at or after ``split``.

    The model is trained on earlier events only, written to ``model`` and read back for inference.
    """
    run = Run(spark, data_dir, out_dir, split=split)
    examples = materialize(
        next_action_examples(
            run.read("interactions"), build_section_spans(run.read("sections"))
        )
    )
    model = run.write("model", NEXT_ACTION.fit(examples.where(col("ts") < split)))
    predictions = NEXT_ACTION.predict(model, examples.where(col("ts") >= split))
    defaults = {"predicted": "scroll", "confidence": 0.0}
    return predictions.select("event_id", "action", "predicted", "confidence").fillna(
        defaults
    )


def contact_reach_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    split: datetime = DEFAULT_SPLIT,
) -> DataFrame:
    """Predict, at each event, the probability that the visit later reaches a contact section.

    Only visits starting at or after ``split`` are scored. The ``reaches`` label is true if a later
    scroll in the visit falls within a contact section. The model is trained on earlier visits
    only, written to ``model`` and read back for inference.
    """
    run = Run(spark, data_dir, out_dir, split=split)
    examples = materialize(
        contact_reach_examples(
            run.read("interactions"), build_section_spans(run.read("sections"))
        )
    )
    is_training = col("started_at") < split
    model = run.write("model", CONTACT_REACH.fit(examples.where(is_training)))
    probability = when(col("predicted"), col("confidence")).otherwise(
        1 - col("confidence")
    )
    return CONTACT_REACH.predict(model, examples.where(~is_training)).select(
        "event_id", "reaches", coalesce(probability, lit(0.5)).alias("chance")
    )


def next_action_examples(log: DataFrame, spans: DataFrame) -> DataFrame:
    """Build one example per event, with features from prior events only to avoid label leakage."""
    open_family = when(events.opens_dialog(), events.dialog_family()).when(
        events.closes_dialogs(), "none"
    )
    timeline = (
        build_visit_timeline(log, "layout_id", "action", "target", "scroll_y")
        .scan(
            last_action=previous_non_null("action"),
            menu_open=menu_state().before(),
            open_family=previous_non_null(open_family).otherwise("none"),
            position=scroll_position().before(),
            layout_id=previous_non_null("layout_id"),
        )
        .scan(action_before_last=previous_non_null("last_action"))
    )
    matched = interval_match(
        timeline.rows, split_into_disjoint_intervals(spans), "position", how="left"
    )
    return matched.select("event_id", "ts", "action", *NEXT_ACTION.features)


def contact_reach_examples(log: DataFrame, spans: DataFrame) -> DataFrame:
    """Build one labelled example per event, with visit features up to and including that event.

    ``length_class`` is a log-scale bucket of the running event count, since long visits tend to
    continue longer. ``progress`` buckets the scroll position relative to the contact section's top.
    """
    contact_spans = spans.where(
        (col("section_id") == CONTACT_SECTION) & (col("hi") > col("lo"))
    )
    intervals = split_into_disjoint_intervals(contact_spans).select(
        "layout_id", "lo", "hi", lit(True).alias("in_contact")
    )
    is_contact_scroll = when(events.is_action("scroll"), col("in_contact"))
    timeline = (
        build_raw_visit_timeline(log, "layout_id", "action", "scroll_y")
        .transform(
            lambda df: interval_match(df, intervals, how="left").drop("lo", "hi")
        )
        .once("event_id")
        .scan(
            reaches=next_non_null(is_contact_scroll).otherwise(False),
            started_at=running_min("ts"),
            length_class=running_count().then(lambda count: floor(F.log(4.0, count))),
            position=scroll_position(),
            layout_id=last_non_null("layout_id"),
        )
    )
    contact_offsets = contact_spans.groupBy("layout_id").agg(F.min("lo").alias("goal"))
    progress_ratio = clamp(try_divide("position", "goal"), 0, 1)
    return lookup_join(timeline.rows, contact_offsets, ["layout_id"], "left").select(
        "event_id",
        "started_at",
        "reaches",
        col("goal").isNotNull().alias("has_contact"),
        "length_class",
        floor(_PROGRESS_STEPS * progress_ratio).alias("progress"),
    )
