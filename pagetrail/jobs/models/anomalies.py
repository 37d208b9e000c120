"""Anomaly scoring for visits, used to exclude bot traffic from reports."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    greatest,
    isnotnull,
    lit,
    log1p,
    nullif,
    percentile_approx,
    sqrt,
    stddev,
    struct,
    when,
)

from pagetrail.functions.columns import nan_to_null
from pagetrail.functions.events import IDLE_TIMEOUT, is_action
from pagetrail.functions.times import micros, micros_between
from pagetrail.operators.intervals import build_section_spans
from pagetrail.operators.log import build_visit_timeline
from pagetrail.page import CLICK_ACTIONS
from pagetrail.plans.folds import previous_non_null
from pagetrail.plans.joins import lookup_join
from pagetrail.sources.schemas import VISIT_KEYS
from pagetrail.sources.scratch import materialize
from pagetrail.sources.tables import read_table

ANOMALY_THRESHOLD = 4.0


class AnomalySignal(NamedTuple):
    """A visit feature that contributes to the anomaly score.

    ``direction`` is 1 if high values of the ``trait`` column are anomalous and -1 if low ones are.
    ``least_spread`` is a floor on the scale, so low-variance features do not inflate z-scores.
    """

    trait: str
    direction: int
    least_spread: float


ANOMALY_SIGNALS = {
    "metronomic": AnomalySignal("log_gap_spread", -1, 0.1),
    "hurried": AnomalySignal("mean_log_gap", -1, 0.2),
    "endless": AnomalySignal("log_events", 1, 0.5),
    "odd_order": AnomalySignal("mean_surprise", 1, 0.1),
    "fixed_stride": AnomalySignal("same_stride_share", 1, 0.1),
    "off_page": AnomalySignal("off_page_share", 1, 0.1),
    "jumpy": AnomalySignal("mean_stride_share", 1, 0.1),
    "rehearsed": AnomalySignal("repeated_move_share", 1, 0.1),
}
FEATURE_COLUMNS = tuple(signal.trait for signal in ANOMALY_SIGNALS.values())

# Event count at which a visit's score is halved; short visits provide little evidence.
_HALF_EVIDENCE_EVENTS = 10
# Assumed correlation between a visitor's visits, which reduces their effective sample size.
_VISIT_CORRELATION = 0.3
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Tolerance for touch screen overscroll past either end of a page, in pixels.
_OVERSCROLL = 200


def unusual_visit_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit's anomaly ``score``, strongest signal (``reason``) and ``unusual`` flag.

    Each feature is converted to a one-sided robust z-score relative to the median visit, and the
    score is the L2 norm of that vector. The baseline is computed over visits rather than events,
    so high-volume bots cannot dominate it. Signals are also aggregated across each visitor's
    visits to detect small but consistent deviations, and the higher of the two scores is used.
    """
    log = read_table(spark, data_dir, "interactions")
    visits = materialize(
        compute_visit_features(
            log, build_section_spans(read_table(spark, data_dir, "sections"))
        )
    )
    quartiles = (
        percentile_approx(feature, [0.25, 0.5, 0.75]).alias(feature)
        for feature in FEATURE_COLUMNS
    )
    baseline = visits.agg(*quartiles).first()

    def one_sided_z_score(signal: AnomalySignal) -> Column:
        q1, median, q3 = baseline[signal.trait] or (0.0, 0.0, 0.0)
        scale = max((q3 - q1) / _NORMAL_IQR, signal.least_spread)
        return greatest(
            signal.direction * (col(signal.trait) - median) / scale, lit(0.0)
        )

    weight = col("events") / (col("events") + _HALF_EVIDENCE_EVENTS)
    z_scores = visits.withColumns(
        {
            name: weight * one_sided_z_score(signal)
            for name, signal in ANOMALY_SIGNALS.items()
        }
    )
    visit_count = count("*")
    stddev_of_sum = sqrt(
        visit_count + _VISIT_CORRELATION * visit_count * (visit_count - 1)
    )
    visitor_scores = (
        z_scores.groupBy("visitor_id")
        .agg(*((F.sum(name) / stddev_of_sum).alias(name) for name in ANOMALY_SIGNALS))
        .select("visitor_id", _score_and_reason().alias("habit"))
    )
    scored = lookup_join(z_scores, visitor_scores, ["visitor_id"]).withColumn(
        "verdict", greatest(_score_and_reason(), "habit")
    )
    is_anomalous = (col("verdict.score") >= ANOMALY_THRESHOLD).alias("unusual")
    return scored.select(
        *VISIT_KEYS,
        "events",
        "verdict.score",
        is_anomalous,
        "verdict.reason",
        *FEATURE_COLUMNS,
    )


def _score_and_reason() -> Column:
    """Return a struct of the signals' L2 norm (``score``) and the strongest signal (``reason``)."""
    score = sqrt(sum(col(name) ** 2 for name in ANOMALY_SIGNALS))
    strongest = greatest(
        *(struct(col(n).alias("z"), lit(n).alias("name")) for n in ANOMALY_SIGNALS)
    )
    return struct(
        score.alias("score"), when(score > 0, strongest["name"]).alias("reason")
    )


def compute_visit_features(log: DataFrame, spans: DataFrame) -> DataFrame:
    """Return one row per visit with ``events`` and each feature; features without data are null."""
    transitions = materialize(_event_transitions(log, spans))
    # Unknown actions are mapped to "other", so there are at most 15 * 14 pairs to broadcast.
    return (
        transitions.join(
            broadcast(_transition_surprisals(transitions)), ["last_action", "action"]
        )
        .groupBy(*VISIT_KEYS)
        .agg(
            count("*").alias("events"),
            stddev("log_gap").alias("log_gap_spread"),
            avg("log_gap").alias("mean_log_gap"),
            F.log(count("*")).alias("log_events"),
            avg("surprise").alias("mean_surprise"),
            avg(col("same_stride").cast("int")).alias("same_stride_share"),
            avg(col("off_page").cast("int")).alias("off_page_share"),
            avg("stride_share").alias("mean_stride_share"),
        )
        .join(_repeated_move_shares(transitions), list(VISIT_KEYS), "left")
    )


def _repeated_move_shares(transitions: DataFrame) -> DataFrame:
    """Compute the share of each visit's distinct scroll moves seen in its visitor's other visits.

    Moves match on exact positions. A replayed recording is only detectable once it repeats.
    """
    moves = transitions.where(isnotnull("move")).select(*VISIT_KEYS, "move").distinct()
    move_counts = moves.groupBy("visitor_id", "move").count()
    return (
        lookup_join(moves, move_counts, ["visitor_id", "move"])
        .groupBy(*VISIT_KEYS)
        .agg(avg((col("count") > 1).cast("int")).alias("repeated_move_share"))
    )


def _event_transitions(log: DataFrame, spans: DataFrame) -> DataFrame:
    """Compute each event's action transition, time gap and scroll movement within its visit."""
    layout_bounds = spans.groupBy("layout_id").agg(
        F.min("lo").alias("lo"), F.max("hi").alias("hi")
    )
    y = col("y")
    gap = micros_between("ts_before", "ts")
    timeline = (
        build_visit_timeline(log, "layout_id", "action", "scroll_y")
        .with_columns(
            action=when(is_action("scroll", *CLICK_ACTIONS), col("action")).otherwise(
                "other"
            ),
            y=when(is_action("scroll"), nan_to_null("scroll_y")),
        )
        .scan(
            ts_before=previous_non_null("ts"),
            last_action=previous_non_null("action").otherwise("start"),
            y_before=previous_non_null(y),
        )
        .with_columns(stride=nullif(F.abs(y - col("y_before")), lit(0.0)))
        .scan(
            same_stride=previous_non_null("stride").then(
                lambda prev_stride: prev_stride == col("stride")
            )
        )
    )
    stride = col("stride")
    height = col("hi") - col("lo")
    return lookup_join(timeline.rows, layout_bounds, ["layout_id"], "left").select(
        *VISIT_KEYS,
        "last_action",
        "action",
        "same_stride",
        when(gap <= micros(IDLE_TIMEOUT), log1p(gap / 1000)).alias("log_gap"),
        (~y.between(col("lo") - _OVERSCROLL, col("hi") + _OVERSCROLL)).alias(
            "off_page"
        ),
        when(stride <= height, stride / height).alias("stride_share"),
        when(y.isNotNull(), struct("y_before", "y")).alias("move"),
    )


def _transition_surprisals(transitions: DataFrame) -> DataFrame:
    """Compute each action's surprisal given the previous one, counting a pair once per visit."""
    pair_counts = transitions.groupBy("last_action", "action").agg(
        count_distinct(*VISIT_KEYS).alias("visits")
    )
    total = F.sum("visits").over(Window.partitionBy("last_action"))
    return pair_counts.select(
        "last_action", "action", F.log(total / col("visits")).alias("surprise")
    )
