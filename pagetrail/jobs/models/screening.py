"""Bot detection for all visits, trained on the subset of page loads with human verification."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    lit,
    log,
    pmod,
    transform,
    try_divide,
    when,
    xxhash64,
)

from pagetrail.jobs.models.anomalies import FEATURE_COLUMNS, compute_visit_features
from pagetrail.operators.intervals import build_section_spans
from pagetrail.plans.joins import lookup_join
from pagetrail.sources.schemas import VISIT_KEYS
from pagetrail.sources.scratch import materialize
from pagetrail.sources.tables import read_table

# One in this many visitors is held out from training, along with all their visits.
HOLDOUT_MODULUS = 5

# All features are non-negative, so trees can isolate missing values with a negative sentinel.
_MISSING_FEATURE_VALUE = -1.0


def scripted_visit_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability (``chance``) that each screened visit fails human verification.

    A random forest is trained on the labelled visits' timing, action and position features, plus
    visitor-level averages that help classify short visits. The verification result is never a
    feature, and a minimum leaf size limits the effect of label noise. ``scripted`` flags a
    probability of at least 0.5, and ``held_out`` marks the visitors reserved for evaluation.
    """
    spans = build_section_spans(read_table(spark, data_dir, "sections"))
    visits = materialize(
        compute_visit_features(read_table(spark, data_dir, "screened_events"), spans)
    )
    labels = read_table(spark, data_dir, "visit_checks").select(*VISIT_KEYS, "passed")
    is_held_out = pmod(xxhash64("visitor_id"), lit(HOLDOUT_MODULUS)) == 0
    with_labels = _with_features(visits).join(labels, list(VISIT_KEYS), "left")
    examples = materialize(with_labels.withColumn("held_out", is_held_out)).withColumn(
        "features", array_to_vector(col("traits"))
    )

    training = examples.where("passed IS NOT NULL AND NOT held_out")
    if training.where("NOT passed").isEmpty():
        scored = examples.withColumn("chance", lit(0.0))
    else:
        classifier = RandomForestClassifier(
            numTrees=24, maxDepth=8, minInstancesPerNode=5, seed=1
        )
        model = classifier.fit(
            training.withColumn("label", (~col("passed")).cast("double"))
        )
        probability = vector_to_array(col("probability"))[1]
        # Copying drops the training summary, which references the session and is not serializable.
        scored = model.copy().transform(examples).withColumn("chance", probability)
    is_scripted = (col("chance") >= 0.5).alias("scripted")
    return scored.select(
        *VISIT_KEYS, "events", "passed", "held_out", "chance", is_scripted
    )


def _with_features(visits: DataFrame) -> DataFrame:
    """Assemble visit features, event-weighted visitor means and log visit count into ``traits``."""
    event_count = col("events")
    weighted_means = [
        try_divide(
            F.sum(event_count * col(name)), F.sum(when(isnotnull(name), event_count))
        )
        for name in FEATURE_COLUMNS
    ]
    visitors = visits.groupBy("visitor_id").agg(
        array(*weighted_means, log(count("*"))).alias("usual")
    )
    features = transform(
        concat(array(*FEATURE_COLUMNS), "usual"),
        lambda value: coalesce(value, lit(_MISSING_FEATURE_VALUE)),
    )
    return lookup_join(visits, visitors, ["visitor_id"]).select(
        *VISIT_KEYS, "events", features.alias("traits")
    )
