"""K-means clustering of visits by their distribution of actions."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    lit,
    struct,
    var_pop,
)

from pagetrail.functions.columns import explode_structs
from pagetrail.functions.events import is_action
from pagetrail.operators.log import build_visit_timeline
from pagetrail.page import DIALOG_ACTIONS, MENU_ACTIONS, SLIDE_ACTIONS
from pagetrail.sources.runs import Run
from pagetrail.sources.schemas import VISIT_KEYS
from pagetrail.sources.scratch import materialize

NUM_CLUSTERS = 4
ACTION_SHARES = {
    "scroll_share": ("scroll",),
    "menu_share": MENU_ACTIONS,
    "dialog_share": DIALOG_ACTIONS,
    "slide_share": SLIDE_ACTIONS,
}

# K-means can converge to a poor local minimum when initialised on outliers. Try up to _MAX_STARTS
# seeds while the ratio of within-cluster to total sum of squares exceeds this threshold.
_ACCEPTABLE_COST_RATIO = 0.4
_MAX_STARTS = 5


def visit_behaviour_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each visit's scroll, menu, dialog and carousel event shares and its k-means cluster.

    Writes ``centres``, which :func:`assign_clusters` can use to assign new visits.
    """
    run = Run(spark, data_dir, out_dir)
    action_shares = materialize(compute_action_shares(run.read("interactions")))
    return assign_clusters(
        action_shares, run.write("centres", fit_centres(action_shares))
    )


def compute_action_shares(log: DataFrame) -> DataFrame:
    """Return one row per visit with the share of its events in each ``ACTION_SHARES`` category."""
    shares = [
        avg(is_action(*actions).cast("int")).alias(name)
        for name, actions in ACTION_SHARES.items()
    ]
    return build_visit_timeline(log, "action").rows.groupBy(*VISIT_KEYS).agg(*shares)


def fit_centres(action_shares: DataFrame) -> DataFrame:
    """Return each centre's ``cluster_no`` and ``ACTION_SHARES``, by descending scroll share.

    Visits with identical shares are merged into one weighted point, which does not affect the
    result. If there are at most ``NUM_CLUSTERS`` distinct points, each becomes a centre.
    """
    points = materialize(
        action_shares.groupBy(array(*ACTION_SHARES).alias("mix")).agg(
            count("*").alias("visits")
        )
        # Sort so that the seeded initialisation is deterministic.
        .orderBy("mix")
    )
    centres = [point["mix"] for point in points.take(NUM_CLUSTERS + 1)]
    if not centres:
        return action_shares.select(
            lit(0).cast("long").alias("cluster_no"), *ACTION_SHARES
        )
    if len(centres) > NUM_CLUSTERS:
        total_sum_of_squares = action_shares.agg(
            count("*") * sum(map(var_pop, ACTION_SHARES))
        ).first()[0]
        model = _fit_k_means(points, _ACCEPTABLE_COST_RATIO * total_sum_of_squares)
        centres = [centre.tolist() for centre in model.clusterCenters()]
    centres.sort(reverse=True)
    rows = [
        struct(lit(i).cast("long"), *map(lit, centre))
        for i, centre in enumerate(centres)
    ]
    return (
        action_shares.sparkSession.range(1)
        .select(explode_structs(*rows))
        .toDF("cluster_no", *ACTION_SHARES)
    )


def assign_clusters(action_shares: DataFrame, centres: DataFrame) -> DataFrame:
    """Add the ``cluster_no`` of the nearest centre."""
    distances = [
        struct(
            sum((col(name) - centre[name]) ** 2 for name in ACTION_SHARES).alias(
                "distance"
            ),
            lit(centre["cluster_no"]).alias("cluster_no"),
        )
        for centre in centres.take(NUM_CLUSTERS)
    ]
    nearest = array_min(array(*distances))["cluster_no"] if distances else lit(None)
    return action_shares.withColumn("cluster_no", nearest.cast("long"))


def _fit_k_means(points: DataFrame, acceptable_cost: float) -> KMeansModel:
    vectors = points.withColumn("features", array_to_vector(col("mix")))
    k_means = KMeans(
        k=NUM_CLUSTERS, weightCol="visits", maxIter=100, tol=0.0, solver="row"
    )
    models = []
    for seed in range(_MAX_STARTS):
        models.append(k_means.setSeed(seed).fit(vectors))
        if models[-1].summary.trainingCost <= acceptable_cost:
            break
    return min(models, key=lambda model: model.summary.trainingCost)
