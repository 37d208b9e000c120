"""Scroll depth distributions, heatmaps and quantiles."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    floor,
    greatest,
    lit,
    percentile_approx,
)

from pagetrail.functions.columns import clamp, nan_to_null, select_result_columns
from pagetrail.operators.flags import width_band
from pagetrail.operators.log import deduplicate_events, scrolls_of
from pagetrail.plans.joins import lookup_join
from pagetrail.sources.schemas import VISIT_KEYS
from pagetrail.sources.tables import read_table

_DEPTH_BUCKET_PIXELS = 100
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The rank error of an estimate is at most the scroll count divided by this value.
_QUANTILE_ACCURACY = 2000


def scroll_depth_by_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per 10% scroll depth bucket for narrow, medium and wide layouts.

    A view is one visit on one layout, and its depth is its maximum scroll position.
    """
    page_heights = (
        read_table(spark, data_dir, "sections")
        .groupBy("layout_id")
        .agg(F.max(col("top") + col("height")).alias("bottom"))
        .where(col("bottom") > 0)
        .join(read_table(spark, data_dir, "layouts"), "layout_id")
    )
    views = (
        _load_positioned_scrolls(spark, data_dir)
        .groupBy(*VISIT_KEYS, "layout_id")
        .agg(F.max("scroll_y").alias("deepest"))
    )
    depth_bucket = floor(clamp(10 * col("deepest") / col("bottom"), 0, 9))
    return (
        lookup_join(views, page_heights, ["layout_id"])
        .groupBy(
            width_band("measured_w").alias("width_band"), depth_bucket.alias("tenth")
        )
        .agg(count("*").alias("views"))
        .withColumn(
            "share",
            col("views") / F.sum("views").over(Window.partitionBy("width_band")),
        )
    )


def scroll_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scrolls and distinct visitors per 100-pixel bucket of each layout.

    ``heat`` is normalised to 1 for the layout's busiest bucket. Negative positions are clamped to 0.
    """
    finite_scrolls = _load_positioned_scrolls(spark, data_dir).where(
        F.abs("scroll_y") != float("inf")
    )
    pixel_y = floor(greatest("scroll_y", lit(0.0)))
    bucketed_scrolls = finite_scrolls.withColumn(
        "strip_top", pixel_y - pixel_y % _DEPTH_BUCKET_PIXELS
    )
    # This window runs over one row per bucket, regardless of the layout's scroll count.
    max_scrolls = F.max("scrolls").over(Window.partitionBy("layout_id"))
    return (
        deduplicate_events(bucketed_scrolls, "layout_id", "strip_top", "visitor_id")
        .groupBy("layout_id", "strip_top")
        .agg(
            count("*").alias("scrolls"), count_distinct("visitor_id").alias("visitors")
        )
        .withColumn("heat", col("scrolls") / max_scrolls)
    )


def approx_scroll_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each layout's exact scroll count and approximate p50, p90 and p99 scroll positions.

    The quantile sketches are merged from partial aggregates, so no per-layout sort is needed.
    """
    scrolls = deduplicate_events(
        _load_positioned_scrolls(spark, data_dir), "layout_id", "scroll_y"
    )
    estimates = percentile_approx(
        "scroll_y", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    layout_stats = scrolls.groupBy("layout_id").agg(
        count("*").alias("scrolls"), estimates.alias("q")
    )
    quantiles = (col("q")[index].alias(name) for index, name in enumerate(_QUANTILES))
    return select_result_columns(layout_stats, "layout_id", "scrolls", *quantiles)


def _load_positioned_scrolls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load scroll events that have a layout id and a non-null, non-NaN position."""
    scrolls = scrolls_of(read_table(spark, data_dir, "interactions"))
    return scrolls.where(
        col("layout_id").isNotNull() & nan_to_null("scroll_y").isNotNull()
    )
