"""Data quality checks to run before analyzing or replaying the interaction log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit

from pagetrail.functions.columns import nan_to_null
from pagetrail.functions.events import is_action, is_late
from pagetrail.functions.times import utc_day
from pagetrail.page import CLICK_ACTIONS, ACTIONS_WITH_TARGET
from pagetrail.plans.joins import lookup_join
from pagetrail.sources.tables import read_table

# A visitor with more than this fraction of all log rows is a heavy hitter.
HEAVY_HITTER_SHARE = 0.002


def log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows, distinct events, and late or invalid events per UTC arrival day.

    An event that fails several checks is counted under each.
    """
    known_layouts_df = read_table(spark, data_dir, "layouts").select(
        "layout_id", lit(True).alias("known")
    )
    quality_flags = {
        "late": is_late(),
        "unknown_action": ~is_action("scroll", *CLICK_ACTIONS),
        "unknown_layout": isnull("known"),
        "bad_position": is_action("scroll") & nan_to_null("scroll_y").isNull(),
        "missing_target": is_action(*ACTIONS_WITH_TARGET) & isnull("target"),
    }
    return (
        lookup_join(
            read_table(spark, data_dir, "interactions"),
            known_layouts_df,
            ["layout_id"],
            "left",
        )
        .withColumns({"day": utc_day("received_at"), **quality_flags})
        .groupBy("event_id", "day", *quality_flags)
        .agg(count("*").alias("copies"))
        .groupBy("day")
        .agg(
            F.sum("copies").alias("raw_rows"),
            count("*").alias("events"),
            *(count_if(flag).alias(flag) for flag in quality_flags),
        )
    )


def approx_heavy_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heavy-hitter visitors, such as unattended screens, with their row counts.

    An estimate would suffice, but the counts are exact: the job reads one column and partially
    aggregates before the shuffle, so a probabilistic sketch would save little.
    """
    visitors_df = read_table(spark, data_dir, "interactions").select("visitor_id")
    return (
        visitors_df.groupBy("visitor_id")
        .agg(count("*").alias("est_rows"))
        .withColumn("total_rows", lit(visitors_df.count()).cast("long"))
        .where(col("est_rows") > HEAVY_HITTER_SHARE * col("total_rows"))
    )
