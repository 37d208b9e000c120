"""Transition and path analysis of how visits move between sections."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from pagetrail.functions.columns import clamp, null_to_false, select_result_columns
from pagetrail.operators import routes
from pagetrail.operators.equations import solve_per_layout
from pagetrail.operators.intervals import build_section_spans
from pagetrail.operators.log import scrolls_of
from pagetrail.page import CONTACT_SECTION
from pagetrail.plans.joins import lookup_join
from pagetrail.plans.timeline import Timeline
from pagetrail.sources.schemas import SECTION_KEYS
from pagetrail.sources.scratch import materialize
from pagetrail.sources.tables import read_table

TOP_PATHS = 100
# PageRank damping factor: the probability of following a transition instead of jumping at random.
DAMPING = 0.85


def section_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions per layout and section pair, with their share of the source's total."""
    return select_result_columns(
        _load_section_transitions(spark, data_dir),
        "layout_id",
        "from_ord",
        "to_ord",
        "moves",
        "share",
    )


def top_section_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most common full paths through named sections, e.g. ``home>about>contact``."""
    paths = routes.get_top_paths(_load_section_scrolls(spark, data_dir), TOP_PATHS)
    return select_result_columns(paths, "place", "path", "visits")


def section_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each section in its layout's transition graph.

    A dangling node (a section with no outgoing transitions) distributes its score uniformly, as a
    random jump does. Both only scale the solution, so they are omitted and scores are normalised.
    """
    transitions = materialize(_load_section_transitions(spark, data_dir))
    sections = lookup_join(
        read_table(spark, data_dir, "sections"), transitions, ["layout_id"], "left_semi"
    )
    incoming_edges = transitions.select(
        "layout_id",
        col("to_ord").alias("section_ord"),
        col("from_ord").alias("other_ord"),
        (DAMPING * col("share")).alias("weight"),
    )
    solution = solve_per_layout(
        sections.select(*SECTION_KEYS, lit(1.0).alias("constant")), incoming_edges
    )
    totals = solution.groupBy("layout_id").agg(F.sum("value").alias("total"))
    score = (col("value") / col("total")).alias("score")
    return select_result_columns(
        lookup_join(solution, totals, ["layout_id"]), *SECTION_KEYS, score
    )


def contact_reach_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of reaching the contact section from each section before exiting.

    Visits are modelled as a Markov chain over a layout's sections. A section's probability is the
    mean, over its stays, of the next section's probability, using 0 when there is no next section.
    """
    stays = routes.compute_section_stays(_load_section_scrolls(spark, data_dir))
    transition_counts = materialize(
        stays.groupBy(*SECTION_KEYS, "section_id", "next_ord").count()
    )
    is_contact = null_to_false(col("section_id") == CONTACT_SECTION)
    visited_sections = transition_counts.groupBy(*SECTION_KEYS).agg(
        F.sum("count").alias("stays"),
        F.max(is_contact.cast("double")).alias("constant"),
    )
    outgoing_edges = (
        transition_counts.where(~is_contact & col("next_ord").isNotNull())
        .join(visited_sections, list(SECTION_KEYS))
        .withColumns(
            {"other_ord": col("next_ord"), "weight": col("count") / col("stays")}
        )
    )
    solution = solve_per_layout(visited_sections, outgoing_edges).join(
        visited_sections, list(SECTION_KEYS)
    )
    return select_result_columns(
        solution, *SECTION_KEYS, "stays", clamp(col("value"), 0, 1).alias("chance")
    )


def _load_section_scrolls(spark: SparkSession, data_dir: str) -> Timeline:
    scrolls = scrolls_of(read_table(spark, data_dir, "interactions"))
    return routes.match_scrolls_to_sections(
        scrolls, build_section_spans(read_table(spark, data_dir, "sections"))
    )


def _load_section_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    outgoing_total = F.sum("moves").over(Window.partitionBy("layout_id", "from_ord"))
    return (
        routes.compute_section_stays(_load_section_scrolls(spark, data_dir))
        .withColumnsRenamed({"section_ord": "from_ord", "next_ord": "to_ord"})
        .where(col("to_ord").isNotNull())
        .groupBy("layout_id", "from_ord", "to_ord")
        .agg(count("*").alias("moves"))
        .withColumn("share", col("moves") / outgoing_total)
    )
