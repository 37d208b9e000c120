"""Compute the sequence of sections that each visit scrolls through."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    col,
    collect_list,
    count,
    desc,
    floor,
    lit,
    posexplode,
    row_number,
    sort_array,
    split,
    struct,
    xxhash64,
)

from pagetrail.operators.intervals import interval_match, split_into_disjoint_intervals
from pagetrail.operators.log import build_raw_visit_timeline
from pagetrail.plans.folds import next_non_null, ordinal, previous_non_null
from pagetrail.plans.joins import lookup_join
from pagetrail.plans.timeline import Timeline
from pagetrail.sources.schemas import SECTION_KEYS, VISIT_KEYS
from pagetrail.sources.scratch import materialize

PATH_SEPARATOR = ">"

# Long paths are concatenated from chunks of this many steps, which are built in parallel.
_STEPS_PER_CHUNK = 4096


def match_scrolls_to_sections(scrolls: DataFrame, spans: DataFrame) -> Timeline:
    """Match each visit's distinct scrolls to the last containing section, dropping unmatched ones."""
    segments = split_into_disjoint_intervals(spans).drop("cover")
    return (
        build_raw_visit_timeline(scrolls, "layout_id", "scroll_y")
        .transform(lambda df: interval_match(df, segments).drop("scroll_y", "lo", "hi"))
        .once("event_id")
    )


def compute_section_stays(matched_scrolls: Timeline) -> DataFrame:
    """Return one row per stay: a visit's consecutive scrolls in one section, partitioned by layout.

    ``next_ord`` is the section of the visit's next stay on that layout, or null for the last stay.
    """
    return (
        matched_scrolls.scan("layout_id", next_ord=next_non_null("section_ord"))
        .rows.where(~col("section_ord").eqNullSafe(col("next_ord")))
        .select(*VISIT_KEYS, *SECTION_KEYS, "section_id", "next_ord")
    )


def get_top_paths(matched_scrolls: Timeline, limit: int) -> DataFrame:
    """Return ``place, path, visits`` for the ``limit`` most common paths, breaking ties by path.

    A path can be as long as its visit, so visits are grouped by a 128-bit fingerprint aggregated
    from per-step hashes. The path string is built from just one representative visit, and only for
    paths that could rank in the top ``limit``.
    """
    steps = materialize(_build_path_steps(matched_scrolls))
    path_counts = materialize(
        steps.groupBy(*VISIT_KEYS)
        .agg(*(_fingerprint(seed).alias(f"print_{seed}") for seed in (1, 2)))
        .groupBy("print_1", "print_2")
        .agg(count("*").alias("visits"), F.min(struct(*VISIT_KEYS)).alias("example"))
        .select("example.*", "visits")
    )
    top_counts = path_counts.orderBy(desc("visits")).limit(limit)
    candidates = path_counts.where(
        col("visits") >= top_counts.select(F.min("visits")).scalar()
    )

    sort_order = (desc("visits"), col("path"))
    return (
        lookup_join(steps, candidates, VISIT_KEYS)
        .groupBy(
            *VISIT_KEYS, "visits", floor(col("step") / _STEPS_PER_CHUNK).alias("piece")
        )
        .agg(_concat_in_order("step", "name").alias("text"))
        .groupBy(*VISIT_KEYS, "visits")
        .agg(_concat_in_order("piece", "text").alias("path"))
        .orderBy(*sort_order)
        .limit(limit)
        .select(
            row_number().over(Window.orderBy(*sort_order)).alias("place"),
            "path",
            "visits",
        )
    )


def _build_path_steps(matched_scrolls: Timeline) -> DataFrame:
    """Return the section names in each visit's path, numbered by ``step``.

    IDs containing the separator are split into several names, so equal path strings always have
    equal steps.
    """
    section_id = col("section_id")
    names = posexplode(split(section_id, PATH_SEPARATOR)).alias("name_no", "name")
    return (
        matched_scrolls.where(section_id != "")
        .scan(came_from=previous_non_null(section_id))
        .where(~section_id.eqNullSafe(col("came_from")))
        .transform(
            lambda transitions: transitions.select("*", names), then_by=["name_no"]
        )
        .scan(step=ordinal())
        .rows.select(*VISIT_KEYS, "step", "name")
    )


def _fingerprint(seed: int) -> Column:
    return bit_xor(xxhash64(lit(seed), "step", "name"))


def _concat_in_order(order_col: str, text_col: str) -> Column:
    return array_join(
        sort_array(collect_list(struct(order_col, text_col)))[text_col], PATH_SEPARATOR
    )
