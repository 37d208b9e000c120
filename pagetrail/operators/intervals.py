"""Range joins between scroll positions and the sections of their layout.

An interval is a row with ``lo`` and ``hi`` that contains the positions ``lo < y <= hi``. Null and
NaN positions never match.

The join key includes a grid *cell*, a bin of ``2**level`` pixels, so a position is compared only
with nearby intervals. This also reduces skew by spreading a hot layout over several join keys.
Intervals of typical height share the default level. A much taller or shorter interval is assigned a
level based on its height, where it spans two cells, and each position probes every level used by
its layout.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    log2,
    posexplode,
    sequence,
    struct,
    when,
)

from pagetrail.functions.columns import clamp, null_to_false
from pagetrail.page import SECTION_OFFSET
from pagetrail.plans.blocks import (
    BLOCK_KEYS,
    enclosing_blocks,
    levels_up_to,
    tiling_blocks,
)
from pagetrail.plans.folds import previous_non_null, running_count, running_max
from pagetrail.plans.joins import hint_build_side, lookup_join
from pagetrail.plans.timeline import Timeline
from pagetrail.sources.scratch import materialize

NO_SECTION = -1

_DEFAULT_LEVEL = 11
# From one pixel to 64 cells.
_DEFAULT_HEIGHT_RANGE = (1, 2 ** (_DEFAULT_LEVEL + 6))
# Positions beyond the top level's range are clamped to the outermost cells, so they still match.
_MAX_LEVEL = 60


def build_section_spans(
    sections: DataFrame, offset: float = SECTION_OFFSET
) -> DataFrame:
    """Return sections with the interval of scroll positions in which each is active."""
    lo = col("top") - offset
    return sections.withColumns({"lo": lo, "hi": lo + col("height")}).drop(
        "top", "height"
    )


def covers(position_col: str) -> Column:
    """Return whether the row's interval contains ``position_col``. The result is never null."""
    return null_to_false(
        (col(position_col) > col("lo")) & (col(position_col) <= col("hi"))
    )


def interval_match(
    points: DataFrame,
    intervals: DataFrame,
    position_col: str = "scroll_y",
    on: Sequence[str] = ("layout_id",),
    how: str = "inner",
) -> DataFrame:
    """Join each point to every interval that contains it and matches on the join keys ``on``.

    With ``how="left"``, an unmatched point produces one row with nulls. ``points`` may be a
    streaming DataFrame. Spark broadcasts the intervals if they are under the broadcast threshold;
    otherwise it uses a shuffle join, and adaptive query execution splits skewed partitions.
    """
    if how not in ("inner", "left"):
        raise ValueError("An interval match is either inner or left.")
    intervals = intervals.where(col("hi") > col("lo"))
    outlier_keys = intervals.where(~_in_default_height_range()).select(*on)
    if outlier_keys.isEmpty():
        return _join_by_cell(
            points, intervals, position_col, lit(_DEFAULT_LEVEL), on, how
        )

    multilevel_intervals = lookup_join(intervals, outlier_keys, on, "left_semi").select(
        *on, "lo", "hi"
    )
    # Levels are probed independently, so detect an unmatched point by matching it to a gap instead.
    gaps = (
        materialize(_find_gaps(multilevel_intervals, on))
        if how == "left"
        else multilevel_intervals.limit(0)
    )
    levels = (
        multilevel_intervals.union(gaps)
        .groupBy(*on)
        .agg(collect_set(_grid_level()).alias("_levels"))
    )
    is_valid_position = (col(position_col) > -math.inf) & (
        col(position_col) <= math.inf
    )
    probes = (
        lookup_join(points, hint_build_side(materialize(levels), on), on, "left")
        .withColumn("_levels", when(is_valid_position, col("_levels")))
        .withColumn("_probe", explode(coalesce("_levels", lit([_DEFAULT_LEVEL]))))
    )
    tagged_intervals = intervals.withColumn("_real", lit(True))
    # A union, even with an empty DataFrame, would drop any join hint on the intervals.
    if how == "left":
        tagged_intervals = tagged_intervals.unionByName(gaps, allowMissingColumns=True)
    return (
        _join_by_cell(probes, tagged_intervals, position_col, col("_probe"), on, how)
        .where(isnull("_levels") | isnotnull("lo"))
        .withColumns({bound: when(col("_real"), col(bound)) for bound in ("lo", "hi")})
        .drop("_levels", "_probe", "_real")
    )


def section_ord_or_sentinel() -> Column:
    """Return ``section_ord`` after a left interval join, or -1 for an unmatched point."""
    return coalesce("section_ord", lit(NO_SECTION)).alias("section_ord")


def with_scroll_counts(intervals: DataFrame, scrolls: DataFrame) -> DataFrame:
    """Add ``scrolls``, the number of distinct scroll events in each interval."""
    interval_keys = ["layout_id", "lo", "hi"]
    matched = interval_match(scrolls, intervals.select(*interval_keys).distinct())
    counts = matched.groupBy(*interval_keys).agg(
        count_distinct("event_id").alias("scrolls")
    )
    return lookup_join(intervals, counts, interval_keys, "left").fillna(0, ["scrolls"])


def split_into_disjoint_intervals(spans: DataFrame) -> DataFrame:
    """Split each layout at every section boundary so a position matches at most one interval.

    Each segment is assigned the last section, in document order, that covers it. ``cover`` is the
    intersection of all its covering sections and identifies that set: two segments have the same
    ``cover`` if and only if the same sections cover them. Gaps produce no rows.

    A sweep line numbers each layout's segments, so a section becomes a range of numbers that
    decomposes into a few blocks. Sections are aggregated per block before the join to segments,
    which takes O(n log n) rows even if all sections overlap.
    """
    section = struct("section_ord", "section_id").alias("section")
    endpoints = posexplode(array("lo", "hi")).alias("side", "end")
    boundaries = spans.select("layout_id", section, endpoints)
    is_new_segment = null_to_false(col("start") < col("end"))
    numbered_boundaries = (
        Timeline.of(boundaries, ["layout_id"], ["end", "section", "side"])
        .scan(start=previous_non_null("end"))
        .scan(number=running_count(is_new_segment))
        .rows
    )
    agg_exprs = [
        F.max("section").alias("section"),
        F.max("lo").alias("lo"),
        F.min("hi").alias("hi"),
    ]
    blocks = (
        numbered_boundaries.groupBy("layout_id", "section")
        .agg(F.min("end"), F.max("end"), F.min("number") + 1, F.max("number"))
        .toDF("layout_id", "section", "lo", "hi", "first", "last")
        .select("*", tiling_blocks(col("first"), col("last")))
        .groupBy("layout_id", *BLOCK_KEYS)
        .agg(*agg_exprs)
    )
    # Segment numbers start at 1, so an enclosing block's size never exceeds the segment number.
    segment_blocks = enclosing_blocks(col("number"), levels_up_to(col("number")))
    segments = numbered_boundaries.where(is_new_segment).select(
        "layout_id", "start", "end", segment_blocks
    )
    return materialize(
        lookup_join(segments, blocks, ["layout_id", *BLOCK_KEYS])
        .groupBy("layout_id", "start", "end")
        .agg(*agg_exprs)
        .select(
            "layout_id", "start", "end", "section.*", struct("lo", "hi").alias("cover")
        )
        .withColumnsRenamed({"start": "lo", "end": "hi"})
    )


def _join_by_cell(
    points: DataFrame,
    intervals: DataFrame,
    position_col: str,
    level: Column,
    on: Sequence[str],
    how: str,
) -> DataFrame:
    """Join each point to the intervals that contain it at the given grid ``level``."""
    key_aliases = {name: f"_interval_{name}" for name in on}
    interval_level = col("_level")
    binned_intervals = (
        intervals.withColumnsRenamed(key_aliases)
        .withColumn("_level", _grid_level())
        .withColumn(
            "_cell",
            explode(
                sequence(
                    _grid_cell("lo", interval_level), _grid_cell("hi", interval_level)
                )
            ),
        )
    )
    conditions = [col(name) == col(alias) for name, alias in key_aliases.items()]
    conditions += [
        level == interval_level,
        _grid_cell(position_col, level) == col("_cell"),
        covers(position_col),
    ]
    return points.join(binned_intervals, conditions, how).drop(
        "_level", "_cell", *key_aliases.values()
    )


def _find_gaps(intervals: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the gaps between ``intervals``, including the unbounded gap at each end."""
    sentinels = intervals.select(*on, lit(math.inf), lit(math.inf))
    timeline = Timeline.of(intervals, on, ["lo", "hi"]).over(
        intervals.union(sentinels).distinct()
    )
    prev_max_hi = running_max("hi").before().otherwise(-math.inf)
    gaps = timeline.scan(reach=prev_max_hi).rows.where(col("reach") < col("lo"))
    return gaps.select(*on, "reach", "lo").toDF(*intervals.columns)


def _in_default_height_range() -> Column:
    return (col("hi") - col("lo")).between(*_DEFAULT_HEIGHT_RANGE)


def _grid_level() -> Column:
    height_level = ceil(clamp(log2(col("hi") - col("lo")), -_MAX_LEVEL, _MAX_LEVEL))
    return when(_in_default_height_range(), _DEFAULT_LEVEL).otherwise(
        height_level.cast("int")
    )


def _grid_cell(position_col: str, level: Column) -> Column:
    return floor(
        clamp(col(position_col), -(2.0**_MAX_LEVEL), 2.0**_MAX_LEVEL) / F.pow(2, level)
    )
