"""Detect groups too large for one task and compute range bounds that split them into slices.

Both are estimated from a sample, which affects only load balancing and never the results. They are
embedded in the plan as literals, so a retried task partitions its rows the same way.
"""

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    collect_list,
    desc,
    from_json,
    lit,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)

from pagetrail.plans.sizes import (
    estimate_size_bytes,
    get_shuffle_partitions,
    get_rows_per_task,
    estimate_sort_partitions,
)
from pagetrail.sources.scratch import shared_folder

_log = logging.getLogger(__name__)

SLICE_COLUMN = "_slice"

# Groups of up to this many rows are never split: sorting them is cheaper than merging slices.
HOT_ROWS_SETTING = "spark.pagetrail.hotGroupRows"
DEFAULT_HOT_ROWS = 1_000_000
# Skip sampling if the input is too small to contain a hot group, even at this compressed row size.
_STORED_BYTES_PER_ROW = 8
# Regardless of the hot group threshold, sample the size of inputs that could fill this many tasks.
_MAX_UNSAMPLED_TASKS = 4

# Slices are hash-partitioned across tasks, so each task needs several to balance the load.
_SLICES_PER_TASK = 16
# Above this count, slices grow to at most half a task. A plan therefore holds up to this many
# bounds or two per task, whichever is greater.
_MAX_FINE_SLICES = 32_768
_SAMPLES_PER_HOT_GROUP = 100
_SAMPLES_PER_SLICE = 16
_SEED = 17


@dataclass(frozen=True)
class HotGroups:
    """Groups that would each fill more than half a task, identified by a hash of their keys.

    Hash collisions are harmless: an ordinary group that collides is also treated as hot.
    """

    group: Column
    sizes: dict[int, float]
    slice_rows: float

    @property
    def is_hot(self) -> Column:
        return self.group.isin(*self.sizes)


@dataclass(frozen=True)
class RangeBounds:
    """Slice bounds for hot groups: a sorted array of ``count`` values of the sort key ``place``.

    ``has_pile`` indicates that more rows share one sort key than fit in a slice. Range
    partitioning cannot split those rows.
    """

    is_hot: Column
    place: Column
    places: Column
    count: int
    has_pile: bool

    def slice(self, df: DataFrame) -> DataFrame:
        """Add each row's slice index, using a codegen-friendly binary search over the bounds."""
        df = df.withColumn(SLICE_COLUMN, lit(0))
        slice_index = col(SLICE_COLUMN)
        for power in reversed(range(self.count.bit_length())):
            candidate = slice_index + 2**power
            reaches_bound = try_element_at(self.places, candidate) <= self.place
            df = df.withColumn(
                SLICE_COLUMN, when(reaches_bound, candidate).otherwise(slice_index)
            )
        return df


@dataclass(frozen=True)
class SkewProfile:
    """Range bounds (``cuts``), if any, and estimated row counts for ordinary and hot groups.

    Both counts are zero for an input that is too small to be sampled.
    """

    cuts: RangeBounds | None = None
    ordinary_rows: float = 0
    hot_rows: float = 0


def find_hot_groups(df: DataFrame, keys: Sequence[Column | str]) -> HotGroups | None:
    """Return the hot groups in ``df`` with their estimated sizes, or ``None`` if there are none."""
    if (rate := _get_sampling_rate(df)) is None:
        return None
    group_hash = xxhash64(*keys)
    sample = df.select(group_hash.alias("group")).sample(rate, _SEED)
    return _estimate_hot_groups(
        sample, group_hash, rate, get_shuffle_partitions(df.sparkSession)
    )


def find_range_bounds(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> RangeBounds | None:
    """Return bounds that evenly split the hot groups in ``df``, or ``None`` if no group is hot."""
    return profile_skew(df, keys, order_by).cuts


def profile_skew(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> SkewProfile:
    """Classify the groups in ``df`` as hot or ordinary.

    Group sizes and range bounds are estimated from one sample, taken in a single pass over ``df``.
    """
    # Merging slices requires the shared folder. Fail fast rather than when a group becomes hot.
    shared_folder(spark := df.sparkSession)
    if (rate := _get_sampling_rate(df)) is None:
        return SkewProfile()
    # The rate for detecting hot groups is too low for fine bounds: one slice would fill a task.
    rate = min(
        1.0, max(rate, _SAMPLES_PER_SLICE * _SLICES_PER_TASK / get_rows_per_task(spark))
    )
    group_hash = xxhash64(*keys)
    sort_key = struct(group_hash.alias("_group"), *order_by)
    sample = (
        df.select(group_hash.alias("group"), sort_key.alias("place"))
        .sample(rate, _SEED)
        .persist()
    )
    try:
        total_rows = sample.count() / rate
        num_tasks = max(
            get_shuffle_partitions(spark),
            estimate_sort_partitions(spark, total_rows) or 0,
        )
        if (
            hot_groups := _estimate_hot_groups(sample, group_hash, rate, num_tasks)
        ) is None:
            return SkewProfile(ordinary_rows=total_rows)
        hot_rows = sum(hot_groups.sizes.values())
        return SkewProfile(
            _compute_range_bounds(sample, rate, hot_groups, sort_key),
            total_rows - hot_rows,
            hot_rows,
        )
    finally:
        sample.unpersist()


def profile_skew_from_counts(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    total_rows: int,
    max_group_rows: int,
) -> SkewProfile:
    """Like :func:`profile_skew`, but skip sampling if the known counts rule out a hot group."""
    return (
        profile_skew(df, keys, order_by)
        if max_group_rows > _get_hot_group_threshold(df)
        else SkewProfile(ordinary_rows=total_rows)
    )


def _get_hot_group_threshold(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))


def _get_sampling_rate(df: DataFrame) -> float | None:
    row_threshold = min(
        _get_hot_group_threshold(df),
        _MAX_UNSAMPLED_TASKS * get_rows_per_task(df.sparkSession),
    )
    if estimate_size_bytes(df) <= row_threshold * _STORED_BYTES_PER_ROW:
        return None
    return min(1.0, _SAMPLES_PER_HOT_GROUP / row_threshold)


def _estimate_hot_groups(
    sample: DataFrame, group_hash: Column, rate: float, num_tasks: int
) -> HotGroups | None:
    # The rollup's grand total sorts first, followed by the maximum possible number of hot groups.
    top_groups = (
        sample.rollup("group")
        .agg((F.count("*") / rate).alias("size"))
        .where(col("size") > _get_hot_group_threshold(sample))
        .orderBy(desc("size"), asc_nulls_first("group"))
        .take(1 + 2 * num_tasks)
    )
    rows_per_task = top_groups[0]["size"] / num_tasks if top_groups else 0
    sizes = {key: size for key, size in top_groups[1:] if size > rows_per_task / 2}
    slice_rows = max(
        rows_per_task / _SLICES_PER_TASK, sum(sizes.values()) / _MAX_FINE_SLICES
    )
    return (
        HotGroups(group_hash, sizes, min(slice_rows, rows_per_task / 2))
        if sizes
        else None
    )


def _compute_range_bounds(
    sample: DataFrame, rate: float, hot_groups: HotGroups, sort_key: Column
) -> RangeBounds:
    # Downsample so that only a few rows per slice are sorted, regardless of table size.
    downsample_rate = min(1.0, _SAMPLES_PER_SLICE / (hot_groups.slice_rows * rate))
    sample = sample.where(col("group").isin(*hot_groups.sizes)).sample(
        downsample_rate, _SEED + 1
    )
    sampled_bounds = F.filter(
        sort_array(collect_list("place")),
        lambda _, index: index % _SAMPLES_PER_SLICE == 0,
    )
    # Adding one JSON literal to the plan is much faster than adding thousands of separate literals.
    json_options = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"}
    bounds_json = sample.agg(to_json(sampled_bounds, json_options)).first()[0]
    schema = f"array<{sample.schema['place'].dataType.simpleString()}>"
    bounds_col = sort_array(from_json(lit(bounds_json), schema, json_options))
    bounds = json.loads(bounds_json)
    has_duplicates = any(left == right for left, right in pairwise(bounds))
    _log.info("Cutting %d hot groups at %d places", len(hot_groups.sizes), len(bounds))
    return RangeBounds(
        hot_groups.is_hot, sort_key, bounds_col, len(bounds), has_duplicates
    )
