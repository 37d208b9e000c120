"""Exact distinct counts, optimized for many mostly small groups."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, lit, pmod, size, when, xxhash64

from pagetrail.plans.cuts import find_hot_groups
from pagetrail.plans.sizes import get_rows_per_task


def compute_partial_distinct_counts(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return ``keys`` and partial counts that sum to each group's distinct count of ``value_col``.

    ``count_distinct`` shuffles twice: first every value with its keys, then each task's per-group
    counts. ``collect_set`` shuffles once and avoids repeating the keys. A set cannot spill, though,
    so hot groups are salted by value hash into several sets, each producing one row.
    """
    group_cols = list(keys)
    if (hot_groups := find_hot_groups(df, keys)) is not None:
        num_salts = math.ceil(
            max(hot_groups.sizes.values()) / get_rows_per_task(df.sparkSession)
        )
        group_cols.append(
            when(hot_groups.is_hot, pmod(xxhash64(value_col), lit(num_salts)))
        )
    return (
        df.groupBy(*group_cols)
        .agg(size(collect_set(value_col)).alias(output_col))
        .select(*keys, output_col)
    )
