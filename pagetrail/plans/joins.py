"""Joins that handle key skew on the left side."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from pagetrail.functions.columns import any_of
from pagetrail.plans.cuts import HotGroups, find_hot_groups
from pagetrail.plans.sizes import (
    estimate_size_bytes,
    is_broadcastable,
    get_shuffle_partitions,
    get_rows_per_task,
)

SALT_COLUMN = "_salt"

# Keys are one or two integers, so this limits a broadcast to tens of megabytes.
_MAX_BROADCAST_KEYS = 2_000_000
_NUM_KEY_RANGES = 64
# A hash table stores a narrow row once, while ordered computations buffer a wide row in each sort.
_HASH_TO_SORT_ROW_RATIO = 8


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like ``df.join(lookup_df, on, how)``, but planned so AQE can always split skewed partitions.

    Spark splits a skewed join partition only if both sides come directly from a shuffle and nothing
    downstream relies on the partitioning. Neither holds next to an aggregation on the same key,
    which is where most lookups occur. Joining on a struct of the keys forces a dedicated shuffle.
    A lookup table below Spark's broadcast threshold is still broadcast.
    """
    join_key = struct(*on)
    if how in ("left_semi", "left_anti"):
        lookup_df = lookup_df.select(*on).distinct()
    keyed_df = lookup_df.dropna(subset=list(on)).withColumn("_key", join_key).drop(*on)
    return df.join(keyed_df, join_key == col("_key"), how).drop("_key")


def hint_build_side(df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Hint ``df`` as the build side of a shuffled hash join, so the other side streams unsorted.

    A sort-merge join would also buffer the other side, using memory in proportion to its hottest
    key. Only tables with few rows are left to be broadcast: Spark decides by file size, and a few
    megabytes can hold millions of rows. Hash tables cannot spill, so this falls back to sort-merge
    if there are too many rows per shuffle partition or for a single value of the join key ``on``.
    """
    rows_per_task = get_rows_per_task(df.sparkSession)
    total_rows = 0
    max_key_rows = 0
    if estimate_size_bytes(df) > rows_per_task:
        key_counts = df.groupBy(*on).count()
        total_rows, max_key_rows = (
            key_counts.agg(F.sum("count"), F.max("count")).fillna(0).first()
        )
    return (
        df
        if total_rows <= rows_per_task and is_broadcastable(df)
        else _hint_join_strategy(df, total_rows, max_key_rows)
    )


def hint_keys_build_side(keys: DataFrame, num_keys: int) -> DataFrame:
    """Like :func:`hint_build_side`, for ``num_keys`` distinct keys with no other columns.

    Key-only rows are narrow enough to rely on Spark's broadcast threshold.
    """
    return keys if is_broadcastable(keys) else _hint_join_strategy(keys, num_keys, 1)


def _hint_join_strategy(df: DataFrame, total_rows: int, max_key_rows: int) -> DataFrame:
    spark = df.sparkSession
    fits_in_memory = (
        total_rows / get_shuffle_partitions(spark) + max_key_rows
        <= get_rows_per_task(spark) * _HASH_TO_SORT_ROW_RATIO
    )
    return df.hint("shuffle_hash" if fits_in_memory else "merge")


def add_salt(
    df: DataFrame, lookup_df: DataFrame, hot_groups: HotGroups | None, by: Column | str
) -> tuple[DataFrame, DataFrame]:
    """Add ``SALT_COLUMN`` to both sides as an extra join key, to handle skew without AQE.

    Rows in ``hot_groups`` are distributed across all partitions by the hash of ``by``. Only the
    ``lookup_df`` rows for those keys are replicated for each salt value.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = (
        lit(1)
        if hot_groups is None
        else when(hot_groups.is_hot, num_partitions).otherwise(1)
    )
    return (
        df.withColumn(SALT_COLUMN, pmod(F.hash(by), num_salts)),
        lookup_df.withColumn(SALT_COLUMN, explode(sequence(lit(0), num_salts - 1))),
    )


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Run :func:`lookup_join`, salting any hot keys in ``df`` by the hash of ``by``.

    ``df`` is sampled first, so pass a materialized table to avoid recomputing an expensive plan.
    """
    hot_groups = find_hot_groups(df, on)
    if hot_groups is None:
        return lookup_join(df, lookup_df, on, how)
    return lookup_join(
        *add_salt(df, lookup_df, hot_groups, by), [*on, SALT_COLUMN], how
    ).drop(SALT_COLUMN)


def semi_join_with_pushdown(
    stored_df: DataFrame, filter_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Semi-join a large stored table, sorted by the integer columns ``on``, with ``filter_df``.

    A few tight range predicates around the keys are pushed down to the scan, so Parquet skips the
    data between them. An outlier key adds a range rather than widening one. The keys are counted
    and, unless there are millions, broadcast to avoid shuffling ``stored_df``. This takes two extra
    jobs, so small tables are joined directly.
    """
    keys = filter_df.select(*on).dropna().distinct()
    leading_key = col(on[0])
    if not is_broadcastable(stored_df):
        num_keys, min_key, max_key = keys.agg(
            count("*"), F.min(leading_key), F.max(leading_key)
        ).first()
        if not num_keys:
            return stored_df.limit(0)
        bucket = floor(
            (leading_key - float(min_key)) / ((max_key - min_key + 1) / _NUM_KEY_RANGES)
        )
        ranges = (
            keys.groupBy(bucket).agg(F.min(leading_key), F.max(leading_key)).collect()
        )
        stored_df = stored_df.where(
            any_of(leading_key.between(low, high) for _, low, high in ranges)
        )
        if num_keys <= _MAX_BROADCAST_KEYS:
            keys = broadcast(keys)
    return stored_df.join(keys, list(on), "left_semi").select(*stored_df.columns)
