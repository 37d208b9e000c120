"""Size-based planning decisions that do not trigger a Spark job."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Target rows per task for sorted workloads. Each sort in a task buffers all of its rows at once.
TASK_ROWS_SETTING = "spark.pagetrail.taskRows"
DEFAULT_TASK_ROWS = 250_000
# Cap on the task count, unless the session has more shuffle partitions. Past it, tasks get larger.
_MAX_TASKS = 32_768

# Below this many bytes on disk, the overhead of another parsing task outweighs the gain.
_MIN_BYTES_PER_TASK = 96 * 1024
# Parquet is splittable only at row group boundaries. This is roughly the maximum row group size.
_ROW_GROUP_BYTES = 128 * 1024 * 1024


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's estimate, based on file sizes. It is far too high after a join."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` is within Spark's auto-broadcast join threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_sort_partitions(spark: SparkSession, row_count: float) -> int | None:
    """Return the partition count for sorting ``row_count`` rows, or ``None`` to leave it to Spark.

    The count is a multiple of the number of cores, so no core is idle in the last wave of tasks.
    """
    cores = spark.sparkContext.defaultParallelism
    partitions = get_shuffle_partitions(spark)
    needed = min(row_count / get_rows_per_task(spark), max(_MAX_TASKS, partitions))
    return (
        math.ceil(needed / cores) * cores if needed > min(cores, partitions) else None
    )


def repartition_for_sort(
    df: DataFrame, keys: Sequence[str], row_count: float
) -> DataFrame:
    """Repartition ``df`` by ``keys`` into enough partitions to sort ``row_count`` rows."""
    num_partitions = estimate_sort_partitions(df.sparkSession, row_count)
    return (
        df.repartition(*keys)
        if num_partitions is None
        else df.repartition(num_partitions, *keys)
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ``df`` before expensive per-row work if it has too few splits for the cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(cores, size_bytes // _MIN_BYTES_PER_TASK)
    if size_bytes >= cores * _ROW_GROUP_BYTES or num_partitions <= max(
        1, len(df.inputFiles())
    ):
        return df
    return df.repartition(num_partitions)
