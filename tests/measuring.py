"""Measure query plan cost in row counts, which, unlike run time, are machine-independent."""

import re
from collections import Counter
from collections.abc import Callable
from functools import partial
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def measure_max_operator_rows(build_df: Callable[[], DataFrame]) -> int:
    """Return the maximum output row count of any operator, including in intermediate writes."""
    return _measure_max_across_plans(_get_max_output_rows, build_df)


def measure_rows_per_window_task(build_df: Callable[[], DataFrame]) -> int:
    """Return the highest average rows per task among shuffles that feed a window operator."""
    return _measure_max_across_plans(
        partial(_get_max_shuffle_rows_per_task, "Window"), build_df
    )


def measure_rows_per_shuffle_sort_task(build_df: Callable[[], DataFrame]) -> int:
    """Like :func:`measure_rows_per_window_task`, for post-shuffle sorts, including in joins."""
    return _measure_max_across_plans(
        partial(_get_max_shuffle_rows_per_task, "Sort"), build_df
    )


def measure_rows_per_any_sort_task(build_df: Callable[[], DataFrame]) -> int:
    """Like :func:`measure_rows_per_shuffle_sort_task`, including sorts directly after a scan."""
    return _measure_max_across_plans(
        lambda plan: max(
            _get_max_shuffle_rows_per_task("Sort", plan),
            _get_max_scan_rows_per_task(plan),
        ),
        build_df,
    )


def count_table_scans(build_df: Callable[[], DataFrame]) -> Counter[str]:
    """Count scans per input table in the DataFrames ``build_df`` counts, writes and returns."""
    scans: Counter[str] = Counter()

    def record_scans(df: DataFrame) -> None:
        leaves = df._jdf.queryExecution().analyzed().collectLeaves()
        for leaf in map(leaves.apply, range(leaves.size())):
            if leaf.nodeName() == "LogicalRelation":
                path = leaf.relation().location().rootPaths().head().toString()
                scans.update(re.findall(r"(\w+)\.parquet$", path))

    df_class = type(SparkSession.active().range(0))
    original_count = df_class.count
    original_write = DataFrameWriter.parquet
    with (
        patch.object(
            df_class, "count", lambda df: record_scans(df) or original_count(df)
        ),
        patch.object(
            DataFrameWriter,
            "parquet",
            lambda writer, path: record_scans(writer._df)
            or original_write(writer, path),
        ),
    ):
        record_scans(build_df())
    return scans


def _measure_max_across_plans(
    measure: Callable[..., int], build_df: Callable[[], DataFrame]
) -> int:
    counts = []
    original_write = DataFrameWriter.parquet

    def measure_and_write(writer: DataFrameWriter, path: str) -> None:
        counts.append(measure(_get_executed_plan(writer._df)))
        original_write(writer, path)

    with patch.object(DataFrameWriter, "parquet", measure_and_write):
        return max(measure(_get_executed_plan(build_df())), *counts, 0)


def _get_executed_plan(df: DataFrame):
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan()


def _get_max_output_rows(step) -> int:
    if step.nodeName() == "AdaptiveSparkPlan":
        return _get_max_output_rows(step.executedPlan())
    if step.nodeName().endswith("QueryStage"):
        return _get_max_output_rows(step.plan())
    metric = step.metrics().get("numOutputRows")
    children = step.children()
    child_counts = (
        _get_max_output_rows(children.apply(n)) for n in range(children.size())
    )
    return max([metric.get().value() if metric.isDefined() else 0, *child_counts])


def _get_max_shuffle_rows_per_task(kind: str, step, tasks: int = 0) -> int:
    """Return the highest average rows per task among shuffles that feed a ``kind`` operator.

    ``tasks`` is the partition count of the ``kind`` operator downstream of ``step``, if any.
    """
    node_name, rows_per_task = step.nodeName(), 0
    if node_name == "AdaptiveSparkPlan":
        return _get_max_shuffle_rows_per_task(kind, step.executedPlan())
    if node_name.endswith("QueryStage"):
        return _get_max_shuffle_rows_per_task(kind, step.plan(), tasks)
    if node_name == kind:
        tasks = step.outputPartitioning().numPartitions()
    elif node_name == "Exchange" and tasks:
        rows_per_task, tasks = (
            step.metrics().apply("shuffleRecordsWritten").value() // tasks,
            0,
        )
    children = step.children()
    return max(
        [
            rows_per_task,
            *(
                _get_max_shuffle_rows_per_task(kind, children.apply(n), tasks)
                for n in range(children.size())
            ),
        ]
    )


def _get_max_scan_rows_per_task(step, feeds_sort: bool = False) -> int:
    node_name = step.nodeName()
    children = step.children()
    if node_name == "AdaptiveSparkPlan":
        return _get_max_scan_rows_per_task(step.executedPlan())
    if node_name.endswith("QueryStage"):
        return _get_max_scan_rows_per_task(step.plan())
    if node_name.startswith("Scan parquet") and feeds_sort:
        tasks = max(1, step.inputRDD().getNumPartitions())
        return step.metrics().apply("numOutputRows").value() // tasks
    feeds_sort = feeds_sort or node_name == "Sort"
    return max(
        [
            0,
            *(
                _get_max_scan_rows_per_task(children.apply(n), feeds_sort)
                for n in range(children.size())
            ),
        ]
    )
