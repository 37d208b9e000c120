"""Intermediate tables in the cluster's shared checkpoint folder."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from pagetrail.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_scratch_folders: ContextVar[list[Folder] | None] = ContextVar(
    "scratch_tables", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    return _get_process_temp_dir().name


@cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a temporary directory that is created on first use and deleted at process exit."""
    return tempfile.TemporaryDirectory(prefix="pagetrail-", ignore_cleanup_errors=True)


def new_scratch_folder(spark: SparkSession) -> Folder:
    """Return a unique path in the shared folder, under ``pagetrail/<application id>``."""
    app_folder = (
        Folder(spark, shared_folder(spark))
        / "pagetrail"
        / spark.sparkContext.applicationId
    )
    return app_folder / uuid.uuid4().hex


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> Folder:
    """Return the job's output folder: ``out_dir`` if given, otherwise a new scratch folder."""
    return new_scratch_folder(spark) if out_dir is None else Folder(spark, str(out_dir))


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, truncating the lineage.

    A written table survives executor loss and, unlike a checkpoint, supports downstream column
    pruning and lets Spark choose join strategies from its actual size.
    """
    folder = new_scratch_folder(rows.sparkSession)
    rows.write.parquet(folder.path)
    if (scoped_folders := _scoped_scratch_folders.get()) is not None:
        scoped_folders.append(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete only the tables that :func:`materialize` wrote within this scope.

    DataFrames built in the scope may read those tables, so finish using them before it exits.
    """
    scoped_folders: list[Folder] = []
    token = _scoped_scratch_folders.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in scoped_folders:
            folder.remove()


def materialize_with_cleanup(build_func: Callable[[], DataFrame]) -> DataFrame:
    """:func:`materialize` the result of ``build_func`` and delete its intermediate tables."""
    with scratch_scope():
        result_df = materialize(build_func())
        result_folder = _scoped_scratch_folders.get().pop()
    if (scoped_folders := _scoped_scratch_folders.get()) is not None:
        scoped_folders.append(result_folder)
    return result_df
