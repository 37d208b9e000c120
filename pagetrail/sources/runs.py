"""Manages the inputs and output folder of a single batch job run."""

import zlib
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from pagetrail.plans.sizes import estimate_size_bytes
from pagetrail.sources.folders import Folder
from pagetrail.sources.scratch import resolve_output_folder
from pagetrail.sources.tables import read_table, table_path


class OutputConflict(RuntimeError):
    """Raised when the output folder holds a result built from different inputs or parameters."""


class Run:
    """Reads a job's input tables and publishes its outputs with provenance metadata.

    Rerunning a job with the same output folder resumes it: committed outputs are kept and the rest
    are computed. If the inputs or ``parameters`` have changed since, the run fails rather than
    return a stale result.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, out_dir: str | None, **parameters: Any
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.folder = resolve_output_folder(spark, out_dir)
        self._origin = {name: str(value) for name, value in parameters.items()}

    def read(self, name: str) -> DataFrame:
        df = read_table(self.spark, self.data_dir, name)
        self._origin[name] = {
            "files": zlib.crc32("\n".join(sorted(df.inputFiles())).encode()),
            "bytes": estimate_size_bytes(df),
            "modified": Folder(self.spark, table_path(self.data_dir, name)).modified(),
        }
        return df

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Publish ``df`` as the table ``name`` and return the stored table."""
        return self._claim(name).write(df, self._origin)

    def publish(
        self, name: str, write_func: Callable[[Folder], None] | None = None
    ) -> Folder:
        """Publish the output of ``write_func`` as the folder ``name``."""
        target = self._claim(name)
        target.publish(write_func, self._origin)
        return target

    def _claim(self, name: str) -> Folder:
        target = self.folder / name
        if target.exists() and target.seal().note != self._origin:
            raise OutputConflict(
                f"{target.path} was made from other inputs or parameters. Use a new output folder."
            )
        return target
