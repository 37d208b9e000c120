"""Folder operations and a table commit protocol for any file system that Spark supports.

Nothing is ever overwritten. A table is written to a sibling staging folder, given a commit marker
that records its size, and renamed into place; writing it again is a no-op. Where renames are not
atomic, as on object stores, a crash can leave a partial folder. The marker is then missing or
records more bytes than are present, and the folder is rejected.
"""

import json
import logging
import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_log = logging.getLogger(__name__)

# Spark's readers skip names that start with an underscore.
COMMIT_MARKER_FILE = "_complete.json"
_STAGING_PREFIX = "_staging-"


class IncompleteFolder(OSError):
    """Raised when a folder exists but was never fully committed."""


class CommitMetadata(NamedTuple):
    """Commit marker contents: the folder's size in bytes when published, and writer metadata."""

    size: int
    note: dict[str, Any]


@dataclass(frozen=True)
class Folder:
    """A path with the file system operations that the jobs need."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        fs, path = self._hadoop
        return fs.exists(path)

    def modified(self) -> int:
        fs, path = self._hadoop
        return fs.getFileStatus(path).getModificationTime()

    def numbered(self, prefix: str) -> list[int]:
        """Return the numbers of the entries named ``<prefix><number>``, in ascending order."""
        fs, path = self._hadoop
        if not fs.exists(path):
            return []
        # Format the listing as "{a,b}" in the JVM: one Py4J call instead of several per entry.
        apache = self.spark._jvm.org.apache
        entries = apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(path))
        listing = apache.commons.lang3.ArrayUtils.toString(entries)
        return sorted(map(int, re.findall(rf"/{re.escape(prefix)}(\d+)[,}}]", listing)))

    def publish(
        self,
        write_func: Callable[["Folder"], None] | None = None,
        metadata: dict[str, Any] | None = None,
    ) -> None:
        """Commit the output of ``write_func`` as this folder, unless it is already committed."""
        fs, path = self._hadoop
        if fs.exists(path):
            self.seal()
            _log.info("Keeping %s from an earlier run", self.path)
            return
        parent = Folder(self.spark, path.getParent().toString())
        staging = parent / f"{_STAGING_PREFIX}{uuid.uuid4().hex}"
        if write_func is not None:
            write_func(staging)
        staging._write_marker(
            CommitMetadata(staging._size() if staging.exists() else 0, metadata or {})
        )
        if fs.exists(path) or not fs.rename(staging._hadoop[1], path):
            raise OSError(
                f"Could not publish {self.path}. Is another run writing to it?"
            )
        _log.info("Published %s", self.path)

    def write(self, df: DataFrame, metadata: dict[str, Any] | None = None) -> DataFrame:
        """Publish ``df`` to this folder as Parquet and return the stored table."""
        self.publish(lambda staging: df.write.parquet(staging.path), metadata)
        return self.spark.read.schema(df.schema).parquet(self.path)

    def read(self, schema: StructType | str) -> DataFrame:
        """Validate the commit marker and read the published table."""
        self.seal()
        return self.spark.read.schema(schema).parquet(self.path)

    def seal(self) -> CommitMetadata:
        """Verify that the folder is complete and return its commit metadata."""
        fs, path = (self / COMMIT_MARKER_FILE)._hadoop
        if fs.exists(path):
            stream = fs.open(path)
            try:
                marker_bytes = bytes(stream.readAllBytes())
            finally:
                stream.close()
            commit = CommitMetadata(**json.loads(marker_bytes))
            if self._size() >= commit.size + len(marker_bytes):
                return commit
        raise IncompleteFolder(
            f"{self.path} is not a finished output. Move it away and rerun."
        )

    def remove(self) -> None:
        """Delete the folder recursively. Use only on folders the caller created in this run."""
        fs, path = self._hadoop
        fs.delete(path, True)

    def _size(self) -> int:
        fs, path = self._hadoop
        return fs.getContentSummary(path).getLength()

    def _write_marker(self, commit: CommitMetadata) -> None:
        fs, path = (self / COMMIT_MARKER_FILE)._hadoop
        stream = fs.create(path, False)
        try:
            stream.write(bytearray(json.dumps(commit._asdict()), "utf-8"))
        finally:
            stream.close()

    @cached_property
    def _hadoop(self):
        """The Hadoop ``FileSystem`` and ``Path`` objects."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
