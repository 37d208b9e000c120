"""File source configuration and query execution for streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pagetrail.sources.folders import Folder
from pagetrail.sources.parts import create_empty_df
from pagetrail.sources.scratch import scratch_scope
from pagetrail.sources.tables import read_table, stream_table

BatchHandler = Callable[[DataFrame, int], object]

_CHECKPOINT_DIR = "checkpoint"


class FeedError(RuntimeError):
    """Files arrived in a way that prevents the job from producing a complete result."""


@dataclass(frozen=True)
class Feed:
    """File source and trigger options for a streaming job.

    Files are read oldest first. A micro-batch reads all available files, or at most
    ``files_per_batch``; the limit does not affect results. ``complete`` declares that no more files
    will arrive, so events buffered for reordering can be flushed at the end. With ``poll_seconds``
    the job keeps polling for files instead of stopping once it has caught up.
    """

    files_per_batch: int | None = None
    complete: bool = True
    poll_seconds: int | None = None

    def read(
        self, spark: SparkSession, data_dir: str, table: str, guarded: bool = False
    ) -> "Stream":
        df = stream_table(spark, data_dir, table, self.files_per_batch, guarded)
        return Stream(self, df, lambda: read_table(spark, data_dir, table, nested=True))

    @property
    def ends(self) -> bool:
        """Whether the input is complete once the query terminates."""
        return self.complete and self.poll_seconds is None


@dataclass(frozen=True)
class Stream:
    """A table read as a stream.

    ``rows`` is the streaming DataFrame. ``stored`` validates and batch-reads the current files.
    """

    feed: Feed
    rows: DataFrame
    stored: Callable[[], DataFrame]

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Stream":
        return replace(self, rows=func(self.rows))

    def is_one_batch(self, folder: Folder) -> bool:
        """Return whether a run started now in ``folder`` reads all input in its first batch."""
        has_no_file_limit = self.feed.files_per_batch is None
        return (
            self.feed.ends
            and has_no_file_limit
            and not (folder / _CHECKPOINT_DIR).exists()
        )

    def append_to(self, folder: Folder, table: str) -> DataFrame:
        """Append each row exactly once to ``table`` with Spark's file sink and return the table.

        The sink logs the files of each committed batch, and Spark's readers see only those. It has
        no pre-commit hook, so read the stream with ``guarded`` to reject rows from a file with a
        missing column. The schema validation that runs alongside the query then reports the file.
        """
        path = (folder / table).path
        query = self._start(
            self.rows.writeStream.format("parquet").option("path", path), folder
        )
        try:
            while query.awaitTermination(self.feed.poll_seconds) is False:
                self.stored()
        except StreamingQueryException:
            self.stored()
            raise
        finally:
            query.stop()
        return folder.spark.read.schema(self.rows.schema).parquet(path)

    def run(
        self, folder: Folder, handler: BatchHandler, output_mode: str = "append"
    ) -> None:
        """Call ``handler`` with each micro-batch and its 1-based batch number.

        Progress is checkpointed in ``folder``, and a batch may be retried after a restart. An error
        in ``handler`` stops the run before the batch is committed and is re-raised unwrapped.
        """
        errors, needs_validation = [], True

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            nonlocal needs_validation
            try:
                if needs_validation:
                    self.stored()
                    # Unless the query polls, its file list is fixed before the first batch.
                    needs_validation = self.feed.poll_seconds is not None
                with scratch_scope():
                    handler(_rebind_to_session(folder, batch_df), batch_id + 1)
            except Exception as error:
                errors.append(error)
                raise

        query = self._start(
            self.rows.writeStream.outputMode(output_mode).foreachBatch(process_batch),
            folder,
        )
        try:
            query.awaitTermination()
        except StreamingQueryException:
            if not errors:
                raise
        finally:
            query.stop()
        if errors:
            raise errors[0]

    def run_stateful(self, folder: Folder, handler: BatchHandler) -> None:
        """Like :meth:`run`, for a stateful query; each batch holds the new or updated rows."""

        def process_updates(updates: DataFrame, batch_number: int) -> None:
            # Evaluating the batch commits Spark's state. That must happen exactly once, even when
            # the batch is retried and ``handler`` has nothing left to write.
            updates.persist()
            try:
                if updates.count() > 0:
                    handler(updates, batch_number)
            finally:
                updates.unpersist()

        self.run(folder, process_updates, "update")

    def _start(self, writer: DataStreamWriter, folder: Folder) -> StreamingQuery:
        if self.feed.poll_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.feed.poll_seconds} seconds")
        return writer.option(
            "checkpointLocation", (folder / _CHECKPOINT_DIR).path
        ).start()


def _rebind_to_session(folder: Folder, batch_df: DataFrame) -> DataFrame:
    """Rebind a batch to the folder's session, as AQE skew handling may be off in the query's."""
    return create_empty_df(folder.spark, batch_df.schema).union(batch_df)
