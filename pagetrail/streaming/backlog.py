"""Inspects the input files that a stream has not processed yet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, unix_micros

from pagetrail.streaming.feed import Stream

FILE_COLUMN = "file"


def with_file(rows: DataFrame) -> DataFrame:
    """Add ``FILE_COLUMN``, a struct of the source file's path and modification time."""
    modified = unix_micros("_metadata.file_modification_time").alias("modified")
    return rows.withColumn(FILE_COLUMN, struct("_metadata.file_path", modified))


class Backlog:
    """Tracks a stream's unprocessed files.

    Spark reads files oldest first, so unprocessed files are no older than the current batch. Their
    arrival times are cached, and rescanned only after all of them have been processed.
    """

    def __init__(self, stream: Stream) -> None:
        self._log = stream
        self._files: DataFrame | None = None

    def first_arrival(self, batch_df: DataFrame) -> int | None:
        """Return the earliest ``received_at``, in microseconds, in the files after ``batch_df``."""
        if self._files is None:
            by_file = _filter_after_batch(
                batch_df, with_file(self._log.stored())
            ).groupBy(FILE_COLUMN)
            self._files = by_file.agg(
                F.min(unix_micros("received_at")).alias("first")
            ).persist()
        if (
            backlog_start := _filter_after_batch(batch_df, self._files)
            .agg(F.min("first"))
            .first()[0]
        ) is None:
            self.close()
        return backlog_start

    def overtaken_by(self, batch_df: DataFrame) -> DataFrame | None:
        """Return unprocessed rows received no later than the last row of ``batch_df``, or None."""
        if (backlog_start := self.first_arrival(batch_df)) is None:
            return None
        received_at = unix_micros("received_at")
        if (batch_end := batch_df.agg(F.max(received_at)).first()[0]) < backlog_start:
            return None
        return _filter_after_batch(batch_df, with_file(self._log.stored())).where(
            received_at <= batch_end
        )

    def close(self) -> None:
        if self._files is not None:
            self._files.unpersist()
            self._files = None


def _filter_after_batch(batch_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Filter ``rows`` to files that may be read after ``batch_df``; empty if the batch is empty."""
    modified = col(f"{FILE_COLUMN}.modified")
    max_modified = batch_df.agg(F.max(modified)).first()[0]
    return rows.where(modified >= max_modified).join(
        batch_df.select(FILE_COLUMN).distinct(), FILE_COLUMN, "left_anti"
    )
