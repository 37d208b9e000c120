"""Tables with one row per key, where an upsert rewrites only the affected buckets."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, collect_set, count, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from pagetrail.sources.folders import Folder
from pagetrail.sources.parts import (
    AppendTable,
    conform_to_schema,
    create_empty_df,
    overlay,
)
from pagetrail.sources.scratch import materialize

BUCKET_COLUMN = "bucket"
# Bucket count for new tables. Defaults to one per shuffle partition, like Spark's state store.
BUCKETS_SETTING = "spark.pagetrail.buckets"


class BucketedTable:
    """A Parquet table laid out as ``part=<update>/bucket=<hash>``, hashed on the ``by`` columns.

    A bucket's latest folder holds all its rows. An update writes the affected buckets to a new
    part that is committed atomically; overwriting in place could lose a bucket in a crash. Folders
    written by this instance are deleted one update after being superseded. All others are retained.
    """

    def __init__(
        self, folder: Folder, schema: str, keys: Sequence[str], by: Sequence[str]
    ) -> None:
        self.keys, self.by = list(keys), list(by)
        self._parts = AppendTable(folder, schema)
        self._written_here: dict[int, set[int]] = {}

    def last_update(self) -> int:
        """Return the latest update number, or -1 if there have been no updates."""
        return max(self._parts.numbers(), default=-1)

    def read(self) -> DataFrame:
        manifest = self._homes()
        return self._scan(manifest, range(len(manifest))).drop(BUCKET_COLUMN)

    def matching(self, lookup_df: DataFrame) -> DataFrame:
        """Return the rows that match any row of ``lookup_df`` on the ``by`` columns.

        The keys are materialized first so that Spark knows their size. If it broadcasts them,
        dynamic partition pruning skips the other buckets. A larger key set hits every bucket anyway.
        """
        manifest = self._homes()
        if not (
            nonempty_buckets := [
                bucket for bucket, part in enumerate(manifest) if part is not None
            ]
        ):
            return self.read()
        keys_df = (
            lookup_df.select(*self.by)
            .distinct()
            .withColumn(BUCKET_COLUMN, self._bucket(manifest))
        )
        # Dynamic partition pruning applies only if the build side has a filter of its own.
        filtered_keys_df = materialize(keys_df).where(
            col(BUCKET_COLUMN).between(nonempty_buckets[0], nonempty_buckets[-1])
        )
        table_df = self._scan(manifest, nonempty_buckets)
        matched_df = table_df.join(
            filtered_keys_df, [BUCKET_COLUMN, *self.by], "left_semi"
        )
        return matched_df.select(*table_df.columns).drop(BUCKET_COLUMN)

    def noting_buckets(self, rows: DataFrame, observation: Observation) -> DataFrame:
        """Attach ``observation`` to ``rows`` to collect ``buckets`` and ``count`` metrics on write."""
        buckets = collect_set(self._bucket(self._homes()))
        return rows.observe(
            observation, buckets.alias("buckets"), count("*").alias("count")
        )

    def upsert(
        self,
        number: int,
        rows: DataFrame,
        buckets: Iterable[int] | None = None,
        row_count: int = 0,
    ) -> None:
        """Insert or replace ``rows``, which are evaluated several times unless the table is empty.

        Passing ``buckets`` and ``row_count`` from :meth:`noting_buckets` saves one evaluation.
        Update numbers must increase. A number at or below the latest is a replay and is a no-op.
        """
        if number <= self.last_update():
            return
        manifest = self._homes()
        self._remove_replaced(manifest)
        rows = conform_to_schema(rows, self._parts.schema).withColumn(
            BUCKET_COLUMN, self._bucket(manifest)
        )
        if any(part is not None for part in manifest):
            if buckets is None:
                bucket_counts = dict(rows.groupBy(BUCKET_COLUMN).count().collect())
                buckets = list(bucket_counts)
                row_count = sum(bucket_counts.values())
            rows = overlay(self._scan(manifest, buckets), rows, self.keys, row_count)

        def write_buckets(staging: Folder) -> None:
            rows.hint("rebalance", BUCKET_COLUMN).write.partitionBy(
                BUCKET_COLUMN
            ).parquet(staging.path)
            for bucket in staging.numbered(f"{BUCKET_COLUMN}="):
                manifest[bucket] = number

        # The commit marker is written last, so it records the updated manifest.
        self._parts.part(number).publish(write_buckets, {"homes": manifest})
        self._written_here[number] = {
            bucket for bucket, part in enumerate(manifest) if part == number
        }

    def stale_folders(self) -> list[str]:
        """Return the paths of superseded bucket folders, for a retention job to delete."""
        manifest = self._homes()
        return [
            self._folder(number, bucket).path
            for number in self._parts.numbers()
            for bucket in self._parts.part(number).numbered(f"{BUCKET_COLUMN}=")
            if number < (manifest[bucket] or 0)
        ]

    def _homes(self) -> list[int | None]:
        """Return the manifest from the latest commit marker: each bucket's current part number."""
        if (latest := self.last_update()) >= 0:
            return self._parts.part(latest).seal().note["homes"]
        conf = self._parts.folder.spark.conf
        return [None] * int(
            conf.get(BUCKETS_SETTING, conf.get("spark.sql.shuffle.partitions"))
        )

    def _bucket(self, manifest: Sequence[int | None]) -> Column:
        # Cast to the table's types first: an int and a bigint of the same value hash differently.
        schema = StructType.fromDDL(self._parts.schema)
        keys = (col(name).cast(schema[name].dataType) for name in self.by)
        return pmod(xxhash64(*keys), lit(len(manifest))).cast("int")

    def _folder(self, number: int, bucket: int) -> Folder:
        return self._parts.part(number) / f"{BUCKET_COLUMN}={bucket}"

    def _scan(
        self, manifest: Sequence[int | None], buckets: Iterable[int]
    ) -> DataFrame:
        root = self._parts.folder
        schema = StructType.fromDDL(self._parts.schema)
        schema.add(BUCKET_COLUMN, "integer")
        paths = [
            self._folder(manifest[b], b).path
            for b in buckets
            if manifest[b] is not None
        ]
        if not paths:
            return create_empty_df(root.spark, schema)
        df = (
            root.spark.read.schema(schema).option("basePath", root.path).parquet(*paths)
        )
        return df.select(*schema.names)

    def _remove_replaced(self, manifest: Sequence[int | None]) -> None:
        for number, buckets in list(self._written_here.items())[:-1]:
            stale_buckets = {bucket for bucket in buckets if manifest[bucket] != number}
            if stale_buckets == buckets:
                self._parts.part(number).remove()
                del self._written_here[number]
                continue
            for bucket in stale_buckets:
                self._folder(number, bucket).remove()
            buckets -= stale_buckets
