"""Append-only tables of numbered parts, for merges and micro-batches that may be replayed.

Each part is published only once, so retrying a step with the same number is idempotent, and a step
that reads only the parts ``before`` its own number always sees the same input.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from pagetrail.plans.joins import hint_keys_build_side
from pagetrail.sources.folders import Folder

PART_COLUMN = "part"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty and can prune from joins and unions."""
    columns = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(1).select(*columns).limit(0)


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the columns of ``schema`` in order and cast them to its types."""
    return df.select(
        *(col(f.name).cast(f.dataType) for f in StructType.fromDDL(schema))
    )


def overlay(
    base_df: DataFrame,
    updates_df: DataFrame,
    keys: Sequence[str],
    update_count: int | None = None,
) -> DataFrame:
    """Upsert ``updates_df`` into ``base_df``, replacing rows with matching ``keys``.

    If ``update_count`` is given, tasks hold only the update keys and ``base_df`` is not sorted.
    """
    update_keys_df = (
        updates_df
        if update_count is None
        else hint_keys_build_side(updates_df.select(*keys), update_count)
    )
    return updates_df.unionByName(base_df.join(update_keys_df, list(keys), "left_anti"))


@dataclass(frozen=True)
class AppendTable:
    """A Parquet table partitioned by ``part``, which any Spark reader can open."""

    folder: Folder
    schema: str
    _written_here: set[int] = field(default_factory=set, init=False, compare=False)

    def part(self, number: int) -> Folder:
        return self.folder / f"{PART_COLUMN}={number}"

    def numbers(self, before: int | None = None) -> list[int]:
        part_numbers = self.folder.numbered(f"{PART_COLUMN}=")
        return [number for number in part_numbers if before is None or number < before]

    def append(self, number: int, df: DataFrame, **metadata: Any) -> DataFrame:
        """Write part ``number`` unless it already exists, and return its stored rows."""
        part = self.part(number)
        is_new = not part.exists()
        stored_df = part.write(conform_to_schema(df, self.schema), metadata)
        if is_new:
            self._written_here.add(number)
        return stored_df

    def retire(self, keep: Collection[int]) -> None:
        """Delete the parts this instance wrote, except ``keep``. Parts from earlier runs remain."""
        for number in self._written_here.difference(keep):
            self.part(number).remove()
            self._written_here.remove(number)

    def read(self, before: int | None = None) -> DataFrame:
        return self.read_parts(self.numbers(before)).drop(PART_COLUMN)

    def read_latest(self, before: int) -> DataFrame:
        """Read the latest part numbered below ``before``. The result is empty if there is none."""
        return self.read_parts(self.numbers(before)[-1:]).drop(PART_COLUMN)

    def read_parts(self, part_numbers: Sequence[int]) -> DataFrame:
        """Read the given parts, including the ``part`` partition column."""
        spark = self.folder.spark
        schema = StructType.fromDDL(self.schema).add(PART_COLUMN, "long")
        if not part_numbers:
            return create_empty_df(spark, schema)
        parts = [self.part(number) for number in part_numbers]
        for part in parts:
            part.seal()
        reader = spark.read.schema(schema).option("basePath", self.folder.path)
        return reader.parquet(*(part.path for part in parts))
