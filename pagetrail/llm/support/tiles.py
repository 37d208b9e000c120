"""Distribute the pairwise comparisons in skewed cells across tasks without missing any pairs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from pagetrail.plans.joins import salted_lookup_join
from pagetrail.sources.scratch import materialize

TILE_KEYS = ("low_block", "high_block")


@dataclass(frozen=True)
class Tiling:
    """Adds ``TILE_KEYS`` and ``is_high`` so that groups by ``cell`` and ``TILE_KEYS`` stay small.

    Each cell is hash-partitioned by ``identity`` into blocks of about ``block_rows`` rows. A tile
    holds either one block, whose rows are compared with each other, or two, in which case the
    ``is_high`` rows are compared with the rest. ``crowded`` lists the skewed cells that need multiple
    blocks, with their ``cell_rows`` counts, and is ``None`` if there are none.
    """

    cell: Sequence[str]
    identity: str
    block_rows: int
    crowded: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame, cell_keys: Sequence[str], id_col: str, block_rows: int
    ) -> "Tiling":
        cell_sizes = df.groupBy(*cell_keys).agg(count("*").alias("cell_rows"))
        skewed_cells = materialize(cell_sizes.where(col("cell_rows") > block_rows))
        return cls(
            cell_keys,
            id_col,
            block_rows,
            None if skewed_cells.isEmpty() else skewed_cells,
        )

    def tiles(self, df: DataFrame, group: str | None = None) -> DataFrame:
        """Assign tiles that compare each pair in a cell exactly once, or at most once within a ``group``.

        Rows with the same non-null ``group`` are already known to match. If any group exceeds the
        block size, the cell's largest group becomes its core, whose blocks are paired only with
        non-core blocks. The cost of a core is therefore linear in its size rather than quadratic.
        """
        if self.crowded is None:
            return _assign_tile(df, lit(0), lit(0))
        group_id = lit(None).cast("long") if group is None else col(group)
        with_layout = salted_lookup_join(
            df, self._layouts(df, group_id), self.cell, self.identity, "left"
        )
        in_core = group_id == col("core")
        n_blocks = col("blocks")
        n_core_blocks = col("core_blocks")
        block_id = when(in_core, n_blocks + self._one_of(n_core_blocks)).otherwise(
            self._one_of(n_blocks)
        )
        n_replicas = when(in_core, n_blocks).otherwise(n_blocks + n_core_blocks)
        replicated = (
            with_layout.fillna({"blocks": 1, "core_blocks": 0})
            .where(n_replicas > 0)
            .withColumn("other", explode(sequence(lit(0), n_replicas - 1)))
        )
        return _assign_tile(replicated, block_id, col("other")).drop(
            "core", "blocks", "core_blocks", "other"
        )

    def single_blocks(self, df: DataFrame) -> DataFrame:
        """Return each row of the skewed cells once, assigned to its block's diagonal tile."""
        block_id = self._one_of(self._blocks_for(col("cell_rows")))
        return _assign_tile(self._in_crowds(df), block_id, block_id).drop("cell_rows")

    def _layouts(self, df: DataFrame, group: Column) -> DataFrame:
        """Compute each skewed cell's ``core`` and its ``core_blocks`` and non-core ``blocks`` counts."""
        is_oversized = col("group").isNotNull() & (col("count") > self.block_rows)
        core_rows = coalesce("largest.count", lit(0))
        return materialize(
            self._in_crowds(df)
            .groupBy(*self.cell, "cell_rows", group.alias("group"))
            .count()
            .groupBy(*self.cell, "cell_rows")
            .agg(F.max(when(is_oversized, struct("count", "group"))).alias("largest"))
            .select(
                *self.cell,
                col("largest.group").alias("core"),
                self._blocks_for(core_rows).alias("core_blocks"),
                self._blocks_for(col("cell_rows") - core_rows).alias("blocks"),
            )
        )

    def _in_crowds(self, df: DataFrame) -> DataFrame:
        return salted_lookup_join(df, self.crowded, self.cell, self.identity)

    def _blocks_for(self, n_rows: Column) -> Column:
        return ceil(n_rows / self.block_rows).cast("int")

    def _one_of(self, n_blocks: Column) -> Column:
        return pmod(F.hash(self.identity), n_blocks)


def _assign_tile(df: DataFrame, block_id: Column, other_id: Column) -> DataFrame:
    tile_cols = dict(
        zip(
            TILE_KEYS,
            (least(block_id, other_id), greatest(block_id, other_id)),
            strict=True,
        )
    )
    return df.withColumns({**tile_cols, "is_high": block_id > other_id})
