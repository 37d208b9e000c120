"""Window functions that stay exact and parallel on heavily skewed data.

A standard window sorts each group in one task, and salting would break the ordering. A timeline
uses that standard window, with a single shuffle, for non-skewed groups. Hot groups are
range-partitioned into slices. The window runs within each slice, and its results are then combined
with a carry: the aggregate of the preceding (or following) slices.

Large inputs are repartitioned based on row count. Adaptive execution would size partitions by
compressed bytes, leaving millions of rows in each task to be buffered again by every sort in a scan.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, first, isnotnull, lag, lead, struct, when

from pagetrail.functions.columns import all_of, any_of, null_to_false
from pagetrail.plans.cuts import (
    SLICE_COLUMN,
    RangeBounds,
    SkewProfile,
    profile_skew,
    profile_skew_from_counts,
)
from pagetrail.plans.folds import Fold, Ordering, FoldFrame
from pagetrail.plans.joins import hint_build_side
from pagetrail.plans.sizes import repartition_for_sort, estimate_sort_partitions
from pagetrail.sources.scratch import materialize

# Slices are large and hash-partitioned. Scaling the partition count by this makes collisions rare.
_SLICE_HEADROOM = 4


@dataclass(frozen=True)
class Timeline:
    """Rows grouped by ``keys`` and sorted by ``order``, ascending with nulls first.

    >>> visits = Timeline.of(events, ["visitor_id", "visit_id"], ["ts", "event_id"])
    >>> visits.scan(step=ordinal(), next_ts=following("ts")).rows
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    _division: SkewProfile
    _ordinary: DataFrame
    _sliced: DataFrame | None = None

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> "Timeline":
        """Build a timeline, sampling ``df`` for hot groups. Runs a job unless ``df`` is small."""
        return cls(tuple(keys), tuple(order), profile_skew(df, keys, order), df).over(
            df
        )

    @classmethod
    def of_counted(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        total_rows: int,
        max_group_rows: int,
    ) -> "Timeline":
        """Like :meth:`of`, for when the total row count and largest group size are known."""
        skew_profile = profile_skew_from_counts(
            df, keys, order, total_rows, max_group_rows
        )
        return cls(tuple(keys), tuple(order), skew_profile, df).over(df)

    @property
    def cuts(self) -> RangeBounds | None:
        return self._division.cuts

    @property
    def rows(self) -> DataFrame:
        if self._sliced is None:
            return self._ordinary
        return self._ordinary.unionByName(self._sliced.drop(SLICE_COLUMN))

    def over(self, df: DataFrame) -> "Timeline":
        """Apply the existing slice boundaries to other rows of the same groups, without resampling."""
        if self.cuts is None:
            return replace(self, _ordinary=df)
        is_hot = self.cuts.is_hot
        return replace(
            self, _ordinary=df.where(~is_hot), _sliced=self.cuts.slice(df.where(is_hot))
        )

    def with_room_for(self, extra_df: DataFrame) -> "Timeline":
        """Size the partitions to also fit ``extra_df``, which was not part of the profiled input.

        This counts ``extra_df``, unless the partition count is left to Spark anyway.
        """
        profiled_rows = self._division.ordinary_rows
        if estimate_sort_partitions(extra_df.sparkSession, profiled_rows) is None:
            return self
        return replace(
            self,
            _division=replace(
                self._division, ordinary_rows=profiled_rows + extra_df.count()
            ),
        )

    def sized_for(self, row_count: int) -> "Timeline":
        """Size the partitions for a subset of ``row_count`` rows, to be passed to :meth:`over`."""
        profile = self._division
        ordinary_rows = min(profile.ordinary_rows, row_count)
        hot_rows = min(profile.hot_rows, row_count)
        return replace(
            self, _division=SkewProfile(profile.cuts, ordinary_rows, hot_rows)
        )

    def transform(
        self, func: Callable[[DataFrame], DataFrame], then_by: Sequence[str] = ()
    ) -> "Timeline":
        """Apply a transformation that handles each group independently, such as a lookup join.

        It may add rows and change their sort position. ``then_by`` lists tie-breaker columns.
        """
        order = (*self.order, *then_by)
        if self._sliced is None:
            return replace(self, order=order, _ordinary=func(self._ordinary))
        sliced_df = self.cuts.slice(func(self._sliced.drop(SLICE_COLUMN)))
        return replace(
            self, order=order, _ordinary=func(self._ordinary), _sliced=sliced_df
        )

    def regroup(self, func: Callable[[DataFrame], DataFrame]) -> "Timeline":
        """Apply a :meth:`transform` that aggregates by the keys and additional columns.

        For non-skewed groups, it shares a single shuffle with subsequent scans.
        """
        return replace(
            self, _ordinary=self._shuffled(self._ordinary, self.keys)
        ).transform(func)

    def where(self, condition: Column) -> "Timeline":
        return self._each(lambda df, _: df.where(condition))

    def with_columns(self, **columns: Column) -> "Timeline":
        """Add or replace columns other than the key and sort columns."""
        return self._each(lambda df, _: df.withColumns(columns))

    def once(self, *id_columns: str) -> "Timeline":
        """Drop exact duplicates, identified by ``id_columns``, the trailing sort columns.

        Duplicates are adjacent when sorted, so this shares the shuffle and sort of the next scan.
        A row with a null ID never counts as a duplicate of the adjacent row.
        """

        def deduplicate(df: DataFrame, partition_keys: tuple[str, ...]) -> DataFrame:
            if SLICE_COLUMN in partition_keys and self.cuts.has_pile:
                df = df.distinct()
            window = Ordering(partition_keys, self.order).window
            is_duplicate = all_of(
                lag(name).over(window) == col(name) for name in id_columns
            )
            flagged_df = self._shuffled(df, partition_keys).withColumn(
                "_copy", null_to_false(is_duplicate)
            )
            return flagged_df.where(~col("_copy")).drop("_copy")

        return self._each(deduplicate)

    def scan(self, *subgroup_keys: str, **folds: Fold) -> "Timeline":
        """Add one column per fold, computed separately for each subgroup of ``subgroup_keys``."""
        folds_by_window = defaultdict(dict)
        for name, fold in folds.items():
            folds_by_window[(*subgroup_keys, *fold.subgroups)][
                _local_column_name(name)
            ] = fold
        output_columns = {
            name: fold.finish(col(_local_column_name(name)))
            for name, fold in folds.items()
        }

        def apply_folds(df: DataFrame, partition_keys: tuple[str, ...]) -> DataFrame:
            ordering = Ordering(partition_keys, self.order)
            passes = [
                _WindowPass(ordering.within(*keys), window_folds)
                for keys, window_folds in folds_by_window.items()
            ]
            # Spark skips this shuffle if an earlier step has already performed it.
            df = self._shuffled(df, partition_keys)
            for window_pass in passes:
                df = window_pass.fold(df)
            if SLICE_COLUMN in partition_keys:
                # Materialize so the sort runs once, although both the totals and the result read it.
                df = materialized_df = materialize(df)
                for window_pass in passes:
                    df = window_pass.stitch(
                        df, materialized_df, self._division.hot_rows
                    )
            return df.withColumns(output_columns).drop(*map(_local_column_name, folds))

        return self._each(apply_folds)

    def _shuffled(self, df: DataFrame, partition_keys: tuple[str, ...]) -> DataFrame:
        """Repartition by group or slice, using enough partitions to keep each task small."""
        profile = self._division
        row_count = (
            profile.hot_rows * _SLICE_HEADROOM
            if SLICE_COLUMN in partition_keys
            else profile.ordinary_rows
        )
        return repartition_for_sort(df, partition_keys, row_count)

    def _each(
        self, func: Callable[[DataFrame, tuple[str, ...]], DataFrame]
    ) -> "Timeline":
        """Apply ``func`` to the non-skewed and the sliced rows, passing the partition keys of each."""
        sliced_df = (
            None
            if self._sliced is None
            else func(self._sliced, (*self.keys, SLICE_COLUMN))
        )
        return replace(
            self, _ordinary=func(self._ordinary, self.keys), _sliced=sliced_df
        )


def _local_column_name(name: str) -> str:
    return f"_local_{name}"


@dataclass(frozen=True)
class _WindowPass:
    """Folds that share a window, keyed by the columns that hold their intermediate values."""

    ordering: Ordering
    folds: Mapping[str, Fold]

    def fold(self, df: DataFrame) -> DataFrame:
        """Compute the folds per group or slice, and flag the first and last row of each slice."""
        columns = {
            name: fold.over(fold.value, self.ordering)
            for name, fold in self.folds.items()
        }
        if SLICE_COLUMN in self.ordering.groups:
            first_flag, last_flag = self._ends
            columns[first_flag] = lag(SLICE_COLUMN).over(self.ordering.window).isNull()
            columns[last_flag] = lead(SLICE_COLUMN).over(self.ordering.window).isNull()
        return df.withColumns(columns)

    def stitch(
        self, df: DataFrame, materialized_df: DataFrame, row_count: float
    ) -> DataFrame:
        """Combine each fold's slice-local value with its carry to get the group-wide value.

        With very small subgroups, the number of totals and carries can reach ``row_count``.
        """
        # Struct fields compare null-safely, matching the semantics of window partition keys.
        join_key = struct(*self.ordering.groups)
        carries_df = self._carries(
            self._slice_totals(materialized_df, row_count)
        ).select(join_key.alias("_part"), struct(*self.folds).alias("_carry"))
        merged_columns = {
            name: fold.join(col("_carry")[name], col(name))
            for name, fold in self.folds.items()
        }
        carries_df = hint_build_side(materialize(carries_df), ["_part"])
        joined_df = df.join(carries_df, join_key == col("_part"), "left")
        return joined_df.withColumns(merged_columns).drop(
            "_part", "_carry", *self._ends
        )

    @property
    def _ends(self) -> tuple[str, str]:
        name = next(iter(self.folds))
        return f"{name}_first", f"{name}_last"

    @property
    def _across_slices(self) -> Ordering:
        return Ordering(
            tuple(name for name in self.ordering.groups if name != SLICE_COLUMN),
            (SLICE_COLUMN,),
        )

    def _slice_totals(self, df: DataFrame, row_count: float) -> DataFrame:
        """Return each fold's total per slice, taken from the final row in the fold's direction."""
        is_first, is_last = map(col, self._ends)
        totals = []
        for name, fold in self.folds.items():
            total = col(name)
            if fold.reach is not FoldFrame.THROUGH:
                total = fold.join(total, fold.value)
            covers_slice = is_first if fold.reach is FoldFrame.AFTER else is_last
            totals.append(first(when(covers_slice, total), True).alias(name))
        # The carry computation reuses this shuffle.
        boundary_df = repartition_for_sort(
            df.where(is_first | is_last), self._across_slices.groups, row_count
        )
        return boundary_df.groupBy(*self.ordering.groups).agg(*totals)

    def _carries(self, totals_df: DataFrame) -> DataFrame:
        """Compute each slice's carry by running the same folds over the other slices' totals."""
        carries = {}
        for name, fold in self.folds.items():
            exclusive_fold = fold.before() if fold.reach is FoldFrame.THROUGH else fold
            carries[name] = exclusive_fold.over(col(name), self._across_slices)
        return totals_df.withColumns(carries).where(any_of(map(isnotnull, carries)))
