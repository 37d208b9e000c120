"""Splitting skewed groups into slices must balance the load without changing the results."""

from collections import defaultdict
from random import Random

import pytest
from pyspark.sql.functions import array, col, floor, least, lit, timestamp_micros, when

from pagetrail.operators.state import cyclic_cursor, latch_state, open_set, toggle_state
from pagetrail.plans import folds
from pagetrail.plans.cuts import HOT_ROWS_SETTING, SLICE_COLUMN, find_range_bounds
from pagetrail.plans.timeline import Timeline
from tests.building import settings
from tests.comparing import collect_sorted_tuples


def build_all_folds():
    value = col("value")
    cursor = cyclic_cursor(value, when(value < -7, value), 5)
    return {
        "latest": folds.last_non_null(value),
        "previous": folds.previous_non_null(value),
        "following": folds.next_non_null(value),
        "total": folds.running_sum(value),
        "total_before": folds.running_sum(value).before(),
        "place": folds.ordinal(),
        "most": folds.running_max(value),
        "least": folds.running_min(value),
        "toggle": toggle_state(value > 0, initial=True),
        "latch": latch_state(value > 7, value < -7),
        "members": open_set(when(value > 0, array(value)), value == -9),
        "cursor": cursor,
        "cursor_before": cursor.before(),
    }


def compute_reference_folds(values):
    """Yield the expected results of :func:`build_all_folds` for each row of one group."""
    seen, members, latch, cursor = [], set(), False, 0
    for index, value in enumerate(values):
        seen_before, cursor_before = list(seen), cursor
        if value is not None:
            seen.append(value)
            members = (
                set() if value == -9 else members | {value} if value > 0 else members
            )
            latch = value > 7 or (latch and value >= -7)
            cursor = (value if value < -7 else cursor + value) % 5
        yield (
            seen[-1] if seen else None,
            seen_before[-1] if seen_before else None,
            next((later for later in values[index + 1 :] if later is not None), None),
            sum(seen),
            sum(seen_before),
            index,
            max(seen, default=None),
            min(seen, default=None),
            sum(number > 0 for number in seen) % 2 == 0,
            latch,
            sorted(members),
            cursor,
            cursor_before,
        )


@pytest.mark.parametrize("hot_rows", [20, 10**9], ids=["cut", "uncut"])
@pytest.mark.parametrize("density", [0.03, 0.8], ids=["sparse", "dense"])
def test_folds_match_sequential_reference(spark, hot_rows, density):
    rng = Random(3)
    rows = [
        (
            rng.choice([1, 1, 1, None, None, rng.randrange(2, 30)]),
            rng.choice(["a", "a", "b", None]),
            step,
            rng.randint(-9, 9) if rng.random() < density else None,
        )
        for step in range(1500)
    ]
    groups = defaultdict(dict)
    for key, subkey, step, value in rows:
        groups[key, subkey][step] = value
    expected = [
        (step, *results)
        for group in groups.values()
        for step, results in zip(
            group, compute_reference_folds(list(group.values())), strict=True
        )
    ]

    rows_with_duplicates = rng.sample(rows + rows[::7], len(rows) + len(rows[::7]))
    df = spark.createDataFrame(
        rows_with_duplicates, "key int, subkey string, step int, value int"
    )
    with settings(spark, {HOT_ROWS_SETTING: str(hot_rows)}):
        timeline = Timeline.of(df, ["key"], ["step"])
    assert (timeline.cuts is not None) == (hot_rows == 20)
    result_df = timeline.once("step").scan("subkey", **build_all_folds()).rows
    assert result_df.columns == [*df.columns, *build_all_folds()]
    assert sorted(
        map(tuple, result_df.select("step", *build_all_folds()).collect())
    ) == sorted(expected)


def test_hot_key_with_identical_timestamps_is_split_evenly(spark, as_if_huge):
    df = spark.range(90_000).select(
        when(col("id") < 30_000, -1)
        .otherwise(col("id") / 10)
        .cast("long")
        .alias("key"),
        timestamp_micros(lit(1_700_000_000_123_456)).alias("ts"),
        "id",
    )
    bounds = find_range_bounds(df, ["key"], ["ts", "id"])
    slice_counts = collect_sorted_tuples(
        bounds.slice(df.where(bounds.is_hot)).groupBy("key", SLICE_COLUMN).count()
    )
    assert {key for key, _, _ in slice_counts} == {-1}
    assert max(size for _, _, size in slice_counts) < 3_000
    assert not bounds.has_pile


def test_heavily_duplicated_row_is_detected_and_deduplicated(spark, as_if_huge):
    df = spark.range(9_000).select(
        lit(1).alias("key"), least("id", lit(6_000)).alias("id")
    )
    timeline = Timeline.of(df, ["key"], ["id"])
    assert timeline.cuts.has_pile
    numbered_df = timeline.once("id").scan(place=folds.ordinal()).rows
    assert collect_sorted_tuples(numbered_df, "id", "place") == [
        (n, n) for n in range(6_001)
    ]


def test_balanced_groups_and_empty_input_are_not_split(spark, as_if_huge):
    df = spark.range(10_000).withColumn("key", floor(col("id") / 100))
    assert find_range_bounds(df, ["key"], ["id"]) is None
    assert find_range_bounds(df.where(col("id") < 0), ["key"], ["id"]) is None


def test_fold_rejects_excluding_current_row_twice(spark):
    with pytest.raises(ValueError, match="already leaves out"):
        folds.previous_non_null("value").before()
