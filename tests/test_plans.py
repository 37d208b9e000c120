"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from pagetrail.catalog import JOBS
from pagetrail.operators.replay import Snapshot, replay
from pagetrail.plans.counts import compute_partial_distinct_counts
from pagetrail.plans.cuts import find_range_bounds, find_hot_groups
from pagetrail.plans.joins import (
    SALT_COLUMN,
    lookup_join,
    semi_join_with_pushdown,
    add_salt,
    salted_lookup_join,
)
from pagetrail.plans.sizes import TASK_ROWS_SETTING
from pagetrail.sources.scratch import materialize
from pagetrail.sources.tables import read_table
from tests.building import make_event, settings, write_tables
from tests.comparing import assert_same_rows, collect_sorted_tuples

AGGRESSIVE_SKEW_JOIN_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame where half of the rows have key 0 and a few have a null key."""
    key = when(col("id") % 2 == 0, 0).when(col("id") > 9, col("id") % 101)
    return spark.range(40_000, numPartitions=8).withColumn("key", key)


def count_plan_operators(plan, name):
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


def test_scroll_tracking_uses_predicate_pushdown_and_column_pruning(
    spark, sample_dir, plan_of
):
    plan = plan_of(JOBS["scroll_section_tracking"](spark, sample_dir))
    assert "EqualTo(action,scroll)" in plan
    assert "viewport_w" not in plan and "received_at" not in plan
    assert count_plan_operators(plan, "Exchange") == 1


def test_replay_uses_one_shuffle_and_no_python_udfs(spark, sample_dir, plan_of):
    themes = spark.sql("SELECT 1L AS visitor_id, true AS dark, true AS sun")
    plan = plan_of(
        replay(read_table(spark, sample_dir, "interactions"), Snapshot(themes))
    )
    assert count_plan_operators(plan, "Exchange") == 1
    assert "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "dialog_spells",
        "element_ancestry",
        "element_select",
        "menu_episodes",
        "stagger_schedule",
    ],
)
def test_chained_scans_share_one_shuffle(spark, sample_dir, plan_of, name):
    assert count_plan_operators(plan_of(JOBS[name](spark, sample_dir)), "Exchange") == 1


@pytest.mark.parametrize(
    "name", ["scroll_active_links", "section_reach", "selector_coverage"]
)
def test_jobs_respect_broadcast_threshold(
    spark, awkward_dir, as_if_huge, plan_of, name
):
    plan = plan_of(JOBS[name](spark, awkward_dir))
    assert "Broadcast" not in plan and "CartesianProduct" not in plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_between_aggregations_splits_skewed_partitions(
    spark, as_if_huge, lopsided, plan_of, how
):
    lookup_df = lopsided.where("key IS NULL OR key < 50").groupBy("key").count()
    with settings(spark, AGGRESSIVE_SKEW_JOIN_CONF):
        totals = lookup_join(lopsided, lookup_df, ["key"], how).groupBy("key").sum("id")
        assert_same_rows(
            totals, lopsided.join(lookup_df, "key", how).groupBy("key").sum("id")
        )
        totals.collect()
        assert "skew=true" in plan_of(totals)


def test_only_hot_keys_are_salted(spark, as_if_huge, lopsided):
    lookup_df = spark.range(101).toDF("key")
    salted_df, replicated_df = add_salt(
        lopsided, lookup_df, find_hot_groups(lopsided, ["key"]), by="id"
    )
    assert collect_sorted_tuples(
        salted_df.where(col(SALT_COLUMN) > 0).select("key").distinct()
    ) == [(0,)]
    assert replicated_df.count() == 100 + int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    assert_same_rows(
        salted_df.join(replicated_df, ["key", SALT_COLUMN]).drop(SALT_COLUMN),
        lopsided.join(lookup_df, "key"),
    )


def test_salted_left_join_keeps_unmatched_rows(spark, as_if_huge, lopsided):
    lookup_df = spark.range(50).selectExpr("id AS key", "-id AS value")
    joined_df = salted_lookup_join(lopsided, lookup_df, ["key"], by="id", how="left")
    assert_same_rows(
        joined_df, lopsided.join(lookup_df, "key", "left").select(*joined_df.columns)
    )


def test_stored_state_is_pruned_by_key_and_never_shuffled(spark, as_if_huge, plan_of):
    keys_df = spark.sql("SELECT explode(array(3L, 99000L, 99002L, NULL)) AS id")
    matched_df = semi_join_with_pushdown(
        materialize(spark.range(100_000)), keys_df, ["id"]
    )
    plan = plan_of(matched_df)
    assert "LessThanOrEqual(id,3)" in plan and "GreaterThanOrEqual(id,99000)" in plan
    assert count_plan_operators(plan, "BroadcastHashJoin") == 1
    assert collect_sorted_tuples(matched_df) == [(3,), (99_000,), (99_002,)]


def test_hot_groups_and_range_bounds_are_computed_in_one_pass(
    spark, as_if_huge, lopsided
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    assert (
        find_range_bounds(
            lopsided.mapInArrow(count_rows, "id long, key long"), ["key"], ["id"]
        ).count
        > 1
    )
    assert rows_read.value == 40_000


def test_hot_group_threshold_decreases_with_more_shuffle_partitions(spark, as_if_huge):
    df = spark.range(500_000).withColumn("key", greatest("id", lit(49)))
    with settings(spark, {"spark.sql.shuffle.partitions": "2048"}):
        assert find_hot_groups(df, ["key"]) is None
    with settings(spark, {"spark.sql.shuffle.partitions": "8192"}):
        assert list(find_hot_groups(df, ["key"]).sizes.values()) == [50]


def test_section_reach_does_not_rescan_interactions(spark, sample_dir, plan_of):
    assert "interactions" not in plan_of(JOBS["section_reach"](spark, sample_dir))


def test_dialog_co_opens_handles_large_visit_without_collect_aggregates(
    spark, tmp_path, plan_of
):
    events = [make_event(n, "service_open", target=n) for n in range(300)]
    data_dir = write_tables(tmp_path, interactions=events, layouts=[(1, 1, 800)])
    pairs = JOBS["dialog_co_opens"](spark, data_dir)
    assert "collect_" not in plan_of(pairs)
    assert collect_sorted_tuples(pairs.groupBy("both_visits", "jaccard").count()) == [
        (1, 1.0, 300 * 299 // 2)
    ]


def test_lost_events_are_counted_without_shuffling_by_event_id(
    spark, sample_dir, plan_of
):
    plan = plan_of(JOBS["unbound_handler_losses"](spark, sample_dir))
    assert not re.search(r"hashpartitioning\(.*event_id", plan)


def test_hot_group_is_split_into_bounded_partial_distinct_counts(
    spark, as_if_huge, lopsided
):
    df = lopsided.union(lopsided.where("id % 3 = 0"))
    with settings(spark, {TASK_ROWS_SETTING: "1000"}):
        partial_counts = compute_partial_distinct_counts(df, ["key"], "id", "ids")
    assert partial_counts.agg(F.max("ids")).first()[0] < 1000
    totals = partial_counts.groupBy("key").agg(F.sum("ids").alias("count"))
    assert_same_rows(totals, lopsided.groupBy("key").count())


def test_handler_losses_with_duplicate_ids_and_null_keys(spark, tmp_path, as_if_huge):
    events = [make_event(n, "scroll") for n in range(100)] * 2 + [
        make_event(1, "scroll", visit_id=2),
        make_event(100, "scroll", layout_id=2),
        make_event(101, "scroll", visitor_id=None),
        make_event(None, "scroll", second=0, visit_id=3),
        make_event(102, "scroll", layout_id=None),
        make_event(103, None),
    ]
    data_dir = write_tables(
        tmp_path,
        interactions=events,
        layouts=[(1, 1, 800), (2, 1, 400)],
        page_elements=[(1, 0, 0, "div", [], {})],
    )
    with settings(spark, {TASK_ROWS_SETTING: "50"}):
        losses = JOBS["unbound_handler_losses"](spark, data_dir).where(
            "lost_visits > 0"
        )
    assert collect_sorted_tuples(losses, "feature", "lost_events", "lost_visits") == [
        ("highlight", 103, 3)
    ]
