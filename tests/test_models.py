"""Check model quality on held-out data and guard against target leakage."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count

from pagetrail.catalog import with_shared_definitions
from pagetrail.jobs import models
from pagetrail.jobs.models.clusters import ACTION_SHARES, assign_clusters
from pagetrail.jobs.models.prediction import DEFAULT_SPLIT
from tests.building import (
    timestamp_at,
    make_event,
    make_scroll,
    read_stored_rows,
    write_tables,
)
from tests.comparing import (
    assert_same_rows,
    assert_same_table,
    run_sql,
    collect_sorted_tuples,
)

POST_SPLIT_OFFSET_SECONDS = 10 * 86_400


def write_sample_with_extra_events(sample_dir, output_dir, events):
    tables = {
        name: read_stored_rows(sample_dir, name)
        for name in ("interactions", "sections")
    }
    tables["interactions"] += events
    tables["sections"] += [
        (1, 0, "home", 0.0, 3000.0),
        (1, 1, "contact", 3000.0, 1000.0),
    ]
    return write_tables(output_dir, **tables)


def test_next_action_model_beats_majority_class_baseline(spark, sample_dir):
    events = {
        row["event_id"]: row for row in read_stored_rows(sample_dir, "interactions")
    }
    train_counts = Counter(
        row["action"] for row in events.values() if row["ts"] < DEFAULT_SPLIT
    )
    held_out = {
        n: row["action"] for n, row in events.items() if row["ts"] >= DEFAULT_SPLIT
    }
    pdf = models.next_action_model(spark, sample_dir).toArrow().to_pandas()

    assert sorted(zip(pdf.event_id, pdf.action, strict=True)) == sorted(
        held_out.items()
    )
    assert (
        set(pdf.predicted) <= set(train_counts) and pdf.confidence.between(0, 1).all()
    )
    accuracy = (pdf.action == pdf.predicted).mean()
    assert accuracy >= (pdf.action == train_counts.most_common(1)[0][0]).mean() + 0.03
    assert pdf.confidence.mean() == pytest.approx(accuracy, abs=0.03)


def test_contact_reach_model_meets_minimum_auc_on_held_out_events(spark, sample_dir):
    pdf = models.contact_reach_model(spark, sample_dir).toArrow().to_pandas()
    num_positives = pdf.reaches.sum()
    num_negatives = (~pdf.reaches).sum()
    auc = (
        pdf.chance.rank()[pdf.reaches].mean() - (num_positives + 1) / 2
    ) / num_negatives
    assert pdf.chance.between(0, 1).all()
    assert auc >= 0.6


def test_contact_reach_labels_and_rows_match_sql(spark, awkward_dir, as_if_huge):
    labels_sql = """
        SELECT event_id, EXISTS (
            SELECT 1 FROM hits h WHERE h.visitor_id = e.visitor_id AND h.visit_id = e.visit_id
            AND h.seq > e.seq AND h.section_id = 'contact') AS reaches
        FROM steps e
        QUALIFY min(ts) OVER (PARTITION BY visitor_id, visit_id) >= '2025-02-24 00:00:00+00'
    """
    actual = (
        models.contact_reach_model(spark, awkward_dir)
        .select("event_id", "reaches")
        .toArrow()
    )
    assert actual.num_rows > 0
    assert_same_table(actual, run_sql(awkward_dir, with_shared_definitions(labels_sql)))


def test_predictions_have_no_target_leakage(spark, sample_dir, tmp_path):
    def make_visit(first_id, action, **last_event_fields):
        shared_fields = {"second": POST_SPLIT_OFFSET_SECONDS, "visitor_id": first_id}
        return [
            make_scroll(first_id, 900.0, **shared_fields),
            make_event(first_id + 1, action, **shared_fields, **last_event_fields),
        ]

    events = make_visit(10, "scroll", scroll_y=3500.0) + make_visit(
        20, "menu_open", layout_id=12
    )
    data_dir = write_sample_with_extra_events(sample_dir, tmp_path, events)
    action_preds = {
        row[0]: row[2:]
        for row in collect_sorted_tuples(models.next_action_model(spark, data_dir))
    }
    assert action_preds[11] == action_preds[21]
    reach_preds = {
        row[0]: row[1:]
        for row in collect_sorted_tuples(models.contact_reach_model(spark, data_dir))
    }
    assert reach_preds[10] == (True, reach_preds[20][1]) and not reach_preds[20][0]


def test_clusters_have_low_variance_and_saved_centroids_reproduce_assignments(
    spark, sample_dir, tmp_path
):
    visits = models.visit_behaviour_clusters(spark, sample_dir, tmp_path)
    pdf = visits.toArrow().to_pandas()
    points = pdf[list(ACTION_SHARES)].to_numpy()
    means = pdf.groupby("cluster_no")[list(ACTION_SHARES)].mean()
    distances = ((points[:, None] - means.to_numpy()) ** 2).sum(axis=2)

    assert list(means.index) == [0, 1, 2, 3]
    assert (
        distances[np.arange(len(pdf)), pdf.cluster_no].mean()
        <= points.var(axis=0).sum() / 2
    )
    assert (distances.argmin(axis=1) == pdf.cluster_no).mean() >= 0.97
    centroids = spark.read.parquet(str(tmp_path / "centres"))
    assert_same_rows(assign_clusters(visits.drop("cluster_no"), centroids), visits)


def test_clustering_handles_fewer_distinct_points_than_clusters(spark, tmp_path):
    events = [
        make_scroll(1, None),
        make_scroll(1, None),
        make_event(2, "nav_click"),
        make_event(3, "Scroll", visit_id=2),
    ]
    visits = models.visit_behaviour_clusters(
        spark, write_tables(tmp_path, interactions=events)
    )
    assert collect_sorted_tuples(visits) == [
        (1, 1, 0.5, 0.5, 0.0, 0.0, 0),
        (1, 2, 0.0, 0.0, 0.0, 0.0, 1),
    ]


def test_clustering_separates_similar_action_distributions(spark, tmp_path):
    actions = ["menu_open", "service_open", "slide_next"]
    events = [
        make_event(
            200 * visit + step,
            actions[visit % 3] if step < 3 else "scroll",
            visit_id=visit,
        )
        for visit in range(120)
        for step in range(200)
    ]
    visits = models.visit_behaviour_clusters(
        spark, write_tables(tmp_path, interactions=events)
    )
    pairs = {
        (visit % 3, cluster)
        for visit, cluster in collect_sorted_tuples(visits, "visit_id", "cluster_no")
    }
    assert len(pairs) == len({cluster for _, cluster in pairs}) == 3


def test_scripted_visit_model_predicts_check_results_for_held_out_visitors(
    spark, sample_dir
):
    # Using an Observation makes the session non-serialisable, so task closures must not capture it.
    spark.range(1).observe(Observation(), count("*")).collect()
    pdf = models.scripted_visit_model(spark, sample_dir).toArrow().to_pandas()
    events = read_stored_rows(sample_dir, "screened_events")
    assert len(pdf) == len({(row["visitor_id"], row["visit_id"]) for row in events})
    held_out = pdf[pdf.held_out & pdf.passed.notna()]
    failed = ~held_out.passed.astype(bool)
    assert (held_out.scripted != failed).mean() < 0.6 * failed.mean()


def test_no_visit_is_classified_as_scripted_without_a_failed_check(spark, tmp_path):
    tables = {
        "screened_events": [make_scroll(1, None)],
        "visit_checks": [(9, 9, timestamp_at(0), False)],
    }
    visits = models.scripted_visit_model(spark, write_tables(tmp_path, **tables))
    assert collect_sorted_tuples(
        visits, "visit_id", "passed", "chance", "scripted"
    ) == [(1, None, 0.0, False)]


def test_injected_bots_are_flagged_with_few_false_positives(
    spark, sample_dir, tmp_path
):
    # Three synthetic bots: constant-rate scrolling, rapid clicking and off-page scrolling.
    rng = Random(5)
    steady_scrolls = [make_scroll(n, 40.0 * n, visitor_id=-1) for n in range(80)]
    actions = [
        "service_close",
        "menu_close",
        "slide_prev",
        "portfolio_close",
        "scroll_top",
    ]
    rapid_clicks = [
        make_event(
            100 + n, rng.choice(actions), n / 50 + rng.random() / 50, visitor_id=-2
        )
        for n in range(80)
    ]
    off_page_scrolls = [
        make_scroll(
            200 + n, rng.uniform(1e5, 1e6), second=rng.uniform(0, 300), visitor_id=-3
        )
        for n in range(80)
    ]
    data_dir = write_sample_with_extra_events(
        sample_dir, tmp_path, steady_scrolls + rapid_clicks + off_page_scrolls
    )
    pdf = models.unusual_visit_scores(spark, data_dir).toArrow().to_pandas()

    bots = pdf[pdf.visitor_id < 0].set_index("visitor_id")
    assert bots.unusual.all() and len(bots) == 3
    assert (
        bots.reason[-1] in ("metronomic", "fixed_stride")
        and bots.reason[-3] == "off_page"
    )
    assert pdf.score.notna().all() and pdf.unusual.mean() < 0.05
    kiosk_visitor_id = pdf.groupby("visitor_id").events.sum().idxmax()
    assert pdf[pdf.visitor_id == kiosk_visitor_id].unusual.all()
