"""Check that estimates and samples stay within their stated error bounds of exact results."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from pagetrail.catalog import with_shared_definitions
from pagetrail.jobs.log import approx_heavy_visitors, visitor_history_sample
from pagetrail.jobs.scrolls import approx_scroll_quantiles, approx_section_visitors
from pagetrail.jobs.scrolls.sections import estimate_visitors_from_sketches
from pagetrail.sources.tables import read_table
from tests.building import make_event, make_scroll, read_stored_rows, write_tables
from tests.comparing import run_sql, collect_sorted_tuples


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    """Write enough visitors and scrolls in one section that the sketches become approximate."""
    events = [
        make_scroll(n, n * 7919 % 5000 / 2, second=n * 8, visitor_id=n % 50_000)
        for n in range(90_000)
    ]
    sections = [(1, 0, "home", 0.0, 5000.0)]
    return write_tables(
        tmp_path_factory.mktemp("crowded"), interactions=events, sections=sections
    )


@pytest.fixture(params=["sample_dir", "awkward_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_visitor_estimates_are_within_five_percent(spark, data_dir, tmp_path):
    visitors = defaultdict(set)
    hits_sql = (
        "SELECT ts, section_id, visitor_id FROM hits WHERE section_id IS NOT NULL"
    )
    for hit in run_sql(data_dir, with_shared_definitions(hits_sql)).to_pylist():
        visitors[hit["ts"].date(), hit["section_id"]].add(hit["visitor_id"])

    estimates = collect_sorted_tuples(
        approx_section_visitors(spark, data_dir, tmp_path)
    )
    assert [row[:2] for row in estimates] == sorted(visitors)
    for day, section_id, daily_estimate, weekly_estimate in estimates:
        daily_visitors = [
            visitors.get((day - timedelta(lag), section_id), set()) for lag in range(7)
        ]
        assert daily_estimate == pytest.approx(len(daily_visitors[0]), rel=0.05, abs=2)
        assert weekly_estimate == pytest.approx(
            len(set().union(*daily_visitors)), rel=0.05, abs=2
        )
    sketches = spark.read.parquet(str(tmp_path / "daily_sketches"))
    assert collect_sorted_tuples(estimate_visitors_from_sketches(sketches)) == estimates


def test_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    positions_sql = """
        SELECT layout_id, list(y) AS ys FROM scroll_steps
        WHERE layout_id IS NOT NULL AND y IS NOT NULL GROUP BY layout_id
    """
    layouts = run_sql(data_dir, with_shared_definitions(positions_sql)).to_pylist()
    positions = {layout["layout_id"]: layout["ys"] for layout in layouts}
    rows = collect_sorted_tuples(approx_scroll_quantiles(spark, data_dir))
    assert [row[:2] for row in rows] == sorted(
        (layout, len(ys)) for layout, ys in positions.items()
    )
    for layout_id, count, *estimates in rows:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in positions[layout_id]
            assert (
                sum(y < estimate for y in positions[layout_id])
                <= (quantile + 0.005) * count + 1
            )
            assert (
                sum(y <= estimate for y in positions[layout_id])
                >= (quantile - 0.005) * count - 1
            )


def test_samples_ten_percent_of_visitors_with_full_histories(spark, data_dir, tmp_path):
    histories = defaultdict(list)
    for row in read_stored_rows(data_dir, "interactions"):
        histories[row["visitor_id"]].append(row)
    state_counts = Counter(
        row["visitor_id"] for row in read_stored_rows(data_dir, "saved_state")
    )

    sampled = collect_sorted_tuples(visitor_history_sample(spark, data_dir, tmp_path))
    assert (
        abs(len(sampled) - 0.1 * len(histories)) <= 1.5 * math.sqrt(len(histories)) + 1
    )
    for visitor_id, event_count, visit_count, state_count in sampled:
        assert event_count == len({row["event_id"] for row in histories[visitor_id]})
        assert visit_count == len({row["visit_id"] for row in histories[visitor_id]})
        assert state_count == state_counts[visitor_id]
    events_df = read_table(spark, str(tmp_path), "interactions")
    state_df = read_table(spark, str(tmp_path), "saved_state")
    assert events_df.count() == sum(len(histories[row[0]]) for row in sampled)
    assert state_df.count() == sum(row[3] for row in sampled)


def test_sample_membership_is_stable_as_data_grows(spark, tmp_path):
    def sample_visitor_ids(count):
        events = [make_event(count - n, "scroll", visitor_id=n) for n in range(count)]
        data_dir = write_tables(tmp_path / str(count), interactions=events)
        return [
            row[0]
            for row in collect_sorted_tuples(visitor_history_sample(spark, data_dir))
        ]

    assert sample_visitor_ids(200) == [
        visitor for visitor in sample_visitor_ids(500) if visitor < 200
    ]


def test_heavy_visitors_include_shares_above_two_per_mille_and_exclude_below_one(
    spark, tmp_path
):
    events = [make_event(n, "x", visitor_id=n) for n in range(1495)]
    events += [make_event(5000, "x", visitor_id=-1)] * 5 + [
        make_event(5001, "x", visitor_id=-2)
    ] * 500
    heavy_visitors = approx_heavy_visitors(
        spark, write_tables(tmp_path, interactions=events)
    )
    assert collect_sorted_tuples(heavy_visitors) == [(-2, 500, 2000), (-1, 5, 2000)]
