"""Check that every job with a reference SQL query returns exactly that query's result."""

import pytest

from pagetrail.catalog import JOBS, load_reference_sql
from tests import awkward
from tests.building import write_tables
from tests.comparing import assert_matches_sql

JOBS_WITH_EXPECTED_SQL = [name for name, job in JOBS.items() if load_reference_sql(job)]


@pytest.fixture(scope="module", params=[2, 3])
def further_awkward_dir(request, spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_tables(request.param)
    )


@pytest.mark.parametrize("name", JOBS_WITH_EXPECTED_SQL)
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_matches_sql(JOBS[name](spark, sample_dir), JOBS[name], sample_dir)


@pytest.mark.parametrize("name", JOBS_WITH_EXPECTED_SQL)
def test_matches_sql_on_edge_cases_with_hot_group_splitting(
    spark, awkward_dir, as_if_huge, name
):
    assert_matches_sql(JOBS[name](spark, awkward_dir), JOBS[name], awkward_dir)


@pytest.mark.parametrize(
    "name", [name for name in JOBS_WITH_EXPECTED_SQL if not name.startswith("stream_")]
)
def test_matches_sql_on_edge_cases_with_additional_seeds(
    spark, further_awkward_dir, name
):
    assert_matches_sql(
        JOBS[name](spark, further_awkward_dir), JOBS[name], further_awkward_dir
    )
