import os
from pathlib import Path

import pytest

from pagetrail.plans.cuts import HOT_ROWS_SETTING
from pagetrail.session import get_or_create_session
from tests import awkward
from tests.building import settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_or_create_session(
        "pagetrail tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to sample tables with typical traffic."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Return the path to small tables with ties, duplicates, extreme values and skewed keys."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_tables(seed=1)
    )


@pytest.fixture
def as_if_huge(spark):
    """Force the large-table code paths on small inputs, with a non-UTC session time zone."""
    overrides = {
        HOT_ROWS_SETTING: "20",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    with settings(spark, overrides):
        yield
