import pytest

from pagetrail.__main__ import main
from pagetrail.catalog import JOBS
from tests.building import make_scroll, write_tables
from tests.comparing import collect_sorted_tuples


def test_lists_all_jobs(capsys):
    assert main(["list"]) == 0
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_runs_job_with_options_and_writes_result(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", interactions=[make_scroll(1, 5.0), make_scroll(2, 6.0)]
    )
    options = [
        "--share",
        "1",
        "--out-dir",
        f"{tmp_path}/out",
        "--result",
        f"{tmp_path}/result",
    ]
    assert main(["run", "visitor_history_sample", data_dir, *options]) == 0
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/result")) == [
        (1, 2, 1, 0)
    ]
    assert (tmp_path / "out" / "interactions.parquet").exists()


def test_reports_missing_table_on_stderr(spark, tmp_path, capsys):
    assert main(["run", "scroll_section_tracking", str(tmp_path)]) == 1
    assert "Table interactions is not at" in capsys.readouterr().err


@pytest.mark.parametrize(
    "arguments", [["nothing", "."], ["section_dwell", ".", "--share", "1"]]
)
def test_rejects_unknown_jobs_and_options(arguments):
    with pytest.raises(SystemExit):
        main(["run", *arguments])
