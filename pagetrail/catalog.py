"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable, Iterable
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

from pagetrail import streaming
from pagetrail.jobs import controls, log, models, pages, replay, scrolls, visits

Job = Callable[..., DataFrame]

_SHARED_SQL = Path(__file__).parent / "jobs" / "shared_definitions.sql"


def collect_jobs(modules: Iterable[ModuleType]) -> dict[str, Job]:
    """Return the jobs exported by the given modules, keyed by name."""
    return {
        name: getattr(module, name) for module in modules for name in module.__all__
    }


JOB_MODULES = (scrolls, replay, controls, visits, log, pages, models, streaming)
JOBS = collect_jobs(JOB_MODULES)


def summary(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0].replace("``", "")


def load_reference_sql(job: Job) -> str | None:
    """Load the job's naive DuckDB reference query from the adjacent ``.sql`` file, if any."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return (
        with_shared_definitions(sql_path.read_text("utf-8"))
        if sql_path.exists()
        else None
    )


def with_shared_definitions(query: str) -> str:
    """Prepend the shared SQL definitions to a DuckDB query so that it can reference them."""
    return f"{_SHARED_SQL.read_text('utf-8')}SELECT * FROM (\n{query})"
