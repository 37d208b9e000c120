"""Helpers for building small input folders. All test rows are synthetic."""

import os
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from pagetrail.sources.schemas import SCHEMAS
from pagetrail.sources.tables import table_schema

START = datetime(2025, 2, 17, 15, tzinfo=UTC)

Rows = Sequence[dict | tuple]


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_event(
    event_id: int, action: str, second: float | None = None, delay: float = 0, **values
):
    """Build an ``interactions`` row. Defaults to visit (1, 1), layout 1 and second ``event_id``."""
    second = event_id if second is None else second
    return {
        "event_id": event_id,
        "ts": timestamp_at(second),
        "visitor_id": 1,
        "visit_id": 1,
        "layout_id": 1,
        "action": action,
        "target": None,
        "scroll_y": None,
        "viewport_w": None,
        "received_at": timestamp_at(second + delay),
        **values,
    }


def make_scroll(event_id: int, y: float | None, **values) -> dict:
    return make_event(event_id, "scroll", scroll_y=y, **values)


def make_arrow_table(name: str, rows: Rows) -> pa.Table:
    schema = to_arrow_schema(table_schema(name))
    records = [
        r if isinstance(r, dict) else dict(zip(schema.names, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark: SparkSession, name: str, rows: Rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), table_schema(name))


def write_tables(folder: Path, **tables: Rows) -> str:
    """Write all input tables to ``folder`` and return its path. Unspecified tables are empty."""
    for name in SCHEMAS:
        append_file(folder, name, tables.get(name, []))
    return str(folder)


def append_file(folder: Path | str, name: str, rows: Rows, days_back: int = 0) -> None:
    """Add a file to a table, by default with a later modification time than the existing files."""
    table_dir = Path(folder) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    file = table_dir / f"{file_index:04}.parquet"
    pq.write_table(make_arrow_table(name, rows), file)
    os.utime(file, (timestamp_at(file_index - 86_400 * days_back).timestamp(),) * 2)


def read_stored_rows(data_dir: Path | str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
