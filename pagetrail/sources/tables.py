"""Reads the input tables of a data folder as batch or streaming DataFrames.

Table ``name`` is ``<data_dir>/<name>.parquet``: one Parquet file or a folder of them.
"""

from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor
from secrets import randbits
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, lit, raise_error, when
from pyspark.sql.types import StructField, StructType

from pagetrail.plans.sizes import estimate_size_bytes
from pagetrail.sources.folders import Folder
from pagetrail.sources.schemas import SCHEMAS

# By default, Spark silently skips files that are a week older than the newest one it has seen.
_MAX_FILE_AGE = "3650000d"
_SCHEMA_CHECK_THREADS = 16
# Field metadata key for the default value that Spark reads when a file lacks the column.
_DEFAULT_METADATA_KEY = "EXISTS_DEFAULT"

# Maps each table path to the files that last passed schema validation and their total size.
_validation_cache: dict[str, tuple[frozenset[str], int]] = {}


class SchemaMismatch(ValueError):
    """A file is missing a declared column or stores it with a different type."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def table_schema(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def read_table(
    spark: SparkSession, data_dir: str, name: str, nested: bool = False
) -> DataFrame:
    """Read a table with its declared schema, ignoring any extra columns.

    Each file's schema is validated once. Otherwise Spark would read a missing column as nulls and
    detect a type mismatch only inside a task. ``nested`` enables recursive file lookup.
    """
    path = table_path(data_dir, name)
    if not Folder(spark, path).exists():
        raise FileNotFoundError(f"Table {name} is not at {path}")
    df = spark.read.schema(table_schema(name)).parquet(path, recursiveFileLookup=nested)

    files = frozenset(df.inputFiles())
    size = estimate_size_bytes(df)
    cached_files, cached_size = _validation_cache.get(path, (frozenset(), 0))
    if (files, size) != (cached_files, cached_size):
        # If no file is new, an existing one was replaced or removed, so revalidate them all.
        _validate_file_schemas(spark, name, path, files - cached_files or files)
        _validation_cache[path] = files, size
    return df


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int | None = None,
    guarded: bool = False,
) -> DataFrame:
    """Read a table's files as a stream, oldest first, including those that arrive later.

    No file is skipped because of its age. By default a micro-batch reads all available files.

    If ``guarded``, a task fails when it uses a column that is missing from its file, so no sink can
    commit the nulls that Spark would read. Each column of a simple type gets a random sentinel as
    its default. If a real value ever collides with the sentinel, the next run generates a new one.
    """
    schema = read_table(spark, data_dir, name, nested=True).schema
    if guarded:
        schema = StructType(list(map(_with_random_default, schema)))
    reader = spark.readStream.schema(schema).option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a plain path to a single file, but a glob matches a file or a folder.
    df = reader.option("recursiveFileLookup", True).parquet(
        f"{data_dir}/{{{name}.parquet}}"
    )
    return df.select(*map(_fail_on_default, schema)) if guarded else df


def _with_random_default(field: StructField) -> StructField:
    literals = {
        "int": f"{-randbits(31)}",
        "bigint": f"{-randbits(63)}L",
        "double": f"{-randbits(53)}D",
        "string": f"'{randbits(128):x}'",
        "timestamp": f"TIMESTAMP '{9000 + randbits(9)}-01-01 00:00:00.{randbits(19):06}Z'",
    }
    if (default := literals.get(field.dataType.simpleString())) is None:
        return field
    return StructField(
        field.name, field.dataType, metadata={_DEFAULT_METADATA_KEY: default}
    )


def _fail_on_default(field: StructField) -> Column:
    value = col(field.name)
    if _DEFAULT_METADATA_KEY not in field.metadata:
        return value
    error = raise_error(lit(f"An arriving file lacks the column {field.name}."))
    is_default = value == expr(field.metadata[_DEFAULT_METADATA_KEY])
    return when(is_default, error).otherwise(value).alias(field.name)


def _validate_file_schemas(
    spark: SparkSession, name: str, path: str, files: Collection[str]
) -> None:
    def read_column_types(file: str) -> dict[str, str]:
        # Set basePath to the table root so that Spark discovers partition columns.
        options = (
            {"basePath": path} if "=" in file.rpartition(f"/{name}.parquet")[2] else {}
        )
        return dict(spark.read.options(**options).parquet(unquote(file)).dtypes)

    sample_files = sorted(
        files
        if len(files) <= _SCHEMA_CHECK_THREADS
        else _pick_file_per_schema(spark, files)
    )
    with ThreadPoolExecutor(_SCHEMA_CHECK_THREADS) as pool:
        for file, actual_types in zip(
            sample_files, pool.map(read_column_types, sample_files), strict=True
        ):
            if mismatches := _find_schema_mismatches(table_schema(name), actual_types):
                raise SchemaMismatch(
                    f"Table {name}, file {file}: {'; '.join(mismatches)}"
                )


def _pick_file_per_schema(spark: SparkSession, files: Collection[str]) -> list[str]:
    """Return one file per distinct schema, reading the Parquet footers on the executors.

    Files that PyArrow cannot read are always included.
    """

    def read_schema_key(file: str) -> str:
        try:
            return repr(
                pq.read_schema(file.replace("s3a://", "s3://", 1)).remove_metadata()
            )
        except (OSError, pa.ArrowException):
            return file

    @arrow_udf("string")
    def read_schema_keys(paths: pa.Array) -> pa.Array:
        return pa.array(map(read_schema_key, paths.to_pylist()), pa.string())

    files_df = spark.createDataFrame(pa.table({"file": list(files)}))
    by_schema = files_df.repartition(spark.sparkContext.defaultParallelism).groupBy(
        read_schema_keys("file")
    )
    return [file for _, file in by_schema.agg(F.min("file")).collect()]


def _find_schema_mismatches(
    expected_schema: StructType, actual_types: dict[str, str]
) -> list[str]:
    mismatches = []
    for field in expected_schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            mismatches.append(f"column {field.name} is missing")
        elif actual_types[field.name] != expected_type:
            mismatches.append(
                f"column {field.name} is {actual_types[field.name]}, expected {expected_type}"
            )
    return mismatches
