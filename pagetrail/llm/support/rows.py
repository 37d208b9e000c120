"""Column helpers for operators that pass input columns through."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, shiftrightunsigned, struct, xxhash64

ROW_COLUMN = "row"


def pack_columns(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Pack all columns into a ``ROW_COLUMN`` struct and add ``working_cols`` without name collisions."""
    aliased_cols = (column.alias(name) for name, column in working_cols.items())
    return df.select(struct("*").alias(ROW_COLUMN), *aliased_cols)


def unpack_columns(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Restore the packed columns and add ``result_cols``, overwriting any with the same name."""
    row = col(ROW_COLUMN)
    for name, column in result_cols.items():
        row = row.withField(name, column)
    return df.select(row.alias(ROW_COLUMN)).select(f"{ROW_COLUMN}.*")


def uniform(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and columns to a uniform value in [0, 1), deterministic across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(2**53)
