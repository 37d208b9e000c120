"""General-purpose helpers for building column expressions and selecting result columns."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    isnan,
    least,
    lit,
    when,
)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def null_to_false(condition: Column) -> Column:
    """Return the condition with null replaced by false."""
    return coalesce(condition, lit(False))


def nan_to_null(col_name: str) -> Column:
    """Replace NaN with null.

    Spark orders NaN above every number, so it would pass any ``>`` check and be chosen by ``max``.
    """
    return when(~isnan(col_name), col(col_name))


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp the value to the given bounds. Null becomes ``lower`` and NaN becomes ``upper``."""
    return least(greatest(value, lit(lower)), lit(upper))


def comma_joined(numbers: Column) -> Column:
    return array_join(numbers.cast("array<string>"), ",")


def explode_structs(*structs: Column) -> Column:
    """Explode each row into one row per struct. A null struct produces a row of nulls."""
    return inline(array(*structs))


def evaluate_once(expr: Column) -> Column:
    """Wrap the expression in a generator so Spark cannot inline it into downstream expressions."""
    return explode(array(expr))


def select_result_columns(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select a job's result columns, casting ``int`` to ``bigint``, the type all results use."""
    selected_df = df.select(*columns)
    int_columns = [name for name, dtype in selected_df.dtypes if dtype == "int"]
    return selected_df.withColumns(
        {name: col(name).cast("long") for name in int_columns}
    )
