"""Row-level predicates for element tables. They match exactly and never return null."""

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, col, lit, try_element_at

from pagetrail.functions.columns import null_to_false


def attribute(name: Column | str) -> Column:
    """Return the attribute's value, or null if the element does not have it."""
    return try_element_at("attrs", lit(name))


def has_tag(tag: Column | str) -> Column:
    return null_to_false(col("tag") == tag)


def has_class(name: Column | str) -> Column:
    """Return whether ``name`` exactly matches one of the element's classes."""
    return null_to_false(array_contains("classes", name))


def attribute_contains(name: Column | str, substring: Column | str) -> Column:
    return null_to_false(attribute(name).contains(substring))
