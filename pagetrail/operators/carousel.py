"""Counts the slides in each page's carousel."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by

from pagetrail.functions.columns import any_of
from pagetrail.functions.elements import has_class
from pagetrail.page import CAROUSEL_CLASSES, SLIDE_CLASSES
from pagetrail.plans.joins import lookup_join


def count_slides(layouts: DataFrame, elements: DataFrame) -> DataFrame:
    """Return ``layout_id, page_id, slides`` for layouts whose page's first carousel has slides."""
    carousels = (
        elements.where(any_of(map(has_class, CAROUSEL_CLASSES)))
        .groupBy("page_id")
        .agg(
            F.min("elem_ord").alias("start"), min_by("end_ord", "elem_ord").alias("end")
        )
    )
    slide_counts = (
        lookup_join(
            elements.where(any_of(map(has_class, SLIDE_CLASSES))),
            carousels,
            ["page_id"],
        )
        .where((col("start") < col("elem_ord")) & (col("elem_ord") <= col("end")))
        .groupBy("page_id")
        .agg(count("*").alias("slides"))
    )
    return lookup_join(
        layouts.select("layout_id", "page_id"), slide_counts, ["page_id"]
    )
