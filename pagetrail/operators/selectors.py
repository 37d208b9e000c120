"""Select elements by their own properties and those of their ancestors.

An element has an ancestor in a set if and only if the maximum ``end_ord`` among the set's preceding
members is at least its ``elem_ord``. This is a running maximum in document order, so each ancestor
step needs one window function rather than a self-join of the page.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, min_by, struct, when

from pagetrail.functions.columns import any_of, null_to_false
from pagetrail.plans.folds import running_max
from pagetrail.plans.timeline import Timeline

# Predicates on an element's ancestors, outermost first, followed by one on the element itself.
Path = Sequence[Column]


def in_document_order(elements: DataFrame) -> Timeline:
    return Timeline.of(elements, ["page_id"], ["elem_ord"])


def match_selectors(
    elements: DataFrame, selectors: Mapping[str, Sequence[Path]]
) -> DataFrame:
    """Return one row per ``selector`` and element that matches any of the selector's paths.

    All selectors are evaluated in one pass. Only elements that satisfy at least one step are
    shuffled, and there is no shuffle if no path has an ancestor step.
    """
    paths = [
        (name, path)
        for name, paths in selectors.items()
        for path in paths
        if len(path) > 0
    ]
    step_flags = {
        _step_column_name(path_index, depth): null_to_false(condition)
        for path_index, (_, path) in enumerate(paths)
        for depth, condition in enumerate(path)
    }
    candidates = elements.withColumns(step_flags).where(any_of(map(col, step_flags)))
    candidates = _require_ancestors(candidates, [len(path) for _, path in paths])

    def label_if_matched(selector: str) -> Column:
        final_step_cols = (
            _step_column_name(i, len(path) - 1)
            for i, (name, path) in enumerate(paths)
            if name == selector
        )
        return when(any_of(map(col, final_step_cols)), selector)

    selector_names = explode(array(*map(label_if_matched, selectors))).alias("selector")
    return candidates.select(selector_names, *elements.columns).where(
        col("selector").isNotNull()
    )


def element_select(elements: DataFrame, *paths: Path, first: bool = False) -> DataFrame:
    """Return each element that matches any path once. With ``first``, keep only the first per page.

    >>> element_select(elements, [has_class("nav-items"), has_tag("a")], [has_tag("header")])
    """
    matched = match_selectors(elements, {"any": paths}).drop("selector")
    if not first:
        return matched
    first_match = min_by(struct(*matched.columns), "elem_ord")
    return matched.groupBy("page_id").agg(first_match.alias("first")).select("first.*")


def _step_column_name(path_index: int, depth: int) -> str:
    return f"_step_{path_index}_{depth}"


def _require_ancestors(candidates: DataFrame, path_lengths: Sequence[int]) -> DataFrame:
    """At each depth, keep a step's flag set only if an ancestor matched the previous step."""
    if max(path_lengths, default=0) <= 1:
        return candidates
    pages = in_document_order(candidates)
    for depth in range(1, max(path_lengths)):
        step_flags = {}
        for path_index in (
            i for i, length in enumerate(path_lengths) if length > depth
        ):
            ancestor_flag, step_flag = col(
                _step_column_name(path_index, depth - 1)
            ), col(_step_column_name(path_index, depth))
            max_ancestor_end = running_max(when(ancestor_flag, col("end_ord"))).before()
            step_flags[_step_column_name(path_index, depth)] = max_ancestor_end.then(
                lambda end_ord, step_flag=step_flag: step_flag
                & null_to_false(end_ord >= col("elem_ord"))
            )
        pages = pages.scan(**step_flags)
    return pages.rows
