"""Apply a table of animation rules to a table of elements.

Rules are treated as data: their selector steps are joined to the elements, so the query plan is the
same regardless of the number of rules or the length of their paths.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    floor,
    lit,
    map_keys,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from pagetrail.functions.elements import attribute_contains, has_class, has_tag
from pagetrail.operators.selectors import in_document_order
from pagetrail.page import REVEAL_DEFAULTS
from pagetrail.plans.folds import ordinal
from pagetrail.plans.timeline import Timeline
from pagetrail.sources.scratch import materialize

# Larger pages are matched in partitions of this many elements, each with the ancestors it needs.
ELEMENTS_PER_PARTITION = 16_384
# Appending copies the array, so matches are buffered in small chunks and flattened at the end.
_MATCHES_PER_ARRAY = 128


def explode_rule_paths(rules: DataFrame) -> DataFrame:
    """Return ``rule_id, path_no, path`` for each alternative selector path of each rule."""
    return rules.select("rule_id", posexplode("paths").alias("path_no", "path"))


def match_rule_paths(
    elements: DataFrame, rules: DataFrame, read_once: bool = False
) -> Timeline:
    """Return ``page_id, elem_ord, rule_id, path_no`` for each path and element it matches.

    A path's candidates are the elements that satisfy any of its steps. A single pass over them in
    document order finds the matches. Set ``read_once`` if ``elements`` is expensive to compute; the
    candidates, which have few rows and columns, are then materialized.
    """
    paths = explode_rule_paths(rules).withColumn("length", size("path"))
    steps = paths.select("*", posexplode("path").alias("depth", "step")).drop("path")
    if read_once:
        candidates = in_document_order(
            materialize(_find_step_candidates(elements, steps))
        )
    else:
        pages = in_document_order(elements)
        candidates = pages.transform(lambda df: _find_step_candidates(df, steps))
    return candidates.regroup(_find_full_matches)


def rule_assign(
    elements: DataFrame,
    rules: DataFrame,
    defaults: Mapping[str, object] = REVEAL_DEFAULTS,
    read_once: bool = False,
) -> Timeline:
    """Return one row per element and matching rule, with the rule's options.

    Null options fall back to ``defaults``; an explicit 0 or false is preserved.
    """
    options = rules.drop("paths").withColumns(
        {name: coalesce(name, lit(default)) for name, default in defaults.items()}
    )
    matches = match_rule_paths(elements, rules, read_once)
    match_keys = (*matches.keys, *matches.order, "rule_id")
    return matches.transform(
        lambda df: df.select(*match_keys).distinct().join(options, "rule_id")
    )


def stagger_schedule(assignments: Timeline) -> DataFrame:
    """Add ``start_ms``: a rule's elements on a page start one interval apart, in document order."""
    start_ms = ordinal().then(
        lambda index: col("delay_ms") + index * col("interval_ms")
    )
    return assignments.scan("rule_id", start_ms=start_ms).rows


def _find_full_matches(candidates: DataFrame) -> DataFrame:
    """Return ``page_id, rule_id, path_no, elem_ord`` for final steps nested in all earlier steps."""
    last_relevant_ord = when(col("steps_left") > 0, col("end_ord")).otherwise(
        col("elem_ord")
    )
    partition_ids = sequence(
        *(
            floor(bound / ELEMENTS_PER_PARTITION)
            for bound in (col("elem_ord"), last_relevant_ord)
        )
    )
    # An element's inner steps sort before its outer ones, so it never matches as its own ancestor.
    sorted_candidates = sort_array(
        collect_list(struct("elem_ord", "steps_left", "depth", "end_ord"))
    )
    path_keys = ["page_id", "rule_id", "path_no"]
    return (
        candidates.withColumn("part", explode(partition_ids))
        .groupBy(*path_keys, "part")
        .agg(sorted_candidates.alias("candidates"))
        .select(*path_keys, explode(_stack_join(col("candidates"))).alias("elem_ord"))
    )


def _stack_join(candidates: Column) -> Column:
    """Return the element ordinals that match one path, given its candidates in document order.

    For each step matched so far, the ``open`` stack holds the ``end_ord`` of the outermost ancestor
    that satisfies it. A candidate is accepted only if it matches the next step.
    """
    empty_array = array().cast("array<int>")

    def build_state(stack: Column, buffer: Column, chunks: Column) -> Column:
        return struct(
            stack.alias("open"), buffer.alias("recent"), chunks.alias("older")
        )

    def merge(acc: Column, candidate: Column) -> Column:
        stack = F.filter(acc["open"], lambda end_ord: end_ord >= candidate["elem_ord"])
        pushed_stack = array_append(stack, candidate["end_ord"])
        buffer = acc["recent"]
        chunks = acc["older"]
        new_match = array(candidate["elem_ord"])
        return (
            when(size(stack) != candidate["depth"], acc)
            .when(
                candidate["steps_left"] > 0, build_state(pushed_stack, buffer, chunks)
            )
            .when(
                size(buffer) < _MATCHES_PER_ARRAY,
                build_state(stack, concat(buffer, new_match), chunks),
            )
            .otherwise(build_state(stack, new_match, array_append(chunks, buffer)))
        )

    def finish(acc: Column) -> Column:
        return concat(flatten(acc["older"]), acc["recent"])

    return aggregate(
        candidates,
        build_state(empty_array, empty_array, array(empty_array)),
        merge,
        finish,
    )


def _find_step_candidates(elements: DataFrame, steps: DataFrame) -> DataFrame:
    """Return one row per element and selector step it satisfies, ignoring ancestors.

    Each step is keyed by its most selective predicate and each element is exploded into all its
    possible keys, which makes this an equi-join. The remaining predicates are applied afterwards.
    """
    tag = col("step.tag")
    class_name = col("step.class_name")
    attr_name = col("step.attr_name")
    attr_text = col("step.attr_text")
    wildcard = lit("")
    step_key = coalesce(class_name, tag, attr_name, wildcard)
    element_keys = array_distinct(
        concat("classes", map_keys("attrs"), array("tag", wildcard))
    )
    return (
        elements.withColumn("term", explode(element_keys))
        .join(steps.withColumn("term", step_key), "term")
        .where(tag.isNull() | has_tag(tag))
        .where(class_name.isNull() | has_class(class_name))
        .where(attr_name.isNull() | attribute_contains(attr_name, attr_text))
        .withColumn("steps_left", col("length") - 1 - col("depth"))
        .select(
            "page_id",
            "elem_ord",
            "end_ord",
            "rule_id",
            "path_no",
            "depth",
            "steps_left",
        )
    )
