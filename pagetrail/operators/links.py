"""Match sections to menu links and determine when each link is highlighted."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    get,
    isnull,
    least,
    length,
    lit,
    regexp_extract_all,
    split,
    struct,
    substring,
    transform,
    when,
)

from pagetrail.operators.intervals import covers
from pagetrail.plans.joins import lookup_join
from pagetrail.sources.scratch import materialize

_CSS_WHITESPACE = " \t\n\f\r"
_CSS_IDENTIFIER = r"^(?!-?\d|-\z)[-\w\P{ASCII}]+\z"

_DIRECT_MATCH_LIMIT = 32
# A search term is looked up using the largest n-gram size that does not exceed its length.
_NGRAM_SIZES = (1, 2, 3, 4, 8, 16)
# Any n-gram of a term finds all its matches. The rarest of this many evenly spaced samples
# produces few false positives.
_NGRAM_SAMPLE_SIZE = 16


def first_contains_match(
    terms: DataFrame,
    links: DataFrame,
    term_col: str = "section_id",
    on: Sequence[str] = ("layout_id",),
) -> DataFrame:
    """Add ``link_ord`` and ``href`` of the group's first link whose href contains the search term.

    Matching against ``term_col`` is literal and case-sensitive. Both added columns are null if the
    term is null, empty or unmatched.

    Each term is compared directly with the first few links, which covers a typical menu. Comparing
    with every link would be quadratic in a large group, so the remaining links are searched through
    an n-gram index.
    """
    link = struct("link_ord", "href")
    within_direct_limit = col("link_ord").between(0, _DIRECT_MATCH_LIMIT - 1)
    menus = (
        links.where(within_direct_limit)
        .groupBy(*on)
        .agg(collect_list(link).alias("menu"))
    )
    direct_matches = F.filter(
        "menu", lambda entry: entry["href"].contains(col(term_col))
    )
    matched = lookup_join(terms, menus, on, "left").withColumn(
        "link", when(col(term_col) != "", array_min(direct_matches))
    )
    if not (remaining_links := links.where(~within_direct_limit)).isEmpty():
        ngram_matches = _find_first_match_by_ngram(
            terms, remaining_links, term_col, on
        ).withColumn("later_link", link)
        matched = lookup_join(matched, ngram_matches, [*on, term_col], "left")
        matched = matched.withColumn("link", least("link", "later_link"))
    return matched.select(*terms.columns, "link.*")


def resolve_section_links(
    sections: DataFrame, links: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Add ``status``, ``link_ord`` and ``href`` to sections, reproducing the page script's lookup.

    The script interpolates ``section_id`` into a selector unquoted, using ``null`` for a missing
    ID. An ID that is not a valid CSS identifier therefore has status ``bad_selector`` even if its
    link exists. All other sections are ``ok`` or ``no_link``.
    """
    normalized_id = coalesce(btrim("section_id", lit(_CSS_WHITESPACE)), lit("null"))
    validated = sections.withColumn(
        "_name", when(normalized_id.rlike(_CSS_IDENTIFIER), normalized_id)
    )
    status = when(isnull("_name"), "bad_selector").when(isnull("link_ord"), "no_link")
    return first_contains_match(validated, links, "_name", on).select(
        *sections.columns, status.otherwise("ok").alias("status"), "link_ord", "href"
    )


def materialize_linked_spans(spans: DataFrame, links: DataFrame) -> DataFrame:
    """Join section spans to their links and materialize the result for reuse."""
    return materialize(first_contains_match(spans, links))


def resolve_link_destinations(links: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each link with the section it navigates to, or nulls if there is none.

    Unlike highlighting, navigation uses an exact match: the first section whose ID equals all the
    text after the first ``#`` in the href. Columns: ``layout_id, link_ord, section_ord, lo, hi``.
    """
    first_section_by_id = (
        spans.where(col("section_id") != "")
        .groupBy("layout_id", "section_id")
        .agg(F.min(struct("section_ord", "lo", "hi")).alias("section"))
    )
    link_targets = links.withColumn("section_id", get(split("href", "#", 2), 1))
    resolved = lookup_join(
        link_targets, first_section_by_id, ["layout_id", "section_id"], "left"
    )
    return resolved.select("layout_id", "link_ord", "section.*")


def find_link_owners(linked_spans: DataFrame) -> DataFrame:
    """Return the owner of each matched link: the section that determines its highlight.

    Every section sets or clears its link in document order, so the last write wins: a later
    inactive section overrides an earlier active one.
    Columns: ``layout_id, link_ord, owner_ord, href, lo, hi``.
    """
    owner = struct(col("section_ord").alias("owner_ord"), "href", "lo", "hi")
    return (
        linked_spans.where(col("link_ord").isNotNull())
        .groupBy("layout_id", "link_ord")
        .agg(F.max(owner).alias("owner"))
        .select("layout_id", "link_ord", "owner.*")
    )


def active_links(scrolls: DataFrame, spans: DataFrame, links: DataFrame) -> DataFrame:
    """Return one row per scroll and link matched to a section of the scroll's layout.

    ``active`` is the link's state after the scroll. Owners are resolved per layout before the join,
    so no joined rows are discarded.
    """
    owners = find_link_owners(first_contains_match(spans, links))
    link_states = lookup_join(scrolls, owners, ["layout_id"]).withColumn(
        "active", covers("scroll_y")
    )
    return link_states.drop("owner_ord", "lo", "hi")


def build_ngram_index(
    links: DataFrame, sizes: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return ``link_ord, gram`` for each href's distinct n-grams of every ``size`` in its group."""
    ngram_pattern = concat(lit("(?s)(?=(.{"), col("size").cast("string"), lit("}))."))
    ngrams = array_distinct(regexp_extract_all("href", ngram_pattern, 1))
    with_sizes = lookup_join(
        links.select(*on, "link_ord", "href"), sizes.select(*on, "size").distinct(), on
    )
    return with_sizes.select(*on, "link_ord", explode(ngrams).alias("gram"))


def _find_first_match_by_ngram(
    terms: DataFrame, links: DataFrame, term_col: str, on: Sequence[str]
) -> DataFrame:
    """Find each distinct term's first match among the links containing its rarest sampled n-gram."""
    ngram_size = array_max(
        F.filter(lit(list(_NGRAM_SIZES)), lambda size: size <= length(term_col))
    )
    searchable_terms = lookup_join(
        terms.select(*on, term_col).where(col(term_col) != ""), links, on, "left_semi"
    )
    distinct_terms = materialize(
        searchable_terms.distinct().withColumn("size", ngram_size)
    )
    index = materialize(build_ngram_index(links, distinct_terms, on))

    term_ngrams = distinct_terms.withColumn(
        "gram", explode(_sample_ngrams(col(term_col), col("size")))
    )
    # An n-gram missing from the index has a null count, so it sorts first and yields no candidates.
    rarest_ngrams = (
        lookup_join(
            term_ngrams, index.groupBy(*on, "gram").count(), [*on, "gram"], "left"
        )
        .groupBy(*on, term_col)
        .agg(F.min(struct("count", "gram"))["gram"].alias("gram"))
    )
    hrefs = links.select(*on, "link_ord", "href")
    return (
        lookup_join(
            lookup_join(rarest_ngrams, index, [*on, "gram"]), hrefs, [*on, "link_ord"]
        )
        .where(col("href").contains(col(term_col)))
        .groupBy(*on, term_col)
        .agg(F.min(struct("link_ord", "href")).alias("first"))
        .select(*on, term_col, "first.*")
    )


def _sample_ngrams(text: Column, size: Column) -> Column:
    def extract_ngram(sample_index: Column) -> Column:
        offset = floor(
            (length(text) - size) * (sample_index / (_NGRAM_SAMPLE_SIZE - 1))
        )
        return substring(text, offset.cast("int") + 1, size)

    return array_distinct(
        transform(lit(list(range(_NGRAM_SAMPLE_SIZE))), extract_ngram)
    )
