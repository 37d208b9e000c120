"""Line-level deduplication: remove lines shared by many sites, such as cookie notices and licences.

Raw line frequency is a weak signal, since one site may repeat a line on a million pages.
Boilerplate is identified by distinct site count instead. Uses only built-in DataFrame operations.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_except,
    array_join,
    btrim,
    col,
    collect_set,
    count_distinct,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    lit,
    octet_length,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from pagetrail.functions.columns import null_to_false
from pagetrail.llm.support.rows import ROW_COLUMN, pack_columns, unpack_columns
from pagetrail.plans.joins import lookup_join, salted_lookup_join
from pagetrail.plans.sizes import ensure_parallelism
from pagetrail.sources.scratch import materialize_with_cleanup, materialize

MIN_SITES = 5
SKETCH_BITS = 12
# A page with more shared text than original text is a candidate duplicate.
COPY_SHARE = 0.5
# Original lines up to this fraction of a text, such as a byline, do not create a new version.
BYLINE_SHARE = 0.01

_WHITESPACE = " \t\r\x0b\x0c"
# Estimates more than this many standard errors from the threshold skip the exact recount.
_STANDARD_ERRORS = 6


def remove_boilerplate(
    docs: DataFrame,
    site: Column | str = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
    copy_share: float | None = None,
) -> DataFrame:
    """Remove lines found on at least ``min_sites`` sites from ``text``, keeping every row.

    Adds or overwrites ``lines_removed``; all other columns pass through. Lines are split on line
    feeds and compared by a 64-bit hash, ignoring leading and trailing ASCII whitespace.
    The remaining lines keep their order and exact bytes.

    A widely syndicated article looks like boilerplate and would be removed from every site.
    With ``copy_share``, documents with more than that fraction of their bytes in shared lines are
    compared after excluding notices: lines that meet the threshold among the other documents
    alone. Documents with the same lines in the same order, ignoring a byline, form one *version*.
    A version is a reprint if it appears on multiple sites or has at most a byline of original text.
    A shared line that is not a notice is kept in the reprint with the most sites, so near-dedup
    can keep one copy; ties are broken by the smallest ``doc_id``. The line is removed from all
    other documents, regardless of how little text remains. All comparisons use line hashes.

    Blank lines are always kept. Null text stays null, and text that is entirely boilerplate becomes
    empty. Each text is cleaned in a single task, regardless of length. All null sites count as one
    site. Duplicate rows do not increase site counts and are all returned, as are rows with a null
    or duplicate ``doc_id``; rows with a null id are never reprints. Empty input gives empty output.
    """

    def find_shared_hashes(occurrences: DataFrame) -> DataFrame:
        return materialize(
            find_boilerplate_lines(occurrences, min_sites, sketch_bits).select(
                "line_hash"
            )
        )

    def find_removals_by_document() -> DataFrame:
        lines = materialize(line_occurrences(docs, site))
        to_remove = salted_lookup_join(
            lines, find_shared_hashes(lines), ["line_hash"], "document"
        )
        if copy_share is not None:
            to_remove = _find_lines_to_remove(
                lines, materialize(to_remove), copy_share, find_shared_hashes
            )
        return to_remove.groupBy("document").agg(
            collect_set("line_number").alias("cuts")
        )

    docs = ensure_parallelism(docs)
    removals = materialize_with_cleanup(find_removals_by_document)
    # Join the line numbers onto the documents to avoid reassembling texts from exploded lines.
    joined = lookup_join(
        pack_columns(docs, document=_document_key()), removals, ["document"], "left"
    )
    return unpack_columns(
        _with_cleaned_text(joined, col(ROW_COLUMN)["text"]),
        text=col("cleaned"),
        lines_removed=when(isnotnull("cuts"), F.size("cuts")).otherwise(0).cast("long"),
    )


def line_occurrences(docs: DataFrame, site: Column | str = "source") -> DataFrame:
    """Return ``document, site, line_number, line_hash, line_bytes`` for each non-blank line."""
    site = col(site) if isinstance(site, str) else site
    numbered_lines = posexplode(split("text", "\n")).alias("line_number", "line")
    trimmed_line = btrim("line", lit(_WHITESPACE))
    line_hash = xxhash64(trimmed_line).alias("line_hash")
    line_bytes = octet_length("line").alias("line_bytes")
    return (
        docs.select(
            _document_key().alias("document"), site.cast("string").alias("site"), "text"
        )
        .select("document", "site", numbered_lines)
        .where(trimmed_line != "")
        .select("document", "site", "line_number", line_hash, line_bytes)
    )


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return ``line_hash, sites, is_exact`` for lines that occur on at least ``min_sites`` sites.

    Each task builds a HyperLogLog sketch of ``2**sketch_bits`` registers per line, and the
    aggregation merges them, so a line on millions of sites shuffles a few kilobytes per task. Lines
    with an estimate near the threshold are recounted exactly, which is cheap as they have few sites.
    """
    if min_sites < 2:
        raise ValueError(
            "min_sites must be at least 2, or every line would be boilerplate."
        )
    standard_error = 1.04 / math.sqrt(2**sketch_bits)
    margin = math.ceil(_STANDARD_ERRORS * standard_error * min_sites)
    sketch = hll_sketch_agg(xxhash64("site"), sketch_bits)
    estimates = materialize(
        lines.groupBy("line_hash")
        .agg(hll_sketch_estimate(sketch).alias("sites"))
        .where(col("sites") >= min_sites - margin)
    )
    is_borderline = col("sites") <= min_sites + margin
    borderline_hashes = estimates.where(is_borderline).select("line_hash")
    exact_counts = (
        salted_lookup_join(lines, borderline_hashes, ["line_hash"], "document")
        .groupBy("line_hash")
        .agg(count_distinct(struct("site")).alias("sites"))
        .where(col("sites") >= min_sites)
    )
    approx_counts = estimates.where(~is_borderline).withColumn("is_exact", lit(False))
    return approx_counts.unionByName(exact_counts.withColumn("is_exact", lit(True)))


def _with_cleaned_text(docs: DataFrame, text: Column) -> DataFrame:
    """Add ``cleaned``: the ``text`` without any lines whose numbers are listed in ``cuts``."""
    has_removals = col("cuts").isNotNull()
    docs = docs.withColumn("lines", when(has_removals, split(text, "\n")))
    retained_indices = array_except(sequence(lit(0), F.size("lines") - 1), "cuts")
    cleaned = array_join(
        transform(retained_indices, lambda index: get("lines", index)), "\n"
    )
    return docs.withColumn("cleaned", when(has_removals, cleaned).otherwise(text))


def _find_mostly_shared_documents(
    shared_lines: DataFrame, copy_share: float
) -> DataFrame:
    """Return each ``document`` with more than ``copy_share`` of its bytes in ``shared_lines``."""
    return (
        shared_lines.select("document", "line_number", "line_bytes")
        .distinct()
        .groupBy("document")
        .agg(F.sum("line_bytes").alias("shared_bytes"))
        .where(col("shared_bytes") > copy_share * col("document.text_bytes"))
        .select("document")
    )


def _find_lines_to_remove(
    lines: DataFrame,
    shared_lines: DataFrame,
    copy_share: float,
    find_shared_hashes: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return ``document, line_number`` of ``shared_lines``, except those kept in a reprint."""
    line_key = ["document", "line_number"]
    candidates = materialize(_find_mostly_shared_documents(shared_lines, copy_share))
    shared_in_originals = materialize(
        lookup_join(shared_lines, candidates, ["document"], "left_anti")
    )
    notices = find_shared_hashes(shared_in_originals).withColumn("is_notice", lit(True))
    shared_in_candidates = lookup_join(
        lookup_join(shared_lines, candidates, ["document"]),
        notices,
        ["line_hash"],
        "left",
    )
    notice_flags = shared_in_candidates.select(
        *line_key, null_to_false(col("is_notice")).alias("is_notice")
    ).distinct()
    # A candidate's original lines have no match, so their ``is_notice`` is null.
    flagged_lines = materialize(
        lookup_join(
            lookup_join(lines, candidates, ["document"]), notice_flags, line_key, "left"
        )
    )

    article_lines = lookup_join(
        flagged_lines.where("NOT is_notice"),
        _hash_document_versions(flagged_lines),
        ["document"],
        "left",
    )
    article_lines = materialize(article_lines)
    with_canonical = salted_lookup_join(
        article_lines,
        _select_canonical_versions(article_lines),
        ["line_hash"],
        "document",
        "left",
    )
    non_canonical = with_canonical.where(
        ~null_to_false(col("version") == col("keeper"))
    )
    notice_lines = flagged_lines.where("is_notice")
    return (
        shared_in_originals.select(line_key)
        .union(notice_lines.select(line_key))
        .union(non_canonical.select(line_key))
    )


def _hash_document_versions(flagged_lines: DataFrame) -> DataFrame:
    """Return ``document, version``, where ``version`` holds a hash of the document's shared lines.

    If the original lines exceed ``BYLINE_SHARE``, it also holds a hash of all non-notice lines.
    """
    is_original = isnull("is_notice").alias("is_own")
    line = struct("line_number", "line_hash", "line_bytes", is_original)
    original_lines = F.filter("lines", lambda line: line["is_own"])
    original_bytes = aggregate(
        original_lines["line_bytes"], lit(0), lambda acc, size: acc + size
    )
    exceeds_byline = original_bytes > BYLINE_SHARE * col("document.text_bytes")
    version = struct(
        xxhash64(F.filter("lines", lambda line: ~line["is_own"])["line_hash"]).alias(
            "article"
        ),
        when(exceeds_byline, xxhash64("lines.line_hash")).alias("whole"),
    )
    return (
        # Exclude rows with a null id, since near-dedup never drops them.
        flagged_lines.where(~null_to_false(col("is_notice")) & isnotnull("document.id"))
        .groupBy("document")
        .agg(sort_array(collect_set(line)).alias("lines"))
        .select("document", version.alias("version"))
    )


def _select_canonical_versions(article_lines: DataFrame) -> DataFrame:
    """Return ``line_hash, keeper``, ranking whole versions so no article is split across two."""
    reprints = (
        article_lines.dropna(subset=["version"])
        .groupBy("version")
        .agg(
            count_distinct(struct("site")).alias("sites"),
            F.min("document.id").alias("first"),
        )
        .where((col("sites") > 1) | isnull("version.whole"))
    )
    rank = struct((-col("sites")).alias("rank"), "first", "version")
    return materialize(
        lookup_join(
            article_lines.select("line_hash", "version").distinct(),
            reprints,
            ["version"],
        )
        .groupBy("line_hash")
        .agg(F.min(rank)["version"].alias("keeper"))
    )


def _document_key() -> Column:
    """Build a composite key that distinguishes different texts with the same ``doc_id``."""
    return struct(
        col("doc_id").cast("long").alias("id"),
        xxhash64("text").alias("text_hash"),
        octet_length("text").alias("text_bytes"),
    )
