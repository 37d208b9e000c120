"""Parses raw, often malformed HTML into one row per element.

Every complete start tag outside comments and script or style content is an element; implied tags
are not inserted. Tags are extracted in the JVM, so only the tags are serialized to Python.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_remove, coalesce, lit, regexp_extract_all

from pagetrail.functions.markup import SPACE, element_batches, repair_batches
from pagetrail.plans.sizes import ensure_parallelism
from pagetrail.sources.schemas import SCHEMAS

# Tag syntax from the HTML standard. Every quantifier is possessive or lazy, and unterminated
# constructs consume the rest of the input, so matching runs in linear time.
_TAG_NAME_END = rf"(?=[{SPACE}/>])"
_ATTRIBUTE_VALUE = rf"""(?>"[^"]*+"?|'[^']*+'?|[^{SPACE}>]*+)"""
_ATTRIBUTE = (
    rf"[^{SPACE}/>][^{SPACE}/>=]*+(?:[{SPACE}]*+=[{SPACE}]*+{_ATTRIBUTE_VALUE})?+"
)
_ATTRIBUTES = rf"(?:[{SPACE}]++|/(?!>)|{_ATTRIBUTE})*+"
_TAG = rf"</?[a-zA-Z][^{SPACE}/>]*+{_ATTRIBUTES}/?>"
_RAW_TEXT = (
    rf"(?i:<(script|style){_TAG_NAME_END}{_ATTRIBUTES}>.*?(?=</\2{_TAG_NAME_END}|\z))"
)
_COMMENT = r"<!--(?:-?>|.*?(?:--!?>|\z))"
_TRUNCATED_TAG = r"</?[a-zA-Z].*+"
_DECLARATION = r"<[!?/][^>]*+"
# Group 1 captures the tag and is empty for skipped markup. Its backreference must be
# case-sensitive, because Java 17 miscounts emoji in case-insensitive backreferences.
_MARKUP = rf"(?s)(?=<)(?:(?=({_TAG}))(?:{_RAW_TEXT}|\1)|{_COMMENT}|{_TRUNCATED_TAG}|{_DECLARATION})"

_REPAIRS_SCHEMA = """
    page_id bigint, element_count bigint, unclosed bigint, stray_end_tags bigint, max_depth bigint
"""


def element_scan(pages_df: DataFrame) -> DataFrame:
    """Return ``page_id, elem_ord, end_ord, tag, classes, attrs`` for each element in ``html``.

    ``end_ord`` is the ordinal of the element's last descendant, or its own if it has none. Names
    are lowercased, values are decoded, and the first of any duplicate attributes is kept.
    """
    return _extract_tags(pages_df).mapInArrow(element_batches, SCHEMAS["page_elements"])


def count_nesting_repairs(pages_df: DataFrame) -> DataFrame:
    """Return ``page_id, element_count, unclosed, stray_end_tags, max_depth`` for each page.

    An element counts as unclosed if it requires an end tag but was closed by something else.
    """
    return _extract_tags(pages_df).mapInArrow(repair_batches, _REPAIRS_SCHEMA)


def _extract_tags(pages_df: DataFrame) -> DataFrame:
    matches = regexp_extract_all(coalesce("html", lit("")), lit(_MARKUP), 1)
    return ensure_parallelism(pages_df.select("page_id", "html")).select(
        "page_id", array_remove(matches, "").alias("tags")
    )
