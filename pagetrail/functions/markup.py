"""HTML parsing steps that have no built-in Spark function: decoding tags and resolving nesting.

They run on Arrow batches of ``page_id, tags``. The module is pickled by value, so executors do not
need the package installed.
"""

import re
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html.entities import html5
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Void elements (which never have content) and whitespace, as defined by the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SPACE = r"\t\n\f\r "

_TAG_NAME = re.compile(rf"</?([^{SPACE}/>]+)")
_ATTRIBUTE = re.compile(
    rf"""([^{SPACE}/>][^{SPACE}/>=]*)(?:[{SPACE}]*=[{SPACE}]*("[^"]*"|'[^']*'|[^{SPACE}>]*))?"""
)
_CLASS = re.compile(rf"[^{SPACE}]+")
_ENTITY = re.compile(
    r"&(?:#([0-9]+);?|#[xX]([0-9a-fA-F]+);?|([a-zA-Z][a-zA-Z0-9]*[;=]?))"
)

# Approximate batch size limit, since a decoded tag uses far more memory than its raw text.
TAGS_PER_BATCH = 50_000


class _Tag(NamedTuple):
    name: str
    is_end: bool
    is_empty: bool
    attributes: dict[str, str]


class _Nesting(NamedTuple):
    end_ords: list[int]
    unclosed: int
    stray_end_tags: int
    max_depth: int


def element_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per start tag, in the element table schema."""
    for batch in _split_batches(batches):
        tags, tag_indices, pages = _parse_batch(batch)
        counts = np.array([len(page.end_ords) for page in pages], np.int64)
        start_indices = tag_indices[
            np.array([not tag.is_end for tag in tags], bool)[tag_indices]
        ]
        ordinals = np.arange(len(start_indices)) - np.repeat(
            counts.cumsum() - counts, counts
        )
        attributes = [tag.attributes for tag in tags]
        classes = [
            list(dict.fromkeys(_CLASS.findall(a.get("class", "")))) for a in attributes
        ]
        yield pa.record_batch(
            {
                "page_id": batch["page_id"].take(
                    np.repeat(np.arange(len(pages)), counts)
                ),
                "elem_ord": pa.array(ordinals, pa.int32()),
                "end_ord": pa.array(
                    chain.from_iterable(p.end_ords for p in pages), pa.int32()
                ),
                "tag": pa.array([tag.name for tag in tags], pa.string()).take(
                    start_indices
                ),
                "classes": pa.array(classes, pa.list_(pa.string())).take(start_indices),
                "attrs": pa.array(attributes, pa.map_(pa.string(), pa.string())).take(
                    start_indices
                ),
            }
        )


def repair_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per page, containing its element count and nesting statistics."""
    for batch in _split_batches(batches):
        _, _, pages = _parse_batch(batch)
        stats = np.array([(len(page.end_ords), *page[1:]) for page in pages], np.int64)
        column_names = [
            "page_id",
            "element_count",
            "unclosed",
            "stray_end_tags",
            "max_depth",
        ]
        yield pa.record_batch(
            [batch["page_id"], *stats.reshape(-1, 4).T], names=column_names
        )


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at page boundaries into slices of about ``TAGS_PER_BATCH`` tags."""
    for batch in batches:
        tag_counts = batch["tags"].value_lengths().to_numpy()
        slice_ids = (tag_counts.cumsum() - tag_counts) // TAGS_PER_BATCH
        _, offsets, sizes = np.unique(slice_ids, return_index=True, return_counts=True)
        yield from map(batch.slice, offsets, sizes)


def _parse_batch(
    batch: pa.RecordBatch,
) -> tuple[list[_Tag], np.ndarray, list[_Nesting]]:
    """Return the distinct tags, the dictionary index of every tag, and each page's nesting.

    Tags are highly repetitive, so they are dictionary-encoded and each one is decoded only once.
    """
    encoded = batch["tags"].flatten().dictionary_encode()
    tags = [_decode_tag(raw_tag) for raw_tag in encoded.dictionary.to_pylist()]
    tag_indices = encoded.indices.to_numpy()
    tag_iter = map(tags.__getitem__, tag_indices.tolist())
    tag_counts = batch["tags"].value_lengths().to_pylist()
    return (
        tags,
        tag_indices,
        [_match_tags(islice(tag_iter, count)) for count in tag_counts],
    )


def _decode_tag(raw_tag: str) -> _Tag:
    last_match = _TAG_NAME.match(raw_tag)
    name, attributes = last_match[1].lower(), {}
    for attr_match in _ATTRIBUTE.finditer(raw_tag, last_match.end()):
        value = attr_match[2] or ""
        unquoted = value[1:-1] if value.startswith(("'", '"')) else value
        attributes.setdefault(
            attr_match[1].lower(), _ENTITY.sub(_decode_entity, unquoted)
        )
        last_match = attr_match
    # In <a href=x/> the slash is part of the attribute value, so the tag is not self-closing.
    is_self_closing = raw_tag.endswith("/>", last_match.end())
    return _Tag(
        name, raw_tag[1] == "/", is_self_closing or name in VOID_TAGS, attributes
    )


def _decode_entity(entity: re.Match) -> str:
    """Decode an HTML character reference.

    As in a browser, only complete entity names are decoded, so ``?a=1&copy=2`` keeps its ``&copy``.
    """
    decimal, hexadecimal, name = entity.groups()
    if name is not None:
        return html5.get(name, entity[0])
    # In either base, eight significant digits already exceed the maximum Unicode code point.
    digits = (decimal or hexadecimal).lstrip("0")
    code = int(digits, 10 if decimal else 16) if 0 < len(digits) < 8 else 0
    if not 0 < code <= sys.maxunicode or 0xD800 <= code <= 0xDFFF:
        return "\N{REPLACEMENT CHARACTER}"
    # The HTML standard maps C1 control codes to their Windows-1252 characters, where defined.
    return (
        bytes([code]).decode("cp1252", "ignore") if 0x80 <= code <= 0x9F else ""
    ) or chr(code)


def _match_tags(tags: Iterable[_Tag]) -> _Nesting:
    """Match one page's start and end tags in linear time.

    An end tag closes the innermost open element with the same name. ``<p>`` implicitly closes an
    open ``p``, and ``<li>`` closes an open ``li`` that contains no open list. Closing an element
    also closes its descendants.
    """
    end_ords: list[int] = []
    open_elements: list[tuple[str, int]] = []
    # For each tag name, a stack of its indices in open_elements. The sentinel -1 means "not open".
    depths = defaultdict(lambda: [-1])
    num_opened = num_explicitly_closed = num_stray_end_tags = max_depth = 0

    def close_to_depth(depth: int) -> None:
        while len(open_elements) > depth >= 0:
            name, ordinal = open_elements.pop()
            depths[name].pop()
            end_ords[ordinal] = len(end_ords) - 1

    for name, is_end, is_empty, _ in tags:
        innermost = depths[name][-1]
        if is_end:
            num_stray_end_tags += innermost < 0
            num_explicitly_closed += innermost >= 0
            close_to_depth(innermost)
            continue
        if name == "p" or (
            name == "li" and innermost > max(depths["ul"][-1], depths["ol"][-1])
        ):
            close_to_depth(innermost)
        max_depth = max(max_depth, len(open_elements) + 1)
        if not is_empty:
            depths[name].append(len(open_elements))
            open_elements.append((name, len(end_ords)))
            num_opened += 1
        end_ords.append(len(end_ords))
    close_to_depth(0)
    return _Nesting(
        end_ords, num_opened - num_explicitly_closed, num_stray_end_tags, max_depth
    )
