"""Check that tags are decoded a few pages at a time, bounding Python memory for any batch size."""

import pyarrow as pa

from pagetrail.functions.markup import TAGS_PER_BATCH, element_batches, repair_batches


def create_record_batch(pages: list[list[str]]) -> pa.RecordBatch:
    tags = pa.array(pages, pa.list_(pa.string()))
    return pa.record_batch(
        {"page_id": pa.array(range(len(pages)), pa.int64()), "tags": tags}
    )


def test_large_batch_is_decoded_in_bounded_chunks():
    pages = range(3 * TAGS_PER_BATCH // 100)
    batch = create_record_batch(
        [[f"<a href={page}/{n}>" for n in range(100)] for page in pages]
    )
    chunks = list(element_batches([batch]))
    assert max(map(len, chunks)) <= TAGS_PER_BATCH
    actual = [tuple(row.values()) for chunk in chunks for row in chunk.to_pylist()]
    assert actual == [
        (page, n, 99, "a", [], [("href", f"{page}/{n}")])
        for page in pages
        for n in range(100)
    ]
    assert [len(chunk) for chunk in repair_batches([batch])] == [
        TAGS_PER_BATCH // 100
    ] * 3


def test_oversized_page_is_not_split_and_empty_pages_are_preserved():
    size = 2 * TAGS_PER_BATCH
    batches = [
        create_record_batch([]),
        create_record_batch([[], ["<div>"] * size, [], ["<p>"], []]),
    ]
    report = pa.Table.from_batches(repair_batches(batches))
    assert report["page_id"].to_pylist() == [0, 1, 2, 3, 4]
    assert report["max_depth"].to_pylist() == [0, size, 0, 1, 0]
