"""Tests that a task parses HTML in bounded chunks, regardless of input batch size."""

import pyarrow as pa

from boutbook.functions import markup


def test_large_batch_is_chunked_without_dropping_or_splitting_pages():
    # Synthetic single-cell pages, one of which exceeds the chunk size.
    texts = [f"{number:05}" * 2000 for number in range(500)]
    texts[250] = "long " * 600_000
    pages = [None, "", *(f"<tr><td>{text}" for text in texts), None]
    batch = pa.record_batch({"page_no": range(len(pages)), "html": pages})
    chunks = list(markup.read_batches(markup.whole_page, iter([batch])))
    assert all(chunk.nbytes < 2 << 20 or len(chunk) == 1 for chunk in chunks)
    actual = pa.Table.from_batches(chunks).to_pydict()
    assert actual["page_no"] == list(range(len(pages)))
    assert (
        actual["sections"]
        == markup.parse_pages(batch["html"], markup.whole_page).tolist()
    )
    assert [
        row[0]["text"] for (section,) in actual["sections"] for row in section
    ] == texts
