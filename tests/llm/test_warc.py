"""Tests for WARC archives: lossless round trips, and synthetic, deliberately corrupted records."""

import gzip
from collections import defaultdict
from datetime import UTC, datetime
from http.client import HTTPResponse, parse_headers
from io import BytesIO
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from boutbook.llm import warc_format
from boutbook.llm.stages import store
from boutbook.llm.warc import WarcLayout, read_warc, resolve_revisits, write_warc
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support.frames import to_multiset, make_df, rows

CHUNKED_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    CHUNKED_HEADERS
    + b"4;note=x\r\nWiki\r\nA\r\n in\r\nparts\r\n0\r\nExpires: never\r\n\r\n"
)


def make_pages_df(spark, pages: list[tuple]):
    return with_conflicting_columns(
        make_df(spark, "page_id bigint, url string, html string", pages)
    )


def make_warc_record(block: bytes, **fields: object) -> bytes:
    field_lines = "".join(
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    )
    header = f"WARC/1.0\r\n{field_lines}Content-Type: application/http\r\ncontent-length: {len(block)}"
    return b"\r\n\r\n".join([header.encode(), block, b""])


def make_warc_segments(
    record_id: str, total_length: int = len(CHUNKED_RESPONSE)
) -> list[bytes]:
    """Split ``CHUNKED_RESPONSE`` into 12 segments, so numeric and lexicographic order differ."""
    blocks = [CHUNKED_RESPONSE[pos : pos + 8] for pos in range(0, 88, 8)] + [
        CHUNKED_RESPONSE[88:]
    ]
    continuation_fields = {"Type": "continuation", "Segment_Origin_ID": record_id}
    return [
        make_warc_record(
            blocks[0], Type="response", Record_ID=record_id, Segment_Number=1
        ),
        *(
            make_warc_record(block, **continuation_fields, Segment_Number=n)
            for n, block in enumerate(blocks[1:-1], 2)
        ),
        make_warc_record(
            blocks[-1],
            **continuation_fields,
            Segment_Number=len(blocks),
            Segment_Total_Length=total_length,
        ),
    ]


@pytest.mark.parametrize(
    "layout", [WarcLayout(), WarcLayout(97, chunk_bytes=41, records_per_file=500)]
)
def test_pages_round_trip_and_large_duplicates_become_revisits(spark, tmp_path, layout):
    fake_header = "0\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    texts = [*EDGE_CASE_TEXTS, fake_header * 9, "🥋" * 70_000, *["s" * 999] * 2]
    pages = [(n, f"https://example.org/{n}", text) for n, text in enumerate(texts)]
    pages += [
        pages[8],
        (50, None, "é" * 500),
        (-51, "a b\r\nX: y", "é" * 500),
        (None, "u", "é" * 500),
    ]
    archive_dir = f"{tmp_path}/archive"
    timestamp = datetime(2025, 7, 8, tzinfo=UTC)
    write_warc(
        make_pages_df(spark, pages).repartition(2), archive_dir, timestamp, layout
    )

    result_df = resolve_revisits(store(read_warc(spark, archive_dir)))
    assert to_multiset(
        result_df.select("page_id", "payload", "original_page_id", "fault")
    ) == to_multiset(
        (page_id, (html or "").encode(), 50 if page_id in (-51, None) else None, None)
        for page_id, _, html in pages
    )
    revisit = rows(
        result_df.filter("page_id = -51").select("record_type", "url", "date")
    )
    assert revisit == [("revisit", "a%20b%0D%0AX:%20y", timestamp.replace(tzinfo=None))]
    files = [
        gzip.decompress(path.read_bytes())
        for path in Path(archive_dir).glob("*.warc.gz")
    ]
    assert all(file.startswith(b"WARC/1.1\r\n") for file in files if file)
    assert b"WARC-Segment-Total-Length" in b"".join(files)


def test_archives_are_readable_with_standard_library(spark, tmp_path):
    pages = [(n, f"https://example.org/{n}", f"é{n}\r\n" * 40 * n) for n in range(9)]
    write_warc(
        make_pages_df(spark, pages),
        f"{tmp_path}/archive",
        layout=WarcLayout(300, chunk_bytes=41),
    )
    archives = (
        gzip.decompress(file.read_bytes())
        for file in tmp_path.glob("archive/*.warc.gz")
    )
    stream = BytesIO(b"".join(archives))
    segments_by_id = defaultdict(dict)
    actual = []
    while stream.readline():
        header = parse_headers(stream)
        origin_id = header["WARC-Segment-Origin-ID"]
        segment_number = int(header["WARC-Segment-Number"] or 1)
        block = stream.read(int(header["Content-Length"]))
        segments_by_id[origin_id or header["WARC-Record-ID"]][segment_number] = (
            header,
            block,
        )
        assert stream.read(4) == b"\r\n\r\n"
    for segments in segments_by_id.values():
        headers, blocks = zip(*(segments[i + 1] for i in range(len(segments))))
        message = BytesIO(b"".join(blocks))
        total_length = headers[-1][
            "WARC-Segment-Total-Length" if blocks[1:] else "Content-Length"
        ]
        assert int(total_length) == sum(map(len, blocks))
        response = HTTPResponse(SimpleNamespace(makefile=lambda _, body=message: body))
        response.begin()
        actual.append((headers[0]["WARC-Target-URI"], response.read().decode()))
    assert (
        to_multiset(actual) == to_multiset(page[1:] for page in pages)
        and max(map(len, segments_by_id.values())) > 5
    )


def test_reassembles_segments_across_files_and_reports_corruption(spark, tmp_path):
    gap_segments = make_warc_segments("gap")
    conflicting_segment = make_warc_record(
        b"?", Segment_Origin_ID="twice", Segment_Number=2
    )
    records = [
        *make_warc_segments("whole"),
        make_warc_segments("whole")[3],
        *gap_segments[:4],
        *gap_segments[5:],
        *make_warc_segments("long", 999),
    ]
    records += [
        *make_warc_segments("open")[:-1],
        *make_warc_segments("headless")[1:],
        *make_warc_segments("twice"),
        conflicting_segment,
    ]
    records += [
        make_warc_record(CHUNKED_RESPONSE[:60], Type="response", Record_ID="cut"),
        make_warc_record(
            b"HTTP/1.0 200 OK\r\n\r\nplain", Type="response", Record_ID="plain"
        ),
        make_warc_record(b"", Type="revisit", Record_ID="lost", Refers_To="nowhere"),
    ]
    (tmp_path / "a.warc").write_bytes(
        b"".join(reversed(records[::2])) + make_warc_record(b"12345")[:-7]
    )
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(records[1::2])))
    (tmp_path / "c.warc").write_bytes(b"no archive")
    result_df = resolve_revisits(store(read_warc(spark, str(tmp_path))))
    assert to_multiset(
        result_df.select("record_id", "payload", "fault")
    ) == to_multiset(
        [
            ("whole", b"Wiki in\r\nparts", None),
            ("plain", b"plain", None),
            *(
                (record_id, None, "missing_segment")
                for record_id in ("gap", "open", "headless")
            ),
            ("long", None, "length_mismatch"),
            ("twice", None, "conflicting_segments"),
            ("cut", None, "bad_chunking"),
            ("lost", None, "missing_original"),
            (None, None, "truncated_file"),
            (None, None, "bad_record_head"),
        ]
    )


@settings(deadline=None, database=None)
@given(st.binary(max_size=200), st.integers(1, 40))
def test_chunked_encoding_round_trips(payload, chunk_bytes):
    message = b"".join(warc_format.build_chunked_response(payload, chunk_bytes))
    assert warc_format.extract_response_payload(message) == payload


@pytest.mark.parametrize("size", [0, 1 << 24])
def test_gzip_member_of_any_size_round_trips_with_line_terminator(size):
    line = warc_format.as_line(gzip.compress(bytes(size), 1))
    assert gzip.decompress(line + warc_format.LINE_END.encode()) == bytes(size)


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_warc(make_pages_df(spark, []), f"{tmp_path}/archive")
    assert rows(read_warc(spark, f"{tmp_path}/archive")) == []
