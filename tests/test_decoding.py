"""Tests for decoding downloads. The pages are synthetic, and some are deliberately corrupted."""

from codecs import BOM_UTF8, BOM_UTF16_BE, BOM_UTF16_LE
from itertools import product
from urllib.parse import quote

from boutbook.functions.charsets import ENCODINGS, decode_bodies
from boutbook.plans.derived import publish_html_files
from boutbook.plans.downloads import decode_downloads
from boutbook.plans.extract import StoredSite
from boutbook.sources.store import TableStore
from tests.support.frames import to_multiset, make_df, rows
from tests.support.made_up import (
    BASE_URL,
    render_opponent_cell,
    render_record_page,
    render_record_row,
)

LATIN1_META_TAG = '<meta charset="ISO-8859-1">'


def decoded(spark, bodies: list[bytes | None]) -> list[tuple]:
    decoded_df = decode_bodies(
        make_df(spark, "place int, body binary", enumerate(bodies))
    )
    return rows(decoded_df.orderBy("place").select("encoding", "html", "error"))


def decode_with_python(content: bytes, encoding: str) -> tuple:
    try:
        return encoding, content.decode(encoding), None
    except UnicodeDecodeError:
        return encoding, None, "undecodable"


def test_decoding_matches_python_for_all_encodings(spark):
    boms = {"utf-8": BOM_UTF8, "utf-16le": BOM_UTF16_LE, "utf-16be": BOM_UTF16_BE}
    edge_case_bytes = b"\n\x85\xd8\xdc\xed\xfe\xff"
    contents = [
        bytes(sequence)
        for size in range(5)
        for sequence in product(edge_case_bytes, repeat=size)
    ]
    cases = [
        (boms[encoding], content, encoding) for encoding in boms for content in contents
    ]
    cases += [
        (boms[encoding], ("Zoë 🥋\r\n" * 50_000).encode(encoding), encoding)
        for encoding in boms
    ]
    for encoding in set(ENCODINGS) - set(boms):
        cases += [
            (b"", b"<meta charset=%s>%c" % (encoding.encode(), b), encoding)
            for b in range(256)
        ]
    actual = decoded(spark, [bom + content for bom, content, _ in cases])
    assert actual == [
        decode_with_python(content, encoding) for _, content, encoding in cases
    ]


def test_encoding_detection_uses_bom_then_meta_tag_in_first_1024_bytes(spark):
    expected_encodings = {
        "": "utf-8",
        f"\xef\xbb\xbf{LATIN1_META_TAG}": "utf-8",
        f"{LATIN1_META_TAG}<meta charset=utf-8>": "iso-8859-1",
        "<META name=a><Meta\nCharSet = 'Latin1'/>": "iso-8859-1",
        '<meta http-equiv="Content-Type" content="text/html;charset=cp1252">': "windows-1252",
        f"<!-- {LATIN1_META_TAG} --><script charset=latin1></script><metal charset=latin1>": "utf-8",
        '<meta charset="utf-16">': "utf-8",
        LATIN1_META_TAG.rjust(1024): "iso-8859-1",
        LATIN1_META_TAG.rjust(1030): "utf-8",
    }
    actual = decoded(spark, [head.encode("latin-1") for head in expected_encodings])
    assert [encoding for encoding, _, error in actual if not error] == list(
        expected_encodings.values()
    )
    assert decoded(spark, [None, b"<meta charset=klingon>"]) == [
        (None, None, None),
        ("klingon", None, "unknown_encoding"),
    ]


def test_downloads_with_mixed_encodings_are_decoded_and_parsed(spark, tmp_path):
    page = render_record_page(render_record_row(1, render_opponent_cell("João")))
    bodies = {
        f"{BASE_URL}/?p=a+b%20c": (LATIN1_META_TAG + page).encode("latin-1"),
        f"{BASE_URL}/é": page.encode("utf-16"),
        f"{BASE_URL}/empty": b"",
        f"{BASE_URL}/broken": page.encode("latin-1"),
    }
    (download_dir := tmp_path / "saved").mkdir()
    for url, body in bodies.items():
        (download_dir / f"{quote(url, safe='')}.html").write_bytes(body)
    version = decode_downloads(str(download_dir), TableStore(spark, f"{tmp_path}/log"))
    *decodable_urls, undecodable_url = bodies
    report = version.read("undecodable").select("url", "reason")
    assert rows(report) == [(undecodable_url, "undecodable")]
    site = StoredSite(spark.range(0), version.read("athlete_pages"))
    assert to_multiset(site.pages().select("url")) == to_multiset(
        (url,) for url in decodable_urls
    )
    assert rows(site.rows().select("opponent_name")) == [("João",)] * 2


def test_undecodable_file_is_reported_and_valid_files_are_loaded(spark, tmp_path):
    (download_dir := tmp_path / "saved").mkdir()
    (download_dir / "1.html").write_bytes("João".encode("latin-1"))
    (download_dir / "2.html").write_bytes("João".encode("utf-16"))
    version = publish_html_files(
        str(download_dir), TableStore(spark, f"{tmp_path}/pages")
    )
    assert rows(version.read("pages")) == [(2, "João", 5)]
    assert rows(version.read("undecodable")) == [
        (f"file:{download_dir}/1.html", "utf-8", "undecodable")
    ]
