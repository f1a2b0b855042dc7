"""Encoding detection and strict decoding for downloaded pages.

Spark's ``decode`` fails the job on an invalid byte, so the bytes are validated first. Validation
and charset detection read them as Latin-1, which maps each byte to the code point of equal value.
"""

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DECLARATION_BYTES = 1024

_BYTE_ORDER_MARKS = {
    "utf-8": b"\xef\xbb\xbf",
    "utf-16le": b"\xff\xfe",
    "utf-16be": b"\xfe\xff",
}
_SINGLE_BYTE_ENCODINGS = (
    "us-ascii iso-8859-2 iso-8859-15 windows-1250 windows-1251 windows-1252".split()
)
ENCODINGS = (*_BYTE_ORDER_MARKS, "iso-8859-1", *_SINGLE_BYTE_ENCODINGS)

# Aliases for declared charsets. A page whose declaration is readable as ASCII cannot be UTF-16.
_ALIASES = {
    **dict.fromkeys(("utf8", "utf-16", "utf-16le", "utf-16be"), "utf-8"),
    **dict.fromkeys(("latin1", "latin-1", "iso8859-1", "iso_8859-1"), "iso-8859-1"),
    "ascii": "us-ascii",
    "cp1252": "windows-1252",
}

_COMMENT_PATTERN = r"(?s)<!--.*?(?:-->|\z)"
_META_CHARSET_PATTERN = (
    r"""(?i)<meta(?=[\s/])[^>]*?[\s/;]charset\s*=\s*["']?\s*([\w.:-]+)[\s"';/>]"""
)

# Valid UTF-16 is a sequence of non-surrogate code units and high-low surrogate pairs.
_VALID_UTF16_PATTERNS = {
    "utf-16le": r"(?s)\A(?:.[^\xD8-\xDF]|.[\xD8-\xDB].[\xDC-\xDF])*+\z",
    "utf-16be": r"(?s)\A(?:[^\xD8-\xDF].|[\xD8-\xDB].[\xDC-\xDF].)*+\z",
}


def _decode_latin1(body: Column) -> Column:
    return F.decode(body, "ISO-8859-1")


def _extract_declared_encoding(body: Column) -> Column:
    head = F.regexp_replace(
        _decode_latin1(F.substring(body, 1, DECLARATION_BYTES)), _COMMENT_PATTERN, ""
    )
    charset = F.lower(F.regexp_extract(head, _META_CHARSET_PATTERN, 1))
    aliases = F.create_map(*map(F.lit, chain(["", "utf-8"], *_ALIASES.items())))
    return F.coalesce(aliases[charset], charset)


def _try_decode(body: Column, encoding: str) -> Column:
    """Decode ``body`` with one of the ``ENCODINGS``, returning null if any byte is invalid."""
    if encoding == "utf-8":
        return F.try_validate_utf8(body.cast("string"))
    if encoding == "iso-8859-1":
        return _decode_latin1(body)
    if encoding in _VALID_UTF16_PATTERNS:
        return F.when(
            _decode_latin1(body).rlike(_VALID_UTF16_PATTERNS[encoding]),
            F.decode(body, encoding.upper()),
        )
    high_byte_map = {
        chr(byte): bytes([byte]).decode(encoding, "ignore") for byte in range(128, 256)
    }
    valid_high_bytes = "".join(byte for byte, char in high_byte_map.items() if char)
    text = F.translate(
        _decode_latin1(body), valid_high_bytes, "".join(high_byte_map.values())
    )
    return F.when(~_decode_latin1(body).rlike(rf"[^\x00-\x7F{valid_high_bytes}]"), text)


def _detect_encoding(bodies: DataFrame) -> DataFrame:
    """Add the detected ``encoding`` of each ``body`` and strip its byte order mark."""
    body = F.col("body")
    has_bom = {
        name: F.substring(body, 1, len(bom)) == bom
        for name, bom in _BYTE_ORDER_MARKS.items()
    }
    encoding = F.coalesce(
        *(F.when(has_bom[name], name) for name in _BYTE_ORDER_MARKS),
        _extract_declared_encoding(body),
    )
    stripped = (
        F.when(has_bom[name], F.substr(body, F.lit(len(_BYTE_ORDER_MARKS[name]) + 1)))
        for name in _BYTE_ORDER_MARKS
    )
    return bodies.withColumns(
        {"encoding": encoding, "body": F.coalesce(*stripped, body)}
    )


def decode_bodies(bodies: DataFrame, encoding: str | None = None) -> DataFrame:
    """Replace the binary ``body`` column with ``html``, ``encoding`` and ``error`` columns.

    The encoding comes from the byte order mark, which is stripped, falling back to the first
    ``meta`` charset in the first ``DECLARATION_BYTES`` and then to UTF-8. Passing ``encoding`` skips
    detection and decodes all bytes, including any byte order mark.

    Replacement characters are never inserted. Invalid bytes give null ``html`` and the error
    'undecodable', and an encoding outside ``ENCODINGS`` gives the error 'unknown_encoding'. For a
    null body, both ``html`` and ``error`` are null.
    """
    if encoding is None:
        with_encoding = _detect_encoding(bodies)
    elif encoding in ENCODINGS:
        with_encoding = bodies.withColumn("encoding", F.lit(encoding))
    else:
        raise ValueError(f"the encoding must be one of {ENCODINGS}")
    body = F.col("body")
    encoding_col = F.col("encoding")
    html = F.coalesce(
        *(F.when(encoding_col == name, _try_decode(body, name)) for name in ENCODINGS)
    )
    reason = F.when(encoding_col.isin(*ENCODINGS), "undecodable").otherwise(
        "unknown_encoding"
    )
    error = F.when(F.isnull("html") & body.isNotNull(), reason)
    return (
        with_encoding.withColumn("html", html).withColumn("error", error).drop("body")
    )
