"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping

CRLF = b"\r\n"
LINE_END = "\0"
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")
_CHUNKED_HEADER_PATTERN = re.compile(
    rb"\r\ntransfer-encoding:[^\r\n]*\bchunked", re.IGNORECASE
)


class MalformedRecordError(ValueError):
    """Raised for malformed WARC or HTTP data. The message is the fault code."""


def build_chunked_response(payload: bytes, chunk_bytes: int) -> tuple[bytes, bytes]:
    """Build the header and body of an HTTP response with chunked transfer encoding."""
    header = (
        b"HTTP/1.1 200 OK\r\n"
        b"Content-Type: text/html; charset=utf-8\r\n"
        b"Transfer-Encoding: chunked\r\n\r\n"
    )
    chunks = [
        payload[offset : offset + chunk_bytes]
        for offset in range(0, len(payload), chunk_bytes)
    ]
    return header, b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


def extract_response_payload(message: bytes) -> bytes:
    """Return the body of an HTTP response with chunk framing, extensions and trailers removed."""
    header, separator, body = message.partition(CRLF + CRLF)
    if not (separator and header.startswith(b"HTTP/")):
        raise MalformedRecordError("bad_http_head")
    if not _CHUNKED_HEADER_PATTERN.search(header):
        return body
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE_PATTERN.match(body, offset):
        end = size_match.end() + int(size_match[1], 16)
        if end == size_match.end():
            return b"".join(chunks)
        if not body.startswith(CRLF, end):
            break
        chunks.append(body[size_match.end() : end])
        offset = end + len(CRLF)
    raise MalformedRecordError("bad_chunking")


def build_compressed_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a standalone gzip member, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    return zlib.compress(header.encode() + block + CRLF + CRLF, level=1, wbits=31)


def as_line(member: bytes) -> bytes:
    """Strip the last byte of a gzip member, which the text writer restores as ``LINE_END``.

    It is the most significant byte of the uncompressed size, so it is zero below 16 MiB. For larger
    members, an empty member is appended first so that the last byte is still zero.
    """
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _read_fields(stream: io.BufferedIOBase) -> dict[str, str]:
    fields, name = {}, None
    while (line := stream.readline().decode(errors="replace")).strip("\r\n"):
        if line[0] in " \t" and name:
            fields[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            fields[name := name.strip().lower()] = value.strip()
    return fields


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(fields, block)`` for each record in a plain or gzipped file, lowercasing field names."""
    stream = io.BytesIO(archive)
    if archive.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while line := stream.readline():
            if not line.strip():
                continue
            fields = _read_fields(stream) if line.startswith(b"WARC/") else {}
            if not re.fullmatch(
                "[0-9]{1,10}", length := fields.get("content-length", "")
            ):
                raise MalformedRecordError("bad_record_head")
            block = stream.read(int(length))
            if len(block) < int(length):
                raise MalformedRecordError("truncated_file")
            yield fields, block
    except EOFError as error:
        raise MalformedRecordError("truncated_file") from error
    except (gzip.BadGzipFile, zlib.error) as error:
        raise MalformedRecordError("bad_compression") from error
