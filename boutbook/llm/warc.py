"""Write pages to WARC archives and read archives that may contain segmented records.

A record that exceeds the segment size is split into continuation records, which may be in other
files. The reader groups them by origin record id, sorts them by segment number, and validates that
none is missing and that their lengths sum to the declared total. HTTP chunked encoding is decoded
only after reassembly, since a segment boundary may fall in the middle of a chunk.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from string import punctuation
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boutbook.llm import arrays
from boutbook.llm import warc_format as wire
from boutbook.llm.arrays import Batches
from boutbook.llm.stages import sparse_join, store
from boutbook.operators.skew import skew_join
from boutbook.sources.filesystem import FileSystem

# Maps each output column to the WARC header field it is read from.
_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "page_id": "page-id",
    "url": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "refers_to": "warc-refers-to",
    "declared_digest": "warc-payload-digest",
}
_SEGMENT_FIELDS = {
    "origin_id": "warc-segment-origin-id",
    "segment": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_TEXT_COLUMNS = ["file", *_FIELDS, *_SEGMENT_FIELDS, "fault"]
_RECORD_SCHEMA = pa.schema(
    [*((name, pa.string()) for name in _TEXT_COLUMNS), ("payload", pa.binary())]
)
_RECORD_DDL = ", ".join(
    [*(f"{name} string" for name in _TEXT_COLUMNS), "payload binary"]
)
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class WarcLayout:
    """Archive size settings. A file holds at most ``records_per_file`` records or segments."""

    segment_bytes: int = 16_384
    chunk_bytes: int = 4096
    records_per_file: int = 8192
    revisit_min_bytes: int = 1000


def _make_record_id(*key_parts: object) -> str:
    """Build a deterministic record id, so that a retried task writes the same one."""
    return f"<{uuid5(NAMESPACE_URL, repr(key_parts)).urn}>"


def _encode_target_uri(url: str | None) -> str:
    return quote(url, safe=punctuation) if url else "about:blank"


def _serialize_page(page: dict, date: str, layout: WarcLayout) -> Iterator[bytes]:
    record_id = _make_record_id(page["page_id"], page["url"], page["digest"])
    original = page["original"] or page
    original_id = _make_record_id(original["page_id"], original["url"], page["digest"])
    common_fields = {
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
    }
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        **common_fields,
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    header, body = wire.build_chunked_response(page["payload"], layout.chunk_bytes)
    if original_id != record_id:
        revisit_fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": original_id,
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
        }
        yield wire.build_compressed_record(fields | revisit_fields, header)
        return
    block = header + body
    offsets = range(0, len(block), layout.segment_bytes)
    for segment_number, offset in enumerate(offsets, 1):
        if segment_number > 1:
            fields = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": _make_record_id(record_id, segment_number),
                **common_fields,
                "WARC-Segment-Origin-ID": record_id,
                "WARC-Segment-Total-Length": (
                    len(block) if segment_number == len(offsets) else None
                ),
            }
        fields["WARC-Segment-Number"] = segment_number if len(offsets) > 1 else None
        yield wire.build_compressed_record(
            fields, block[offset : offset + layout.segment_bytes]
        )


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    layout: WarcLayout = WarcLayout(),
) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as ``*.warc.gz`` files to a new directory.

    Identical payloads of at least ``revisit_min_bytes`` are deduplicated: the page with the largest
    id (then url) is written as the response, and the others as revisit records that refer to it.

    A null html becomes an empty payload, a null url becomes ``about:blank``, and a null id is
    omitted from its record and sorts lowest. URLs are percent-encoded as needed for headers. Pages
    are never truncated, and a duplicate row is written again with the same record id. Other columns
    are ignored, and empty input produces an archive with no records.
    """
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def serialize_batches(batches: Batches) -> Batches:
        for batch in arrays.split_batches(batches, "payload", _BATCH_BYTES):
            members = (
                m
                for page in batch.to_pylist()
                for m in _serialize_page(page, date, layout)
            )
            yield pa.record_batch(
                {"line": pa.array(map(wire.as_line, members), pa.binary())}
            )

    payloads = pages.selectExpr(
        "bigint(page_id) AS page_id", "url", "binary(coalesce(html, '')) AS payload"
    ).withColumns({"checksum": F.xxhash64("payload"), "digest": F.sha1("payload")})
    # SHA-1 alone is not a safe deduplication key, because collisions can be crafted.
    dedup_keys = ["checksum", "digest"]
    originals = (
        payloads.filter(F.length("payload") >= layout.revisit_min_bytes)
        .groupBy(*dedup_keys)
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
    )
    originals = store(originals.filter("copies > 1").drop("copies"))
    lines = sparse_join(payloads, originals, dedup_keys, "left").mapInArrow(
        serialize_batches, "line binary"
    )
    # The text writer preserves raw bytes and provides Spark's commit protocol and file system support.
    writer = lines.selectExpr("string(line)").write.option("lineSep", wire.LINE_END)
    writer.option("maxRecordsPerFile", layout.records_per_file).text(
        output_dir, compression="none"
    )
    FileSystem(pages.sparkSession, output_dir).change_extension(
        output_dir, ".txt", ".warc.gz"
    )


def _to_record_batches(records: Iterable[dict]) -> Batches:
    buffer, buffered_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffered_bytes += len(record["payload"] or b"") + 1024
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)


def _extract_payload(record: dict) -> dict:
    """Replace a record's full content block with its payload."""
    if record.get("fault") or record["record_type"] == "revisit":
        return record | {"payload": None}
    is_http = (record["content_type"] or "").lower().startswith("application/http")
    if record["record_type"] != "response" or not is_http:
        return record
    try:
        return record | {"payload": wire.extract_response_payload(record["payload"])}
    except wire.MalformedRecordError as error:
        return record | {"payload": None, "fault": str(error)}


def _read_file_records(path: str, content: bytes) -> Iterator[dict]:
    column_to_field = _FIELDS | _SEGMENT_FIELDS
    try:
        for fields, block in wire.read_records(content):
            record = {
                column: fields.get(name) for column, name in column_to_field.items()
            }
            yield record | {"file": path, "payload": block}
    except wire.MalformedRecordError as error:
        yield {"file": path, "fault": str(error), "payload": None}


def _is_segment(record: dict) -> bool:
    return bool(record.get("segment") or record.get("origin_id"))


def _scan_files(batches: Batches, segments: bool) -> Batches:
    """Yield raw segments if ``segments`` is set, else unsegmented records with extracted payloads."""
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            records = _read_file_records(path.as_py(), content.as_py())
            selected = (record for record in records if _is_segment(record) == segments)
            yield from _to_record_batches(
                selected if segments else map(_extract_payload, selected)
            )


def _concat_segments(batches: Batches) -> Batches:
    def assemble_record(row: dict) -> dict:
        return _extract_payload(
            row | {"payload": b"".join([row["payload"], *(row["blocks"] or ())])}
        )

    for batch in arrays.split_batches(batches, "payload"):
        yield from _to_record_batches(map(assemble_record, batch.to_pylist()))


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Reassemble one record per first segment, and report orphaned continuations as faults."""
    number_expr = "try_cast(segment AS int)"
    total_expr = "try_cast(total_length AS bigint)"
    part_expr = (
        f"struct({number_expr} AS number, {total_expr} AS total, payload AS block)"
    )
    continuations = (
        segments.filter("origin_id IS NOT NULL")
        .groupBy(F.col("origin_id").alias("record_id"))
        .agg(F.expr(f"sort_array(collect_set({part_expr})) AS parts"))
    )
    first_segments = segments.filter("origin_id IS NULL")
    declared_length = f"coalesce(try_element_at(parts, -1).total, {total_expr})"
    actual_length = (
        "aggregate(parts, bigint(length(payload)), (size, p) -> size + length(p.block))"
    )
    fault_expr = f"""CASE
        WHEN size(array_distinct(parts.number)) < size(parts) THEN 'conflicting_segments'
        WHEN NOT {number_expr} <=> 1 OR {declared_length} IS NULL
          OR size(filter(parts, (p, i) -> NOT p.number <=> i + 2)) > 0 THEN 'missing_segment'
        WHEN {declared_length} <> {actual_length} THEN 'length_mismatch'
    END"""
    reassembled = (
        skew_join(first_segments, continuations, "record_id", "left")
        .withColumn("parts", F.expr("coalesce(parts, array())"))
        .withColumns({"fault": F.expr(fault_expr), "blocks": F.col("parts.block")})
        .drop("parts")
        .mapInArrow(_concat_segments, _RECORD_DDL)
    )
    origin_refs = segments.filter("origin_id IS NOT NULL").selectExpr(
        "origin_id AS record_id", "file"
    )
    orphans = (
        origin_refs.groupBy("record_id")
        .agg(F.min("file").alias("file"), F.lit("missing_segment").alias("fault"))
        .join(first_segments.select("record_id").distinct(), "record_id", "left_anti")
    )
    return reassembled.unionByName(orphans, allowMissingColumns=True)


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all ``*.warc`` and ``*.warc.gz`` files under a directory, reassembling segmented records.

    Returns ``file``, ``record_id``, ``record_type``, ``page_id``, ``url``, ``date``,
    ``content_type``, ``refers_to``, ``declared_digest``, ``payload`` and ``fault``. The payload is
    the body of an HTTP response, null for a revisit, and the content block of any other record.

    Corrupt records do not raise: the row has a null payload and the reason in ``fault``. A truncated
    file yields the records before the truncation plus one such row. Identical continuations are
    deduplicated. Each file, and each reassembled record, must fit in a task's memory.
    """
    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": True}
    files = spark.read.load(input_dir, "binaryFile", **options).select(
        "path", "content"
    )
    unsegmented = files.mapInArrow(partial(_scan_files, segments=False), _RECORD_DDL)
    segments = store(files.mapInArrow(partial(_scan_files, segments=True), _RECORD_DDL))
    casts = {
        "page_id": F.col("page_id").try_cast("long"),
        "date": F.try_to_timestamp("date"),
    }
    return (
        unsegmented.unionByName(_reassemble_segments(segments))
        .drop(*_SEGMENT_FIELDS)
        .withColumns(casts)
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Populate each revisit's ``columns`` and ``original_page_id`` from the response it refers to.

    A revisit with no matching response gets the fault ``missing_original``. ``records`` is scanned
    three times, so select only the required columns and materialize it first.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    responses = (
        records.filter("record_type = 'response'")
        .groupBy(F.col("record_id").alias("refers_to"))
        .agg(F.min(F.struct("fault", "page_id", *columns)).alias("original"))
    )
    resolved = skew_join(
        records.filter(is_revisit), responses, "refers_to", "left"
    ).withColumns(
        {
            **{name: F.col("original")[name] for name in columns},
            "original_page_id": F.col("original.page_id"),
            "fault": F.expr("if(original IS NULL, 'missing_original', original.fault)"),
        }
    )
    return resolved.drop("original").unionByName(records.filter(~is_revisit), True)
