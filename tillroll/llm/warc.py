"""Write pages to WARC archives, read archives as records, and assemble records into captures."""

import base64
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    map_entries,
    map_from_entries,
    octet_length,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.llm.batches import BATCH_BYTES, rebatch_by_text_size
from tillroll.llm.documents import to_utf8_bytes
from tillroll.llm.warc_format import (
    Fields,
    serialize_fields,
    compress_record,
    escape_header_value,
    parse_fields,
    payload_digest,
    iter_records,
    split_http,
)
from tillroll.operators.lookup import lookup
from tillroll.sources.files import SharedPath
from tillroll.sources.scratch import materialize

PAGES_PER_ARCHIVE = 5000
# Capture records hold the fetched content; companion records describe the fetch.
CAPTURE_TYPES = ("response", "revisit", "resource")
COMPANION_TYPES = ("request", "metadata")

_RECORD = """archive string, record_type string, record_id string, concurrent_to array<string>,
    refers_to string, target_uri string, date string, http_line string, fields map<string, string>,
    declared_digest string, payload_digest string, payload_bytes long, payload binary"""
_FIELDS_TYPE = "application/warc-fields"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    pages_per_archive: int = PAGES_PER_ARCHIVE,
) -> None:
    """Write (page_id, url, html) rows to a new directory of .warc.gz files.

    Each row becomes a request, a response with the html in UTF-8, and a metadata record with the page_id.
    Identical payloads of at least `min_revisit_bytes` are deduplicated: the largest page_id gets the
    response and the others get revisit records that refer to it.

    Null html is treated as empty. A null url or page_id is omitted from the records, and a null page_id sorts
    lowest. Control characters in a url are percent-encoded. Duplicate rows are all written, with the
    same record ids. Other columns are ignored.
    """
    hashed = pages.select(
        col("page_id").cast("long"), "url", to_utf8_bytes("html")
    ).withColumn("sha1", F.sha1("text"))
    dedup_candidates = hashed.where(octet_length("text") >= min_revisit_bytes)
    payloads = dedup_candidates.groupBy("sha1").agg(
        F.max(struct("page_id", "url")).alias("original"), count("*").alias("pages")
    )
    originals = materialize(payloads.where(col("pages") > 1).drop("pages"))
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def serialize_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            members = [
                _build_page_records(date, **page).removesuffix(b"\0")
                for page in batch.to_pylist()
            ]
            yield pa.record_batch({"members": members})

    # Spark's text sink supports any file system, retries tasks safely and writes the bytes unchanged. It always
    # appends a line separator, so use that to supply the trailing zero byte of a small gzip member.
    members = lookup(hashed, originals, ["sha1"], "left").mapInArrow(
        serialize_pages, "members binary"
    )
    writer = members.select(col("members").cast("string")).write.option(
        "maxRecordsPerFile", pages_per_archive
    )
    writer.text(output_dir, compression="none", lineSep="\0")
    output_path = SharedPath(pages.sparkSession, output_dir)
    for name in output_path.names("part-*.txt"):
        (output_path / name).move_to(
            output_path / f"{name.removesuffix('.txt')}.warc.gz"
        )


def _record_id(role: str, page_id: int | None, url: str | None, sha1: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii((role, page_id, url, sha1))).urn}>"


def _build_page_records(
    date: str,
    page_id: int | None,
    url: str | None,
    text: bytes,
    sha1: str,
    original: dict | None,
) -> bytes:
    """Serialize a page's request, capture and metadata records. The metadata comes last."""
    capture_id = _record_id("capture", page_id, url, sha1)
    uri = url and escape_header_value(url)

    def build_record(
        record_type: str, record_id: str, content_type: str, extras: list, block: bytes
    ) -> bytes:
        fields = [
            ("WARC-Type", record_type),
            ("WARC-Record-ID", record_id),
            ("WARC-Date", date),
        ]
        return compress_record(
            [*fields, *extras, ("Content-Type", content_type)], block
        )

    def build_companion(
        record_type: str, content_type: str, extras: list, block: bytes
    ) -> bytes:
        record_id = _record_id(record_type, page_id, url, sha1)
        return build_record(
            record_type,
            record_id,
            content_type,
            [*extras, ("WARC-Concurrent-To", capture_id)],
            block,
        )

    target_fields = [("WARC-Target-URI", uri)]
    fields = [
        *target_fields,
        (
            "WARC-Payload-Digest",
            f"sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}",
        ),
    ]
    headers = [
        ("Content-Type", "text/html; charset=utf-8"),
        ("Content-Length", len(text)),
    ]
    record_type, message = "response", b"HTTP/1.1 200 OK\r\n%b\r\n" % serialize_fields(
        headers
    )
    if original in (None, {"page_id": page_id, "url": url}):
        message += text
    else:
        record_type = "revisit"
        fields += [
            ("WARC-Profile", _REVISIT_PROFILE),
            (
                "WARC-Refers-To",
                _record_id("capture", original["page_id"], original["url"], sha1),
            ),
            (
                "WARC-Refers-To-Target-URI",
                original["url"] and escape_header_value(original["url"]),
            ),
            ("WARC-Refers-To-Date", date),
        ]
    request = f"GET {(uri or '/').partition('#')[0].replace(' ', '%20')} HTTP/1.0\r\n\r\n".encode()
    return (
        build_companion(
            "request", "application/http; msgtype=request", target_fields, request
        )
        + build_record(
            record_type,
            capture_id,
            "application/http; msgtype=response",
            fields,
            message,
        )
        + build_companion(
            "metadata", _FIELDS_TYPE, [], serialize_fields([("page-id", page_id)])
        )
    )


def read_records(
    spark: SparkSession, input_dir: str, payloads: bool = True
) -> DataFrame:
    """Read the .warc and .warc.gz files under a directory, one row per record. Each task loads one file at a time.

    `fields` holds the HTTP headers or a metadata record's fields, keyed by lowercase name. payload_digest and
    payload_bytes are computed from the bytes read, even when `payloads` is false and the payload is omitted.
    Unreadable data is returned as records of type `damaged`.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RECORD))

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_size = [], 0
        for path, content in (
            file for batch in batches for file in zip(batch["path"], batch["content"])
        ):
            for headers, block in iter_records(content.as_py()):
                rows.append(_parse_record(path.as_py(), headers, block, payloads))
                buffered_size += len(block) + len(headers)
                if buffered_size > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return (
        reader.load(input_dir)
        .select("path", "content")
        .mapInArrow(parse_archives, _RECORD)
    )


def _parse_record(
    archive: str, headers: Fields, block: bytes, include_payload: bool
) -> dict:
    header_map = dict(headers)
    http_line, fields, payload = None, [], block
    if header_map.get("content-type", "").startswith("application/http"):
        http_line, fields, payload = split_http(block)
    elif header_map.get("content-type", "").startswith(_FIELDS_TYPE):
        fields = parse_fields(block)
    merged = {}
    for name, value in fields:
        merged[name] = f"{merged[name]}, {value}" if name in merged else value
    return {
        "archive": archive,
        "record_type": header_map.get("warc-type"),
        "record_id": header_map.get("warc-record-id"),
        "concurrent_to": [
            value for name, value in headers if name == "warc-concurrent-to"
        ],
        "refers_to": header_map.get("warc-refers-to"),
        "target_uri": header_map.get("warc-target-uri"),
        "date": header_map.get("warc-date"),
        "http_line": http_line,
        "fields": merged,
        "declared_digest": header_map.get("warc-payload-digest"),
        "payload_digest": payload_digest(payload),
        "payload_bytes": len(payload),
        "payload": payload if include_payload else None,
    }


def assemble_captures(records: DataFrame) -> DataFrame:
    """Build one row per response, revisit or resource from `read_records`, joining related records across archives.

    Returns the structs `capture` (the record itself) and `request`, the array `metadata`, and for a revisit
    `original`: the record_id, target_uri, payload_digest, payload_bytes and metadata of the referenced record.

    Crawlers set WARC-Concurrent-To in either direction, so a companion belongs to a capture if either references
    the other, or if it references another companion that is linked directly. Missing parts are null or empty,
    and orphaned companions are dropped. Duplicate captures each get a row, companions are deduplicated, and
    if there are several requests, the one with the smallest record_id is used. Payloads are shuffled once.
    """
    records = materialize(records.select(*StructType.fromDDL(_RECORD).names))
    captures = records.where(col("record_type").isin(*CAPTURE_TYPES))
    companions = records.where(col("record_type").isin(*COMPANION_TYPES))
    part = struct("record_id", "date", "http_line", "fields")
    is_request = col("record_type") == "request"
    grouped_companions = materialize(
        companions.join(_find_companion_candidates(captures, companions), "record_id")
        .groupBy("capture_id")
        .agg(
            collect_set(when(is_request, _fields_to_entries(part))).alias("requests"),
            collect_set(when(~is_request, _fields_to_entries(part))).alias("metadata"),
        )
        .select(
            "capture_id",
            _fields_to_map(array_min("requests")).alias("request"),
            transform(sort_array("metadata"), _fields_to_map).alias("metadata"),
        )
    )
    nested = captures.select(
        col("record_id").alias("capture_id"), struct("*").alias("capture")
    )
    joined = lookup(
        nested,
        materialize(_resolve_revisits(captures, grouped_companions)),
        ["capture_id"],
        "left",
    )
    return joined.select(
        "capture",
        "request",
        coalesce("metadata", array()).alias("metadata"),
        "original",
    )


def _fields_to_entries(part: Column) -> Column:
    return part.withField("fields", map_entries(part["fields"]))


def _fields_to_map(part: Column) -> Column:
    return part.withField("fields", map_from_entries(part["fields"]))


def _find_companion_candidates(captures: DataFrame, companions: DataFrame) -> DataFrame:
    """Return (capture_id, record_id) pairs for the records that may belong to each capture."""
    refs = captures.select(
        col("record_id").alias("capture_id"),
        explode("concurrent_to").alias("record_id"),
    )
    back_refs = companions.select(
        "record_id", explode("concurrent_to").alias("named_id")
    )
    # Any capture_id that does not identify a capture is dropped by a later join.
    direct = refs.unionByName(
        back_refs.withColumnRenamed("named_id", "capture_id")
    ).distinct()
    indirect = direct.withColumnRenamed("record_id", "named_id").join(
        back_refs.distinct(), "named_id"
    )
    return direct.unionByName(indirect.drop("named_id"))


def _resolve_revisits(captures: DataFrame, grouped_companions: DataFrame) -> DataFrame:
    """Return the companions of each capture_id, plus the `original` record for revisits."""
    is_revisit = col("record_type") == "revisit"
    revisits = captures.where(is_revisit).groupBy(col("record_id").alias("capture_id"))
    revisits = materialize(revisits.agg(F.min("refers_to").alias("record_id")))
    original_columns = ["record_id", "target_uri", "payload_digest", "payload_bytes"]
    referenced = captures.where(~is_revisit).join(
        revisits.select("record_id").distinct(), "record_id"
    )
    originals = (
        referenced.select(original_columns)
        .dropDuplicates(["record_id"])
        .join(
            grouped_companions.select(col("capture_id").alias("record_id"), "metadata"),
            "record_id",
            "left",
        )
        .select("record_id", struct(*original_columns, "metadata").alias("original"))
    )
    resolved = lookup(revisits, materialize(originals), ["record_id"]).drop("record_id")
    return grouped_companions.join(resolved, "capture_id", "full")
