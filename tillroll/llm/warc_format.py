"""Serialize and parse individual records in the Web ARChive format (ISO 28500)."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

Fields = list[tuple[str, str]]

# Record type assigned to bytes that cannot be parsed as a record.
DAMAGED = "damaged"

_GZIP_MAGIC = b"\x1f\x8b"
_VERSION_LINE = re.compile(rb"WARC/\d+\.\d+\r?\n")
_END_OF_HEAD = re.compile(rb"\r?\n\r?\n")
_CONTROL_CHARACTER = re.compile(r"[\x00-\x1f\x7f]")
_LINE_FOLD = re.compile(r"\r?\n[ \t]+")
_READ_CHUNK_BYTES = 1 << 24


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest conventionally used for WARC payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def escape_header_value(value: str) -> str:
    """Percent-encode control characters so the value cannot terminate a header."""
    return _CONTROL_CHARACTER.sub(lambda match: f"%{ord(match[0]):02X}", value)


def serialize_fields(fields: Iterable[tuple[str, object]]) -> bytes:
    """Serialize fields as `name: value` lines, skipping None values."""
    return "".join(
        f"{name}: {value}\r\n" for name, value in fields if value is not None
    ).encode()


def compress_record(fields: Iterable[tuple[str, object]], block: bytes) -> bytes:
    """Compress a record as its own gzip member, so readers can seek directly to it."""
    header = serialize_fields([*fields, ("Content-Length", len(block))])
    return zlib.compress(
        b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header, block), level=1, wbits=31
    )


def parse_fields(lines: bytes) -> Fields:
    """Parse header lines into (lowercase name, value) pairs, joining folded lines."""
    split_lines = (
        line.partition(":")
        for line in _LINE_FOLD.sub(" ", lines.decode(errors="replace")).split("\n")
    )
    return [
        (name.strip().lower(), value.strip(" \t\r"))
        for name, colon, value in split_lines
        if colon
    ]


def split_http(block: bytes) -> tuple[str, Fields, bytes]:
    """Split an HTTP message into its start line, headers and raw, undecoded body."""
    head, *body = _END_OF_HEAD.split(block, 1)
    start_line, _, header_lines = head.partition(b"\n")
    return (
        start_line.decode(errors="replace").strip(),
        parse_fields(header_lines),
        b"".join(body),
    )


def iter_records(archive: bytes) -> Iterator[tuple[Fields, bytes]]:
    """Yield the headers and content block of each record in a plain or gzipped archive.

    Each contiguous unreadable region yields one empty record of type DAMAGED. Parsing resumes at the
    next version line, unless the gzip stream itself is corrupt.
    """
    stream = io.BytesIO(archive)
    if archive.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    damaged_record = ([("warc-type", DAMAGED)], b"")
    in_damaged_region = False
    try:
        for line in stream:
            if line.isspace():
                continue
            record = (
                _read_record_after_version(stream)
                if _VERSION_LINE.fullmatch(line)
                else None
            )
            if record or not in_damaged_region:
                yield record or damaged_record
            in_damaged_region = not record
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield damaged_record


def _read_record_after_version(stream: BinaryIO) -> tuple[Fields, bytes] | None:
    lines = []
    while (line := stream.readline()).strip(b"\r\n"):
        lines.append(line)
    fields = parse_fields(b"".join(lines))
    length = dict(fields).get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", length):
        return None
    chunks, remaining = [], int(length)
    while remaining and (chunk := stream.read(min(remaining, _READ_CHUNK_BYTES))):
        chunks.append(chunk)
        remaining -= len(chunk)
    return None if remaining else (fields, b"".join(chunks))
