"""Tests for reading and writing WARC files. All pages and archives, including corrupt ones, are synthetic."""

import gzip
import zlib
from datetime import UTC, datetime

import pytest

from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import bag, create_df
from tillroll.llm import warc
from tillroll.llm.warc_format import DAMAGED, payload_digest, iter_records

NOON = datetime(2024, 5, 1, 12, tzinfo=UTC)


def record(record_type: str, record_id: str, block: str, *headers: str) -> bytes:
    content_type = (
        "application/warc-fields" if record_type == "metadata" else "application/http"
    )
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID: <{record_id}>",
        f"Content-Type: {content_type}",
        *headers,
    ]
    return "\r\n".join(
        [*lines, f"Content-Length: {len(block)}", "", block, "", ""]
    ).encode()


def concurrent_to_header(record_id: str) -> str:
    return f"WARC-Concurrent-To: <{record_id}>"


def test_empty_payload_digest_matches_known_value():
    assert payload_digest(b"") == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


VALID_RECORD = record("resource", "r", "WARC/1.0\r\n\r\n")


@pytest.mark.parametrize(
    ("archive", "kinds"),
    [
        (b"", []),
        (
            VALID_RECORD + b"noise\r\nmore noise\r\n" + VALID_RECORD,
            ["resource", DAMAGED, "resource"],
        ),
        (
            VALID_RECORD.replace(b"Length: 12", b"Length: x").replace(
                b"\r\nWARC/1.0", b""
            )
            + VALID_RECORD,
            [DAMAGED, "resource"],
        ),
        (
            VALID_RECORD + VALID_RECORD.replace(b"Length: 12", b"Length: 999999999999"),
            ["resource", DAMAGED],
        ),
        (
            gzip.compress(VALID_RECORD) + gzip.compress(VALID_RECORD)[:30],
            ["resource", DAMAGED],
        ),
    ],
    ids=["empty", "noise", "no length", "cut short", "broken compression"],
)
def test_reports_corruption_without_affecting_other_records(archive, kinds):
    assert [dict(fields)["warc-type"] for fields, _ in iter_records(archive)] == kinds


def test_pages_round_trip_and_duplicates_refer_to_max_page_id(spark, tmp_path):
    edge_case_html = "é\0\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    long_html = generate_text(400_000, "long")
    pages = [
        (1, "http://a.example/1", edge_case_html),
        (3, "http://a.example/3\r\nWARC-Type: forged", edge_case_html),
        (2, None, edge_case_html),
        (None, "http://a.example/none", edge_case_html),
        (4, "http://a.example/4", None),
        (5, "", ""),
        (6, "http://a.example/6", long_html),
        (7, "http://a.example/7", "twice"),
        (7, "http://a.example/7", "twice"),
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, pages, "page_id long, url string, html string")
    )
    output_dir = tmp_path / "out"
    warc.write_archives(pages_df, str(output_dir), NOON, pages_per_archive=2)
    captures = warc.assemble_captures(
        with_conflicting_columns(warc.read_records(spark, str(output_dir)))
    ).collect()

    def get_page_id(metadata: list) -> str | None:
        return metadata[0].fields.get("page-id")

    actual = [
        (
            get_page_id(row.metadata),
            row.capture.payload.decode(),
            row.original and get_page_id(row.original.metadata),
        )
        for row in captures
    ]
    revisits = [("1", "", "3"), ("2", "", "3"), (None, "", "3"), ("4", "", "5")]
    responses = [
        ("3", edge_case_html, None),
        ("5", "", None),
        ("6", long_html, None),
        *[("7", "twice", None)] * 2,
    ]
    assert bag(actual) == bag(revisits + responses)
    for row in captures:
        assert row.capture.record_type == ("revisit" if row.original else "response")
        assert (
            row.capture.declared_digest
            == f"sha1:{(row.original or row.capture).payload_digest}"
        )
        assert (
            row.request.http_line.startswith("GET ")
            and row.capture.date == "2024-05-01T12:00:00Z"
        )

    num_gzip_members = 0
    for remaining_bytes in (file.read_bytes() for file in output_dir.glob("*.warc.gz")):
        while remaining_bytes:
            decompressor = zlib.decompressobj(31)
            assert (
                decompressor.decompress(remaining_bytes).startswith(b"WARC/1.1\r\n")
                and decompressor.eof
            )
            remaining_bytes = decompressor.unused_data
            num_gzip_members = num_gzip_members + 1
    assert num_gzip_members == 3 * len(pages)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages = [
        (page_id, "http://a.example/", html)
        for page_id, html in enumerate(["ab", "ab", "abc", "abc"])
    ]
    pages_df = create_df(spark, pages, "page_id long, url string, html string")
    warc.write_archives(pages_df, str(tmp_path / "out"), NOON, min_revisit_bytes=3)
    responses_df = warc.read_records(spark, str(tmp_path / "out")).filter(
        "record_type = 'response'"
    )
    assert sorted(row.payload for row in responses_df.collect()) == [
        b"ab",
        b"ab",
        b"abc",
    ]


def test_assembles_captures_across_files_with_references_in_either_direction(
    spark, tmp_path
):
    http_response = "HTTP/1.1 200 OK\r\nVary: a\r\nVary: b,\r\n c\r\n\r\nbody"
    first_file_records = [
        record("response", "named", http_response),
        record(
            "response",
            "naming",
            http_response,
            concurrent_to_header("request-2"),
            concurrent_to_header("missing"),
        ),
        record(
            "revisit",
            "lonely",
            "HTTP/1.1 304 Not Modified\r\n\r\n",
            "WARC-Refers-To: <elsewhere>",
        ),
        record("metadata", "note-1", "via: 1", concurrent_to_header("request-1")),
    ]
    second_file_records = [
        record(
            "request",
            "request-1",
            "GET /1 HTTP/1.1\r\n\r\n",
            concurrent_to_header("named"),
        ),
        record(
            "request",
            "request-9",
            "GET /9 HTTP/1.1\r\n\r\n",
            concurrent_to_header("named"),
        ),
        record("request", "request-2", "GET /2 HTTP/1.1\r\n\r\n"),
        *[
            record(
                "metadata",
                "note-2",
                "via: 2",
                concurrent_to_header("named"),
                concurrent_to_header("naming"),
            )
        ]
        * 2,
        record("metadata", "stray", "via: 3", concurrent_to_header("nothing")),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(first_file_records))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(second_file_records)))
    captures = warc.assemble_captures(warc.read_records(spark, str(tmp_path))).collect()

    actual = {
        row.capture.record_id: (
            row.request and row.request.http_line,
            [entry.fields["via"] for entry in row.metadata],
        )
        for row in captures
    }
    assert len(captures) == 3 and not any(row.original for row in captures)
    assert actual == {
        "<named>": ("GET /1 HTTP/1.1", ["1", "2"]),
        "<naming>": ("GET /2 HTTP/1.1", ["2"]),
        "<lonely>": (None, []),
    }
    assert [
        row.capture.fields for row in captures if row.capture.payload == b"body"
    ] == [{"vary": "a, b, c"}] * 2
