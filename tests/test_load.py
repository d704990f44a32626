"""Test loading exports into staging. All files, including the malformed ones, are synthetic."""

import gzip
import random
import zipfile
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from tests import awkward
from tests.awkward import to_csv_text
from tests.support import bag, create_df, load_with_csv_reader, make_staging_row
from tillroll.plans.load import LOG_TABLE, REJECTED_TABLE, load
from tillroll.plans.queries import load_staging
from tillroll.schemas import EXPORT_ARCHIVE, STAGING_COLUMNS
from tillroll.session import configured
from tillroll.sources import csv_records
from tillroll.sources.exports import MISSING_VALUE_TOKENS, ExportFolder, unpack_archive
from tillroll.sources.store import Release
from tillroll.sources.tables import read_export_archive
from tillroll.streaming.queries import stream_export_folder

HEADER = ",".join(STAGING_COLUMNS) + "\n"
UNCLOSED_QUOTE_CSV = (
    HEADER + '1,P,"never closed,1,d,1,c,x\n' + '2,P,"",1,d,1,c,x\n' * 60
)


@pytest.fixture
def exports(tmp_path) -> Path:
    (tmp_path / "exports").mkdir()
    return tmp_path / "exports"


@pytest.fixture
def location(tmp_path) -> str:
    return str(tmp_path / "staging")


def test_staging_matches_reference_csv_reader(spark, data_dir):
    expected_rows, _ = load_with_csv_reader(
        read_export_archive(spark, data_dir).collect()
    )
    assert bag(load_staging(spark, data_dir)) == bag(expected_rows)


def test_streaming_load_log_matches_reference_csv_reader(spark, data_dir):
    _, expected_log = load_with_csv_reader(
        read_export_archive(spark, data_dir).collect()
    )
    assert bag(stream_export_folder(spark, data_dir)) == bag(expected_log)


def test_missing_value_tokens_become_null_and_other_values_are_preserved(
    spark, exports, location
):
    preserved_values = [
        " NA",
        "na",
        " sp ",
        'a "quoted" b',
        '"',
        "two\nlines",
        "two\r\nlines",
        "back\\",
        "#1",
        "🎁",
    ]
    rows = [
        make_staging_row(invoice_no=text, country=text)
        for text in [*preserved_values, "", *MISSING_VALUE_TOKENS]
    ]
    (exports / "a.csv").write_bytes((HEADER + to_csv_text(rows, "\r\n")).encode())
    null_rows = [make_staging_row(invoice_no=None, country=None)] * (
        len(MISSING_VALUE_TOKENS) + 1
    )
    assert bag(load(spark, exports, location)) == bag(
        rows[: len(preserved_values)] + null_rows
    )


def test_rejected_records_are_stored_with_file_name_and_reason(
    spark, exports, location
):
    (exports / "good.csv").write_text(
        HEADER + to_csv_text([make_staging_row()]) + "too,short\n"
    )
    (exports / "narrow.csv").write_text("a,b\n1,2\n")
    (exports / "empty.csv").touch()
    load(spark, exports, location)
    assert bag(Release(spark, location).read(REJECTED_TABLE).drop("is_header")) == bag(
        [
            ("good.csv", "record_field_count", "too,short"),
            ("narrow.csv", "header_field_count", "a,b"),
            ("narrow.csv", "header_field_count", "1,2"),
            ("empty.csv", "missing_header", None),
        ]
    )


def test_unescaped_quote_does_not_corrupt_other_records(spark, exports, location):
    unescaped_line = '1,P,7" PLATE,1,d,1,c,x\n'
    (exports / "a.csv").write_text(
        HEADER + unescaped_line + to_csv_text([make_staging_row(description="A, B")])
    )
    assert {row.description for row in load(spark, exports, location).collect()} == {
        '7" PLATE',
        "A, B",
    }


def test_long_field_is_not_truncated(spark, exports, location):
    row = make_staging_row(description='a "b",\r\n' * 50_000)
    (exports / "a.csv").write_bytes(
        (HEADER + to_csv_text([row]) + "," * 50_000).encode()
    )
    assert load(spark, exports, location).collect() == [row]


def test_reload_overwrites_existing_data(spark, exports, location):
    (exports / "a.csv.gz").write_bytes(
        gzip.compress((HEADER + to_csv_text([make_staging_row()] * 2)).encode())
    )
    load(spark, exports, location)
    assert load(spark, exports, location).collect() == [make_staging_row()] * 2
    assert Release(spark, location).read(LOG_TABLE).collect() == [
        ("a.csv.gz", "loaded", 2, 0, 0)
    ]


@pytest.mark.parametrize("lines_per_run", [1, 3])
def test_split_reads_match_whole_file_reads(spark, exports, monkeypatch, lines_per_run):
    rng = random.Random(1)
    fragments = ["x", ",", '"', "\n", "\r\n", "\n1,2,3,4,5,6,7,8\n"]
    fuzzed_rows = [
        ["".join(rng.choices(fragments, k=rng.randrange(4))) for _ in range(8)]
        for _ in range(150)
    ]
    contents = [content for _, content in awkward.tables()["export_files"]]
    contents += [
        to_csv_text(fuzzed_rows),
        HEADER + '1,P,7" PLATE,1,d,1,c,x\n' + to_csv_text(fuzzed_rows),
    ]
    trailing_cr_csv = HEADER + to_csv_text([make_staging_row()] * 4)[:-1] + "\r"
    contents += [
        trailing_cr_csv,
        "\ufeff" + trailing_cr_csv,
        trailing_cr_csv + "\n",
        UNCLOSED_QUOTE_CSV,
    ]
    for index, content in enumerate(contents):
        (exports / f"{index}.csv").write_bytes(content.encode())
    (exports / "packed.csv.gz").write_bytes(gzip.compress(trailing_cr_csv.encode()))
    whole_file_rows = bag(ExportFolder(spark, exports).read())

    monkeypatch.setattr(csv_records, "LINES_PER_RUN", lines_per_run)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        assert (
            bag(ExportFolder(spark, exports, whole_file_bytes=0).read())
            == whole_file_rows
        )


def test_large_file_with_unclosed_quote_spans_multiple_partitions(
    spark, exports, monkeypatch
):
    (exports / "a.csv").write_bytes(UNCLOSED_QUOTE_CSV[:-1].encode() + b"\r")
    monkeypatch.setattr(csv_records, "LINES_PER_RUN", 3)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        records_df = (
            ExportFolder(spark, exports, whole_file_bytes=0)
            .read()
            .filter("not is_header")
        )
        rows = records_df.select(
            "description", "country", spark_partition_id()
        ).collect()
    assert bag(row[:2] for row in rows) == bag(
        [('"never closed', "x"), (None, "x\r"), *[(None, "x")] * 59]
    )
    assert len({row[2] for row in rows}) > 3


def test_hidden_files_are_logged_as_rejected(spark, exports, location):
    for name in ("_may.csv", ".april.csv", "june.csv"):
        (exports / name).write_text(HEADER + to_csv_text([make_staging_row()]))
    (exports / "_folder").mkdir()
    assert load(spark, exports, location).count() == 1
    release = Release(spark, location)
    expected_statuses = {
        "_may.csv": "rejected",
        ".april.csv": "rejected",
        "june.csv": "loaded",
    }
    assert bag(release.read(LOG_TABLE).select("file_name", "status")) == bag(
        expected_statuses.items()
    )
    assert [row.reason for row in release.read(REJECTED_TABLE).collect()] == [
        "hidden_file_name"
    ] * 2


def test_archived_files_load_and_are_reported_under_original_names(
    spark, exports, location
):
    names = ["May sales (2).v1.csv", "売" * 120 + ".csv", "_may.csv", "../a:b.xlsx", ""]
    content = HEADER + to_csv_text([make_staging_row(), ["short"]])
    unpack_archive(
        create_df(spark, [(name, content) for name in names], EXPORT_ARCHIVE), exports
    )
    assert load(spark, exports, location).count() == len(names)
    for table in (LOG_TABLE, REJECTED_TABLE):
        assert bag(Release(spark, location).read(table).select("file_name")) == bag(
            zip(names)
        )


def write_workbook(path: Path, rows_xml: str) -> None:
    parts = {
        "workbook.xml": '<sheets xmlns:r="urn:links"><sheet r:id="b"/><sheet name="Returns" r:id="a"/></sheets>',
        "_rels/workbook.xml.rels": """
            <Relationship Id="a" Target="no.xml"/><Relationship Id="b" Target="sheets/2.xml"/>""",
        "sharedStrings.xml": "<si><t>NA</t></si><si><r><t>RED </t></r><r><t>MUG_x000D_</t></r></si>",
        "styles.xml": """
            <numFmts>
                <numFmt numFmtId="164" formatCode="dd/mm/yyyy hh:mm"/>
                <numFmt numFmtId="165" formatCode="[Red]0.00&quot; pounds&quot;"/>
            </numFmts>
            <cellXfs>
                <xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/>
            </cellXfs>""",
        "sheets/2.xml": f"<sheetData>{rows_xml}</sheetData>",
    }
    with zipfile.ZipFile(path, "w") as archive:
        for name, body in parts.items():
            archive.writestr(f"xl/{name}", f'<part xmlns="urn:sheet">{body}</part>')


def test_workbooks_load_alongside_csv_files(spark, exports, location):
    header_xml = "".join(
        f'<c t="inlineStr"><is><t>{name}</t></is></c>' for name in STAGING_COLUMNS
    )
    write_workbook(
        exports / "sales.XLSX",
        f"""<row>{header_xml}</row>
        <row><c r="A2"><v>700100</v></c><c r="B2" t="str"><v>007</v></c><c r="C2" t="s"><v>1</v></c>
            <c r="D2"><v>-6</v></c><c r="E2" s="1"><v>45413.351388888892</v></c>
            <c r="F2" s="3"><v>2.5499999999999998</v></c><c r="G2"><v>41.0</v></c>
            <c r="H2" t="s"><v>0</v></c></row>
        <row><c r="A3" s="1"/></row>
        <row><c r="B4" t="e"><v>#DIV/0!</v></c><c r="E4" s="2"><v>45413</v></c></row>
        <row><c r="AA5"><v>1</v></c></row>""",
    )
    (exports / "broken.xlsx").write_text("not a workbook")
    (exports / "more.csv").write_text(HEADER + to_csv_text([make_staging_row()]))

    assert bag(load(spark, exports, location)) == bag(
        [
            (
                "700100",
                "007",
                "RED MUG\r",
                "-6",
                "2024-05-01 08:26:00",
                "2.55",
                "41",
                None,
            ),
            (None, None, None, None, "2024-05-01 00:00:00", None, None, None),
            make_staging_row(),
        ]
    )
    assert bag(Release(spark, location).read(LOG_TABLE)) == bag(
        [
            ("sales.XLSX", "loaded", 2, 1, 1),
            ("broken.xlsx", "rejected", 0, 0, 0),
            ("more.csv", "loaded", 1, 0, 0),
        ]
    )
    skipped_df = (
        Release(spark, location).read(REJECTED_TABLE).filter("reason = 'skipped_sheet'")
    )
    assert [(row.file_name, row.record) for row in skipped_df.collect()] == [
        ("sales.XLSX", "Returns")
    ]
