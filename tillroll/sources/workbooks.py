"""Reader that loads the first sheet of .xlsx workbooks as strings, one workbook per task.

A sheet has at most 1,048,576 rows, which bounds task memory. The output has the same columns as
the CSV readers; a corrupt workbook is treated like a file without a header. Each additional sheet
produces one row with its name in skipped_sheet.
"""

import io
import re
import sys
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, to_json

from tillroll.sources.csv_records import file_name

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# IDs of the built-in date and time number formats (ECMA-376, part 1, 18.8.30).
_DATE_FORMATS = {*range(14, 23), *range(45, 48)}
_CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    LookupError,
    ValueError,
)


class _Workbook:
    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        self._strings = [
            _text(entry) for entry in self._find("sharedStrings.xml", "{*}si")
        ]
        custom_date_formats = {
            int(entry.get("numFmtId"))
            for entry in self._find("styles.xml", "{*}numFmts/{*}numFmt")
            if re.search(
                "[ydhs]",
                re.sub(r'"[^"]*"|\[[^]]*]|\\.', "", entry.get("formatCode")),
                re.I,
            )
        }
        styles = self._find("styles.xml", "{*}cellXfs/{*}xf")
        self._date_styles = {
            str(index)
            for index, style in enumerate(styles)
            if int(style.get("numFmtId", 0)) in _DATE_FORMATS | custom_date_formats
        }
        properties = self._find("workbook.xml", "{*}workbookPr")
        uses_1904_epoch = any(
            entry.get("date1904") in ("1", "true") for entry in properties
        )
        self._day_zero = (
            datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
        )

    def rows(self) -> Iterator[list[str]]:
        """Yield the non-blank rows of the first sheet, without trailing empty cells."""
        for _, element in ElementTree.iterparse(
            self._archive.open(self._first_sheet())
        ):
            if element.tag.endswith("}row"):
                cells, column = {}, -1
                for cell in element.iterfind("{*}c"):
                    column = (
                        _column_index(cell.get("r")) if cell.get("r") else column + 1
                    )
                    if text := self._cell_text(cell):
                        cells[column] = text
                element.clear()
                if cells:
                    yield [cells.get(index, "") for index in range(max(cells) + 1)]

    def further_sheets(self) -> list[str]:
        return [
            sheet.get("name", "")
            for sheet in self._find("workbook.xml", "{*}sheets/{*}sheet")[1:]
        ]

    def _find(self, part: str, xpath: str) -> list[ElementTree.Element]:
        exists = f"xl/{part}" in self._archive.namelist()
        return (
            ElementTree.fromstring(self._archive.read(f"xl/{part}")).findall(xpath)
            if exists
            else []
        )

    def _first_sheet(self) -> str:
        sheet = self._find("workbook.xml", "{*}sheets/{*}sheet")[0]
        targets = {
            rel.get("Id"): rel.get("Target")
            for rel in self._find("_rels/workbook.xml.rels", "*")
        }
        (target,) = (
            targets[value] for name, value in sheet.items() if name.endswith("}id")
        )
        return target[1:] if target.startswith("/") else f"xl/{target}"

    def _cell_text(self, cell: ElementTree.Element) -> str:
        cell_type = cell.get("t", "n")
        value = cell.findtext("{*}v", "")
        if cell_type == "inlineStr":
            return "".join(map(_text, cell.iterfind("{*}is")))
        if cell_type == "e" or not value:
            return ""
        if cell_type == "s":
            return self._strings[int(value)]
        if cell_type == "b":
            return str(value == "1")
        if cell_type == "d":
            return str(
                datetime.fromisoformat(value).replace(microsecond=0, tzinfo=None)
            )
        return (
            self._number_text(float(value), cell.get("s", "0"))
            if cell_type == "n"
            else value
        )

    def _number_text(self, number: float, style: str) -> str:
        if (
            style in self._date_styles
            and 0 <= number < (datetime.max - self._day_zero).days
        ):
            return str(self._day_zero + timedelta(seconds=round(number * 86_400)))
        return str(int(number) if number.is_integer() else number)


def _text(rich_text: ElementTree.Element) -> str:
    runs = (*rich_text.iterfind("{*}t"), *rich_text.iterfind("{*}r/{*}t"))
    escaped = "".join(run.text or "" for run in runs)
    return re.sub(
        "_x(00[0-9A-Fa-f]{2})_", lambda match: chr(int(match[1], 16)), escaped
    )


def _column_index(cell_ref: str) -> int:
    letters = reversed(cell_ref.rstrip("0123456789"))
    return (
        sum(
            (ord(letter) - ord("A") + 1) * 26**power
            for power, letter in enumerate(letters)
        )
        - 1
    )


def _read_sheets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, content in zip(batch["file_name"], batch["content"]):
            try:
                workbook = _Workbook(content.as_py())
                rows, skipped_names = list(workbook.rows()), workbook.further_sheets()
            except _CORRUPT_WORKBOOK_ERRORS:
                rows, skipped_names = [], []
            header_width = len(rows[0]) if rows else None
            fields = [row + [""] * (header_width - len(row)) for row in rows] or [None]
            skipped_sheet = [None] * len(fields) + skipped_names
            fields += [None] * len(skipped_names)
            columns = {
                "file_name": pa.repeat(name, len(fields)),
                "is_header": [True] + [False] * (len(fields) - 1),
                "header_fields": pa.repeat(
                    pa.scalar(header_width, pa.int32()), len(fields)
                ),
                "fields": pa.array(fields, pa.list_(pa.string())),
                "skipped_sheet": pa.array(skipped_sheet, pa.string()),
            }
            yield from pa.table(columns).to_batches(max_chunksize=10_000)


def parse_workbooks(files_df: DataFrame) -> DataFrame:
    """Parse workbooks loaded by Spark's binaryFile source into rows.

    Integers are formatted without a decimal point, and dates as yyyy-MM-dd HH:mm:ss.
    """
    parsed_df = files_df.select(file_name().alias("file_name"), "content").mapInArrow(
        _read_sheets,
        "file_name string, is_header boolean, header_fields int, fields array<string>, skipped_sheet string",
    )
    return parsed_df.withColumn("record", coalesce("skipped_sheet", to_json("fields")))
