"""A small edge-case dataset with many ties, nulls, duplicates, orphan records and extreme values.

All data, including the corrupted text, is synthetic.
"""

import csv
import io
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillroll.schemas import EXPORT_ARCHIVE, FEED, STAGING, STAGING_COLUMNS, STAR_TABLES

SCHEMAS = {
    "raw_transactions": STAGING,
    "transaction_feed": FEED,
    "export_files": EXPORT_ARCHIVE,
    **{f"stored_{name}": spec.schema for name, spec in STAR_TABLES.items()},
}

STOCK_CODES = [
    "1",
    "10",
    "9",
    "A",
    "a",
    "A ",
    "é",
    "🎁",
    "～",
    "",
    "POSTAGE",
    "M",
    "77",
    "78",
]
CUSTOMERS = ["9", "10", " 9", "9.0", "", "🎁", "～", *map(str, range(100, 130))]
COUNTRIES = ["Norland", "norland", "Ébrune", "Unspecified", "unspecified", ""]
DESCRIPTIONS = [
    "RED MUG",
    "red  mug ",
    "RED MUGS",
    "RÉD MÜG",
    "réd müg",
    "RED 🎁🎁G",
    "Manual",
    " ",
    "",
]
INT32_BOUNDARY_VALUES = ["2147483647", "-2147483648", "2147483648"]
EDGE_CASE_PRICES = ["0", "-1", "0.39", "0.4", "10", "10.01", "99999999.99"]

EDGE_CASE_VALUES = {
    "invoice_no": [
        None,
        "",
        "c7",
        " C7",
        "A007",
        "C",
        "9" * 18,
        "9" * 19,
        "X" * 20,
        "X" * 21,
        "7\n",
    ],
    "stock_code": [None, "🎁" * 20, "🎁" * 21, "LONE"],
    "description": [
        None,
        None,
        None,
        'SAY "HI", TWICE\r\nPLEASE',
        "BACK\\SLASH",
        "NA",
        "x" * 3000,
    ],
    "quantity": [
        None,
        "0",
        "-3",
        " 4 ",
        "+6",
        "\t4",
        "2.5",
        "1,200",
        "٣",
        *INT32_BOUNDARY_VALUES,
        "",
    ],
    "invoice_date": [
        None,
        "2023-02-29 10:00:00",
        "2023-03-12 02:30:00",
        " 2023-03-12 02:59:59 ",
        "2023-03-12",
        "2023-03-12T10:00:00",
        "2023-03-12 24:00:00",
        "2022-11-06 01:30:00",
        "2021-12-31 23:59:59",
    ],
    "unit_price": [
        None,
        "0",
        "-1.5",
        "0.001",
        "0.0000004",
        "2.345",
        "2.3449996",
        " 3. ",
        ".5",
        "1e2",
        "25E-3",
        "3,75",
        "NaN",
        "1.5\n",
        "99999999.994",
        "99999999.995",
        "999999999999.999999",
        "1000000000000",
    ],
    "customer_id": [None, None, None, "1" * 10, "1" * 11],
    "country": [None, " Norland"],
}


def _random_staging_row(rng: random.Random, timestamp: datetime) -> tuple:
    invoice_index = rng.randrange(150)
    row = {
        "invoice_no": f"{rng.choice(['', '', '', '', 'C'])}{invoice_index * 3 // 2}",
        "stock_code": rng.choice(
            STOCK_CODES[:6] if rng.random() < 0.7 else STOCK_CODES
        ),
        "description": rng.choice(DESCRIPTIONS),
        "quantity": str(rng.randint(1, 3)),
        "invoice_date": str(timestamp),
        "unit_price": rng.choice(["1", "2.5", "2.50", "0.85"]),
        "customer_id": (
            CUSTOMERS[invoice_index % 9]
            if rng.random() < 0.98
            else rng.choice(CUSTOMERS)
        ),
        "country": rng.choice(COUNTRIES),
    }
    return tuple(
        rng.choice(EDGE_CASE_VALUES[name]) if rng.random() < 0.12 else row[name]
        for name in STAGING_COLUMNS
    )


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a timestamp on or just after a half-hour boundary, so gaps of exactly 30 minutes and 24 hours occur."""
    start = rng.choice([datetime(2022, 12, 30), datetime(2023, 3, 11)])
    return start + timedelta(
        minutes=30 * rng.randrange(150), seconds=rng.choice([0, 0, 0, 1])
    )


def _generate_star_rows(rng: random.Random) -> dict[str, list[tuple]]:
    months = [
        (2021, 11),
        (2021, 12),
        (2022, 2),
        (2022, 3),
        (2022, 11),
        (2022, 12),
        (2023, 1),
        (2023, 3),
    ]
    invoices = [
        (
            str(invoice_no),
            datetime(*rng.choice(months), rng.choice([1, 12, 28]), 2, 30),
            rng.choice(CUSTOMERS),
        )
        for invoice_no in range(170)
    ]
    invoices += [
        ("free", datetime(2022, 6, 30), "9"),
        ("no lines", datetime(2023, 4, 12), "late"),
    ]
    invoices += [("last", datetime(2023, 4, 12, 0, 0, 0, 1), "10")]

    def generate_invoice_line() -> tuple:
        quantity = (
            rng.choice([0, -2, 2**31 - 1]) if rng.random() < 0.03 else rng.randint(1, 3)
        )
        use_edge_case_price = rng.random() < 0.1
        price = rng.choice(EDGE_CASE_PRICES if use_edge_case_price else ["1", "2", "3"])
        return (
            str(rng.randrange(10, 180)),
            rng.choice([*STOCK_CODES, "unknown"]),
            quantity,
            Decimal(price),
        )

    lines = [generate_invoice_line() for _ in range(1500)] + [
        ("free", "1", 5, Decimal(0)),
        ("last", "9", 1, Decimal("0.01")),
    ]
    descriptions = {"M": "Manual", "9": None, "A": "manual"}
    stored_customer_ids = [*CUSTOMERS[:2], *CUSTOMERS[4:], "idle"]
    return {
        "stored_products": [
            (code, descriptions.get(code, "RED MUG"))
            for code in [*STOCK_CODES, "unsold"]
        ],
        "stored_customers": [
            (customer_id, rng.choice(COUNTRIES)) for customer_id in stored_customer_ids
        ],
        "stored_invoices": invoices,
        "stored_invoice_lines": [
            (2 * index - 9, *values) for index, values in enumerate(lines)
        ],
    }


def to_csv_text(
    rows: list, line_terminator: str = "\n", quoting: int = csv.QUOTE_MINIMAL
) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator, quoting=quoting).writerows(rows)
    return buffer.getvalue()


def _build_export_files(staging: list[tuple]) -> list[tuple]:
    header = ["No", "Code", "Name\nas typed", "Qty", "Date", 'Price, "net"', "", "#"]
    short_row = staging[0][:7]
    long_row = (*staging[0], "extra")
    return [
        (
            "plain.csv",
            to_csv_text(
                [header, *staging[:200], short_row, [], long_row, [" "], [""], [""] * 8]
            ),
        ),
        ("again.csv", to_csv_text([header, *staging[:200]])),
        ("a*.csv", to_csv_text([header, *staging[:200]])),
        (
            "_hidden?.csv",
            "\ufeff"
            + to_csv_text([header, *staging[200:400]], "\r\n", csv.QUOTE_ALL)[:-2],
        ),
        (
            ".. a+b%20[é]/c.csv",
            "\n" + to_csv_text([header], "\r\n") + to_csv_text(staging[400:500]),
        ),
        ("header only.csv", to_csv_text([header])),
        ("saved as text.xlsx", to_csv_text([header, *staging[500:503]])),
        ("unpacked.gz.gz", to_csv_text([header, *staging[503:506]])),
        ("seven.csv", to_csv_text([header[:7], *staging[:5], short_row])),
        ("nine.csv", to_csv_text([[*header, "Channel"], *staging[:5], long_row])),
        ("empty.csv", ""),
        ("blank.csv", "\ufeff\r\n\n"),
    ]


def tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    staging = [_random_staging_row(rng, _random_timestamp(rng)) for _ in range(1200)]
    staging += rng.sample(staging, 60)
    staging += [
        ("C5", "1", None, "-1", None, "1", "canceller", None),
        ("U1", "1", None, "1", "soon", "1", "8", None),
    ]
    delays = [timedelta(hours=hours) for hours in (0, 0, 1, 24, -24, 25, -25, 2000)]
    feed = []
    for record_id in rng.sample(range(-50, 5000), 900):
        event_time = _random_timestamp(rng)
        feed.append(
            (
                record_id,
                event_time + rng.choice(delays),
                *_random_staging_row(rng, event_time),
            )
        )
    feed += [
        (9001 + n, datetime(2023, 1, 1), *row) for n, row in enumerate(staging[-2:])
    ]
    feed += rng.choices(feed, k=150)
    rng.shuffle(feed)
    exports = _build_export_files(staging)
    return {
        "raw_transactions": staging,
        "transaction_feed": feed,
        "export_files": exports,
        **_generate_star_rows(rng),
    }


def write_tables(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every table to `output_dir` as Parquet. Tables missing from `rows_by_table` are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        records = [dict(zip(schema.names, row)) for row in rows_by_table.get(name, [])]
        table = pa.Table.from_pylist(records, to_arrow_schema(schema.toNullable()))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
