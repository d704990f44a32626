"""Helpers for building small test inputs and comparing results."""

import csv
import io
from collections import Counter
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.awkward import SCHEMAS
from tillroll.crosscheck import load_statement
from tillroll.schemas import STAGING, STAGING_COLUMNS, STAR_TABLES, Star
from tillroll.sources.exports import MISSING_VALUE_TOKENS

DEFAULT_STAGING_ROW = {
    "invoice_no": "100",
    "stock_code": "MUG",
    "description": "RED MUG",
    "quantity": "1",
    "invoice_date": "2024-05-01 10:00:00",
    "unit_price": "2.50",
    "customer_id": "7",
    "country": "Norland",
}


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_staging_row(**overrides: str | None) -> tuple:
    """Return the default staging row with the given column overrides."""
    return tuple({**DEFAULT_STAGING_ROW, **overrides}[name] for name in STAGING_COLUMNS)


def create_staging_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    return create_df(spark, rows, STAGING)


def create_star(spark: SparkSession, **rows: Iterable[tuple]) -> Star:
    """Create a star schema from rows keyed by table name. Omitted tables are empty."""
    return Star(
        lambda name: create_df(spark, rows.get(name, []), STAR_TABLES[name].schema)
    )


def bag(rows: DataFrame | Iterable) -> Counter:
    """Return the rows as a multiset for order-independent comparison."""
    local_rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in local_rows
    )


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def get_reference_rows(data_dir: str, statement_name: str) -> list[tuple]:
    return run_sql(data_dir, load_statement(statement_name))[1]


def assert_matches_sql(
    result_df: DataFrame, data_dir: str, statement_name: str
) -> None:
    """Assert that the columns and rows match the reference SQL. Only doubles are compared with a tolerance."""
    columns, expected = run_sql(data_dir, load_statement(statement_name))
    assert result_df.columns == columns
    double_mask = [dtype == "double" for _, dtype in result_df.dtypes]
    if not any(double_mask):
        assert bag(result_df) == bag(expected)
        return

    def get_sort_key(row: tuple) -> str:
        return repr(
            [value for value, is_double in zip(row, double_mask) if not is_double]
        )

    def with_tolerance(row: tuple) -> tuple:
        return tuple(
            pytest.approx(value, 1e-7, 1e-9) if is_double else value
            for value, is_double in zip(row, double_mask)
        )

    actual = sorted(map(tuple, result_df.collect()), key=get_sort_key)
    assert actual == [with_tolerance(row) for row in sorted(expected, key=get_sort_key)]


def load_with_csv_reader(
    files: Iterable[tuple[str, str]],
) -> tuple[list[tuple], list[tuple]]:
    """Parse (file_name, content) pairs with Python's CSV reader and return the staging rows and load log."""
    null_tokens = ("", *MISSING_VALUE_TOKENS)
    staging_rows, load_log = [], []
    for file_name, content in files:
        rows = [
            row
            for row in csv.reader(
                io.StringIO(content.removeprefix("\ufeff"), newline="")
            )
            if row
        ]
        if not rows or len(rows[0]) != 8:
            load_log.append((file_name, "rejected", 0, 0))
            continue
        valid_rows = [row for row in rows[1:] if len(row) == 8]
        load_log.append(
            (file_name, "loaded", len(valid_rows), len(rows) - 1 - len(valid_rows))
        )
        staging_rows += [
            tuple(None if field in null_tokens else field for field in row)
            for row in valid_rows
        ]
    return staging_rows, load_log
