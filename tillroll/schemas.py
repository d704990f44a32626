"""Schemas and constraints for the staging table, the feed and the star schema."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STAGING_TABLE = "raw_transactions"

# Export columns, in file order.
STAGING_COLUMNS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
)

# Maximum length, in characters, of each star schema key.
KEY_LENGTHS = {"invoice_no": 20, "stock_code": 20, "customer_id": 10}

READ_PRICE = DecimalType(18, 6)
STORED_PRICE = DecimalType(10, 2)
MONEY = DecimalType(38, 2)

STAGING = StructType([StructField(name, StringType()) for name in STAGING_COLUMNS])

FEED = StructType(
    [
        StructField("record_id", LongType(), nullable=False),
        StructField("sent_at", TimestampNTZType(), nullable=False),
        *STAGING.fields,
    ]
)

EXPORT_ARCHIVE = (
    StructType()
    .add("file_name", StringType(), nullable=False)
    .add("content", StringType(), nullable=False)
)


@dataclass(frozen=True)
class TableSpec:
    """A table definition. The first column is the primary key; `parents` maps foreign keys to tables."""

    schema: StructType
    parents: dict[str, str] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return self.schema.names[0]

    @property
    def required(self) -> list[str]:
        return [column.name for column in self.schema if not column.nullable]


# In dependency order: parent tables come before the tables that reference them.
STAR_TABLES = {
    "products": TableSpec(
        StructType()
        .add("stock_code", StringType(), nullable=False)
        .add("description", StringType())
    ),
    "customers": TableSpec(
        StructType()
        .add("customer_id", StringType(), nullable=False)
        .add("country", StringType(), nullable=False)
    ),
    "invoices": TableSpec(
        StructType()
        .add("invoice_no", StringType(), nullable=False)
        .add("invoice_date", TimestampNTZType(), nullable=False)
        .add("customer_id", StringType(), nullable=False),
        parents={"customer_id": "customers"},
    ),
    "invoice_lines": TableSpec(
        StructType()
        .add("line_id", LongType(), nullable=False)
        .add("invoice_no", StringType(), nullable=False)
        .add("stock_code", StringType(), nullable=False)
        .add("quantity", IntegerType(), nullable=False)
        .add("unit_price", STORED_PRICE, nullable=False),
        parents={"invoice_no": "invoices", "stock_code": "products"},
    ),
}


class Star:
    """The four tables of the star schema.

    Tables are opened lazily. Opening a table lists its files, which is slow for large tables,
    and most analyses need only two or three of them.
    """

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open_table = cache(open_table)

    @classmethod
    def of(cls, **tables: DataFrame) -> Star:
        """Build a Star from existing DataFrames. Unused tables may be omitted."""
        return cls(tables.__getitem__)

    def table(self, name: str) -> DataFrame:
        return self._open_table(name)

    def tables(self) -> dict[str, DataFrame]:
        """Return all four tables keyed by name, parents first."""
        return {name: self.table(name) for name in STAR_TABLES}

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def invoices(self) -> DataFrame:
        return self.table("invoices")

    @property
    def invoice_lines(self) -> DataFrame:
        return self.table("invoice_lines")


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def require_schema(table_name: str, df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns from `df`, or raise if any is missing or has the wrong type."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{column.name} should be {expected_type} but is {actual_types.get(column.name, 'missing')}"
        for column in schema
        if actual_types.get(column.name)
        != (expected_type := column.dataType.simpleString())
    ]
    if mismatches:
        raise SchemaMismatch(f"{table_name}: {'; '.join(mismatches)}")
    return df.select(*schema.names)
