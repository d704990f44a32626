"""Aggregations, joins and filters shared by most analyses.

Where possible, invoice lines are pre-aggregated before a join. The join keys are then unique, so
large invoices and best-selling products cannot cause skew. Other joins use `lookup`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillroll.functions.money import line_amount, round_money
from tillroll.functions.rules import ADMINISTRATIVE_NAMES, is_administrative
from tillroll.operators.lookup import lookup
from tillroll.schemas import Star


def compute_invoice_totals(star: Star, how: str = "inner") -> DataFrame:
    """Add revenue, units and line_count to each invoice. Use how="left" to keep invoices without lines."""
    totals = star.invoice_lines.groupBy("invoice_no").agg(
        F.sum(line_amount()).alias("revenue"),
        F.sum("quantity").alias("units"),
        count("*").alias("line_count"),
    )
    return star.invoices.join(totals, "invoice_no", how)


def join_invoices(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Join invoice lines to `invoices` on invoice_no, dropping unmatched lines."""
    return lookup(lines, invoices, ["invoice_no"])


def compute_product_totals(lines: DataFrame, *group_columns: str) -> DataFrame:
    """Sum units and revenue by stock code and any additional grouping columns."""
    return lines.groupBy(*group_columns, "stock_code").agg(
        F.sum("quantity").alias("total_units_sold"),
        round_money(F.sum(line_amount())).alias("total_revenue"),
    )


def real_products(
    products: DataFrame, charge_names: Sequence[str] = ADMINISTRATIVE_NAMES
) -> DataFrame:
    """Filter out postage and other administrative charges from `products`."""
    return products.filter(~is_administrative(charge_names))


def filter_merchandise_rows(df: DataFrame, products: DataFrame) -> DataFrame:
    """Keep rows whose stock code matches a non-administrative product."""
    return lookup(
        df, real_products(products).select("stock_code"), ["stock_code"], "left_semi"
    )


def get_latest_period(invoices: DataFrame, period: Column) -> Column:
    """Return the latest day or month with an invoice, with or without lines, as a scalar subquery."""
    return invoices.agg(F.max(period)).scalar()
