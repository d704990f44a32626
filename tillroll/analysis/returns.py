"""Analyses of staging rows excluded from the star schema: cancellations, write-offs and anonymous sales."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillroll.functions.money import round_money, percentage, total, units_amount
from tillroll.functions.parsing import parse_columns
from tillroll.functions.periods import month_index, month_label
from tillroll.functions.rules import (
    all_not_null,
    is_cancelled,
    is_non_cancelled,
    is_write_off,
)
from tillroll.operators.asof import asof_join

_PURCHASE_KEY = ("customer_id", "stock_code")


def _abs_quantity() -> Column:
    return F.abs(col("quantity").cast("long"))


def _is_sale() -> Column:
    return is_non_cancelled() & (col("quantity") > 0)


def get_cancellations(staging: DataFrame) -> DataFrame:
    """Return the cancellation rows from staging, unchanged."""
    return staging.filter(is_cancelled())


def match_cancellations(cancellations: DataFrame, staging: DataFrame) -> DataFrame:
    """As-of join each cancellation to the latest sale at or before it, by customer and product.

    Rows with a null in any required column are excluded.
    """
    columns = [*_PURCHASE_KEY, "invoice_date", "invoice_no", "quantity"]
    valid_cancellations, valid_staging = (
        parse_columns(df, "quantity", "invoice_date")
        .select(*columns)
        .filter(all_not_null(*columns))
        for df in (cancellations, staging)
    )
    sales = valid_staging.filter(_is_sale()).drop("quantity")
    return asof_join(
        valid_cancellations, sales, _PURCHASE_KEY, "invoice_date", into="sale"
    ).select(
        "invoice_no",
        *_PURCHASE_KEY,
        "quantity",
        col("invoice_date").alias("cancelled_at"),
        col("sale.invoice_no").alias("sale_invoice_no"),
        col("sale.invoice_date").alias("sold_at"),
    )


def net_revenue_by_month(staging: DataFrame) -> DataFrame:
    """Compute monthly revenue from identified and anonymous customers, net of cancellations."""
    measure_filters = {
        "identified_revenue": is_non_cancelled() & all_not_null("customer_id"),
        "anonymous_revenue": is_non_cancelled() & ~all_not_null("customer_id"),
        "cancelled_amount": is_cancelled(),
    }
    units_by_price = (
        parse_columns(staging, "quantity", "invoice_date")
        .filter(
            (is_cancelled() | _is_sale()) & all_not_null("invoice_date", "quantity")
        )
        .groupBy(month_index().alias("month"), "unit_price")
        .agg(
            *(
                total(_abs_quantity(), condition).alias(name)
                for name, condition in measure_filters.items()
            )
        )
    )
    net_revenue = (
        col("identified_revenue") + col("anonymous_revenue") - col("cancelled_amount")
    )
    return (
        parse_columns(units_by_price, "unit_price")
        .filter(col("unit_price") > 0)
        .groupBy("month")
        .agg(
            *(
                round_money(F.sum(units_amount(col(name)))).alias(name)
                for name in measure_filters
            )
        )
        .withColumns({"month": month_label(), "net_revenue": round_money(net_revenue)})
    )


def product_return_rates(staging: DataFrame) -> DataFrame:
    """Compute units sold, cancelled and written off, and the return percentage, per stock code."""
    return (
        parse_columns(staging, "quantity")
        .filter(all_not_null("invoice_no", "stock_code") & (col("quantity") != 0))
        .groupBy("stock_code")
        .agg(
            total(_abs_quantity(), _is_sale()).alias("units_sold"),
            total(_abs_quantity(), is_cancelled()).alias("units_cancelled"),
            total(_abs_quantity(), is_write_off()).alias("units_written_off"),
        )
        .withColumn(
            "return_percentage", percentage(col("units_cancelled"), col("units_sold"))
        )
    )
