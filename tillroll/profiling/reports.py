"""Report tables for the staging profile."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    count,
    count_if,
    desc,
    rpad,
)

from tillroll.functions.money import (
    line_amount,
    round_money,
    ratio,
    total,
    units_amount,
)
from tillroll.functions.parsing import parse_columns
from tillroll.functions.periods import month_index, month_name, year_label
from tillroll.functions.rules import (
    first_matching_label,
    all_not_null,
    has_known_country,
    is_cancelled,
    is_non_cancelled,
)
from tillroll.operators.constraints import find_duplicate_keys

LIVE_VIEW = "non_cancelled_orders"

# Pad month names to the length of the longest (September) so that they align in reports.
MONTH_NAME_WIDTH = 9


def register_live_view(staging: DataFrame) -> DataFrame:
    """Register the non-cancelled staging rows that have an invoice number as a SQL view, and return them."""
    non_cancelled = staging.filter(is_non_cancelled())
    non_cancelled.createOrReplaceTempView(LIVE_VIEW)
    return non_cancelled


def top_stock_codes(staging: DataFrame, limit: int = 10) -> DataFrame:
    """Return the stock codes with the most non-cancelled rows."""
    sales_count = count("*").alias("number_of_successful_sales")
    return (
        staging.filter(is_non_cancelled())
        .groupBy("stock_code")
        .agg(sales_count)
        .orderBy(desc("number_of_successful_sales"), asc_nulls_last("stock_code"))
        .limit(limit)
    )


def customers_without_sale(staging: DataFrame) -> DataFrame:
    """Find customers who have no non-cancelled rows and are therefore excluded from the star schema."""
    return (
        staging.filter(all_not_null("customer_id"))
        .groupBy("customer_id")
        .agg(
            count("*").alias("row_count"),
            count_if(is_cancelled()).alias("cancelled_rows"),
            bool_or(is_non_cancelled()).alias("bought"),
        )
        .filter(~col("bought"))
        .drop("bought")
    )


def _aggregate_customer_sales(df: DataFrame, group_key: Column) -> DataFrame:
    """Aggregate volume, revenue and prices of sales to known customers by `group_key`. Quantity must be parsed."""
    sales_by_price = (
        df.filter(
            is_non_cancelled() & all_not_null("customer_id") & (col("quantity") > 0)
        )
        .groupBy(group_key.alias("group"), "unit_price")
        .agg(count("*").alias("rows"), F.sum("quantity").alias("units"))
    )
    return (
        parse_columns(sales_by_price, "unit_price")
        .filter(col("unit_price") > 0)
        .groupBy("group")
        .agg(
            F.sum("rows").alias("number_of_orders"),
            F.sum("units").alias("quantity"),
            round_money(F.sum(units_amount(col("units")))).alias("total_revenue"),
            ratio(F.sum(units_amount(col("rows"))), F.sum("rows")).alias(
                "average_unit_price"
            ),
            F.max("unit_price").alias("maximum_unit_price"),
            F.min("unit_price").alias("minimum_unit_price"),
        )
    )


def country_breakdown(
    staging: DataFrame, known_countries_only: bool = False
) -> DataFrame:
    """Aggregate sales to known customers by country, highest revenue first. number_of_orders counts rows."""
    filtered = staging.filter(has_known_country()) if known_countries_only else staging
    return (
        _aggregate_customer_sales(parse_columns(filtered, "quantity"), col("country"))
        .withColumn("country", col("group"))
        .drop("group")
        .orderBy(desc("total_revenue"), asc_nulls_last("country"))
    )


def monthly_profile(staging: DataFrame) -> DataFrame:
    """Aggregate sales to known customers in known countries by month, in chronological order."""
    parsed = parse_columns(staging, "quantity", "invoice_date").filter(
        has_known_country() & all_not_null("invoice_date")
    )
    return (
        _aggregate_customer_sales(parsed, month_index())
        .orderBy("group")
        .select(
            year_label("group").alias("year"),
            rpad(month_name("group"), MONTH_NAME_WIDTH, " ").alias("month"),
            col("total_revenue").alias("monthly_revenue"),
            "average_unit_price",
            "quantity",
        )
    )


def duplicate_line_keys(staging: DataFrame) -> DataFrame:
    """Find duplicate (invoice_no, stock_code) pairs, which are why the fact table needs a surrogate key."""
    return find_duplicate_keys(
        staging.filter(is_non_cancelled()), ["invoice_no", "stock_code"]
    )


def exclusion_waterfall(staging: DataFrame) -> DataFrame:
    """Aggregate row counts and amounts by the first cleaning rule that excludes each row."""
    reason = first_matching_label(
        {
            "no_invoice": ~all_not_null("invoice_no"),
            "cancelled": is_cancelled(),
            "no_customer": ~all_not_null("customer_id"),
            "no_stock_code": ~all_not_null("stock_code"),
            "no_number": ~all_not_null("quantity", "unit_price"),
            "non_positive_quantity": col("quantity") <= 0,
            "non_positive_price": col("unit_price") <= 0,
        },
        default="kept",
    )
    return (
        parse_columns(staging, "quantity", "unit_price")
        .groupBy(reason.alias("reason"))
        .agg(
            count("*").alias("row_count"),
            round_money(total(line_amount())).alias("amount"),
        )
    )
