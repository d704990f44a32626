"""Single-row summary metrics for the staging profile. Counts refer to rows, not invoices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, count_if, when

from tillroll.functions.money import ratio, total
from tillroll.functions.parsing import parse_columns
from tillroll.functions.rules import (
    all_not_null,
    has_known_country,
    is_cancelled,
    is_non_cancelled,
    is_unpaid,
    is_write_off,
)


def _is_priced_sale() -> Column:
    return (
        is_non_cancelled()
        & all_not_null("customer_id")
        & has_known_country()
        & (col("unit_price") > 0)
    )


def _is_unspecified_sale() -> Column:
    return is_non_cancelled() & ~has_known_country()


def cancelled_count(staging: DataFrame) -> DataFrame:
    """Count cancellation rows."""
    return staging.filter(is_cancelled()).agg(
        count("*").alias("number_of_cancelled_orders")
    )


def negative_quantity_count(staging: DataFrame) -> DataFrame:
    """Count non-cancelled rows with a negative quantity."""
    write_offs = parse_columns(staging, "quantity").filter(is_write_off())
    return write_offs.agg(count("*").alias("negative_quantity_stock_count"))


def non_positive_price_count(staging: DataFrame) -> DataFrame:
    """Count non-cancelled rows with a zero or negative unit price."""
    unpaid = parse_columns(staging, "unit_price").filter(is_unpaid())
    return unpaid.agg(count("*").alias("non_positive_unit_price_count"))


def unit_price_stats(staging: DataFrame) -> DataFrame:
    """Compute the mean, maximum and minimum unit price paid by known customers in known countries."""
    return (
        parse_columns(staging, "unit_price")
        .filter(_is_priced_sale())
        .agg(
            ratio(F.sum("unit_price"), count("*")).alias("average_unit_price"),
            F.max("unit_price").alias("maximum_unit_price"),
            F.min("unit_price").alias("minimum_unit_price"),
        )
    )


def unspecified_country_customers(staging: DataFrame) -> DataFrame:
    """Count distinct customers on sales with no known country, which a geographic analysis would miss."""
    customer_count = count_distinct("customer_id").alias(
        "unique_customers_unspecified_country"
    )
    return staging.filter(_is_unspecified_sale()).agg(customer_count)


def _aggregate_per_customer(df: DataFrame, *measures: Column) -> DataFrame:
    """Pre-aggregate by customer so that distinct customer counts become plain counts."""
    has_purchase = bool_or(is_non_cancelled()).alias("bought")
    return df.groupBy("customer_id").agg(
        count("*").alias("rows"), has_purchase, *measures
    )


def _count_customers(condition: Column) -> Column:
    return count_if(all_not_null("customer_id") & condition)


def _customer_id_metrics() -> list[Column]:
    return [
        total(col("rows"), ~all_not_null("customer_id")).alias(
            "number_of_missing_customer_id"
        ),
        total(col("rows"), all_not_null("customer_id")).alias(
            "number_of_filled_customer_id"
        ),
        count("customer_id").alias("number_of_unique_customers"),
        _count_customers(col("bought")).alias(
            "number_of_unique_customers_successful_sales"
        ),
    ]


def row_count_summary(staging: DataFrame) -> DataFrame:
    """Count rows with and without a customer ID, and distinct customers including and excluding cancellations."""
    total_rows = total(col("rows")).alias("total_number_of_rows")
    return _aggregate_per_customer(staging).agg(total_rows, *_customer_id_metrics())


def headline_figures(staging: DataFrame) -> DataFrame:
    """Compute all of this module's summary metrics in a single scan."""
    parsed = parse_columns(staging, "quantity", "unit_price")
    customer_metrics = _aggregate_per_customer(
        parsed.withColumn("price", when(_is_priced_sale(), col("unit_price"))),
        count_if(is_cancelled()).alias("cancelled"),
        count_if(is_write_off()).alias("written_off"),
        count_if(is_unpaid()).alias("unpaid"),
        bool_or(_is_unspecified_sale()).alias("unspecified"),
        count("price").alias("prices"),
        F.sum("price").alias("price_sum"),
        F.max("price").alias("highest"),
        F.min("price").alias("lowest"),
    )
    return customer_metrics.agg(
        total(col("rows")).alias("total_number_of_rows"),
        total(col("cancelled")).alias("number_of_cancelled_orders"),
        *_customer_id_metrics(),
        _count_customers(~col("bought")).alias(
            "number_of_unique_customers_not_successful_sales"
        ),
        total(col("written_off")).alias("negative_quantity_stock_count"),
        total(col("unpaid")).alias("non_positive_unit_price_count"),
        _count_customers(col("unspecified")).alias(
            "unique_customers_unspecified_country"
        ),
        ratio(F.sum("price_sum"), F.sum("prices")).alias("average_unit_price"),
        F.max("highest").alias("maximum_unit_price"),
        F.min("lowest").alias("minimum_unit_price"),
    )
