"""Product revenue rankings, performance metrics and ABC classification."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, row_number

from tillroll.analysis.sales import compute_product_totals, real_products, join_invoices
from tillroll.functions.money import round_money
from tillroll.functions.rules import first_matching_label, has_known_country
from tillroll.operators.frames import size_tasks_for
from tillroll.operators.lookup import lookup
from tillroll.operators.ranking import POSITION, SLICE, range_partition, with_row_number
from tillroll.operators.sliced_window import key_total, over_slices, running_sum
from tillroll.schemas import Star
from tillroll.sources.scratch import materialize

# A product gets the first class whose threshold exceeds the revenue percentage of all higher-ranked products.
ABC_THRESHOLDS = {"A": 80, "B": 95}
ABC_DEFAULT_CLASS = "C"


def _revenue_sort_order() -> list[Column]:
    return [desc("total_revenue"), asc("stock_code")]


def top_products_by_revenue(star: Star, top_n: int = 10) -> DataFrame:
    """Return the top products by revenue. Charges such as postage count as products."""
    product_sales = star.products.join(
        compute_product_totals(star.invoice_lines), "stock_code"
    )
    return product_sales.orderBy(*_revenue_sort_order()).limit(top_n)


def top_products_per_country(star: Star, top_n: int = 10) -> DataFrame:
    """Return the top merchandise products by revenue for each known country."""
    invoice_customers = star.invoices.select("invoice_no", "customer_id")
    invoice_countries = lookup(
        invoice_customers, star.customers.filter(has_known_country()), ["customer_id"]
    )
    lines = join_invoices(
        star.invoice_lines, materialize(invoice_countries.drop("customer_id"))
    )
    # Spark keeps only each task's top rows per country before it shuffles for this window.
    rank = row_number().over(
        Window.partitionBy("country").orderBy(*_revenue_sort_order())
    )
    return (
        compute_product_totals(lines, "country")
        .join(real_products(star.products), "stock_code")
        .withColumn("revenue_rank", rank)
        .filter(col("revenue_rank") <= top_n)
        .select(
            "country",
            "revenue_rank",
            "stock_code",
            "description",
            "total_units_sold",
            "total_revenue",
        )
    )


def product_performance(star: Star) -> DataFrame:
    """Compute sales, invoice and customer counts, and revenue rank for each merchandise product.

    Aggregating by invoice, then customer, then product turns both distinct counts into plain
    counts, and reduces skew by distributing a best seller across its invoices and customers.
    """
    sum_exprs = [
        F.sum(name).alias(name) for name in ("total_units_sold", "total_revenue")
    ]
    lines = join_invoices(
        star.invoice_lines, star.invoices.select("invoice_no", "customer_id")
    )
    product_totals = (
        compute_product_totals(lines, "invoice_no", "customer_id")
        .groupBy("stock_code", "customer_id")
        .agg(*sum_exprs, count("*").alias("invoice_count"))
        .groupBy("stock_code")
        .agg(
            *sum_exprs,
            F.sum("invoice_count").alias("invoice_count"),
            count("*").alias("customer_count")
        )
    )
    product_sales = real_products(star.products).join(product_totals, "stock_code")
    with size_tasks_for(star.invoice_lines):
        return with_row_number(product_sales, "revenue_rank", _revenue_sort_order())


def assign_abc_classes(star: Star) -> DataFrame:
    """Assign ABC classes to merchandise products by cumulative revenue share."""
    revenue = col("total_revenue")
    products_with_revenue = (
        compute_product_totals(star.invoice_lines)
        .join(real_products(star.products), "stock_code")
        .filter(revenue > 0)
        .select("stock_code", revenue)
    )
    running_totals = over_slices(
        range_partition(products_with_revenue, _revenue_sort_order()),
        [],
        col(SLICE),
        [POSITION],
        cumulative=running_sum(revenue),
        overall=key_total(revenue),
    )
    preceding_revenue = col("cumulative") - revenue
    conditions = {
        name: preceding_revenue * 100 < col("overall") * limit
        for name, limit in ABC_THRESHOLDS.items()
    }
    return running_totals.select(
        "stock_code",
        revenue,
        round_money(col("cumulative")).alias("cumulative_revenue"),
        first_matching_label(conditions, ABC_DEFAULT_CLASS).alias("abc_class"),
    )
