"""Price outlier detection and price elasticity of demand, based on invoice lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log, regr_intercept, regr_slope, when

from tillroll.operators.lookup import lookup
from tillroll.operators.sliced_window import key_total, over_slices, running_sum
from tillroll.sources.scratch import materialize

# The fact table's ten-digit precision allows at most 100,000 bands of at most 100,000 prices each.
_PRICE_BAND = 1000


def compute_median_prices(lines: DataFrame) -> DataFrame:
    """Compute line_count and the exact median_price (the lower median) per stock code.

    The median is derived from line counts per price, so no task has to hold all of a product's lines.
    """
    count = col("count")
    cumulative_count = col("so_far")
    line_count = col("line_count")
    price_counts = over_slices(
        materialize(lines.groupBy("stock_code", "unit_price").count()),
        ["stock_code"],
        floor(col("unit_price") / _PRICE_BAND),
        ["unit_price"],
        so_far=running_sum(count),
        line_count=key_total(count),
    )
    is_median = (2 * cumulative_count >= line_count) & (
        2 * (cumulative_count - count) < line_count
    )
    return price_counts.filter(is_median).select(
        "stock_code", line_count, col("unit_price").alias("median_price")
    )


def price_outliers(lines: DataFrame, factor: int = 5, min_lines: int = 10) -> DataFrame:
    """Return paid lines priced more than `factor` times above or below their product's median."""
    paid_lines = lines.filter(col("unit_price") > 0)
    medians = materialize(
        compute_median_prices(paid_lines).filter(col("line_count") >= min_lines)
    )
    price = col("unit_price")
    median = col("median_price")
    direction = when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return (
        lookup(paid_lines, medians, ["stock_code"])
        .filter(direction.isNotNull())
        .select("line_id", "stock_code", price, median, direction.alias("direction"))
    )


def price_elasticity(lines: DataFrame, min_lines: int = 30) -> DataFrame:
    """Fit a least-squares regression of log quantity on log price per product with multiple prices."""
    y, x = log("quantity"), log("unit_price")
    has_constant_quantity = F.min("quantity") == F.max("quantity")
    return (
        lines.filter((col("quantity") > 0) & (col("unit_price") > 0))
        .groupBy("stock_code")
        .agg(
            F.count("*").alias("line_count"),
            when(has_constant_quantity, 0.0)
            .otherwise(regr_slope(y, x))
            .alias("elasticity"),
            when(has_constant_quantity, F.min(y))
            .otherwise(regr_intercept(y, x))
            .alias("intercept"),
            (F.min("unit_price") < F.max("unit_price")).alias("repriced"),
        )
        .filter(col("repriced") & (col("line_count") >= min_lines))
        .drop("repriced")
    )
