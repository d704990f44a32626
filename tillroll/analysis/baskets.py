"""Market basket analysis. A basket is the set of merchandise products on one invoice."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_distinct,
    lit,
    monotonically_increasing_id,
    size,
    stack,
)

from tillroll.analysis.sales import filter_merchandise_rows
from tillroll.operators.cooccurrence import find_frequent_pairs
from tillroll.operators.itemsets import frequent_itemsets
from tillroll.operators.lookup import lookup
from tillroll.schemas import Star
from tillroll.sources.scratch import materialize


def _get_basket_items(star: Star) -> DataFrame:
    """Return the distinct merchandise products on each invoice as (basket, item) rows."""
    merchandise_lines = filter_merchandise_rows(star.invoice_lines, star.products)
    return materialize(
        merchandise_lines.select("invoice_no", "stock_code")
        .distinct()
        .toDF("basket", "item")
    )


def mine_pairwise_rules(star: Star, min_baskets: int = 10) -> DataFrame:
    """Mine association rules for product pairs that co-occur in at least `min_baskets` baskets."""
    basket_items = _get_basket_items(star)
    # Count pairs by numeric ID rather than stock code to make them cheaper to sort and shuffle.
    frequent_items = materialize(
        basket_items.groupBy("item")
        .count()
        .filter(col("count") >= min_baskets)
        .select(monotonically_increasing_id().alias("number"), "item", "count")
    )
    encoded_items = lookup(basket_items, frequent_items, ["item"]).select(
        "basket", col("number").alias("item")
    )
    directed_pairs = stack(lit(2), "low", "high", "high", "low").alias(
        "first", "second"
    )
    total_baskets = basket_items.agg(count_distinct("basket")).scalar()
    confidence = col("baskets") / col("antecedent_baskets")
    return (
        find_frequent_pairs(encoded_items, min_baskets)
        .select(directed_pairs, "baskets")
        .join(frequent_items.toDF("first", "antecedent", "antecedent_baskets"), "first")
        .join(
            frequent_items.toDF("second", "consequent", "consequent_baskets"), "second"
        )
        .select(
            "antecedent",
            "consequent",
            col("baskets").alias("pair_baskets"),
            confidence.alias("confidence"),
            (confidence / (col("consequent_baskets") / total_baskets)).alias("lift"),
        )
    )


def mine_frequent_itemsets(
    star: Star, min_support: Fraction = Fraction("0.005"), min_baskets: int = 20
) -> DataFrame:
    """Mine itemsets of any size that meet both the minimum support and the minimum basket count."""
    basket_items = _get_basket_items(star)
    min_support_count = max(
        min_baskets,
        math.ceil(min_support * basket_items.select("basket").distinct().count()),
    )
    return frequent_itemsets(basket_items, min_support_count).select(
        col("items").alias("stock_codes"),
        size("items").alias("set_size"),
        col("baskets").alias("basket_count"),
    )
