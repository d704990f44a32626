"""Entity resolution: find keys that likely refer to the same customer or product."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, nullif, regexp_replace

from tillroll.functions.parsing import as_price
from tillroll.functions.rules import all_not_null, is_non_cancelled
from tillroll.functions.text import fold
from tillroll.operators.components import find_linked_groups
from tillroll.operators.mode import most_frequent
from tillroll.sources.scratch import materialize


def linked_customer_accounts(staging: DataFrame) -> DataFrame:
    """Group customer accounts that are linked by shared invoices, directly or transitively."""
    return find_linked_groups(
        staging.filter(is_non_cancelled() & all_not_null("customer_id")),
        "customer_id",
        "invoice_no",
    )


def stock_code_families(staging: DataFrame) -> DataFrame:
    """Group stock codes that are linked by a shared normalised description.

    Only rows with a positive price are used, because inventory notes such as "damaged" would link unrelated products.
    """
    descriptions = (
        staging.filter(
            is_non_cancelled()
            & all_not_null("stock_code")
            & (as_price(col("unit_price")) > 0)
        )
        .select("stock_code", "description")
        .distinct()
        .withColumn("description", nullif(fold(col("description")), lit("")))
    )
    return find_linked_groups(descriptions, "stock_code", "description").toDF(
        "stock_code", "family_id", "family_size"
    )


def key_variants(staging: DataFrame) -> DataFrame:
    """Find stock codes and customer IDs that differ from a more frequent value only in formatting.

    Matching ignores case, whitespace and the ".0" suffix that spreadsheets add to numbers. The star schema
    compares keys exactly, so it stores each variant as a separate product or customer.
    """
    key_counts = materialize(
        staging.filter(is_non_cancelled())
        .unpivot([], ["stock_code", "customer_id"], "column_name", "key_value")
        .filter(all_not_null("key_value"))
        .groupBy("column_name", "key_value")
        .agg(count("*").alias("row_count"))
        .withColumn("plain", regexp_replace(fold(col("key_value")), r"\.0\z", ""))
    )
    canonical_keys = (
        key_counts.groupBy("column_name", "plain")
        .agg(
            most_frequent("key_value", "row_count").alias("usual_value"),
            count("*").alias("spellings"),
        )
        .filter(col("spellings") > 1)
    )
    return (
        key_counts.join(materialize(canonical_keys), ["column_name", "plain"])
        .filter(col("key_value") != col("usual_value"))
        .select("column_name", "key_value", "usual_value", "row_count")
    )
