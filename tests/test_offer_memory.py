"""Recommendations must not collect data that scales with purchase volume onto a single node."""

from pyspark.sql.functions import col

from tests.plans import get_broadcast_columns
from tillroll.models import recommendations
from tillroll.sources.scratch import materialize


def test_per_customer_candidate_ranks_are_not_broadcast(spark):
    customer = (col("id") % 20).cast("string")
    product = col("id").cast("string")
    purchases_df = materialize(
        spark.range(20_000).select(
            customer.alias("customer_id"), product.alias("stock_code")
        )
    )
    recommendations_df = recommendations.recommend_best_sellers(purchases_df)
    assert len(recommendations_df.collect()) == 20 * 10
    assert "place" not in get_broadcast_columns(recommendations_df)
