"""Segment customers by clustering their RFM metrics instead of using fixed score thresholds."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from tillroll.analysis import rfm
from tillroll.schemas import Star
from tillroll.sources.scratch import materialize

_MEASURES = ("recency", "invoice_count", "amount_spent")


def rfm_clusters(star: Star, clusters: int = 5, seed: int = 1) -> DataFrame:
    """Run k-means on log-transformed, standardised RFM metrics. Clusters are numbered by ascending mean spend."""
    customers = materialize(rfm.measures(star).select("customer_id", *_MEASURES))
    log_metrics = [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in _MEASURES
    ]
    count, means, stddevs = customers.agg(
        F.count("*"),
        array(*map(avg, log_metrics)),
        array(*map(stddev_pop, log_metrics)),
    ).first()
    if count == 0:
        return customers.withColumn("cluster", lit(1))
    features = array(
        *(
            (value - mean) / (stddev or 1.0)
            for value, mean, stddev in zip(log_metrics, means, stddevs)
        )
    )
    features_df = customers.withColumn("features", array_to_vector(features))
    # The block solver fails when there are fewer distinct points than clusters.
    k_means = KMeans(k=clusters, seed=seed, maxIter=50, tol=0.01, solver="row")
    predictions = k_means.fit(features_df).transform(features_df)

    mean_spends = (
        predictions.groupBy("prediction")
        .agg(avg("amount_spent").alias("spend"))
        .collect()
    )
    clusters_by_spend = [
        row.prediction
        for row in sorted(mean_spends, key=lambda row: (row.spend, row.prediction))
    ]
    cluster_rank = array_position(lit(clusters_by_spend), col("prediction")).cast("int")
    return predictions.select(*customers.columns, cluster_rank.alias("cluster"))
