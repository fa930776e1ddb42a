"""Customer segmentation by unsupervised clustering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.plans.customers import purchase_totals, recency_days
from orderloom.runtime.scratch import materialize, materialize_with_count
from orderloom.sources.warehouse import Warehouse

CENTROIDS_TABLE = "customer_cluster_centres"
RFM_COLUMNS = ("recency_days", "frequency", "monetary")


def _with_scaled_features(customers: DataFrame) -> DataFrame:
    """Add ``point``: the log-transformed RFM features, each standardised across all customers."""
    log_features = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in RFM_COLUMNS
    ]
    stats = customers.agg(
        *[F.array(F.avg(value), F.stddev_pop(value)) for value in log_features]
    ).first()
    z_scores = [
        (value - mean) / stddev if stddev else F.lit(0.0)
        for value, (mean, stddev) in zip(log_features, stats)
    ]
    return customers.withColumn("point", F.array(*z_scores))


def cluster_customers(
    silver: DataFrame, warehouse: Warehouse, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster customers by recency, frequency and monetary value (RFM) with k-means.

    Each cluster's size, standardised centroid and mean RFM values are written to
    ``customer_cluster_centres``.
    """
    totals, customer_count = materialize_with_count(purchase_totals(silver))
    points = _with_scaled_features(
        totals.select("customer_id", recency_days(totals), "frequency", "monetary")
    )
    if customer_count > 1:
        vectors = points.withColumn("features", array_to_vector(F.col("point")))
        # The block solver fails when there are fewer distinct points than clusters.
        kmeans = KMeans(
            predictionCol="cluster_no",
            k=num_clusters,
            maxIter=50,
            tol=0.01,
            seed=seed,
            solver="row",
        )
        clustered = materialize(kmeans.fit(vectors).transform(vectors).drop("features"))
    else:
        clustered = points.withColumn("cluster_no", F.lit(0))
    centroid = F.array(
        *[F.avg(F.col("point")[axis]) for axis in range(len(RFM_COLUMNS))]
    )
    means = [
        F.avg(F.col(name).cast("double")).alias(f"mean_{name}") for name in RFM_COLUMNS
    ]
    summary = clustered.groupBy("cluster_no").agg(
        F.count("*").alias("size"), centroid.alias("centre"), *means
    )
    warehouse.replace(CENTROIDS_TABLE, summary)
    return clustered.drop("point")
