"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

import sys
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    count,
    datediff,
    greatest,
    least,
    lit,
    log1p,
    stddev_pop,
    when,
)

from lakewarden.functions.times import utc_date
from lakewarden.plans.curated import account_totals
from lakewarden.sources.scratch import cached, materialize

FEATURES = ("recency_days", "total_orders", "total_spent")

_MAX_ATTEMPTS = 20


def customer_segments(
    customers: DataFrame,
    orders: DataFrame,
    payments: DataFrame,
    run_date: date,
    num_segments: int = 5,
) -> DataFrame:
    """Return RFM features and a zero-based k-means `segment` for each customer with a dated order.

    The features are skewed, so they are log-transformed and standardized before clustering.
    """
    customer_totals = account_totals(orders, payments).join(
        customers, "customer_id", "left_semi"
    )
    recency = datediff(lit(run_date), utc_date("last_purchase"))
    profiles = materialize(
        customer_totals.filter(col("last_purchase").isNotNull()).select(
            "customer_id",
            greatest(recency, lit(0)).alias("recency_days"),
            "total_orders",
            coalesce("total_spent", lit(0.0)).alias("total_spent"),
        )
    )
    scaled_df = profiles.withColumn("point", _scaled_features(profiles))
    # Collapse identical feature vectors into one weighted point to avoid duplicate centroids.
    with cached(scaled_df.groupBy("point").agg(count("*").alias("weight"))) as points:
        assigned = _assign_clusters(scaled_df, points, num_segments)
    return assigned.select("customer_id", *FEATURES, "segment")


def _scaled_features(profiles: DataFrame) -> Column:
    log_features = [
        log1p(least(col(name), lit(sys.float_info.max))) for name in FEATURES
    ]
    stddevs = (
        when(F.min(feature) < F.max(feature), stddev_pop(feature))
        for feature in log_features
    )
    moments = profiles.agg(array(*map(avg, log_features)), array(*stddevs)).first()
    scaled = (
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, mean, stddev in zip(log_features, *moments)
    )
    return array(*scaled)


def _assign_clusters(
    scaled_df: DataFrame, points: DataFrame, num_segments: int
) -> DataFrame:
    sample_points = sorted(row.point for row in points.take(num_segments + 1))
    if len(sample_points) <= num_segments:
        point_index = (
            array_position(
                lit(sample_points).cast("array<array<double>>"), col("point")
            )
            - 1
        )
        return scaled_df.withColumn("segment", point_index.cast("int"))

    features = array_to_vector(col("point"))
    # k-means can produce an empty cluster, mostly on small inputs, so retry with a new seed.
    for seed in range(_MAX_ATTEMPTS):
        kmeans = KMeans(
            k=num_segments, weightCol="weight", predictionCol="segment", seed=seed
        )
        kmeans.setParams(
            initMode="random" if seed else "k-means||", maxIter=200, tol=2e-3
        )
        model = kmeans.fit(points.withColumn("features", features))
        if sum(size > 0 for size in model.summary.clusterSizes) == num_segments:
            return model.transform(scaled_df.withColumn("features", features))
    raise RuntimeError(
        f"k-means found no {num_segments} non-empty segments in {_MAX_ATTEMPTS} attempts"
    )
