"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import scratch
from tillhouse.concurrency import side_by_side
from tillhouse.functions.purchases import (
    truncate_to_day,
    is_valid_and_dated,
    line_amount,
)
from tillhouse.registry import job
from tillhouse.sources.tables import read_table

_MEASURES = ("recency_days", "active_days", "amount_spent")
_SEEDS = (1, 2)


def _standardize_features(customers: DataFrame) -> list[Column]:
    """Return log1p of each measure, scaled to mean 0 and variance 1, or 0 if it is constant."""
    log_features = [F.log1p(name) for name in _MEASURES]
    stat_exprs = (
        F.struct(F.round(F.avg(x), 9), F.round(F.stddev_pop(x), 9))
        for x in log_features
    )
    stats = customers.agg(*stat_exprs).first()
    return [
        (x - mean) / stddev if stddev else F.lit(0.0)
        for x, (mean, stddev) in zip(log_features, stats)
    ]


def _fit_centroids(
    customers: DataFrame, features: list[Column], k: int
) -> list[list[float]]:
    """Return the centroids of the lowest-cost k-means run, sorted by ascending spend.

    Duplicate points are merged into one weighted point. Points are repartitioned across the cores
    and sorted, so the seeded runs do not depend on the input partitioning.
    """
    num_partitions = customers.sparkSession.sparkContext.defaultParallelism
    points = scratch.checkpoint(
        customers.groupBy(F.array(*features).alias("point"))
        .count()
        .repartition(num_partitions, "point")
        .sortWithinPartitions("point")
        .select(array_to_vector("point").alias("features"), "count")
    )
    centroids = [row.features for row in points.take(k + 1)]
    if len(centroids) > k:
        estimators = (
            KMeans(k=k, weightCol="count", maxIter=50, tol=0.01, seed=seed)
            for seed in _SEEDS
        )
        models = side_by_side(
            customers.sparkSession,
            *(partial(kmeans.fit, points) for kmeans in estimators)
        )
        centroids = min(
            models, key=lambda model: round(model.summary.trainingCost, 3)
        ).clusterCenters()
    return sorted(
        (centroid.tolist() for centroid in centroids),
        key=lambda centroid: centroid[::-1],
    )


@job
def customer_segments(
    spark: SparkSession, data_dir: str, *, segments: int = 5
) -> DataFrame:
    """Cluster customers by recency, active days and spend. Segment 0 has the lowest spend."""
    totals = scratch.checkpoint(
        read_table(spark, data_dir, "user_purchases")
        .filter(is_valid_and_dated())
        .groupBy("customerid")
        .agg(
            F.max(truncate_to_day()).alias("last_day"),
            F.count_distinct(truncate_to_day()).alias("active_days"),
            F.sum(line_amount()).alias("amount_spent"),
        )
    )
    latest_day = totals.agg(F.max("last_day")).first()[0]
    customers = totals.withColumn(
        "recency_days", F.datediff(F.lit(latest_day), "last_day")
    )
    customers = customers.select("customerid", *_MEASURES)
    if latest_day is None:
        return customers.withColumn("segment", F.lit(0))

    features = _standardize_features(customers)
    distances = (
        F.struct(
            sum((x - c) ** 2 for x, c in zip(features, centroid)),
            F.lit(index).alias("segment"),
        )
        for index, centroid in enumerate(_fit_centroids(customers, features, segments))
    )
    return customers.withColumn("segment", F.array_min(F.array(*distances))["segment"])
