"""Partitioning and parallelism helpers."""

from pyspark.sql import DataFrame, SparkSession


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ensure_min_parallelism(df: DataFrame, *key_cols: str) -> DataFrame:
    """Ensure at least one partition per core ahead of expensive per-row work.

    An input that already has enough partitions is returned unchanged, without a shuffle.
    Pass a unique key as `key_cols`, if there is one, to avoid round-robin repartitioning's sort.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *key_cols)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )
