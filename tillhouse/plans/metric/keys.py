"""Join key coverage: data the metric drops by matching customer IDs as exact strings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.purchases import is_valid, normalize_customer_id
from tillhouse.plans.metric.totals import (
    compute_activity_totals,
    has_purchase_and_review,
)
from tillhouse.registry import job
from tillhouse.sources.tables import read_tables


@job
def customer_match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each customer ID is in the metric and, if not, which join side is missing."""
    purchases, flags = read_tables(
        spark, data_dir, "user_purchases", "positive_reviews"
    )
    purchase_counts = (
        purchases.filter(F.col("customerid").isNotNull())
        .groupBy(F.col("customerid").alias("cid"))
        .agg(
            F.count("*").alias("purchase_lines"),
            F.count_if(is_valid()).alias("valid_lines"),
        )
    )
    grouped_reviews = flags.filter(F.col("cid").isNotNull()).groupBy("cid")
    has_purchases = F.col("valid_lines") > 0
    has_reviews = F.col("review_rows") > 0
    status = (
        F.when(has_purchases & has_reviews, "matched")
        .when(has_purchases, "no_review")
        .when(has_reviews, "no_valid_purchase")
        .otherwise("neither")
    )
    joined = purchase_counts.join(
        grouped_reviews.agg(F.count("*").alias("review_rows")), "cid", "full"
    )
    return joined.fillna(0).withColumn("status", status)


@job
def metric_with_repaired_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the metric after normalizing customer IDs that were padded or written as decimals.

    `spellings` counts the raw variants of each customer ID. Totals are aggregated by raw ID first,
    so each distinct ID is normalized once rather than once per row.
    """
    purchases, flags = read_tables(
        spark, data_dir, "user_purchases", "positive_reviews"
    )
    totals_by_raw_id = compute_activity_totals(purchases, flags)
    sums = (F.sum(name).alias(name) for name in totals_by_raw_id.columns[1:])
    return (
        totals_by_raw_id.filter(F.trim("cid") != "")
        .groupBy(normalize_customer_id(F.col("cid")).alias("cid"))
        .agg(*sums, F.count("*").alias("spellings"))
        .filter(has_purchase_and_review())
        .drop("review_rows")
    )
