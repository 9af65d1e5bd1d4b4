"""Approximate aggregates from mergeable sketches, using one scan and no shuffle of raw rows."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.purchases import (
    truncate_to_day,
    has_customer_id,
    is_valid,
    is_valid_and_dated,
    line_amount,
    truncate_to_month,
)
from tillhouse.registry import job
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.tables import read_table, read_tables

# 2**14 registers or entries give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# This many counters keep a frequent value's count error below 0.05% of all rows.
_TRACKED_VALUES = 6000
# Per-task sketches are first merged in this many groups to avoid a single-task bottleneck.
_MERGE_GROUPS = 256


def estimate_distinct_customers(
    daily_sketches: DataFrame, start_date: date, end_date: date
) -> int:
    """Estimate distinct buyers in an inclusive date range from the stored daily sketches."""
    sketches = daily_sketches.filter(
        F.col("purchase_date").between(start_date, end_date)
    )
    return sketches.agg(F.hll_sketch_estimate(F.hll_union_agg("customers"))).first()[0]


@job
def approx_active_customers(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Estimate distinct buyers per day and over a trailing 30-day window.

    One HyperLogLog sketch per day is stored in `daily_customer_sketches`, so
    `estimate_distinct_customers` can query any other date range without rescanning purchases.
    """
    sketches = (warehouse or Warehouse.temporary(spark)).replace(
        "daily_customer_sketches",
        read_table(spark, data_dir, "user_purchases")
        .filter(is_valid_and_dated())
        .groupBy(truncate_to_day().alias("purchase_date"))
        .agg(F.hll_sketch_agg("customerid", _SKETCH_BITS).alias("customers")),
    )
    daily_estimate = F.when(F.col("age") == 0, F.hll_sketch_estimate("customers"))
    return (
        sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(29))))
        .groupBy(F.date_add("purchase_date", "age").alias("purchase_date"))
        .agg(
            F.max(daily_estimate).alias("customers_1d"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers_30d"),
        )
        .filter(F.col("customers_1d").isNotNull())
    )


@job
def approx_line_amount_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate quantiles of valid line amounts per country, without interpolation."""
    fractions = [percent / 100 for percent in percents]
    quantiles = F.percentile_approx(
        line_amount().cast("double"), fractions, _QUANTILE_ACCURACY
    )
    return (
        read_table(spark, data_dir, "user_purchases")
        .filter(is_valid())
        .groupBy("country")
        .agg(F.count("*").alias("line_count"), quantiles.alias("amount"))
        .withColumn("pct", F.lit(list(percents)))
        .select("country", "line_count", F.inline(F.arrays_zip("pct", "amount")))
        .select("country", "pct", "line_count", "amount")
    )


@job
def approx_heavy_keys(
    spark: SparkSession, data_dir: str, *, share: float = 0.004
) -> DataFrame:
    """Find customers, products and invoices estimated to account for at least `share` of all lines.

    These heavy hitters cause join skew. Nulls are excluded, but the empty guest ID is reported.
    """
    columns = ("customerid", "stockcode", "invoiceno")
    # There are at most 1 / share heavy hitters; add one because null may take a top-k slot.
    top_k = int(1 / share) + 1
    sketch_exprs = (
        f"approx_top_k_accumulate({name}, {_TRACKED_VALUES}) {name}" for name in columns
    )
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {_TRACKED_VALUES}), {top_k})"
    return (
        read_table(spark, data_dir, "user_purchases")
        .select(*columns)
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(F.count("*").alias("lines"), *map(F.expr, sketch_exprs))
        .unpivot("lines", list(columns), "column_name", "sketch")
        .groupBy("column_name")
        .agg(F.sum("lines").alias("lines"), F.expr(top_k_expr).alias("leaders"))
        .select("column_name", "lines", F.inline("leaders"))
        .filter(F.col("item").isNotNull() & (F.col("count") >= share * F.col("lines")))
        .selectExpr("column_name", "item AS key_value", "count AS estimated_lines")
    )


@job
def approx_buyer_reviewer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly counts of distinct buyers, reviewers and customers who are both.

    Theta sketches support intersection, which avoids subtracting noisy estimates to get the overlap.
    """
    purchases, reviews = read_tables(spark, data_dir, "user_purchases", "reviews_raw")
    buyer_sketches = (
        purchases.filter(is_valid_and_dated())
        .groupBy(truncate_to_month().alias("month_start"))
        .agg(F.theta_sketch_agg("customerid", _SKETCH_BITS).alias("bought"))
    )
    reviewer_sketches = (
        reviews.filter(has_customer_id("cid") & F.col("reviewed_at").isNotNull())
        .groupBy(truncate_to_month("reviewed_at").alias("month_start"))
        .agg(F.theta_sketch_agg("cid", _SKETCH_BITS).alias("wrote"))
    )
    sketches = {
        "buyers": "bought",
        "reviewers": "wrote",
        "buying_reviewers": F.theta_intersection("bought", "wrote"),
    }
    return buyer_sketches.join(reviewer_sketches, "month_start", "full").select(
        "month_start",
        *(
            F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).alias(name)
            for name, sketch in sketches.items()
        ),
    )
