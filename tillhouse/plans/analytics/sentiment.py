"""Reports relating customer spend to review sentiment."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import scratch
from tillhouse.functions.purchases import (
    has_customer_id,
    is_valid,
    line_amount,
    coalesce_zero,
)
from tillhouse.operators.asof import accumulate_as_of
from tillhouse.operators.ordering import enumerate_rows, with_mean_rank
from tillhouse.operators.partitions import ensure_min_parallelism
from tillhouse.plans.metric.totals import (
    compute_behavior_metric,
    positive_shares,
    compute_customer_spend,
)
from tillhouse.plans.reviews.flags import (
    FlagRule,
    flag_reviews,
    mentions_good,
    get_latest_reviews,
)
from tillhouse.registry import job
from tillhouse.sources.tables import read_tables


@job
def spend_deciles_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare review sentiment across customer spend deciles; decile 1 spends the most."""
    metric = compute_behavior_metric(
        *read_tables(spark, data_dir, "user_purchases", "positive_reviews")
    )
    ranked, customer_count = enumerate_rows(
        metric, [F.desc("amount_spent"), "cid"], "ahead"
    )
    decile = F.expr(f"10 * ahead div {max(customer_count, 1)} + 1").cast("int")
    return (
        ranked.groupBy(decile.alias("decile"))
        .agg(
            F.count("*").alias("customers"),
            F.min("amount_spent").alias("min_spent"),
            F.max("amount_spent").alias("max_spent"),
            F.sum("amount_spent").alias("total_spent"),
            F.sum("review_score").alias("review_score"),
            F.sum("review_count").alias("review_count"),
        )
        .withColumn("positive_share", F.try_divide("review_score", "review_count"))
    )


def _safe_corr(x: str, y: str) -> Column:
    """Return the Pearson correlation, or null where `corr` would divide by zero."""
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        has_variance, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )


@job
def spend_sentiment_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson and Spearman correlations between spend and positive review share."""
    purchases, review_flags = read_tables(
        spark, data_dir, "user_purchases", "positive_reviews"
    )
    customer_metrics = compute_customer_spend(purchases).join(
        positive_shares(review_flags), "customerid"
    )
    ranked = with_mean_rank(scratch.checkpoint(customer_metrics), "share", "share_rank")
    return with_mean_rank(ranked, "amount_spent", "spend_rank").agg(
        F.count("*").alias("customers"),
        _safe_corr("amount_spent", "share").alias("pearson"),
        _safe_corr("spend_rank", "share_rank").alias("spearman"),
    )


@job
def product_buyer_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue and mean positive review share per product, counting each buyer once."""
    purchases, review_flags = read_tables(
        spark, data_dir, "user_purchases", "positive_reviews"
    )
    buyers = compute_customer_spend(
        purchases.filter(F.col("stockcode").isNotNull()), "stockcode"
    )
    return (
        buyers.join(positive_shares(review_flags), "customerid", "left")
        .groupBy("stockcode")
        .agg(
            F.sum("amount_spent").alias("revenue"),
            F.count("*").alias("buyers"),
            F.count("share").alias("reviewing_buyers"),
            F.avg("share").alias("mean_share"),
        )
    )


def _select_timestamped_sales(purchases: DataFrame, value: Column) -> DataFrame:
    return purchases.filter(is_valid()).select(
        F.col("customerid").alias("cid"), F.col("invoicedate").alias("at"), value
    )


@job
def review_last_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each review to its author's latest purchase as of the review time.

    Ties are broken by highest purchase ID. Unmatched reviews have no prior purchase by the author.
    """
    purchases, reviews = read_tables(spark, data_dir, "user_purchases", "reviews_raw")
    latest_reviews = get_latest_reviews(reviews.drop("review_text")).withColumn(
        "at", F.col("reviewed_at")
    )
    sales = _select_timestamped_sales(
        purchases, F.struct("invoicedate", "purchaseid", "invoiceno").alias("sale")
    )
    matched = accumulate_as_of(
        scratch.checkpoint(latest_reviews),
        sales,
        keys=["cid"],
        time="at",
        value="sale",
        combine=F.max,
    )
    return matched.select(
        "review_id",
        "cid",
        "reviewed_at",
        "sale.purchaseid",
        "sale.invoiceno",
        "sale.invoicedate",
    )


@job
def spend_around_review(
    spark: SparkSession,
    data_dir: str,
    *,
    span: timedelta = timedelta(days=30),
    rule: FlagRule = mentions_good,
) -> DataFrame:
    """Compare a customer's spend in the `span` up to each review with the `span` after it.

    Both sums are differences of the customer's cumulative spend at three timestamps. This avoids a
    range join, which would pair each of a high-volume customer's reviews with thousands of purchases.
    """
    purchases, reviews = read_tables(spark, data_dir, "user_purchases", "reviews_raw")
    reviewed_at = F.col("reviewed_at")
    flagged = flag_reviews(
        ensure_min_parallelism(reviews), rule, "review_id", "reviewed_at", "updated_at"
    )
    latest_reviews = get_latest_reviews(flagged).filter(
        has_customer_id("cid") & reviewed_at.isNotNull()
    )
    boundaries = F.array(
        reviewed_at - F.lit(span), reviewed_at, reviewed_at + F.lit(span)
    )
    running_totals = accumulate_as_of(
        scratch.checkpoint(latest_reviews).select(
            "*", F.posexplode(boundaries).alias("moment", "at")
        ),
        _select_timestamped_sales(purchases, line_amount().alias("spent")),
        keys=["cid"],
        time="at",
        value="spent",
        combine=F.sum,
    )
    total_at_start, total_at_review, total_at_end = (
        coalesce_zero(F.max(F.when(F.col("moment") == index, F.col("spent"))))
        for index in range(3)
    )
    return running_totals.groupBy("review_id", "cid", "positive_review").agg(
        (total_at_review - total_at_start).alias("spent_before"),
        (total_at_end - total_at_review).alias("spent_after"),
    )
