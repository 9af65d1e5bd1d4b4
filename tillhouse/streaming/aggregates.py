"""Stateful streaming aggregations that upsert changed rows into their target tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.purchases import (
    truncate_to_day,
    is_valid,
    is_valid_and_dated,
    line_amount,
)
from tillhouse.plans.metric.totals import (
    compute_activity_totals,
    has_purchase_and_review,
)
from tillhouse.plans.reviews.flags import (
    FlagRule,
    flag_reviews,
    mentions_good,
    get_latest_reviews,
)
from tillhouse.plans.upkeep.changes import SPEND_COLUMNS, is_delete, get_latest_changes
from tillhouse.registry import job
from tillhouse.sinks.upserts import DELETED_COLUMN
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.tables import read_table
from tillhouse.streaming.runner import Stream


@job
def stream_reviews_transform(
    spark: SparkSession,
    data_dir: str,
    *,
    rule: FlagRule = mentions_good,
    warehouse: Warehouse | None = None,
    files_per_batch: int | None = None,
    check_every: timedelta | None = None,
) -> DataFrame:
    """Flag reviews as they arrive and upsert the flag for the latest version of each review."""
    stream = Stream(
        spark, "current_review_flags", warehouse, files_per_batch, check_every
    )
    reviews_df = stream.follow(data_dir, "reviews_raw")
    latest_flags_df = get_latest_reviews(
        flag_reviews(reviews_df, rule, "review_id", "updated_at")
    )
    return stream.keep_current(latest_flags_df, ["review_id"])


@job
def stream_behavior_metric(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    files_per_batch: int | None = None,
    check_every: timedelta | None = None,
) -> DataFrame:
    """Incrementally update the customer metric from the purchase and review flag streams.

    The streams are unioned and aggregated rather than joined. The state is one row of totals per
    customer, so purchases and reviews are matched no matter how far apart they arrive.
    """
    stream = Stream(
        spark, "current_behavior_metric", warehouse, files_per_batch, check_every
    )
    purchases_df = stream.follow(data_dir, "user_purchases")
    flags_df = stream.follow(data_dir, "positive_reviews")
    metric_df = (
        compute_activity_totals(purchases_df, flags_df)
        .filter(has_purchase_and_review())
        .drop("review_rows")
    )
    return stream.keep_current(metric_df, ["cid"])


@job
def stream_valid_purchases(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    files_per_batch: int | None = None,
    check_every: timedelta | None = None,
) -> DataFrame:
    """Incrementally update valid purchases from the change log instead of rebuilding them daily.

    The state covers only purchases that have changed, and holds the latest change for each.
    Deletes are kept as tombstones, so a late-arriving older change cannot restore a deleted row.
    """
    stream = Stream(
        spark, "current_valid_purchases", warehouse, files_per_batch, check_every
    )
    initial_df = read_table(spark, data_dir, "user_purchases").filter(is_valid())
    changes_df = stream.follow(data_dir, "purchase_changes")
    should_delete = is_delete() | ~F.coalesce(is_valid(), F.lit(False))
    updates_df = get_latest_changes(changes_df, SPEND_COLUMNS).select(
        *SPEND_COLUMNS, should_delete.alias(DELETED_COLUMN)
    )
    return stream.keep_current(updates_df, ["purchaseid"], initial_df)


@job
def stream_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    files_per_batch: int | None = None,
    check_every: timedelta | None = None,
) -> DataFrame:
    """Update daily valid revenue per country. Late rows count toward their own purchase date."""
    stream = Stream(spark, "daily_revenue", warehouse, files_per_batch, check_every)
    totals_df = (
        stream.follow(data_dir, "user_purchases")
        .filter(is_valid_and_dated())
        .groupBy(truncate_to_day().alias("purchase_date"), "country")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("quantity").alias("units"),
            F.sum(line_amount()).alias("revenue"),
        )
    )
    return stream.keep_current(totals_df, ["purchase_date", "country"])
