"""Reports on when exported files arrive in the bucket."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.purchases import truncate_to_day
from tillhouse.functions.text import matches_wildcard
from tillhouse.plans.ingest.records import conforming, validate_and_parse_records
from tillhouse.registry import job
from tillhouse.sources.exports import resolve_export_source, read_exports
from tillhouse.sources.tables import read_table

# Default object key pattern, interval and timeout for polling the bucket.
WATCHED_KEYS = "file-to-watch-*"
POLL_INTERVAL = timedelta(seconds=120)
WAIT_TIMEOUT = timedelta(hours=18)


def get_first_arrivals(notifications: DataFrame) -> DataFrame:
    """Return the earliest arrival time for each object."""
    return notifications.groupBy("object_key").agg(
        F.min("arrived_at").alias("first_arrived_at")
    )


def _next_poll_time(
    timestamp: Column, check_every: timedelta, wait_limit: timedelta
) -> Column:
    """Return the first poll time at or after `timestamp`, or null if it is past the timeout.

    Polling and the timeout both start at midnight of the same day.
    """
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    seconds = (
        F.hour(timestamp) * 3600
        + F.minute(timestamp) * 60
        + F.extract(F.lit("SECOND"), timestamp)
    )
    elapsed = F.lit(check_every) * F.ceil(seconds / check_every.total_seconds())
    return F.when(elapsed <= F.lit(wait_limit), midnight + elapsed)


@job
def arrival_deadline_report(
    spark: SparkSession,
    data_dir: str,
    *,
    pattern: str = WATCHED_KEYS,
    check_every: timedelta = POLL_INTERVAL,
    wait_limit: timedelta = WAIT_TIMEOUT,
) -> DataFrame:
    """Report per day whether a matching file arrived before the timeout and when it was detected.

    Days with no arrival notifications are included, since polling times out on those days.
    """
    notifications = read_table(spark, data_dir, "object_arrivals")
    date_range = F.sequence(
        F.min(truncate_to_day("arrived_at")), F.max(truncate_to_day("arrived_at"))
    )
    calendar = notifications.agg(date_range.alias("days")).select(
        F.explode("days").alias("watch_date")
    )
    daily_arrivals = (
        get_first_arrivals(
            notifications.filter(matches_wildcard(F.col("object_key"), pattern))
        )
        .groupBy(truncate_to_day("first_arrived_at").alias("watch_date"))
        .agg(
            F.count("*").alias("objects"),
            F.min(F.struct("first_arrived_at", "object_key")).alias("first"),
        )
    )
    return calendar.join(daily_arrivals, "watch_date", "left").select(
        "watch_date",
        F.coalesce("objects", F.lit(0)).alias("objects"),
        F.col("first.object_key").alias("first_key"),
        _next_poll_time(F.col("first.first_arrived_at"), check_every, wait_limit).alias(
            "detected_at"
        ),
    )


@job
def delivery_lag(
    spark: SparkSession, data_dir: str, *, source: str | None = None
) -> DataFrame:
    """Count purchases by days from invoice to file arrival, to measure late-arriving data.

    The lag is null for undated purchases and for files with no arrival notification. These are
    excluded from `cumulative_share`.
    """
    lines = conforming(
        validate_and_parse_records(
            read_exports(spark, resolve_export_source(data_dir, source))
        )
    )
    arrivals = get_first_arrivals(read_table(spark, data_dir, "object_arrivals"))
    lags = (
        lines.groupBy("object_key", truncate_to_day().alias("day"))
        .count()
        .join(arrivals, "object_key", "left")
        .groupBy(
            F.datediff(truncate_to_day("first_arrived_at"), "day").alias("lag_days")
        )
        .agg(
            F.sum("count").alias("record_count"),
            F.count_distinct("object_key").alias("file_count"),
        )
    )
    # There is one row per `lag_days` value, so the date range bounds the window partition size.
    has_lag = F.col("lag_days").isNotNull()
    window = Window.partitionBy(has_lag)
    record_total = F.sum("record_count")
    cumulative_share = record_total.over(
        window.orderBy("lag_days")
    ) / record_total.over(window)
    return lags.withColumn("cumulative_share", F.when(has_lag, cumulative_share))
