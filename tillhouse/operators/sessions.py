"""Sessionization of events by key and inactivity gap."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def to_spans(
    events: DataFrame, key: str, time_col: str, sum_cols: Sequence[str], gap: timedelta
) -> DataFrame:
    """Aggregate events into one span (`started_at`, `ended_at`) per key and gap-sized time bucket.

    Events in a bucket are never more than `gap` apart. The number of spans per key is bounded by
    the number of time buckets, regardless of event volume.
    """
    event_time = F.col(time_col)
    second_of_day = (
        F.hour(event_time) * 3600 + F.minute(event_time) * 60 + F.second(event_time)
    )
    time_bucket = F.floor(second_of_day / int(gap.total_seconds()))
    return (
        events.groupBy(
            key, event_time.cast("date").alias("_day"), time_bucket.alias("_slot")
        )
        .agg(
            F.min(time_col).alias("started_at"),
            F.max(time_col).alias("ended_at"),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
        .drop("_day", "_slot")
    )


def merge_spans(
    spans: DataFrame, key: str, sum_cols: Sequence[str], gap: timedelta
) -> DataFrame:
    """Merge each key's spans into sessions where they overlap or are at most `gap` apart.

    The result keeps the span schema, so it can be merged again.
    """
    window = Window.partitionBy(key).orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.col("started_at") > max_previous_end + F.lit(gap)
    return (
        spans.withColumn("_opens", is_new_session)
        .withColumn("_session", F.count_if("_opens").over(window))
        .groupBy(key, "_session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
        .drop("_session")
    )
