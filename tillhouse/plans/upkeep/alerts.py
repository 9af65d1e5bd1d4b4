"""Detect missing or duplicate loads from anomalies in daily purchase line counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import scratch
from tillhouse.functions.purchases import truncate_to_day
from tillhouse.registry import job
from tillhouse.sources.tables import read_table

_WEEKS = 8


@job
def daily_volume_alerts(
    spark: SparkSession, data_dir: str, *, factor: float = 2, least_gap: int = 20
) -> DataFrame:
    """Flag days on which a country's purchase line count is far below or above its baseline.

    The baseline is the median for the same weekday over the previous eight weeks, including days
    with no lines. A day is `low` or `high` if it deviates from the baseline by a ratio of at least
    `factor` and by at least `least_gap` lines.
    """
    if factor <= 1 or least_gap < 1:
        raise ValueError("The factor must be above 1, and the least gap at least 1")
    day = F.col("purchase_date")
    purchases = read_table(spark, data_dir, "user_purchases").filter(
        "invoicedate IS NOT NULL"
    )
    daily_counts = scratch.checkpoint(
        purchases.groupBy("country", truncate_to_day().alias("purchase_date")).count()
    )
    min_date, max_date = (
        daily_counts.agg(agg_fn(day)).scalar() for agg_fn in (F.min, F.max)
    )

    # Explode each count to its own date and to the dates whose lookback window includes it.
    # All other dates have a zero count and baseline, so they cannot trigger an alert.
    prior_counts = F.sort_array(
        F.collect_list(F.when(F.col("weeks") > 0, F.col("count"))), asc=False
    )
    middle_counts = (
        F.zeroifnull(F.get(prior_counts, i)) for i in (_WEEKS // 2 - 1, _WEEKS // 2)
    )
    actual = F.col("line_count")
    baseline = F.col("usual_lines")
    alert = F.when(factor * actual <= baseline, "low").when(
        actual >= factor * baseline, "high"
    )
    return (
        daily_counts.withColumn("weeks", F.explode(F.sequence(F.lit(0), F.lit(_WEEKS))))
        .withColumn("purchase_date", F.date_add(day, 7 * F.col("weeks")))
        .filter(day.between(F.date_add(min_date, 7 * _WEEKS), max_date))
        .groupBy("country", day)
        .agg(
            F.sum(F.when(F.col("weeks") == 0, F.col("count")).otherwise(0)).alias(
                "line_count"
            ),
            (sum(middle_counts) / 2).alias("usual_lines"),
        )
        .withColumn("alert", alert)
        .filter(alert.isNotNull() & (F.abs(actual - baseline) >= least_gap))
    )
