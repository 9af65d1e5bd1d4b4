"""Historical metric snapshots, rebuilt from purchase dates and review versions."""

from bisect import bisect_right
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.literals import literal_array
from tillhouse.functions.purchases import (
    truncate_to_day,
    has_customer_id,
    is_valid,
    line_amount,
)
from tillhouse.operators.partitions import ensure_min_parallelism
from tillhouse.operators.versions import get_latest_records
from tillhouse.plans.metric.snapshots import MetricTable
from tillhouse.plans.metric.totals import has_purchase_and_review
from tillhouse.plans.reviews.flags import FlagRule, flag_reviews, mentions_good
from tillhouse.registry import job
from tillhouse.schemas import CLOSING_DATE
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.tables import read_tables

_TOTAL_COLUMNS = ("amount_spent", "review_score", "review_count", "review_rows")


def get_month_starts(first: date, last: date) -> list[date]:
    """Return the month start dates between `first` and `last`, inclusive."""
    months = range(first.year * 12 + first.month - 1, last.year * 12 + last.month)
    starts = (date(month // 12, month % 12 + 1, 1) for month in months)
    return [start for start in starts if start >= first]


def _next_snapshot_index(timestamp_col: str, dates: Sequence[date]) -> Column:
    """Return the index of the first snapshot date after the timestamp, using a per-day lookup.

    The timestamp must be earlier than the last date.
    """
    base_date = dates[0] - timedelta(days=1)
    index_by_day = [
        bisect_right(dates, base_date + timedelta(days=n))
        for n in range((dates[-1] - base_date).days)
    ]
    offset = F.greatest(
        F.datediff(truncate_to_day(timestamp_col), F.lit(base_date)), F.lit(0)
    )
    return F.get(literal_array(index_by_day, "int"), offset)


def _compute_review_deltas(
    reviews: DataFrame, dates: Sequence[date], rule: FlagRule
) -> DataFrame:
    """Return deltas that add each review version once effective and retract it once superseded."""
    reviews_in_range = reviews.filter(truncate_to_day("updated_at") < dates[-1])
    flagged = flag_reviews(reviews_in_range, rule, "review_id", "updated_at")
    versions = get_latest_records(
        flagged.withColumn("since", _next_snapshot_index("updated_at", dates)),
        ["review_id", "since"],
        "updated_at",
    )
    valid_until = F.lead("since").over(Window.partitionBy("review_id").orderBy("since"))
    sign = 1 - 2 * F.col("edge")
    flag = F.col("positive_review")
    return (
        versions.withColumn("until", valid_until)
        .select(
            "cid",
            flag,
            F.posexplode(F.array("since", "until")).alias("edge", "snapshot"),
        )
        .filter(has_customer_id("cid") & F.col("snapshot").isNotNull())
        .select(
            "cid",
            "snapshot",
            (sign * flag).alias("review_score"),
            F.when(flag.isNotNull(), sign).otherwise(0).alias("review_count"),
            sign.alias("review_rows"),
        )
    )


def compute_snapshots_as_of(
    purchases: DataFrame,
    reviews: DataFrame,
    dates: Sequence[date],
    rule: FlagRule = mentions_good,
) -> DataFrame:
    """Compute point-in-time metric snapshots as of midnight at the start of each date.

    The inputs are read once, regardless of the number of dates. Each purchase and review version
    becomes a delta at the first snapshot that includes it. A running sum per customer, over at
    most one row per date, then produces the snapshots.
    """
    dates = sorted(set(dates))
    spend_deltas = purchases.filter(
        is_valid() & (truncate_to_day() < dates[-1])
    ).select(
        F.col("customerid").alias("cid"),
        _next_snapshot_index("invoicedate", dates).alias("snapshot"),
        line_amount().alias("amount_spent"),
    )
    deltas = (
        spend_deltas.unionByName(
            _compute_review_deltas(reviews, dates, rule), allowMissingColumns=True
        )
        .groupBy("cid", "snapshot")
        .agg(*(F.sum(name).alias(name) for name in _TOTAL_COLUMNS))
    )
    window = Window.partitionBy("cid").orderBy("snapshot")
    num_snapshots = F.lead("snapshot", default=len(dates)).over(window) - F.col(
        "snapshot"
    )
    return (
        deltas.select(
            "cid",
            *(F.sum(name).over(window).alias(name) for name in _TOTAL_COLUMNS),
            F.slice(F.lit(dates), F.col("snapshot") + 1, num_snapshots).alias("dates"),
        )
        .filter(has_purchase_and_review())
        .select(
            "cid",
            "amount_spent",
            F.when(F.col("review_count") > 0, F.col("review_score")).alias(
                "review_score"
            ),
            "review_count",
            F.explode("dates").alias("insert_date"),
        )
    )


@job
def metric_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date = date(2023, 2, 1),
    last: date = CLOSING_DATE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Backfill snapshots for the first day of each month, overwriting only those dates."""
    dates = get_month_starts(first, last)
    if not dates:
        raise ValueError(f"No month starts between {first} and {last}")
    table = MetricTable(warehouse or Warehouse.temporary(spark))
    purchases, reviews = read_tables(spark, data_dir, "user_purchases", "reviews_raw")
    table.replace_days(
        compute_snapshots_as_of(purchases, ensure_min_parallelism(reviews), dates),
        dates,
    )
    return table.read()


def compare_snapshots(snapshots: DataFrame, old: date, new: date) -> DataFrame:
    """Return customers added, removed or changed between two dates, with old and new values."""
    measures = {
        "amount": "amount_spent",
        "score": "review_score",
        "count": "review_count",
    }
    pivoted = snapshots.groupBy("cid").agg(
        *(
            F.max(F.when(F.col("insert_date") == day, F.col(column))).alias(
                f"{prefix}_{name}"
            )
            for name, column in measures.items()
            for prefix, day in (("old", old), ("new", new))
        )
    )
    equality_checks = [
        F.col(f"old_{name}").eqNullSafe(F.col(f"new_{name}")) for name in measures
    ]
    change_type = (
        F.when(F.col("old_amount").isNull(), "added")
        .when(F.col("new_amount").isNull(), "removed")
        .otherwise("changed")
    )
    return pivoted.filter(~F.least(*equality_checks)).select(
        "cid", change_type.alias("change_type"), *pivoted.columns[1:]
    )


@job
def metric_snapshot_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    old: date = date(2024, 12, 1),
    new: date = CLOSING_DATE,
) -> DataFrame:
    """List the customers whose metric row was added, removed or changed between two dates."""
    purchases, reviews = read_tables(spark, data_dir, "user_purchases", "reviews_raw")
    return compare_snapshots(
        compute_snapshots_as_of(purchases, ensure_min_parallelism(reviews), [old, new]),
        old,
        new,
    )
