"""Sessionization of the purchase stream.

Spark's session windows need a watermark, or else rewrite all sessions in every batch. Here the
stored sessions are the state, and each batch only recomputes those for its customers and time range.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import scratch
from tillhouse.functions.purchases import is_valid_and_dated, line_amount
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.sessions import merge_spans, to_spans
from tillhouse.registry import job
from tillhouse.sinks.upserts import DELETED_COLUMN, UpsertTable
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.streaming.runner import Stream

_SESSION_KEY = ["customerid", "started_at"]
_SUM_COLUMNS = ["line_count", "amount"]


def _to_purchase_spans(purchases_df: DataFrame, gap: timedelta) -> DataFrame:
    return to_spans(purchases_df, "customerid", "invoicedate", _SUM_COLUMNS, gap)


def compute_session_changes(
    existing_df: DataFrame | None, spans_df: DataFrame, gap: timedelta
) -> DataFrame:
    """Return upserts for new, extended or merged sessions, and deletes for superseded ones."""
    if existing_df is None:
        return merge_spans(spans_df, "customerid", _SUM_COLUMNS, gap)
    spans_df = scratch.stage(spans_df)
    time_bounds_df = spans_df.groupBy("customerid").agg(
        (F.min("started_at") - F.lit(gap)).alias("earliest"),
        (F.max("ended_at") + F.lit(gap)).alias("latest"),
    )
    affected_df = scratch.stage(
        join_dimension(existing_df, time_bounds_df, ["customerid"])
        .filter("ended_at >= earliest AND started_at <= latest")
        .select(*existing_df.columns)
    )
    merged_df = merge_spans(
        spans_df.unionByName(affected_df), "customerid", _SUM_COLUMNS, gap
    )
    changes_df = merged_df.join(affected_df.select(*_SESSION_KEY), _SESSION_KEY, "full")
    return changes_df.withColumn(DELETED_COLUMN, F.col("ended_at").isNull())


@job
def stream_shopping_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    gap: timedelta = timedelta(minutes=30),
    warehouse: Warehouse | None = None,
    files_per_batch: int | None = None,
    check_every: timedelta | None = None,
) -> DataFrame:
    """Group each customer's purchases into sessions separated by more than `gap`.

    A late-arriving purchase can extend a session or merge two. Superseded sessions are deleted.
    """
    stream = Stream(spark, "shopping_sessions", warehouse, files_per_batch, check_every)
    purchases_df = (
        stream.follow(data_dir, "user_purchases")
        .filter(is_valid_and_dated())
        .select(
            "customerid",
            "invoicedate",
            F.lit(1).alias("line_count"),
            line_amount().alias("amount"),
        )
    )
    sessions_table = UpsertTable(
        stream.warehouse,
        stream.name,
        _to_purchase_spans(purchases_df, gap).schema,
        _SESSION_KEY,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes_df = compute_session_changes(
            sessions_table.before(batch_id), _to_purchase_spans(batch_df, gap), gap
        )
        sessions_table.upsert(changes_df, batch_id)

    stream.run(purchases_df, write_batch)
    return sessions_table.read()
