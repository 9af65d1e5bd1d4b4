"""Test that streaming output is independent of arrival order, batching, restarts and replays."""

import random
import threading
from datetime import timedelta

import pytest
from tests.support import (
    HEADER,
    at,
    line,
    add_row_numbers,
    make_csv_record,
    collect_sorted_rows,
)
from tillhouse.sinks import upserts
from tillhouse.sources.tables import read_table
from tillhouse.streaming import aggregates, bucket, visits

STREAMS = {
    aggregates.stream_reviews_transform: ["reviews_raw"],
    aggregates.stream_behavior_metric: ["user_purchases", "positive_reviews"],
    aggregates.stream_valid_purchases: ["purchase_changes"],
    aggregates.stream_daily_revenue: ["user_purchases"],
    visits.stream_shopping_sessions: ["user_purchases"],
    bucket.file_arrival_ingest: ["purchase_csv"],
}


def test_late_purchase_merges_two_sessions(spark, data, warehouse):
    def ingest_and_get_sessions(*times):
        lines = add_row_numbers(line(when=f"2024-06-01 {time}") for time in times)
        sessions_df = visits.stream_shopping_sessions(
            spark, data(user_purchases=lines), warehouse=warehouse, files_per_batch=1
        )
        return collect_sorted_rows(sessions_df.select("started_at", "line_count"))

    assert len(ingest_and_get_sessions("10:00", "11:00")) == 2
    assert ingest_and_get_sessions("10:30", "09:45") == [(at("2024-06-01 09:45"), 4)]


def test_quarantined_records_are_reprocessed_when_header_arrives(
    spark, data, warehouse
):
    def ingest_and_get_state(*records):
        rows = [("file-to-watch-1", record_no, raw) for record_no, raw in records]
        valid_df = bucket.file_arrival_ingest(
            spark, data(purchase_csv=rows), warehouse=warehouse
        )
        quarantine_df = warehouse.read(bucket.QUARANTINE_TABLE)
        return valid_df.count(), collect_sorted_rows(
            quarantine_df.select("record_no", "reason")
        )

    assert ingest_and_get_state((1, make_csv_record()), (2, b"a,b")) == (
        0,
        [(1, "header"), (2, "header")],
    )
    assert ingest_and_get_state((0, HEADER)) == (1, [(2, "shape")])
    assert ingest_and_get_state((3, make_csv_record())) == (2, [(2, "shape")])


def test_watch_bucket_ingests_matching_files_or_times_out(spark, tmp_path, reopen):
    bucket_dir = tmp_path / "bucket"
    bucket_dir.mkdir()

    def put_object(key):
        (tmp_path / key).write_bytes(
            HEADER + b"\r\n" + make_csv_record(description='"two\nlines"')
        )
        (tmp_path / key).rename(bucket_dir / key)

    def watch(seconds, wait_for_new=False):
        ingested_df = bucket.watch_bucket(
            spark,
            "",
            bucket=str(bucket_dir),
            check_every=timedelta(seconds=0.5),
            wait_limit=timedelta(seconds=seconds),
            wait_for_new=wait_for_new,
            warehouse=reopen(),
        )
        return collect_sorted_rows(ingested_df.select("object_key", "description"))

    put_object("other.csv")
    with pytest.raises(TimeoutError, match="file-to-watch"):
        watch(seconds=1)
    threading.Timer(2, put_object, ["file-to-watch-1.csv"]).start()
    assert watch(seconds=120) == [("file-to-watch-1.csv", "two\nlines")]
    put_object("file-to-watch-2.csv")
    assert [key for key, _ in watch(seconds=0)] == [
        "file-to-watch-1.csv",
        "file-to-watch-2.csv",
    ]
    with pytest.raises(TimeoutError):
        watch(seconds=0, wait_for_new=True)


def test_small_upsert_batches_do_not_rewrite_table(spark, warehouse, monkeypatch):
    monkeypatch.setattr(upserts, "_MOST_FOLDERS", 3)
    initial_df = spark.range(20_000).selectExpr("nullif(id, 0) AS k", "0 AS v")
    table = upserts.UpsertTable(warehouse, "t", initial_df.schema, ["k"], initial_df)
    initial_files = set(table.read().inputFiles())
    batches = [
        (1, 1, False),
        (None, 2, False),
        (2, 0, True),
        (1, 3, False),
        (3, 0, True),
        (3, 4, False),
    ]
    for batch_id, row in enumerate(batches):
        table.upsert(
            spark.createDataFrame([row], "k bigint, v int, _deleted boolean"), batch_id
        )
    assert collect_sorted_rows(table.read().filter("k IS NULL OR k < 5")) == [
        (None, 2),
        (1, 3),
        (3, 4),
        (4, 0),
    ]
    assert initial_files < set(table.read().inputFiles())
    assert len({path.split("/")[-2] for path in table.read().inputFiles()}) <= 3
