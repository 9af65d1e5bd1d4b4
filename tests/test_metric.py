"""Tests for the metric table, its external source tables and the daily run."""

from datetime import date
from types import SimpleNamespace

import pytest

from tests.support import (
    HEADER,
    make_csv_file_rows,
    line,
    add_row_numbers,
    make_csv_record,
    make_review,
    collect_sorted_rows,
)
from tillhouse.plans.metric import daily, keys
from tillhouse.plans.metric.history import (
    metric_backfill,
    metric_snapshot_changes,
    get_month_starts,
)
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources import catalog

DAY, NEXT_DAY = date(2024, 5, 6), date(2024, 5, 7)


def snapshot(spark, *customer_ids):
    df = spark.createDataFrame([(cid,) for cid in customer_ids], "cid string")
    return df.selectExpr(
        "cid", "1 AS amount_spent", "1 AS review_score", "1 AS review_count"
    )


def test_month_starts():
    assert get_month_starts(date(2023, 11, 2), date(2024, 1, 1)) == [
        date(2023, 12, 1),
        date(2024, 1, 1),
    ]


def test_drop_external_table_rejects_managed_table(spark, warehouse):
    spark.range(3).write.saveAsTable(warehouse.name_of("mine"))
    with pytest.raises(ValueError, match="not an external table"):
        catalog.drop_external_table(spark, warehouse.name_of("mine"))
    assert warehouse.read("mine").count() == 3


def test_namespace_cannot_be_reused_with_different_location(spark, warehouse, tmp_path):
    Warehouse(spark, warehouse.root.uri, warehouse.namespace)
    with pytest.raises(ValueError, match="belongs to"):
        Warehouse(spark, str(tmp_path / "elsewhere"), warehouse.namespace)


def test_daily_run_writes_one_snapshot_per_day(spark, data, warehouse, monkeypatch):
    data(reviews_raw=[make_review(1, "1", "good")])
    for today in (DAY, NEXT_DAY):
        monkeypatch.setattr(daily, "date", SimpleNamespace(today=lambda: today))
        data_dir = data(
            purchase_csv=make_csv_file_rows(str(today), HEADER, make_csv_record())
        )
        snapshots_df = daily.daily_run(spark, data_dir, warehouse=warehouse)
    assert collect_sorted_rows(snapshots_df) == [
        ("1", 3, 1, 1, DAY),
        ("1", 6, 1, 1, NEXT_DAY),
    ]


def test_review_edits_add_change_and_remove_customers_between_snapshots(spark, data):
    # The review texts are synthetic.
    reviews = [
        make_review(n, cid, "good") for n, cid in enumerate(("edits", "leaves", "same"))
    ]
    reviews += [
        make_review(0, "edits", None, "2024-12-05"),
        make_review(1, None, "good", "2024-12-31"),
    ]
    reviews += [
        make_review(2, "same", "bad", "2025-01-01"),
        make_review(3, "joins", "bad", "2024-12-01"),
    ]
    lines = [line(cid) for cid in ("edits", "leaves", "same", "joins")]
    data_dir = data(user_purchases=add_row_numbers(lines), reviews_raw=reviews)
    assert collect_sorted_rows(metric_snapshot_changes(spark, data_dir)) == [
        ("edits", "changed", 1, 1, 1, None, 1, 0),
        ("joins", "added", None, 1, None, 0, None, 1),
        ("leaves", "removed", 1, None, 1, None, 1, None),
    ]


def test_reports_and_normalizes_unmatched_join_keys(spark, data):
    lines = [
        line("7", 1),
        line("7", -1),
        line(" 007.0", 10),
        line("7.00", 100),
        line(""),
    ]
    data_dir = data(
        user_purchases=add_row_numbers(lines), positive_reviews=[("7", None), ("07", 1)]
    )
    assert collect_sorted_rows(keys.customer_match_coverage(spark, data_dir)) == [
        ("", 1, 0, 0, "neither"),
        (" 007.0", 1, 1, 0, "no_review"),
        ("07", 0, 0, 1, "no_valid_purchase"),
        ("7", 2, 1, 1, "matched"),
        ("7.00", 1, 1, 0, "no_review"),
    ]
    assert collect_sorted_rows(keys.metric_with_repaired_keys(spark, data_dir)) == [
        ("7", 11, 1, 1, 3)
    ]
