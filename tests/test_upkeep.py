"""Tests for data quality, change history, alert and retention jobs, with hand-computed results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.support import (
    at,
    sort_rows,
    line,
    add_row_numbers,
    make_review,
    collect_sorted_rows,
    count_shuffled_rows,
)
from tillhouse.plans.upkeep import alerts, changes, quality, retention


def test_replaces_only_ascii_double_quotes(spark, data):
    lines = [
        line("", invoice='""', product=r"[\"]", description='7" “WIDE”', country=None)
    ]
    replaced_df = quality.replace_quotes(
        spark, data(user_purchases=add_row_numbers(lines))
    )
    assert collect_sorted_rows(replaced_df) == [
        (1, "''", r"[\']", "7' “WIDE”", "", None)
    ]


def test_validity_breakdown_reports_count_and_amount_per_category(spark, data):
    lines = [
        line(" ", 2, "3"),
        line("a", 1, "1"),
        line("", -2, "-3"),
        line(None, 0, None),
    ]
    assert collect_sorted_rows(
        quality.purchase_validity_breakdown(
            spark, data(user_purchases=add_row_numbers(lines))
        )
    ) == [
        ("empty", "negative", "negative", False, 1, 6),
        ("missing", "zero", "missing", False, 1, None),
        ("present", "positive", "positive", True, 2, 7),
    ]


def test_price_at_exactly_ten_times_lower_median_is_not_an_outlier(spark, data):
    prices = ["0.199999", "0.2", "2", "3", "20", "20.000001", "0", "-50", None]
    lines = [line(None, -1, price) for price in prices] + [
        line(price="900", product=None)
    ]
    assert collect_sorted_rows(
        quality.price_outliers(spark, data(user_purchases=add_row_numbers(lines)))
    ) == [
        (1, "P1", Decimal("0.199999"), 2),
        (6, "P1", Decimal("20.000001"), 2),
    ]


def test_dedupe_keeps_smallest_key_and_distinguishes_null_from_empty(spark, data):
    lines = [line(None), line(""), line(None), line("a"), line("A"), line(None)]
    assert collect_sorted_rows(
        quality.dedupe_purchases(spark, data(user_purchases=add_row_numbers(lines)))
    ) == [
        (1, *line(None), 3),
        (2, *line(""), 1),
        (4, *line("a"), 1),
        (5, *line("A"), 1),
    ]


def test_fill_descriptions_breaks_ties_by_smallest_code_point(spark, data):
    present = [
        ("P1", "a"),
        ("P1", "a"),
        ("P1", "B"),
        ("P1", "B"),
        ("P1", " "),
        (None, "x"),
    ]
    unfillable = [("P2", ""), (None, None)]
    descriptions = [*present, *unfillable, ("P1", ""), ("P1", None)]
    lines = [line(product=product, description=text) for product, text in descriptions]
    expected = [(*row, False) for row in present + unfillable] + [("P1", "B", True)] * 2
    filled_df = quality.fill_descriptions(
        spark, data(user_purchases=add_row_numbers(lines))
    )
    assert collect_sorted_rows(filled_df) == add_row_numbers(expected)


def test_history_orders_versions_by_change_sequence_not_timestamp(spark, data):
    early = at("2025-01-01")
    late = at("2025-01-02")
    null_fields = (None,) * 8
    change_log = [
        (9, "I", early, 1, *line("c")),
        (7, "D", late, 1, *null_fields),
        (8, "D", late, 3, *null_fields),
    ]
    change_log += [(5, "U", late, 1, *line("b"))] * 2
    data_dir = data(
        user_purchases=add_row_numbers([line("a"), line("z")]),
        purchase_changes=change_log,
    )
    history_df = changes.purchase_history(spark, data_dir)
    assert collect_sorted_rows(
        history_df.select("purchaseid", "customerid", "from_change", "until_change")
    ) == [
        (1, "a", None, 5),
        (1, "b", 5, 7),
        (1, "c", 9, None),
        (2, "z", None, None),
    ]


def test_alert_ratio_and_difference_thresholds_are_inclusive(spark, data):
    weekly_counts = {
        None: [20] * 8 + [0],
        "half": [0, 0, 0, 39, 41, 90, 90, 90, 20],
        "over half": [40] * 8 + [21],
        "small gap": [19] * 8 + [38],
        "new": [0] * 4 + [1] * 4 + [21],
    }
    lines = [
        line(None, when=str(date(2024, 1, 1) + timedelta(weeks=week)), country=country)
        for country, counts in weekly_counts.items()
        for week, count in enumerate(counts)
        for _ in range(count)
    ]
    data_dir = data(user_purchases=add_row_numbers([*lines, line(when=None)]))
    alert_date = date(2024, 2, 26)
    assert collect_sorted_rows(alerts.daily_volume_alerts(spark, data_dir)) == [
        (None, alert_date, 0, 20.0, "low"),
        ("half", alert_date, 20, 40.0, "low"),
        ("new", alert_date, 21, 0.5, "high"),
    ]


def test_erasure_is_idempotent_and_raises_if_erased_data_remains(spark, data, reopen):
    old, new = "2023-12-31 23:59:59", "2024-01-01"
    lines = [
        line("gone", when=old),
        line("stays", -1, when=new),
        line("writes", when=old),
    ]
    data_dir = data(
        user_purchases=add_row_numbers(
            [*lines, line("undated", when=None), line(None, when=old)]
        ),
        positive_reviews=[("gone", 1), ("only flags", 1)],
        reviews_raw=[
            make_review(1, "gone", "x", old),
            make_review(1, None, "x", new),
            make_review(2, "writes", "x", new),
        ],
        review_labels=[(1, True, False), (2, True, False), (3, True, False)],
    )
    for _ in range(2):
        assert collect_sorted_rows(
            retention.erase_inactive_customers(spark, data_dir, warehouse=reopen())
        ) == [
            ("positive_reviews", "only flags", 1),
            ("review_labels", None, 2),
            ("reviews_raw", "writes", 1),
            *(
                ("user_purchases", cid, 1)
                for cid in (None, "", "stays", "undated", "writes")
            ),
        ]
    with pytest.raises(retention.ErasedDataRemainsError, match="user_purchases/v00000"):
        retention.erase_inactive_customers(
            spark, data_dir, cutoff=date(2025, 1, 1), warehouse=reopen()
        )


@pytest.fixture
def unwritten(warehouse, monkeypatch, configure, as_if_large):
    """A warehouse whose `replace` is stubbed to return the DataFrame without writing it."""
    configure({"spark.sql.adaptive.enabled": "false"})
    monkeypatch.setattr(warehouse, "replace", lambda table, df: df)
    return warehouse


@pytest.fixture
def few_changes(data):
    change_log = [
        (key, "U", at("2025-01-01"), key, *line("new")) for key in range(100, 2001, 100)
    ]
    return data(
        user_purchases=add_row_numbers([line("old")] * 2000),
        purchase_changes=change_log,
    )


def test_merge_does_not_shuffle_unchanged_purchases(spark, few_changes, unwritten):
    merged_df = changes.merge_purchase_changes(spark, few_changes, warehouse=unwritten)
    assert count_shuffled_rows(merged_df, "purchaseid") < 200
    assert collect_sorted_rows(merged_df) == add_row_numbers(
        line("old" if n % 100 else "new") for n in range(1, 2001)
    )


def test_history_does_not_shuffle_unchanged_purchases(spark, few_changes, unwritten):
    history_df = changes.purchase_history(spark, few_changes, warehouse=unwritten)
    assert count_shuffled_rows(history_df, "description") < 200
    initial_versions = [
        (n, *line("old"), None, None if n % 100 else n) for n in range(1, 2001)
    ]
    updated_versions = [(n, *line("new"), n, None) for n in range(100, 2001, 100)]
    assert collect_sorted_rows(history_df) == sort_rows(
        initial_versions + updated_versions
    )


def test_dedupe_bounds_partition_size_and_preaggregates_duplicates(
    spark, data, unwritten, monkeypatch
):
    monkeypatch.setattr(quality, "_LINES_PER_TASK", 100, raising=False)
    unique_lines = [line(str(n)) for n in range(2000)]
    data_dir = data(user_purchases=add_row_numbers(unique_lines + [line(None)] * 3000))
    deduped_df = quality.dedupe_purchases(spark, data_dir, warehouse=unwritten)
    assert count_shuffled_rows(deduped_df, "description") == 2001
    assert max(deduped_df.rdd.glom().map(len).collect()) <= 100
    assert collect_sorted_rows(deduped_df) == add_row_numbers(
        [(*x, 1) for x in unique_lines] + [(*line(None), 3000)]
    )
