"""Tests that sketch estimates are within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tests.support import run_sql, get_sample_data_dir, table_to_tuples
from tillhouse.equivalents import load_equivalent_sql
from tillhouse.plans.analytics import estimates


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, odd_data):
    return odd_data if request.param == "odd" else get_sample_data_dir("sf0.1")


def valid(data_dir, columns):
    return table_to_tuples(
        run_sql(
            data_dir, f"SELECT {columns} FROM ({load_equivalent_sql('valid_lines')})"
        )
    )


def group_sets_by_date(pairs):
    groups = defaultdict(set)
    for day, member in pairs:
        if day and member:
            groups[day].add(member)
    return groups


def is_within_tolerance(estimate, exact_set, scale=None):
    return abs(estimate - len(exact_set)) <= max(2, 0.05 * len(scale or exact_set))


def test_active_customers(spark, data_dir, warehouse):
    buyers = group_sets_by_date(
        valid(data_dir, "DISTINCT invoicedate::DATE, customerid")
    )
    rows = estimates.approx_active_customers(
        spark, data_dir, warehouse=warehouse
    ).collect()
    assert sorted(row.purchase_date for row in rows) == sorted(buyers)
    for day, daily_count, rolling_count in rows:
        assert is_within_tolerance(daily_count, buyers[day])
        assert is_within_tolerance(
            rolling_count, set().union(*(buyers[day - timedelta(n)] for n in range(30)))
        )
    sketches_df = warehouse.read("daily_customer_sketches")
    all_time_count = estimates.estimate_distinct_customers(
        sketches_df, min(buyers), max(buyers)
    )
    assert is_within_tolerance(all_time_count, set().union(*buyers.values()))


def test_line_amount_quantiles(spark, data_dir):
    amounts_by_country = defaultdict(list)
    for country, amount in valid(data_dir, "country, amount"):
        amounts_by_country[country].append(float(amount))
    rows = estimates.approx_line_amount_quantiles(spark, data_dir).collect()
    assert len(rows) == 5 * len(amounts_by_country)
    for country, pct, count, amount in rows:
        amounts = amounts_by_country[country]
        amounts.sort()
        min_rank = bisect_left(amounts, amount) + 1
        max_rank = bisect_right(amounts, amount)
        tolerance = 0.002 * count + 1
        assert count == len(amounts) and min_rank <= max_rank
        assert min_rank - tolerance <= count * pct / 100 <= max_rank + tolerance


def test_heavy_keys(spark, data_dir):
    table = run_sql(
        data_dir, "SELECT customerid, stockcode, invoiceno FROM user_purchases"
    )
    exact_counts = Counter(
        (name, value)
        for name in table.column_names
        for value in table[name].drop_null().to_pylist()
    )
    approx_counts = {
        row[:2]: row[2]
        for row in estimates.approx_heavy_keys(spark, data_dir).collect()
    }
    assert all(
        key in approx_counts
        for key, count in exact_counts.items()
        if count >= 0.005 * len(table)
    )
    for key, estimate in approx_counts.items():
        assert exact_counts[key] >= 0.003 * len(table)
        assert abs(estimate - exact_counts[key]) <= 0.001 * len(table)


def test_buyer_reviewer_overlap(spark, data_dir):
    buyers = group_sets_by_date(
        valid(data_dir, "DISTINCT date_trunc('month', invoicedate)::DATE, customerid")
    )
    reviews_table = run_sql(
        data_dir, "SELECT date_trunc('month', reviewed_at)::DATE, cid FROM reviews_raw"
    )
    reviewers = group_sets_by_date(table_to_tuples(reviews_table))
    rows = estimates.approx_buyer_reviewer_overlap(spark, data_dir).collect()
    assert sorted(row.month_start for row in rows) == sorted({*buyers, *reviewers})
    for month, buyer_count, reviewer_count, overlap_count in rows:
        assert is_within_tolerance(buyer_count, buyers[month]) and is_within_tolerance(
            reviewer_count, reviewers[month]
        )
        assert is_within_tolerance(
            overlap_count,
            buyers[month] & reviewers[month],
            scale=buyers[month] | reviewers[month],
        )
