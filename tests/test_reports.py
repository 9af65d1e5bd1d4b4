"""Test the revenue, customer and sentiment reports against hand-computed results.

The review texts are synthetic.
"""

from datetime import date

import pytest

from tests.support import (
    assert_same_rows,
    at,
    line,
    add_row_numbers,
    make_review,
    collect_sorted_rows,
)
from tillhouse.plans.analytics import (
    baskets,
    customers,
    revenue,
    sentiment,
    star_schema,
)


@pytest.fixture
def run(spark, data):
    def run_job(job, lines, **tables):
        return collect_sorted_rows(
            job(spark, data(user_purchases=add_row_numbers(lines), **tables))
        )

    return run_job


def test_deciles_break_ties_by_id_and_may_skip_numbers(run):
    lines = [line("a", 5), line("B", 5), line("c", 1), line("silent", 9)]
    flags = [("a", 1), ("a", 0), ("B", None), ("c", 1)]
    assert run(sentiment.spend_deciles_sentiment, lines, positive_reviews=flags) == [
        (1, 1, 5, 5, 5, None, 0, None),
        (4, 1, 5, 5, 5, 1, 2, 0.5),
        (7, 1, 1, 1, 1, 1, 1, 1.0),
    ]


def test_rank_correlation_uses_average_rank_for_ties(run):
    lines = [line("a", 1), line("b", 2), line("c", 6), line("d", 9)]
    flags = [("a", 0), ("b", 1), ("c", 1), ("d", None)]
    actual = run(sentiment.spend_sentiment_correlation, lines, positive_reviews=flags)
    assert_same_rows(actual, [(3, 2 / (14 * 2 / 3) ** 0.5, 1.5 / (2 * 1.5) ** 0.5)])


def test_buyer_sentiment_deduplicates_buyers_per_product(run):
    lines = [
        line("a"),
        line("a"),
        line("b"),
        line("c"),
        line("c", product="P2"),
        line("", 9),
    ]
    flags = [("a", 1), ("a", 1), ("a", 1), ("b", 0), ("c", None)]
    assert run(sentiment.product_buyer_sentiment, lines, positive_reviews=flags) == [
        ("P1", 4, 3, 2, 0.5),
        ("P2", 1, 1, 0, None),
    ]


def test_last_purchase_includes_purchase_at_review_timestamp(run):
    noon = "2024-06-01 12:00"
    lines = [
        line(when=noon),
        line(when=noon, invoice="I2"),
        line(quantity=0, when=noon),
    ]
    lines += [line(when=f"{noon}:00.000001"), line(when=None)]
    reviews = [
        make_review(1, "9", "x", "2024-01-01"),
        make_review(1, "1", "x", noon),
        make_review(2, "1", "x", "2024-01-01"),
    ]
    assert run(sentiment.review_last_purchase, lines, reviews_raw=reviews) == [
        (1, "1", at(noon), 2, "I2", at(noon)),
        (2, "1", at("2024-01-01"), None, None, None),
    ]


def test_spend_around_review_excludes_window_start_and_includes_window_end(run):
    times = [
        "05-02 12:00",
        "05-02 12:00:01",
        "06-01 12:00",
        "07-01 12:00",
        "07-01 12:00:01",
    ]
    lines = [
        line(quantity=10**power, when=f"2024-{time}")
        for power, time in enumerate(times)
    ]
    reviews = [
        make_review(n, cid, "Good!", "2024-06-01 12:00")
        for n, cid in enumerate(("1", "2", ""))
    ]
    assert run(sentiment.spend_around_review, lines, reviews_raw=reviews) == [
        (0, "1", 1, 110, 1000),
        (1, "2", 1, 0, 0),
    ]


def test_rollup_separates_null_groups_from_subtotals_and_counts_distinct_per_level(run):
    lines = [
        line("a", 1),
        line("a", 2, when="2024-07-31"),
        line("b", 4, when=None, invoice=None, country=None),
    ]
    assert run(revenue.revenue_rollup, lines) == [
        ("country", None, None, 4, 1, 0, 1),
        ("country", "Veldoria", None, 3, 2, 1, 1),
        ("country_month", None, None, 4, 1, 0, 1),
        ("country_month", "Veldoria", date(2024, 6, 1), 1, 1, 1, 1),
        ("country_month", "Veldoria", date(2024, 7, 1), 2, 1, 1, 1),
        ("total", None, None, 7, 3, 1, 2),
    ]


def test_net_spend_subtracts_returns(run):
    lines = [
        line("a", 4, "2"),
        line("a", -1, "2"),
        line("b", -(2**31)),
        line("c", 0),
        line("d", -1, "-1"),
    ]
    assert run(revenue.net_spend, lines) == [
        ("a", 8, 2, 6, 0.25),
        ("b", 0, 2**31, -(2**31), None),
    ]


def test_return_matches_latest_sale_of_same_product(run):
    sales = [
        line(quantity=9, when="2024-06-01 23:59"),
        line(quantity=2, when="2024-06-01 23:59"),
    ]
    returns = [
        line(quantity=-2, when="2024-06-01 23:59"),
        line(quantity=-3, when="2024-06-02 00:00"),
        line(quantity=-1, when="2024-06-01 23:58"),
        line(quantity=-1, when="2024-06-02", product="P2"),
    ]
    assert run(revenue.match_returns, sales + returns) == [
        (3, 2, 0, False),
        (4, 2, 1, True),
        (5, None, None, None),
        (6, None, None, None),
    ]


def test_rfm_assigns_equal_scores_to_ties(run):
    lines = [
        line("a", 1, when="2024-12-31 23:00"),
        line("b", 5, when="2024-12-31", invoice=None),
    ]
    lines += [
        line("c", 1, when="2025-01-03"),
        line("c", 4, invoice="I2"),
        line("d", when=None),
    ]
    assert run(customers.customer_rfm, lines) == [
        ("a", 1, 1, 1, 1, 2, 1),
        ("b", 1, 0, 5, 1, 1, 2),
        ("c", -2, 2, 5, 4, 4, 2),
    ]


def test_cohort_retention_uses_calendar_months(run):
    purchases = [
        ("a", "2023-12-31 23:59"),
        ("a", "2024-01-01"),
        ("a", "2024-01-31"),
        ("b", "2023-12-01"),
    ]
    lines = [
        line(customer, when=time)
        for customer, time in [*purchases, ("c", "2024-03-05")]
    ]
    assert run(
        revenue.cohort_retention, [*lines, line("c", -1, when="2023-01-01")]
    ) == [
        (date(2023, 12, 1), 0, 2, 2, 1.0),
        (date(2023, 12, 1), 1, 1, 2, 0.5),
        (date(2024, 3, 1), 0, 1, 1, 1.0),
    ]


def test_trailing_window_spans_thirty_calendar_days(run):
    days = ["2024-06-01 23:00", "2024-06-30", "2024-07-01", "2024-07-01 08:00"]
    lines = [line(quantity=10**power, when=day) for power, day in enumerate(days)]
    assert run(revenue.trailing_spend, lines) == [
        ("1", date(2024, 6, 1), 1, 1, 1),
        ("1", date(2024, 6, 30), 10, 11, 11),
        ("1", date(2024, 7, 1), 1100, 1110, 1111),
    ]


def test_copurchased_products_are_ranked_by_basket_count_then_stock_code(run):
    codes_by_invoice = {"I1": "aaB", "I2": "aBc", "I3": "d", "I4": "a"}
    lines = [
        line("", invoice=invoice, product=code)
        for invoice in codes_by_invoice
        for code in codes_by_invoice[invoice]
    ]
    expected = [
        ("B", 1, "a", 2, 1.0, 4 / 3),
        ("B", 2, "c", 1, 0.5, 2.0),
        ("a", 1, "B", 2, 2 / 3, 4 / 3),
        ("a", 2, "c", 1, 1 / 3, 4 / 3),
        ("c", 1, "B", 1, 1.0, 2.0),
        ("c", 2, "a", 1, 1.0, 4 / 3),
    ]
    assert_same_rows(run(baskets.products_bought_together, lines), expected)


def test_customers_are_linked_transitively_excluding_guests_and_blank_invoices(run):
    customer_invoices = [
        ("c", "I1"),
        ("b", "I1"),
        ("b", "I2"),
        ("", "I2"),
        ("", "I3"),
        ("d", "I3"),
        ("d", ""),
        ("c", ""),
    ]
    lines = [line(customer, invoice=invoice) for customer, invoice in customer_invoices]
    assert run(customers.linked_customers, [*lines, line("a", -1, invoice="I2")]) == [
        *((customer, "a", 3, 4) for customer in "abc"),
        ("d", "d", 1, 2),
    ]


def test_surrogate_keys_are_stable_when_dimension_members_are_added(
    spark, data, reopen
):
    lines = [
        line("m", -2, "3", country="b"),
        line("m", country="B"),
        line("m", country=""),
    ]
    lines.append(line("", None, when=None, product=""))
    data_dir = data(
        user_purchases=add_row_numbers(lines), positive_reviews=[("m", None), ("", 1)]
    )
    first_run = collect_sorted_rows(
        star_schema.sales_star_schema(spark, data_dir, warehouse=reopen())
    )
    dimension_values = (1, "m", "B", None, 0, 1, "P1", "MUG", 1, date(2024, 6, 1))
    assert first_run[0] == (1, "I1", -2, -6, *dimension_values)
    assert first_run[3] == (4, "I1", None, None, 0, *[None] * 4, 0, None, None, 0, None)

    data(
        user_purchases=add_row_numbers(
            [line("a", when="2023-01-01", product="A", description=None)], 5
        )
    )
    *existing_rows, new_row = collect_sorted_rows(
        star_schema.sales_star_schema(spark, data_dir, warehouse=reopen())
    )
    assert existing_rows == first_run
    assert new_row[4:] == (
        2,
        "a",
        "Veldoria",
        None,
        0,
        2,
        "A",
        None,
        2,
        date(2023, 1, 1),
    )
