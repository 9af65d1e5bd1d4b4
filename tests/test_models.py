"""Test the models and basket mining against holdout outcomes or brute-force results."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import mean

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    assert_same_rows,
    at,
    line,
    add_row_numbers,
    collect_sorted_rows,
    run_sql,
    get_sample_data_dir,
    table_to_tuples,
)
from tillhouse.equivalents import load_equivalent_sql
from tillhouse.models import recommendations
from tillhouse.models.classifier import learned_behavior_metric, review_classifier
from tillhouse.models.evaluation import evaluate_classifier
from tillhouse.models.forecast import revenue_forecast, forecast_shop_revenue
from tillhouse.models.propagation import sentiment_propagation
from tillhouse.models.recommendations import product_recommendations
from tillhouse.models.repeat_purchase import repeat_purchase_model
from tillhouse.models.segments import customer_segments
from tillhouse.models.topics import review_topics
from tillhouse.plans.analytics.baskets import frequent_baskets

VALID_LINES_SQL = f"({load_equivalent_sql('valid_lines')})"
LATEST_REVIEWS_SQL = f"({load_equivalent_sql('newest_reviews')})"


def select(data_dir, sql):
    return table_to_tuples(run_sql(data_dir, f"SELECT {sql}"))


def group_by_key(pairs):
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


def area_under_roc(scores, labels):
    ranks = pd.Series(scores).rank().to_numpy()
    labels = np.array(labels)
    positives = labels.sum()
    negatives = (~labels).sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_classifier_accuracy_and_auc_on_holdout_set(spark, warehouse):
    data_dir = get_sample_data_dir("sf0.1")
    scored_df = review_classifier(spark, data_dir, warehouse=warehouse).dropna(
        subset="probability"
    )
    labels = run_sql(data_dir, "FROM review_labels WHERE holdout AND liked IS NOT NULL")
    holdout_pdf = scored_df.toPandas().merge(labels.to_pandas())
    accuracy = (holdout_pdf.positive_review == holdout_pdf.liked).mean()
    auc = area_under_roc(holdout_pdf.probability, holdout_pdf.liked)
    assert accuracy >= 0.85 and auc >= 0.9
    reported_metrics = warehouse.read("review_model_quality").first()
    assert reported_metrics == pytest.approx((len(holdout_pdf), accuracy, auc))


def test_classifier_ignores_holdout_labels_and_reuses_saved_model(spark, data, reopen):
    data_dir = get_sample_data_dir("sf0.001")
    first_run = collect_sorted_rows(
        review_classifier(spark, data_dir, warehouse=reopen())
    )
    unlabelled_dir = data(
        reviews_raw=select(data_dir, "* FROM reviews_raw ORDER BY cid")
    )
    assert (
        collect_sorted_rows(
            review_classifier(spark, unlabelled_dir, warehouse=reopen(), retrain=False)
        )
        == first_run
    )
    flipped_labels = select(
        data_dir, "review_id, liked <> holdout, holdout FROM review_labels"
    )
    assert (
        collect_sorted_rows(
            review_classifier(spark, data(review_labels=flipped_labels))
        )
        == first_run
    )


def test_learned_metric_sums_stored_flags(spark, odd_data, warehouse, as_if_large):
    metric_df = learned_behavior_metric(spark, odd_data, warehouse=warehouse).drop(
        "insert_date"
    )
    texts = dict(select(odd_data, f"review_id, review_text FROM {LATEST_REVIEWS_SQL}"))
    stored_rows = warehouse.read("learned_review_flags").collect()
    assert sorted(row.review_id for row in stored_rows) == sorted(texts)
    probs_by_text = group_by_key(
        (texts[row.review_id], row.probability) for row in stored_rows
    )
    assert probs_by_text.pop(None) == {None}
    assert all(
        len(probs) == 1 and 0 <= min(probs) <= 1 for probs in probs_by_text.values()
    )

    expected = []
    for cid, amount_spent in table_to_tuples(
        run_sql(odd_data, load_equivalent_sql("amount_spent"))
    ):
        flags = [row.positive_review for row in stored_rows if row.cid == cid]
        non_null = [flag for flag in flags if flag is not None]
        if flags:
            expected.append(
                (cid, amount_spent, sum(non_null) if non_null else None, len(non_null))
            )
    assert_same_rows(collect_sorted_rows(metric_df), expected)


def test_segments_are_compact_and_deterministic(spark, configure):
    segments_pdf = customer_segments(spark, get_sample_data_dir("sf0.01")).toPandas()
    features = np.log1p(
        segments_pdf[["recency_days", "active_days", "amount_spent"]].astype(float)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(segments_pdf.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.97
    assert (
        distances[segments_pdf.index, segments_pdf.segment].sum()
        <= 0.32 * features.size
    )

    configure(
        {"spark.sql.shuffle.partitions": "7", "spark.sql.adaptive.enabled": "false"}
    )
    rerun_df = customer_segments(spark, get_sample_data_dir("sf0.01"))
    assert_same_rows(
        collect_sorted_rows(rerun_df), segments_pdf.itertuples(index=False, name=None)
    )


def test_segments_handle_edge_cases_and_identical_customers(spark, odd_data, data):
    expected = select(
        odd_data,
        f"""customerid, max(max(invoicedate::DATE)) OVER () - max(invoicedate::DATE),
            count(DISTINCT invoicedate::DATE), sum(amount)
            FROM {VALID_LINES_SQL} WHERE invoicedate IS NOT NULL GROUP BY customerid""",
    )
    assert_same_rows(
        collect_sorted_rows(customer_segments(spark, odd_data).drop("segment")),
        expected,
    )
    identical_df = customer_segments(
        spark, data(user_purchases=add_row_numbers([line("a"), line("b")]))
    )
    assert collect_sorted_rows(identical_df.select("segment")) == [(0,), (0,)]


def test_repeat_purchase_model_predicts_without_data_leakage(spark, data):
    data_dir = get_sample_data_dir("sf0.01")
    scored_df = repeat_purchase_model(spark, data_dir)
    scored_pdf = scored_df.toPandas()
    assert area_under_roc(scored_pdf.probability, scored_pdf.bought_again) >= 0.8
    assert abs(scored_pdf.probability.mean() - scored_pdf.bought_again.mean()) <= 0.1
    pre_cutoff_dir = data(
        user_purchases=select(
            data_dir, "* FROM user_purchases WHERE invoicedate < '2024-10-01'"
        )
    )
    pre_cutoff_df = repeat_purchase_model(spark, pre_cutoff_dir)
    assert collect_sorted_rows(
        pre_cutoff_df.drop("bought_again")
    ) == collect_sorted_rows(scored_df.drop("bought_again"))


def test_repeat_purchase_labels_at_window_boundaries(spark, data, odd_data):
    repeat_times = {
        "on the day": "2024-10-01",
        "just in": "2024-12-29 23:59",
        "too late": "2024-12-30",
    }
    lines = [
        line(name, when=time)
        for name in repeat_times
        for time in ("2024-09-30 23:59", repeat_times[name])
    ]
    lines += [line("new", when="2024-10-01"), line("undated", when=None)]
    scored_df = repeat_purchase_model(
        spark, data(user_purchases=add_row_numbers(lines))
    )
    assert collect_sorted_rows(scored_df) == [
        ("just in", 0.5, True),
        ("on the day", 0.5, True),
        ("too late", 0.5, False),
    ]
    assert all(
        0 <= row.probability <= 1
        for row in repeat_purchase_model(spark, odd_data).collect()
    )


def bought(data_dir, comparison_op, cutoff):
    lines_sql = f"{VALID_LINES_SQL} WHERE stockcode IS NOT NULL AND invoicedate {comparison_op} '{cutoff}'"
    return group_by_key(
        select(data_dir, f"DISTINCT customerid, stockcode FROM {lines_sql}")
    )


def validate_and_get_recommendations(spark, data_dir, cutoff=date(2024, 10, 1)):
    history = bought(data_dir, "<", cutoff)
    catalogue = set().union(*history.values())
    recs_by_customer = defaultdict(list)
    for customer, *rec in collect_sorted_rows(
        product_recommendations(spark, data_dir, cutoff=cutoff)
    ):
        recs_by_customer[customer].append(rec)
    assert recs_by_customer.keys() <= history.keys()
    for customer, purchased in history.items():
        ranks, codes, scores = (
            [rec[i] for rec in recs_by_customer[customer]] for i in range(3)
        )
        assert ranks == list(range(1, min(10, len(catalogue) - len(purchased)) + 1))
        assert len((set(codes) & catalogue) - purchased) == len(codes)
        assert scores == sorted(scores, reverse=True)
    return {
        customer: {code for _, code, _ in recs}
        for customer, recs in recs_by_customer.items()
    }


@pytest.mark.parametrize("cutoff", [date(2024, 10, 1), date(2024, 7, 1)])
def test_recommendations_outperform_popularity_baseline(spark, cutoff):
    data_dir = get_sample_data_dir("sf0.1")
    history = bought(data_dir, "<", cutoff)
    future = bought(data_dir, ">=", cutoff)
    buyer_counts = Counter(code for purchased in history.values() for code in purchased)
    best_sellers = sorted(buyer_counts, key=lambda code: (-buyer_counts[code], code))
    hits = baseline_hits = 0
    for customer, codes in validate_and_get_recommendations(
        spark, data_dir, cutoff
    ).items():
        candidates = [code for code in best_sellers if code not in history[customer]]
        hits += len(codes & future[customer])
        baseline_hits += len(set(candidates[:10]) & future[customer])
    assert hits >= 1.7 * baseline_hits


def test_recommendations_with_few_candidate_products(
    spark, odd_data, as_if_large, monkeypatch
):
    monkeypatch.setattr(recommendations, "_BLOCK_USERS", 4)
    monkeypatch.setattr(recommendations, "_BLOCK_ITEMS", 3)
    assert any(validate_and_get_recommendations(spark, odd_data).values())


@pytest.mark.parametrize(
    "start, limit", [(date(2024, 12, 4), 0.85), (date(2024, 7, 10), 0.92)]
)
def test_forecast_outperforms_trailing_mean_baseline(spark, start, limit):
    data_dir = get_sample_data_dir("sf0.1")
    lookback_filter = (
        f"invoicedate >= '{start - timedelta(28)}' AND invoicedate < '{start}'"
    )
    baseline = dict(
        select(
            data_dir,
            f"country, sum(amount) / 28 FROM {VALID_LINES_SQL} WHERE {lookback_filter} GROUP BY 1",
        )
    )
    rows = revenue_forecast(spark, data_dir, start=start).collect()
    error = sum(abs(row.forecast - float(row.actual)) for row in rows)
    assert error <= limit * sum(
        abs(baseline.get(row.country, 0) - float(row.actual)) for row in rows
    )


def test_forecast_has_no_data_leakage(spark, odd_data, data):
    rows = collect_sorted_rows(revenue_forecast(spark, odd_data))
    daily_revenue = select(
        odd_data,
        f"country, invoicedate::DATE, sum(amount) FROM {VALID_LINES_SQL} GROUP BY 1, 2",
    )
    actuals = {(country, day): revenue for country, day, revenue in daily_revenue}
    known_countries = {
        country
        for country, day in actuals
        if country is not None and str(day) < "2024-12-04"
    }
    assert Counter(row[0] for row in rows) == dict.fromkeys(known_countries, 28)
    for country, day, forecast, actual in rows:
        assert (
            math.isfinite(forecast)
            and forecast >= 0
            and actual == actuals.get((country, day), 0)
        )
    pre_cutoff_dir = data(
        user_purchases=select(
            odd_data, "* FROM user_purchases WHERE invoicedate < '2024-12-04'"
        )
    )
    assert collect_sorted_rows(
        revenue_forecast(spark, pre_cutoff_dir).drop("actual")
    ) == [row[:3] for row in rows]


def test_forecast_is_zero_for_long_inactive_country(spark, data):
    forecast_df = revenue_forecast(
        spark, data(user_purchases=add_row_numbers([line(when="2020-01-01")]))
    )
    assert (
        collect_sorted_rows(forecast_df.select("country", "forecast"))
        == [("Veldoria", 0.0)] * 28
    )


@pytest.mark.parametrize("weeks", [4, 65])
def test_shop_forecast_captures_weekly_seasonality(weeks):
    weekly_pattern = [5.0, 4, 3, 2, 1, 0, 6]
    assert forecast_shop_revenue(np.array(weekly_pattern * weeks), 14)[
        -14:
    ] == pytest.approx(weekly_pattern * 2)


def test_sentiment_propagation_matches_brute_force(spark, odd_data, as_if_large):
    edges = select(
        odd_data,
        f"customerid, stockcode FROM {VALID_LINES_SQL} WHERE stockcode IS NOT NULL",
    )
    products_by_buyer = group_by_key(edges)
    buyers_by_product = group_by_key(edge[::-1] for edge in edges)
    seed_scores = dict(
        table_to_tuples(run_sql(odd_data, load_equivalent_sql("positive_shares")))
    )
    scores = {
        customer: seed_scores.get(customer, 0.5) for customer in products_by_buyer
    }
    for _ in range(10):
        product_scores = {
            code: mean(map(scores.get, buyers))
            for code, buyers in buyers_by_product.items()
        }
        scores = {
            c: seed_scores.get(c, mean(map(product_scores.get, codes)))
            for c, codes in products_by_buyer.items()
        }
    expected = [
        (customer, customer in seed_scores, score) for customer, score in scores.items()
    ]
    assert_same_rows(
        collect_sorted_rows(sentiment_propagation(spark, odd_data)), expected
    )


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_frequent_baskets_match_brute_force(spark, odd_data, tables):
    data_dir, min_baskets = (
        (odd_data, 2) if tables == "odd" else (get_sample_data_dir("sf0.01"), 10)
    )
    sales_filter = "quantity > 0 AND unitprice > 0 AND invoiceno IS NOT NULL AND stockcode IS NOT NULL"
    invoices_by_code = group_by_key(
        select(
            data_dir, f"stockcode, invoiceno FROM user_purchases WHERE {sales_filter}"
        )
    )
    basket_count = len(set().union(*invoices_by_code.values()))
    min_support_count = max(min_baskets, basket_count / 500)

    def extend_itemset(itemset, invoices):
        for code in invoices_by_code:
            if (
                code > itemset[-1]
                and len(shared := invoices & invoices_by_code[code])
                >= min_support_count
            ):
                yield [*itemset, code], len(itemset) + 1, len(shared), len(
                    shared
                ) / basket_count
                yield from extend_itemset([*itemset, code], shared)

    expected = [
        row
        for code in invoices_by_code
        for row in extend_itemset([code], invoices_by_code[code])
    ]
    assert max(row[1] for row in expected) > 2
    assert_same_rows(
        collect_sorted_rows(
            frequent_baskets(spark, data_dir, fewest_baskets=min_baskets)
        ),
        expected,
    )


def test_topic_model_separates_synthetic_topics(spark, data):
    # The review texts are synthetic.
    topics = [
        "good music score melody",
        "plot twist ending story",
        "disc box scratch case",
    ]
    rng = random.Random(2)
    timestamp = at("2024-01-01")
    texts = [" ".join(rng.sample(topics[n % 3].split(), 4)) for n in range(600)] + [
        None,
        "the",
    ]
    data_dir = data(
        reviews_raw=[
            (n, "a", text, timestamp, timestamp) for n, text in enumerate(texts)
        ]
    )
    rows = review_topics(spark, data_dir, themes=6).collect()
    assert {row.review_id for row in rows} == set(range(602))
    sources_by_topic = group_by_key(
        (row.theme, row.review_id % 3) for row in rows if row.review_id < 600
    )
    assert all(len(sources) == 1 for sources in sources_by_topic.values())
    for row in rows:
        if row.review_id >= 600:
            assert row.theme is None
        else:
            assert row.terms[0] in topics[row.review_id % 3].split()
            assert (row.theme >= 3) == (row.review_id % 3 == 0)


def test_topic_model_detects_rare_topic(spark, data):
    # The review texts are synthetic.
    texts = ["dull plot story"] * 3000 + ["good subtitles font"] * 3
    timestamp = at("2024-01-01")
    data_dir = data(
        reviews_raw=[
            (n, "a", text, timestamp, timestamp) for n, text in enumerate(texts)
        ]
    )
    rare_rows = (
        review_topics(spark, data_dir, themes=4, passes=2)
        .where("review_id >= 3000")
        .collect()
    )
    assert len(rare_rows) >= 3 and all("subtitles" in row.terms for row in rare_rows)


def test_shop_forecast_reflects_old_seasonal_peak_and_is_robust_to_outlier():
    history = np.random.default_rng(0).uniform(90, 110, 4 * 364)
    peak_history = history.copy()
    outlier_history = history.copy()
    peak_history[364 : 364 + 28] *= 2
    outlier_history[-350] *= 1000
    baseline, with_peak, with_outlier = (
        forecast_shop_revenue(h, 28)[-28:].sum()
        for h in (history, peak_history, outlier_history)
    )
    assert with_peak > 1.1 * baseline and with_outlier == pytest.approx(
        baseline, rel=0.02
    )


def test_auc_distinguishes_close_probabilities(spark):
    cases = [
        (0.50001, False),
        (0.50002, True),
        (0.50002, False),
        (0.50003, True),
        (None, True),
    ]
    scored_df = spark.createDataFrame(cases, "probability double, outcome boolean")
    assert evaluate_classifier(scored_df, "outcome").first() == (4, 0.5, 3.5 / 4)


def test_repeat_purchase_model_auc_at_earlier_cutoff(spark):
    scored_pdf = repeat_purchase_model(
        spark, get_sample_data_dir("sf0.01"), cutoff=date(2024, 5, 1)
    ).toPandas()
    assert area_under_roc(scored_pdf.probability, scored_pdf.bought_again) >= 0.78


def test_recommendations_limit_user_factor_replication(spark, configure, monkeypatch):
    configure({"spark.sql.shuffle.partitions": "10"})
    original_fit = recommendations.ALS.fit
    original_in_tiles = recommendations._in_tiles
    replication = {}

    def fit_spy(als, interactions_df):
        replication["model"] = als.getNumItemBlocks()
        return original_fit(als, interactions_df)

    def in_tiles_spy(factors_df, side, *sizes):
        tiles_df = original_in_tiles(factors_df, side, *sizes)
        replication[side] = tiles_df.count() / factors_df.count()
        return tiles_df

    monkeypatch.setattr(recommendations.ALS, "fit", fit_spy)
    monkeypatch.setattr(recommendations, "_in_tiles", in_tiles_spy)
    history_df = spark.range(12_000).selectExpr(
        "string(id) customerid", "string(id % 5000) stockcode"
    )
    recs_df = recommendations.recommend(history_df, size=2, factors=2)
    assert recs_df.where("int(stockcode) != int(customerid) % 5000").count() == 24_000
    assert replication == {"model": 8, "user": 1, "item": 10}
