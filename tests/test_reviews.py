"""Test review flagging with user-supplied rules and scripts."""

import math
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, at, make_review, collect_sorted_rows
from tillhouse.plans.reviews import contrast, keywords
from tillhouse.plans.reviews.flags import read_flags, reviews_transform
from tillhouse.plans.reviews.scripts import reviews_script_job
from tillhouse.sinks.warehouse import Warehouse

STOCK_FLAGS = [("a", 0), ("a", 1), ("b", 1), ("c", 0), ("d", None)]


@pytest.fixture
def reviews(data):
    old_ts = at("2024-01-01")
    new_ts = at("2024-01-02")
    # The review texts are synthetic.
    return data(
        reviews_raw=[
            (1, "a", "Good", old_ts, old_ts),
            (1, "a", "Dull, after all", old_ts, new_ts),
            (2, "b", "Not very good", old_ts, old_ts),
            (3, "c", "Not bad", old_ts, old_ts),
            (4, "d", None, old_ts, old_ts),
        ]
    )


def test_rerun_with_different_rule_overwrites_flags(spark, reviews, warehouse):
    assert (
        collect_sorted_rows(reviews_transform(spark, reviews, warehouse=warehouse))
        == STOCK_FLAGS
    )
    is_short = F.pandas_udf(lambda texts: texts.str.len() < 8, "boolean")
    flags_df = reviews_transform(spark, reviews, rule=is_short, warehouse=warehouse)
    assert collect_sorted_rows(flags_df) == [
        ("a", 0),
        ("a", 1),
        ("b", 0),
        ("c", 1),
        ("d", 0),
    ]


def test_upstream_flags_are_never_overwritten(spark, reviews, data):
    input_dir_warehouse = Warehouse(
        spark, data(positive_reviews=[("z", 1)]), "beside_the_inputs"
    )
    with pytest.raises(FileExistsError):
        reviews_transform(spark, reviews, warehouse=input_dir_warehouse)
    assert collect_sorted_rows(read_flags(input_dir_warehouse)) == [("z", 1)]


def test_example_script_handles_edits_and_negations(spark, reviews):
    assert collect_sorted_rows(reviews_script_job(spark, reviews)) == [
        ("a", 0),
        ("b", 0),
        ("c", 1),
        ("d", None),
    ]


def write_filter_script(folder, flag_expr):
    script_path = folder / "mine.py"
    script_path.write_text(
        f"def transform(reviews):\n    return reviews.selectExpr('cid', {flag_expr!r})\n"
    )
    return str(script_path)


def test_custom_script_computes_flags(spark, reviews, tmp_path):
    script_path = write_filter_script(tmp_path, "int(review_id % 2) AS positive_review")
    flags_df = reviews_script_job(
        spark, reviews, script=script_path, time_limit=timedelta(minutes=3)
    )
    assert collect_sorted_rows(flags_df) == [
        ("a", 1),
        ("a", 1),
        ("b", 0),
        ("c", 1),
        ("d", 0),
    ]


@pytest.mark.parametrize(
    "flag, error",
    [
        ("1 AS liked", ValueError),
        ("2 AS positive_review", ValueError),
        (
            "length(reflect('java.lang.Thread', 'sleep', 60000L)) AS positive_review",
            TimeoutError,
        ),
    ],
)
def test_failed_script_preserves_existing_flags(
    spark, reviews, warehouse, tmp_path, flag, error
):
    reviews_transform(spark, reviews, warehouse=warehouse)
    script_path = write_filter_script(tmp_path, flag)
    timeout = timedelta(seconds=5)
    with pytest.raises(error):
        reviews_script_job(
            spark, reviews, script=script_path, time_limit=timeout, warehouse=warehouse
        )
    assert collect_sorted_rows(read_flags(warehouse)) == STOCK_FLAGS


@pytest.fixture
def judged_reviews(data):
    # The review texts are synthetic.
    texts = ["GOOD, good", "dull good", "", None]
    return data(
        reviews_raw=[make_review(0, "a", "dull", "2024-01-01")]
        + [make_review(review_id, "a", text) for review_id, text in enumerate(texts)]
        * 2,
        review_labels=[
            (0, True, False),
            (1, False, False),
            (2, True, True),
            (3, True, False),
        ],
        review_keywords=[("good", 2), ("dull", -2), ("GOOD", 9), ("dull good", 0)],
    )


def test_keyword_score_counts_every_occurrence_of_lowercase_unigrams(
    spark, judged_reviews
):
    assert collect_sorted_rows(
        keywords.reviews_keyword_score(spark, judged_reviews)
    ) == [
        (0, "a", 2, 4, 1),
        (1, "a", 2, 0, 0),
        (2, "a", 0, 0, 0),
        (3, "a", None, None, None),
    ]


def test_absent_negative_keyword_predicts_positive_label(spark, judged_reviews):
    assert collect_sorted_rows(
        keywords.keyword_rule_accuracy(spark, judged_reviews)
    ) == [
        ("GOOD", 0, 0, 2, 1, 1 / 3),
        ("dull", 2, 0, 0, 1, 1.0),
        ("dull good", 0, 0, 2, 1, 1 / 3),
        ("good", 1, 1, 1, 0, 1 / 3),
    ]


def test_term_contrast_excludes_holdout_labels(spark, judged_reviews):
    log_odds_ratio = math.log(9)
    z_score = math.log(9) / math.sqrt(2 / 1.5 + 2 / 0.5)
    expected = [
        ("dull", 0, 1, -log_odds_ratio, -z_score, -2),
        ("dull good", 0, 1, -log_odds_ratio, -z_score, 0),
        ("good", 1, 1, 0.0, 0.0, 2),
        ("good good", 1, 0, log_odds_ratio, z_score, None),
    ]
    assert_same_rows(
        collect_sorted_rows(contrast.review_term_contrast(spark, judged_reviews)),
        expected,
    )
