"""Classify reviews using a manually maintained table of weighted keywords.

A token must equal the stored keyword exactly, so capitalised keywords and phrases never match.
Each raw record is aggregated to a few numeric columns before versions are compared, so the review
text is never shuffled.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import scratch
from tillhouse.functions.text import words
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.partitions import ensure_min_parallelism
from tillhouse.plans.reviews.flags import get_latest_reviews
from tillhouse.registry import job
from tillhouse.sources.tables import read_tables

_VERSION_KEY = ["review_id", "updated_at"]


def score_reviews(reviews: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return the keyword match count and total weight for the latest version of each review."""
    tokens = reviews.select(
        *_VERSION_KEY,
        "cid",
        F.col("review_text").isNotNull().alias("has_text"),
        F.posexplode_outer(words(F.col("review_text"))).alias("position", "keyword"),
    )
    # Each raw record has exactly one first-token row, so counting those gives the number of copies.
    # Copies of a version are identical, so dividing by that count deduplicates the totals.
    is_first_token = F.coalesce("position", F.lit(0)) == 0
    versions = (
        join_dimension(tokens, keywords, ["keyword"], "left")
        .filter(is_first_token | F.col("weight").isNotNull())
        .groupBy(*_VERSION_KEY, "cid", "has_text")
        .agg(
            F.count_if(is_first_token).alias("copies"),
            F.count("weight").alias("hits"),
            F.coalesce(F.sum("weight"), F.lit(0)).alias("score"),
        )
    )
    deduplicated_totals = {
        name: F.expr(f"if(has_text, {name} div copies, NULL)")
        for name in ("hits", "score")
    }
    return (
        get_latest_reviews(versions)
        .withColumns(deduplicated_totals)
        .select("review_id", "cid", "hits", "score")
        .withColumn("positive_review", (F.col("score") > 0).cast("int"))
    )


@job
def reviews_keyword_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify a review as positive if its keyword weights sum to more than zero."""
    reviews, keywords = read_tables(spark, data_dir, "reviews_raw", "review_keywords")
    return score_reviews(ensure_min_parallelism(reviews), keywords)


def evaluate_keywords(
    reviews: DataFrame, labels: DataFrame, keywords: DataFrame
) -> DataFrame:
    """Compute a confusion matrix per keyword over the labelled reviews with non-null text.

    Only reviews that contain the keyword are counted. The other two cells are derived from the
    label totals, which avoids a cross join between reviews and keywords.
    """
    text, liked = F.col("review_text"), F.col("liked")
    labelled = scratch.checkpoint(
        get_latest_reviews(
            reviews.select(*_VERSION_KEY, text.isNotNull().alias("has_text"))
        )
        .filter("has_text")
        .join(labels.filter(liked.isNotNull()), "review_id")
        .select(*_VERSION_KEY, liked)
    )
    total_liked, total_disliked = labelled.agg(
        F.count_if(liked), F.count_if(~liked)
    ).first()

    tokens = reviews.select(*_VERSION_KEY, F.explode(words(text)).alias("keyword"))
    match_counts = (
        join_dimension(tokens, keywords.select("keyword"), ["keyword"], "semi")
        .distinct()
        .join(labelled, _VERSION_KEY)
        .groupBy("keyword")
        .agg(
            F.count_if(liked).alias("in_liked"), F.count_if(~liked).alias("in_disliked")
        )
    )

    def count_predicted_positives(count_column: str, total: int) -> Column:
        match_count = F.coalesce(count_column, F.lit(0))
        return F.when(F.col("weight") >= 0, match_count).otherwise(total - match_count)

    true_positives = F.col("true_positives")
    false_positives = F.col("false_positives")
    correct_count = true_positives + total_disliked - false_positives
    return (
        keywords.join(match_counts, "keyword", "left")
        .select(
            "keyword",
            count_predicted_positives("in_liked", total_liked).alias("true_positives"),
            count_predicted_positives("in_disliked", total_disliked).alias(
                "false_positives"
            ),
        )
        .withColumn("false_negatives", total_liked - true_positives)
        .withColumn("true_negatives", total_disliked - false_positives)
        .withColumn(
            "accuracy", F.try_divide(correct_count, F.lit(total_liked + total_disliked))
        )
    )


@job
def keyword_rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each keyword as a single-word classifier against human labels.

    A positive keyword predicts the label liked, and a negative keyword predicts not liked.
    """
    reviews, labels, keywords = read_tables(
        spark, data_dir, "reviews_raw", "review_labels", "review_keywords"
    )
    return evaluate_keywords(ensure_min_parallelism(reviews), labels, keywords)
