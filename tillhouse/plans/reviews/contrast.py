"""Log odds analysis of the terms that distinguish liked reviews from disliked reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import scratch
from tillhouse.functions.text import words
from tillhouse.plans.reviews.flags import get_latest_reviews
from tillhouse.registry import job
from tillhouse.sources.tables import read_tables

# Added to each cell of a term's 2x2 contingency table to keep log odds finite for zero counts.
_CONTINUITY_CORRECTION = 0.5


@job
def review_term_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log odds ratio of each unigram and bigram between liked and disliked reviews.

    Holdout labels are excluded. A term with a large `z_score` and a null `listed_weight` indicates
    a gap in the manually maintained keyword list.
    """
    reviews, labels, keywords = read_tables(
        spark, data_dir, "reviews_raw", "review_labels", "review_keywords"
    )
    training_reviews = scratch.stage(
        get_latest_reviews(reviews.select("review_id", "updated_at", "review_text"))
        .join(labels.filter("NOT holdout"), "review_id")
        .select("liked", "review_text")
        .dropna()
    )
    liked = F.col("liked")
    label_counts = (
        F.count_if(liked).alias("liked_reviews"),
        F.count_if(~liked).alias("disliked_reviews"),
    )
    num_liked, num_disliked = training_reviews.agg(*label_counts).first()

    bigrams = F.transform(
        "words", lambda word, i: F.concat(word, F.lit(" "), F.get("words", i + 1))
    )
    terms = F.array_union("words", F.array_compact(bigrams))
    a, b = (
        F.col(name) + _CONTINUITY_CORRECTION
        for name in ("liked_reviews", "disliked_reviews")
    )
    c = num_liked + 2 * _CONTINUITY_CORRECTION - a
    d = num_disliked + 2 * _CONTINUITY_CORRECTION - b
    log_odds = F.log(a * d) - F.log(b * c)
    return (
        training_reviews.select(liked, words(F.col("review_text")).alias("words"))
        .select(liked, F.explode(terms).alias("term"))
        .groupBy("term")
        .agg(*label_counts)
        .withColumn("log_odds", log_odds)
        .withColumn("z_score", log_odds / F.sqrt(1 / a + 1 / b + 1 / c + 1 / d))
        .join(keywords.toDF("term", "listed_weight"), "term", "left")
    )
