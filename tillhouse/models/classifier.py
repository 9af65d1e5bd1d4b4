"""Review sentiment classifier trained on human labels.

The model is Bernoulli naive Bayes over a review's terms. Training is a single counting pass, so it
is deterministic, and the model is stored as a human-readable table of terms and weights.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import scratch
from tillhouse.functions.text import WORD
from tillhouse.models.evaluation import report_metrics
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.partitions import ensure_min_parallelism
from tillhouse.plans.metric.snapshots import MetricTable
from tillhouse.plans.metric.totals import compute_behavior_metric
from tillhouse.plans.reviews.flags import get_latest_reviews
from tillhouse.registry import job
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.tables import read_table

MODEL_TABLE = "review_model"

# A negation and any adverbs of degree after it, as in "not very" or "isn't really".
_ADVERB = r"(?:very|quite|so|too|\p{L}+ly)\s++(?=\p{L})"
_NEGATION = rf"(?:\bnot|\bnever|\bhardly|n['’]t)\s++(?:{_ADVERB}){{0,3}}"
# This term is appended to every review, so its weight acts as the model's intercept.
_INTERCEPT_TERM = ""
# A term is kept if its chi-square statistic is significant at the 5% level.
_CHI_SQUARE_THRESHOLD = 3.84


def terms(text: Column) -> Column:
    """Extract distinct words, marking negated ones: `not very good` becomes `¬good`."""
    marked_text = F.regexp_replace(F.lower(text), _NEGATION, " ¬")
    return F.array_distinct(F.regexp_extract_all(marked_text, F.lit(f"¬?{WORD}"), 0))


def get_latest_review_terms(reviews: DataFrame) -> DataFrame:
    """Return `review_id`, `cid` and `terms` for the latest version of each review."""
    terms_col = terms(F.col("review_text")).alias("terms")
    versions = reviews.select("review_id", "updated_at", "cid", terms_col)
    return get_latest_reviews(versions).drop("updated_at")


def train(examples: DataFrame) -> DataFrame:
    """Fit the model and return the log-odds `weight` of each significant `term`."""
    liked = F.col("liked")
    num_pos, num_neg = examples.agg(F.count_if(liked), F.count_if(~liked)).first()
    term_counts = (
        examples.select(liked, F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.count_if(liked).alias("likes"), F.count_if(~liked).alias("dislikes"))
    )
    pos_rate = (F.col("likes") + 1) / (num_pos + 2)
    neg_rate = (F.col("dislikes") + 1) / (num_neg + 2)
    pooled_rate = (F.col("likes") + F.col("dislikes") + 2) / (num_pos + num_neg + 4)
    variance = pooled_rate * (1 - pooled_rate) * (1 / (num_pos + 2) + 1 / (num_neg + 2))
    absent_weight = F.log((1 - pos_rate) / (1 - neg_rate))
    present_weight = F.log(pos_rate / neg_rate)

    # The intercept assumes all terms are absent, so each term's weight subtracts its absent weight.
    weight_map = F.create_map(
        "term", present_weight - absent_weight, F.lit(_INTERCEPT_TERM), absent_weight
    )
    significant = term_counts.filter(
        (pos_rate - neg_rate) ** 2 > _CHI_SQUARE_THRESHOLD * variance
    )
    prior = examples.sparkSession.range(0, 1, numPartitions=1).select(
        F.lit(_INTERCEPT_TERM), F.lit(math.log((num_pos + 1) / (num_neg + 1)))
    )
    # Sum as decimals, because floating-point sums depend on row order.
    return (
        significant.select(F.explode(weight_map).alias("term", "weight"))
        .union(prior)
        .groupBy("term")
        .agg(F.sum(F.col("weight").cast("decimal(8,6)")).alias("weight"))
    )


def score(reviews: DataFrame, model: DataFrame) -> DataFrame:
    """Predict `probability` and `positive_review` for each row of `get_latest_review_terms`.

    Both are null when the review text is null.
    """
    term_col = F.explode_outer(F.array_append("terms", _INTERCEPT_TERM)).alias("term")
    return (
        join_dimension(
            reviews.select("review_id", "cid", term_col), model, ["term"], "left"
        )
        .filter(F.col("weight").isNotNull() | F.col("term").isNull())
        .groupBy("review_id", "cid")
        .agg((1 / (1 + F.exp(-F.sum("weight")))).alias("probability"))
        .withColumn("positive_review", (F.col("probability") >= 0.5).cast("int"))
    )


@job
def review_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    retrain: bool = True,
) -> DataFrame:
    """Train the sentiment classifier on human labels and classify every review.

    Holdout labels are excluded from training and used to compute `review_model_quality`. If
    `retrain` is false, the model stored in the warehouse by an earlier run is reused.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    labels = read_table(spark, data_dir, "review_labels").dropna(subset="liked")
    reviews = scratch.checkpoint(
        get_latest_review_terms(
            ensure_min_parallelism(read_table(spark, data_dir, "reviews_raw"))
        )
    )
    if retrain:
        examples = reviews.dropna(subset="terms").join(
            labels.filter("NOT holdout"), "review_id"
        )
        warehouse.replace(MODEL_TABLE, train(examples))
    flags = warehouse.replace(
        "learned_review_flags", score(reviews, warehouse.read(MODEL_TABLE))
    )
    holdout = flags.join(labels.filter("holdout"), "review_id")
    report_metrics(holdout, "liked", warehouse, MODEL_TABLE)
    return flags


@job
def learned_behavior_metric(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date | None = None,
    warehouse: Warehouse | None = None,
    retrain: bool = True,
) -> DataFrame:
    """Flag reviews with the trained classifier and append the daily metric snapshot."""
    warehouse = warehouse or Warehouse.temporary(spark)
    flags = review_classifier(spark, data_dir, warehouse=warehouse, retrain=retrain)
    table = MetricTable(warehouse)
    table.append(
        compute_behavior_metric(read_table(spark, data_dir, "user_purchases"), flags),
        run_date,
    )
    return table.read()
