"""Topic modeling of positive and negative reviews with latent Dirichlet allocation (LDA).

Each sentiment class has its own model, trained on all of its reviews in every pass. Feature hashing
is used instead of a capped vocabulary, so rare topics are not lost as the corpus grows.
"""

from functools import partial, reduce

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse import scratch
from tillhouse.concurrency import side_by_side
from tillhouse.functions.text import words
from tillhouse.operators.ordering import top_n_per_group
from tillhouse.operators.partitions import (
    get_shuffle_partitions,
    ensure_min_parallelism,
)
from tillhouse.plans.reviews.flags import FlagRule, mentions_good, get_latest_reviews
from tillhouse.registry import job
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.tables import read_table

_TERMS_PER_TOPIC = 8
# A review is assigned its dominant topic, plus any other topic with at least this weight.
_MIN_TOPIC_WEIGHT = 0.2


@job
def review_topics(
    spark: SparkSession,
    data_dir: str,
    *,
    themes: int = 10,
    passes: int = 8,
    word_buckets: int = 1 << 16,
    rule: FlagRule = mentions_good,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Fit topic models to positive and negative reviews, and assign topics to each review.

    `themes` is the total number of topics; the first half belong to negative reviews. Each row has
    a topic's `weight` in the review and its top `terms`. A review with no flag or no usable words
    gets one row with a null `theme`. The topic summary is written to `review_themes`.
    """
    if themes < 4:
        raise ValueError("Positive and negative reviews each need at least two themes")
    warehouse = warehouse or Warehouse.temporary(spark)
    text = F.col("review_text")
    flag = F.col("positive_review")
    versions = ensure_min_parallelism(
        read_table(spark, data_dir, "reviews_raw")
    ).select(
        "review_id",
        "updated_at",
        "cid",
        rule(text).cast("int").alias("positive_review"),
        _extract_content_words(text).alias("words"),
    )
    reviews = scratch.stage(get_latest_reviews(versions))

    sentiment = F.when(F.size("words") > 0, flag > 0)
    topic_ids_by_sentiment = {
        False: range(themes // 2),
        True: range(themes // 2, themes),
    }
    fit_tasks = (
        partial(
            _assign_topics,
            reviews.filter(sentiment == is_positive),
            topic_ids,
            passes,
            word_buckets,
        )
        for is_positive, topic_ids in topic_ids_by_sentiment.items()
    )
    results = [
        _with_null_topic(reviews.filter(sentiment.isNull())),
        *side_by_side(spark, *fit_tasks),
    ]
    assignments = warehouse.replace(
        "review_theme_weights", reduce(DataFrame.union, results)
    )

    with_topic = assignments.dropna(subset="theme")
    topic_sizes = with_topic.groupBy("theme").agg(
        F.max(flag > 0).alias("positive"), F.count("*").alias("reviews")
    )
    summary = warehouse.replace(
        "review_themes", topic_sizes.join(_get_top_terms(with_topic), "theme")
    )
    with_terms = assignments.join(F.broadcast(summary), "theme", "left")
    return with_terms.select("review_id", "cid", flag, "theme", "weight", "terms")


def _extract_content_words(text: Column) -> Column:
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    return F.filter(
        F.array_distinct(words(text)),
        lambda word: ~word.isin(stop_words) & word.rlike(r"\p{L}{2}"),
    )


def _with_null_topic(reviews: DataFrame) -> DataFrame:
    return reviews.selectExpr("*", "int(NULL) AS theme", "double(NULL) AS weight")


def _assign_topics(
    reviews: DataFrame, numbers: range, passes: int, buckets: int
) -> DataFrame:
    """Fit LDA and return one row per review and assigned `theme`, using `numbers` as topic IDs."""
    if reviews.isEmpty():
        return _with_null_topic(reviews)
    # Deterministic partitioning and row order make the seeded fit reproducible.
    partitioned = reviews.repartition(
        get_shuffle_partitions(reviews.sparkSession), "review_id"
    )
    hashing_tf = HashingTF(numFeatures=buckets, inputCol="words", outputCol="features")
    vectors = scratch.checkpoint(
        hashing_tf.transform(partitioned.sortWithinPartitions("review_id"))
    )
    # Using every review per step with near-zero learning decay makes this batch inference.
    # A small, fixed prior stops the many empty hash buckets from collapsing the fit into one topic.
    lda = LDA(
        k=len(numbers),
        maxIter=passes,
        subsamplingRate=1,
        learningOffset=1,
        learningDecay=0.01,
        topicConcentration=0.01,
        optimizeDocConcentration=False,
        seed=1,
    )
    distributions = lda.fit(vectors).transform(vectors)
    return (
        distributions.withColumn("mixture", vector_to_array("topicDistribution"))
        .select("*", F.posexplode_outer("mixture").alias("place", "share"))
        .filter(
            F.col("share") >= F.least(F.array_max("mixture"), F.lit(_MIN_TOPIC_WEIGHT))
        )
        .withColumns(
            {"theme": F.col("place") + numbers.start, "weight": F.round("share", 4)}
        )
        .select(*reviews.columns, "theme", "weight")
    )


def _get_top_terms(assignments: DataFrame) -> DataFrame:
    """Return the words contributing most to each topic's divergence from its sentiment class."""
    word_counts = (
        assignments.select(
            "theme", F.explode("words").alias("word"), "weight", "positive_review"
        )
        .groupBy((F.col("positive_review") > 0).alias("positive"), "theme", "word")
        .agg(F.round(F.sum("weight"), 4).alias("uses"))
    )
    expected_share = F.sum("uses") / F.sum(F.sum("uses")).over(
        Window.partitionBy("positive")
    )
    topic_shares = word_counts.groupBy("positive", "theme").agg(
        expected_share.alias("expected")
    )
    observed_share = F.col("uses") / F.sum("uses").over(
        Window.partitionBy("positive", "word")
    )
    scored = word_counts.join(
        F.broadcast(topic_shares), ["positive", "theme"]
    ).withColumn(
        "relevance",
        F.round(F.col("uses") * F.log(observed_share / F.col("expected")), 6),
    )
    top_terms = top_n_per_group(
        scored, "theme", [F.desc("relevance"), "word"], _TERMS_PER_TOPIC
    )
    sorted_terms = F.sort_array(F.collect_list(F.struct("place", "word")))
    return top_terms.groupBy("theme").agg(sorted_terms["word"].alias("terms"))
