"""Example review transform script to copy and adapt. Depends only on PySpark.

Unlike the default rule, it keeps only the latest version of each review and compares positive and
negative term counts, treating `not good` as negative and `not bad` as positive.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POSITIVE_PATTERN = (
    "good|great|superb|excellent|wonderful|charming|moving|gripping|witty|delightful"
)
NEGATIVE_PATTERN = "bad|dull|poor|awful|boring|clumsy|tedious|hollow|muddled|lifeless"
NEGATION_PATTERN = r"\b(?:not|never|hardly)\s+(?:\w+\s+)?"


def transform(reviews: DataFrame) -> DataFrame:
    def net_match_count(pattern: str):
        match_count = F.regexp_count("text", F.lit(rf"\b(?:{pattern})\b"))
        negated_count = F.regexp_count(
            "text", F.lit(rf"{NEGATION_PATTERN}(?:{pattern})\b")
        )
        return match_count - 2 * negated_count

    flag = (
        (net_match_count(POSITIVE_PATTERN) > net_match_count(NEGATIVE_PATTERN))
        .cast("int")
        .alias("positive_review")
    )
    return (
        reviews.withColumn("text", F.lower("review_text"))
        .select("review_id", "updated_at", F.struct("cid", flag).alias("verdict"))
        .groupBy("review_id")
        .agg(F.max_by("verdict", "updated_at").alias("verdict"))
        .select("verdict.*")
    )
