"""Compute, write and read the positive-review flags used by the behavior metric."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.text import contains_word
from tillhouse.operators.partitions import ensure_min_parallelism
from tillhouse.operators.versions import get_latest_records
from tillhouse.registry import job
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.tables import read_table

# Maps the text column to a boolean or 0/1 column. A pandas UDF also fits this signature.
FlagRule = Callable[[Column], Column]


def mentions_good(text: Column) -> Column:
    """Default rule: match the word `good`, case-insensitively. Returns null for null text."""
    return contains_word(text, "good")


def flag_reviews(reviews: DataFrame, rule: FlagRule, *extra_columns: str) -> DataFrame:
    """Apply `rule` and return `cid`, `positive_review` and `extra_columns`, pruning the text."""
    flag = rule(F.col("review_text")).cast("int")
    return reviews.select("cid", flag.alias("positive_review"), *extra_columns)


def get_latest_reviews(reviews: DataFrame) -> DataFrame:
    """Return the latest version of each review."""
    return get_latest_records(reviews, ["review_id"], "updated_at")


def write_flags(flags: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Replace the warehouse's `positive_reviews.parquet` once the flags are written; read it."""
    with warehouse.replacing_folder("positive_reviews.parquet") as folder:
        flags.select("cid", "positive_review").write.mode("append").parquet(folder)
    return read_flags(warehouse)


def read_flags(warehouse: Warehouse) -> DataFrame:
    return read_table(warehouse.spark, warehouse.root.uri, "positive_reviews")


@job
def reviews_transform(
    spark: SparkSession,
    data_dir: str,
    *,
    rule: FlagRule = mentions_good,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Apply a rule to every raw review record and overwrite the stored flags with the result."""
    reviews = ensure_min_parallelism(read_table(spark, data_dir, "reviews_raw"))
    return write_flags(
        flag_reviews(reviews, rule), warehouse or Warehouse.temporary(spark)
    )
