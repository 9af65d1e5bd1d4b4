"""Data quality checks and cleaning jobs for the stored purchases."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.purchases import is_valid, line_amount
from tillhouse.operators.joins import SkewedKeys, join_dimension
from tillhouse.operators.ordering import compute_exact_quantiles
from tillhouse.operators.partitions import get_shuffle_partitions
from tillhouse.registry import job
from tillhouse.schemas import LINE_COLUMNS, PRICE_TYPE
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.tables import read_table

# Target rows per aggregation task. Bounds task memory regardless of table size.
_LINES_PER_TASK = 400_000
# Sample size for detecting skewed keys. Affects only where rows are aggregated, not the result.
_PLANNING_LINES = 100_000


def _sign_label(column: str) -> Column:
    value = F.col(column)
    return (
        F.when(value < 0, "negative")
        .when(value == 0, "zero")
        .when(value > 0, "positive")
        .otherwise("missing")
    )


@job
def purchase_validity_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the line count and total amount excluded by each validity check."""
    customer_id = F.col("customerid")
    customer_state = F.when(customer_id.isNull(), "missing").when(
        customer_id == "", "empty"
    )
    return (
        read_table(spark, data_dir, "user_purchases")
        .groupBy(
            customer_state.otherwise("present").alias("customer_state"),
            _sign_label("quantity").alias("quantity_state"),
            _sign_label("unitprice").alias("price_state"),
            F.coalesce(is_valid(), F.lit(False)).alias("is_valid"),
        )
        .agg(F.count("*").alias("line_count"), F.sum(line_amount()).alias("amount"))
    )


@job
def replace_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace double quotes with apostrophes in every string column of the purchases."""
    purchases = read_table(spark, data_dir, "user_purchases")
    string_columns = (name for name, dtype in purchases.dtypes if dtype == "string")
    return purchases.select(
        "purchaseid",
        *(
            F.replace(name, F.lit('"'), F.lit("'")).alias(name)
            for name in string_columns
        ),
    )


@job
def price_outliers(
    spark: SparkSession, data_dir: str, *, factor: int = 10
) -> DataFrame:
    """List lines priced more than `factor` times above or below their product's median.

    These outliers pass validation and distort spend. Uses the exact lower median of each
    product's positive prices.
    """
    price = F.col("unitprice")
    priced_lines = (
        read_table(spark, data_dir, "user_purchases")
        .filter(F.col("stockcode").isNotNull() & (price > 0))
        .select("purchaseid", "stockcode", "unitprice")
    )
    # Cast the bounds to the price type so that the per-row filter is an integer comparison.
    bounds = compute_exact_quantiles(
        priced_lines, "stockcode", "unitprice", parts=2
    ).select(
        "stockcode",
        price.alias("median_price"),
        F.ceil(price / factor, 6).cast(PRICE_TYPE).alias("lowest"),
        (price * factor).try_cast(PRICE_TYPE).alias("highest"),
    )
    return (
        join_dimension(priced_lines, bounds, ["stockcode"])
        .filter("unitprice < lowest OR unitprice > highest")
        .select(*priced_lines.columns, "median_price")
    )


def _deduplicate_lines(purchases: DataFrame) -> DataFrame:
    """Deduplicate lines, repartitioning first to bound task memory since most lines are unique.

    The few skewed keys that would overload a task rely on map-side aggregation instead.
    """
    row_count = max(purchases.count(), 1)
    sample = purchases.sample(min(_PLANNING_LINES / row_count, 1.0), seed=0)
    skewed, non_skewed = SkewedKeys(sample, LINE_COLUMNS).split(purchases)
    num_partitions = max(
        get_shuffle_partitions(purchases.sparkSession), -(-row_count // _LINES_PER_TASK)
    )
    aggregations = F.min("purchaseid").alias("purchaseid"), F.count("*").alias("copies")
    return (
        non_skewed.repartition(num_partitions, *LINE_COLUMNS)
        .groupBy(*LINE_COLUMNS)
        .agg(*aggregations)
        .unionByName(skewed.groupBy(*LINE_COLUMNS).agg(*aggregations))
        .select("purchaseid", *LINE_COLUMNS, "copies")
    )


@job
def dedupe_purchases(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store deduplicated purchase lines with their lowest `purchaseid` and occurrence count."""
    warehouse = warehouse or Warehouse.temporary(spark)
    deduplicated = _deduplicate_lines(read_table(spark, data_dir, "user_purchases"))
    return warehouse.replace("distinct_purchases", deduplicated)


@job
def fill_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null and empty descriptions with the product's most common description.

    Ties go to the description that sorts first. Only lines missing a description are joined.
    """
    lines = read_table(spark, data_dir, "user_purchases").select(
        "purchaseid", "stockcode", "description"
    )
    description = F.col("description")
    most_common = F.min(F.struct(-F.col("count"), description))["description"]
    description_lookup = (
        lines.filter(F.col("stockcode").isNotNull() & (description != ""))
        .groupBy("stockcode", description)
        .count()
        .groupBy("stockcode")
        .agg(most_common.alias("usual"))
    )
    lines_to_fill = lines.filter(description.isNull() | (description == ""))
    filled = join_dimension(
        lines_to_fill, description_lookup, ["stockcode"], "left"
    ).select(
        "purchaseid",
        "stockcode",
        F.coalesce("usual", description).alias("description"),
        F.col("usual").isNotNull().alias("was_filled"),
    )
    return (
        lines.filter(description != "")
        .withColumn("was_filled", F.lit(False))
        .unionByName(filled)
    )
