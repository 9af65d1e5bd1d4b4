"""Per-customer purchase and review totals, used by most reports.

Each side is aggregated before the join. Joining first would fan out rows and inflate both sums.
Partial aggregation also limits skew by reducing even the largest customer to one row per task.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.purchases import has_customer_id, is_valid, line_amount
from tillhouse.registry import job
from tillhouse.sources.database import Database
from tillhouse.sources.tables import read_table


def compute_customer_spend(
    purchases: DataFrame, *extra_group_cols: Column | str
) -> DataFrame:
    """Sum each customer's valid purchases into an exact `amount_spent`. Returns are not netted."""
    valid_purchases = purchases.filter(is_valid())
    return valid_purchases.groupBy("customerid", *extra_group_cols).agg(
        F.sum(line_amount()).alias("amount_spent")
    )


def compute_customer_spend_in_database(
    database: Database, table: str, key: str = "purchaseid"
) -> DataFrame:
    """Compute the same totals as `compute_customer_spend`, pushing aggregation to the database.

    Only partial sums per customer and key range are transferred to Spark.
    """
    customer_col, quantity_col, price_col, key_col = database.spelled(
        table, "customerid", "quantity", "unitprice", key
    )
    group_keys = database.dialect.exact_keys(customer_col, key_col)
    money_type = database.dialect.money_type

    def build_query(range_predicate: str) -> str:
        return f"""
            SELECT {group_keys[0]} AS customer,
                   CAST(SUM(CAST({quantity_col} * {price_col} AS {money_type})) AS {money_type}) AS amount
            FROM {database.quoted(table)}
            WHERE {range_predicate} AND {quantity_col} > 0 AND {price_col} > 0
            GROUP BY {", ".join(group_keys)}"""

    partial_sums = database.query_in_ranges(table, key, build_query).toDF(
        "customerid", "amount"
    )
    by_customer = partial_sums.filter(has_customer_id()).groupBy("customerid")
    return by_customer.agg(F.sum("amount").alias("amount_spent"))


def review_aggregates() -> tuple[Column, Column]:
    """Return aggregates for the sum of review flags (null if all are null) and non-null count."""
    return (
        F.sum("positive_review").alias("review_score"),
        F.count("positive_review").alias("review_count"),
    )


def compute_review_totals(flags: DataFrame) -> DataFrame:
    return (
        flags.filter(F.col("cid").isNotNull()).groupBy("cid").agg(*review_aggregates())
    )


def positive_shares(flags: DataFrame) -> DataFrame:
    """Return the mean review flag as `share` for each `customerid` with a non-null flag."""
    by_customer = flags.dropna().groupBy(F.col("cid").alias("customerid"))
    return by_customer.agg(F.avg("positive_review").alias("share"))


def compute_behavior_metric(purchases: DataFrame, flags: DataFrame) -> DataFrame:
    """Return spend and review totals for customers with both, matching IDs as exact strings."""
    return with_review_totals(compute_customer_spend(purchases), flags)


def with_review_totals(spend: DataFrame, flags: DataFrame) -> DataFrame:
    return spend.withColumnRenamed("customerid", "cid").join(
        compute_review_totals(flags), "cid"
    )


def union_activity(purchases: DataFrame, flags: DataFrame) -> DataFrame:
    """Union valid purchases and reviews into rows of `cid`, `amount` and `positive_review`.

    `amount` is null if and only if the row is a review. The union lets a single aggregation replace
    a join.
    """
    amounts = purchases.filter(is_valid()).select(
        F.col("customerid").alias("cid"), line_amount().alias("amount")
    )
    reviews = flags.filter(F.col("cid").isNotNull()).select("cid", "positive_review")
    return amounts.unionByName(reviews, allowMissingColumns=True)


def compute_activity_totals(purchases: DataFrame, flags: DataFrame) -> DataFrame:
    """Return metric values and `review_rows` for each customer with a valid purchase or review."""
    return (
        union_activity(purchases, flags)
        .groupBy("cid")
        .agg(
            F.sum("amount").alias("amount_spent"),
            *review_aggregates(),
            F.count_if(F.col("amount").isNull()).alias("review_rows"),
        )
    )


def has_purchase_and_review() -> Column:
    """Return a predicate for the rows of `compute_activity_totals` to include in the metric."""
    return F.col("amount_spent").isNotNull() & (F.col("review_rows") > 0)


@job
def amount_spent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lifetime spend for every customer, including those with no reviews."""
    return compute_customer_spend(read_table(spark, data_dir, "user_purchases"))
