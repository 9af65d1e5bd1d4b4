"""Customer ranking, RFM scoring and identity resolution."""

from collections import defaultdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import scratch
from tillhouse.functions.purchases import (
    truncate_to_day,
    has_customer_id,
    is_sale,
    is_valid_and_dated,
    line_amount,
    coalesce_zero,
)
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.ordering import compute_exact_quantiles, top_n_per_group
from tillhouse.plans.metric.totals import compute_review_totals, compute_customer_spend
from tillhouse.registry import job
from tillhouse.schemas import CLOSING_DATE, MONEY_TYPE
from tillhouse.sources.tables import read_table, read_tables


@job
def top_customers_by_country(
    spark: SparkSession, data_dir: str, *, size: int = 10
) -> DataFrame:
    """Return each country's top spenders with their review score and count, breaking ties by ID."""
    purchases, review_flags = read_tables(
        spark, data_dir, "user_purchases", "positive_reviews"
    )
    spend = compute_customer_spend(purchases, "country")
    top_customers = top_n_per_group(
        spend, "country", [F.desc("amount_spent"), "customerid"], size
    )
    review_totals = compute_review_totals(review_flags).withColumnRenamed(
        "cid", "customerid"
    )
    return top_customers.join(review_totals, "customerid", "left").select(
        "country",
        "place",
        "customerid",
        "amount_spent",
        "review_score",
        F.coalesce("review_count", F.lit(0)).alias("review_count"),
    )


@job
def customer_rfm(
    spark: SparkSession, data_dir: str, *, as_of: date = CLOSING_DATE
) -> DataFrame:
    """Score every customer from 1 to 5 on recency, frequency and monetary value (RFM).

    A score is 1 plus the number of full quintiles of customers with a strictly worse value, so ties
    score equally. That equals the number of quintile boundaries the value exceeds, so twelve exact
    boundaries determine all scores and no ranks need to be joined back.
    """
    customers = scratch.checkpoint(
        read_table(spark, data_dir, "user_purchases")
        .filter(is_valid_and_dated())
        .groupBy("customerid")
        .agg(
            F.datediff(F.lit(as_of), F.max(truncate_to_day())).alias("recency_days"),
            F.count_distinct("invoiceno").alias("invoices"),
            F.sum(line_amount()).alias("amount_spent"),
        )
    )
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("invoices"),
        "m_score": F.col("amount_spent"),
    }
    values = customers.select(
        *(metric.cast(MONEY_TYPE).alias(name) for name, metric in metrics.items())
    )
    quintiles = compute_exact_quantiles(
        values.unpivot([], None, "score", "merit"), "score", "merit", parts=5
    )
    scores = defaultdict(lambda: F.lit(1))
    for name, _, boundary in quintiles.collect():
        scores[name] += (metrics[name] > boundary).cast("int")
    return customers.withColumns({name: scores[name] for name in metrics})


@job
def linked_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer IDs connected through shared invoices and compute each group's spend.

    Each group is a connected component labeled with its minimum ID. Each ID on an invoice is linked
    only to that invoice's minimum ID, which yields the same components as linking all pairs.
    """
    purchases = read_table(spark, data_dir, "user_purchases").filter(has_customer_id())
    invoice_customers = purchases.filter(has_customer_id("invoiceno")).select(
        "invoiceno", "customerid"
    )
    shared_invoices = (
        invoice_customers.groupBy("invoiceno")
        .agg(
            F.min("customerid").alias("smallest"), F.max("customerid").alias("greatest")
        )
        .filter("smallest <> greatest")
        .drop("greatest")
    )
    edges = join_dimension(invoice_customers, shared_invoices, ["invoiceno"]).filter(
        "customerid <> smallest"
    )
    components = connected_components(edges.drop("invoiceno").distinct()).toDF(
        "customerid", "root"
    )

    total_spend = coalesce_zero(F.sum(F.when(is_sale(), line_amount()))).alias("spent")
    members = scratch.checkpoint(
        purchases.groupBy("customerid")
        .agg(total_spend)
        .join(components, "customerid", "left")
        .select(
            "customerid", F.coalesce("root", "customerid").alias("group_id"), "spent"
        )
    )
    group_totals = (
        members.groupBy("group_id")
        .agg(F.count("*").alias("group_size"), F.sum("spent").alias("group_spent"))
        .filter("group_size > 1")
    )
    return join_dimension(members, group_totals, ["group_id"], "left").select(
        "customerid",
        "group_id",
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce("group_spent", "spent").alias("group_spent"),
    )
