"""Market basket analysis.

A basket is the set of products sold on one invoice, to a known customer or a guest. Baskets of all
sizes are included, and duplicate lines do not affect the results.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import scratch
from tillhouse.functions.purchases import is_sale
from tillhouse.operators.cooccurrence import cooccurrences
from tillhouse.operators.itemsets import frequent_itemsets
from tillhouse.operators.joins import Dimension, join_dimension
from tillhouse.operators.ordering import enumerate_rows
from tillhouse.registry import job
from tillhouse.sources.tables import read_table


def _get_basket_lines(purchases: DataFrame) -> DataFrame:
    sales = purchases.filter(is_sale()).select(
        F.col("invoiceno").alias("basket"), "stockcode"
    )
    return sales.filter(F.col("basket").isNotNull() & F.col("stockcode").isNotNull())


def _build_item_dimension(lines: DataFrame, min_count: int = 1) -> Dimension:
    """Assign an `item` index, in stock code order, to products on at least `min_count` lines."""
    stock_codes = (
        lines.groupBy("stockcode")
        .count()
        .filter(F.col("count") >= min_count)
        .drop("count")
    )
    return Dimension(enumerate_rows(stock_codes, ["stockcode"], "item")[0])


@job
def products_bought_together(
    spark: SparkSession, data_dir: str, *, size: int = 5
) -> DataFrame:
    """Return the top `size` co-purchased products for each product, breaking ties by stock code.

    `confidence` is the fraction of the product's baskets that also contain the other product.
    `lift` is that confidence divided by the other product's support across all baskets.
    """
    lines = _get_basket_lines(read_table(spark, data_dir, "user_purchases"))
    basket_count = lines.select("basket").distinct().count()
    products = _build_item_dimension(lines)
    indexed_lines = products.attach(lines, ["stockcode"])
    pairs = scratch.checkpoint(cooccurrences(indexed_lines, products.count, top=size))
    item_counts = pairs.filter("place = 0").join(products.rows, "item")
    item_counts = item_counts.select(
        "item", "stockcode", F.col("together").alias("count")
    )
    other_counts = item_counts.toDF("other", "other_stockcode", "other_count")
    confidence = F.col("together") / F.col("count")
    return join_dimension(
        pairs.filter("place > 0").join(item_counts, "item"), other_counts, ["other"]
    ).select(
        "stockcode",
        "place",
        "other_stockcode",
        F.col("together").alias("baskets"),
        confidence.alias("confidence"),
        (confidence / (F.col("other_count") / basket_count)).alias("lift"),
    )


@job
def frequent_baskets(
    spark: SparkSession, data_dir: str, *, one_in: int = 500, fewest_baskets: int = 10
) -> DataFrame:
    """Find all itemsets of two or more products with support of at least 1 / `one_in`.

    An itemset must also occur in at least `fewest_baskets` baskets. Infrequent products are pruned
    before baskets are built, which bounds array size at `one_in` times the mean lines per invoice.
    """
    lines = _get_basket_lines(read_table(spark, data_dir, "user_purchases"))
    basket_count = lines.select("basket").distinct().count()
    min_count = max(fewest_baskets, math.ceil(basket_count / one_in))
    products = _build_item_dimension(lines, min_count)
    baskets = scratch.checkpoint(
        products.attach(lines, ["stockcode"])
        .groupBy("basket")
        .agg(F.collect_set("item").alias("items"))
        .filter(F.size("items") > 1)
    )
    exploded_itemsets = frequent_itemsets(baskets, products.count, min_count).select(
        "items", F.col("count").alias("baskets"), F.explode("items").alias("item")
    )
    return (
        products.attach(exploded_itemsets, ["item"])
        .groupBy("items", "baskets")
        .agg(F.sort_array(F.collect_list("stockcode")).alias("stockcodes"))
        .select(
            "stockcodes",
            F.size("stockcodes").alias("set_size"),
            "baskets",
            (F.col("baskets") / basket_count).alias("support"),
        )
    )
