"""Exact level-wise mining of frequent itemsets of any size.

FP-growth would send all baskets of a popular item to one task, and recurses as deep as the longest
basket. This implementation shuffles only counts, not baskets. Frequent pairs come from a sparse
matrix product. Each itemset is then extended only by items that are frequent with both its prefix
and its last item, so a basket's subsets are never enumerated.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse import scratch
from tillhouse.operators.cooccurrence import cooccurrences
from tillhouse.operators.joins import Dimension


def frequent_itemsets(baskets: DataFrame, item_count: int, min_count: int) -> DataFrame:
    """Return itemsets of two or more items that occur in at least `min_count` baskets.

    `baskets` has a `basket` ID and an `items` array of distinct item indices below `item_count`.
    The result has a sorted `items` array and its support `count`.
    """
    lines = baskets.select("basket", F.explode("items").alias("item"))
    pairs = cooccurrences(lines, item_count, at_least=min_count).filter("item < other")
    pairs = scratch.checkpoint(pairs)
    pair_lookup = Dimension(
        pairs.groupBy("item").agg(F.collect_list("other").alias("allowed"))
    )
    levels = [pairs.selectExpr("array(item, other) AS items", "together AS count")]

    def extend_prefixes(candidates: DataFrame, min_tail_size: int) -> DataFrame:
        extended = pair_lookup.attach(
            candidates.withColumn("item", F.explode("tail")), ["item"]
        )
        extended = extended.withColumn(
            "prefix", F.array_append("prefix", F.col("item"))
        )
        return _filter_tail_items(extended, F.col("allowed"), min_tail_size)

    # Each row holds a frequent itemset in a basket (`prefix`) and its candidate extensions (`tail`).
    candidates = extend_prefixes(
        baskets.selectExpr("basket", "array() AS prefix", "items AS tail"),
        min_tail_size=2,
    )
    while True:
        candidates = scratch.checkpoint(extend_prefixes(candidates, min_tail_size=1))
        level = Dimension(
            candidates.select("prefix", F.explode("tail").alias("item"))
            .groupBy("prefix", "item")
            .count()
            .filter(F.col("count") >= min_count)
            .groupBy("prefix")
            .agg(F.collect_list(F.struct("item", "count")).alias("extensions"))
        )
        if level.count == 0:
            return reduce(DataFrame.union, levels)
        itemsets = level.rows.select("prefix", F.inline("extensions"))
        levels.append(
            itemsets.selectExpr("array_append(prefix, item) AS items", "count")
        )
        candidates = _filter_tail_items(
            level.attach(candidates, ["prefix"]), F.col("extensions.item"), shortest=2
        )


def _filter_tail_items(
    candidates: DataFrame, allowed_items: Column, shortest: int
) -> DataFrame:
    pruned = candidates.select(
        "basket", "prefix", F.array_intersect("tail", allowed_items).alias("tail")
    )
    return pruned.filter(F.size("tail") >= shortest)
