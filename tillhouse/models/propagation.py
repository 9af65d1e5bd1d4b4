"""Sentiment estimates for customers without reviews, by label propagation over shared products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import scratch
from tillhouse.functions.purchases import is_valid
from tillhouse.operators.joins import SkewedKeys, join_dimension
from tillhouse.plans.metric.totals import positive_shares
from tillhouse.registry import job
from tillhouse.sources.tables import read_tables

_NEUTRAL_SHARE = 0.5
# Passes within one query reuse its two edge shuffles, but longer queries are slow to plan.
_PASSES_PER_QUERY = 5


def propagate_shares(edges: DataFrame, shares: DataFrame, passes: int) -> DataFrame:
    """Propagate known `shares` over distinct (`customerid`, `stockcode`) edges.

    Each pass sets every product to the mean of its customers' values, then every unlabeled customer
    to the mean of their products' values. The contribution of labeled customers is constant, so it
    is aggregated once and only the edges of unlabeled customers are reprocessed.
    """
    edges = scratch.stage(join_dimension(edges, shares, ["customerid"], "left"))
    labeled = edges.filter("share IS NOT NULL")
    unlabeled = edges.filter("share IS NULL")
    labeled_totals = scratch.stage(
        labeled.groupBy("stockcode").agg(
            F.sum("share").alias("value"), F.count("*").alias("senders")
        )
    )
    to_products = _AdjacencyLists(unlabeled, "customerid", "stockcode")
    to_customers = _AdjacencyLists(unlabeled, "stockcode", "customerid")

    customers = unlabeled.select(
        "customerid", F.lit(_NEUTRAL_SHARE).alias("value")
    ).distinct()
    for pass_index in range(passes):
        if pass_index and pass_index % _PASSES_PER_QUERY == 0:
            customers = scratch.stage(customers)
        products = _average_messages(
            to_products.send(customers).unionByName(labeled_totals), "stockcode"
        )
        customers = _average_messages(to_customers.send(products), "customerid")
    observed = labeled.select(
        "customerid",
        F.lit(True).alias("observed"),
        F.col("share").alias("positive_share"),
    )
    return observed.distinct().union(
        customers.select("customerid", F.lit(False), "value")
    )


class _AdjacencyLists:
    """Adjacency lists by sender, built once. Skewed senders are salted across tasks."""

    def __init__(self, edges: DataFrame, sender_col: str, receiver_col: str):
        self._keys = [sender_col, "_salt"]
        self._receiver = receiver_col
        self._hot = SkewedKeys(edges, [sender_col])
        grouped = self._hot.salt(edges, F.hash(receiver_col)).groupBy(*self._keys)
        self._lists = scratch.stage(
            grouped.agg(F.collect_list(receiver_col).alias("receivers"))
        )

    def send(self, values: DataFrame) -> DataFrame:
        """Emit one message per edge, carrying the sender's `value` to the receiver."""
        return self._lists.join(
            self._hot.replicate(values).hint("merge"), self._keys
        ).select(
            F.explode_outer("receivers").alias(self._receiver),
            "value",
            F.lit(1).alias("senders"),
        )


def _average_messages(messages: DataFrame, receiver_col: str) -> DataFrame:
    return messages.groupBy(receiver_col).agg(
        (F.sum("value") / F.sum("senders")).alias("value")
    )


@job
def sentiment_propagation(
    spark: SparkSession, data_dir: str, *, passes: int = 10
) -> DataFrame:
    """Estimate each buyer's share of positive reviews; `observed` buyers keep their actual one."""
    purchases, flags = read_tables(
        spark, data_dir, "user_purchases", "positive_reviews"
    )
    valid_purchases = purchases.filter(is_valid() & F.col("stockcode").isNotNull())
    edges = valid_purchases.select("customerid", "stockcode").distinct()
    return propagate_shares(edges, positive_shares(flags), passes)
