"""Product recommendations by implicit-feedback matrix factorization (Hu, Koren and Volinsky, 2008).

The model is trained on every distinct customer-product pair, at a cost linear in the pair count.
Every product is then scored for every customer, in tiles of one user block by one item block.
"""

from datetime import date
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import scratch
from tillhouse.functions.purchases import truncate_to_day, is_valid
from tillhouse.operators.joins import Dimension
from tillhouse.operators.ordering import enumerate_rows, top_n_per_group
from tillhouse.operators.partitions import get_shuffle_partitions
from tillhouse.registry import job
from tillhouse.sources.tables import read_table

# Maximum users and items per block. Each vector is replicated to every block of the other side,
# so blocks are large: a task holds 4 MB of user vectors and 16 MB of item vectors.
_BLOCK_USERS, _BLOCK_ITEMS = 1 << 15, 1 << 17
# Maximum number of scores a task holds in memory at once.
_MAX_SCORES_PER_BATCH = 1 << 21
# Each ALS iteration shuffles a user's vector to every item block they have purchased from, so the
# number of item blocks is kept low and only grows when the pair count requires it.
_MODEL_BLOCKS, _MODEL_BLOCK_PAIRS = 8, 1 << 24


def recommend(history: DataFrame, size: int, factors: int) -> DataFrame:
    """Return the top `size` products in `history` that each `customerid` has not yet bought."""
    spark = history.sparkSession
    interactions = scratch.stage(history.select("customerid", "stockcode").distinct())
    stock_codes = interactions.select("stockcode").distinct()
    products = Dimension(enumerate_rows(stock_codes, ["stockcode"], "item")[0])
    if not products.count:
        return interactions.selectExpr(
            "customerid", "0 AS place", "stockcode", "0D AS score"
        )
    baskets = (
        products.attach(interactions, ["stockcode"])
        .repartition("customerid")
        .groupBy("customerid")
        .agg(F.sort_array(F.collect_list(F.col("item").cast("int"))).alias("owned"))
    )
    customers, customer_count = enumerate_rows(baskets, ["customerid"], "user")
    pairs = customers.select(
        "user", F.explode("owned").alias("item"), F.lit(1.0).alias("rating")
    )
    model = _build_als(spark, interactions.count(), factors).fit(pairs)

    user_block_size = min(
        _BLOCK_USERS, ceil(customer_count / get_shuffle_partitions(spark))
    )
    users = model.userFactors.toDF("user", "features").join(
        customers.drop("customerid"), "user"
    )
    users = _in_tiles(
        users, "user", user_block_size, "item", products.count, _BLOCK_ITEMS
    )
    items = model.itemFactors.toDF("item", "features")
    items = _in_tiles(
        items, "item", _BLOCK_ITEMS, "user", customer_count, user_block_size
    )
    owned_in_tile = F.expr(
        f"filter(owned, item -> item div {_BLOCK_ITEMS} = item_block)"
    )

    def score_tile(tile_users: pa.Table, tile_items: pa.Table) -> pa.Table:
        return _top_k_in_tile(tile_users, tile_items, size)

    candidates = (
        users.withColumn("owned", owned_in_tile)
        .groupBy("user_block", "item_block")
        .cogroup(items.groupBy("user_block", "item_block"))
        .applyInArrow(score_tile, "user bigint, item bigint, score double")
    )
    top_items = top_n_per_group(candidates, "user", [F.desc("score"), "item"], size)
    recommended = scratch.stage(
        top_items.join(customers.select("user", "customerid"), "user")
    )
    return products.attach(recommended, ["item"]).select(
        "customerid", "place", "stockcode", "score"
    )


def _build_als(spark: SparkSession, pairs: int, factors: int) -> ALS:
    num_partitions = get_shuffle_partitions(spark)
    num_item_blocks = max(
        min(num_partitions, _MODEL_BLOCKS), ceil(pairs / _MODEL_BLOCK_PAIRS)
    )
    als = ALS(
        rank=factors, implicitPrefs=True, alpha=5, regParam=0.1, maxIter=6, seed=1
    )
    return als.setNumUserBlocks(num_partitions).setNumItemBlocks(num_item_blocks)


def _in_tiles(
    vectors: DataFrame,
    own: str,
    block: int,
    other: str,
    other_count: int,
    other_block: int,
) -> DataFrame:
    """Assign each vector to its block and replicate it for every block of the other side."""
    return vectors.selectExpr(
        "*",
        f"int({own} div {block}) AS {own}_block",
        f"explode(sequence(0, {(other_count - 1) // other_block})) AS {other}_block",
    )


def _top_k_in_tile(users: pa.Table, items: pa.Table, size: int) -> pa.Table:
    items = items.sort_by("item")
    item_vectors = _vectors(items)
    first_item = items["item"][0].as_py()
    batches = users.combine_chunks().to_batches(
        max(_MAX_SCORES_PER_BATCH // len(items), 1)
    )
    return pa.concat_tables(
        _top_k_in_batch(batch, item_vectors, first_item, min(size, len(items)))
        for batch in batches
    ).combine_chunks()


def _top_k_in_batch(
    users: pa.RecordBatch, item_vectors: np.ndarray, first: int, size: int
) -> pa.Table:
    """Return each user's top `size` unpurchased items.

    `item_vectors` must correspond to consecutive item IDs starting at `first`.
    """
    scores = _vectors(users) @ item_vectors.T
    owned = users["owned"]
    owned_rows = np.repeat(np.arange(len(users)), owned.value_lengths().to_numpy())
    scores[owned_rows, owned.flatten().to_numpy() - first] = -np.inf
    rows = np.repeat(np.arange(len(users)), size)
    columns = np.argpartition(-scores, size - 1, axis=1)[:, :size].ravel()
    top_scores = scores[rows, columns].astype(np.float64)
    user_ids = users["user"].cast(pa.int64())
    candidates = pa.table(
        {"user": user_ids.take(rows), "item": columns + first, "score": top_scores}
    )
    return candidates.filter(np.isfinite(top_scores))


def _vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return pc.list_flatten(rows["features"]).to_numpy().reshape(len(rows), -1)


@job
def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = date(2024, 10, 1),
    size: int = 10,
    factors: int = 32,
) -> DataFrame:
    """Recommend products that each customer had not bought before the cutoff."""
    purchases = read_table(spark, data_dir, "user_purchases")
    history = purchases.filter(
        is_valid() & F.col("stockcode").isNotNull() & (truncate_to_day() < cutoff)
    )
    return recommend(history, size, factors)
