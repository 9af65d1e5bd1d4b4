"""Test the operators against brute-force results on skewed, multi-partition data."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from tests.support import sort_rows, collect_sorted_rows
from tillhouse.operators import cooccurrence, ordering
from tillhouse.operators.asof import accumulate_as_of
from tillhouse.operators.components import connected_components
from tillhouse.operators.itemsets import frequent_itemsets
from tillhouse.operators.joins import Dimension, SkewedKeys

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def pick():
    return random.Random(3)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_regular_join(spark, pick, how):
    keys = ["hot"] * 6 + [None] * 4 + list("abcdefgh")
    fact_df = spark.createDataFrame(
        [(pick.choice(keys), n % 200) for n in range(400)], "k string, n int"
    )
    dim_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("a", 3), (None, 4)], "k string, v int"
    )
    assert collect_sorted_rows(
        SkewedKeys(fact_df, ["k"]).join(fact_df, dim_df, how)
    ) == collect_sorted_rows(fact_df.join(dim_df, "k", how))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_bloom_filter_join_matches_regular_join(spark, how):
    fact_df = spark.range(6000).selectExpr(
        "int(nullif(id div 2, 7)) AS k", "id % 2 AS n"
    )
    dim_df = spark.range(400).selectExpr("nullif(id div 2 * 20, 40) AS k", "id AS v")
    joined_df = Dimension(dim_df).attach_to_few(fact_df, ["k"], how)
    expected_df = fact_df.join(dim_df, "k", how)
    assert joined_df.dtypes == expected_df.dtypes and collect_sorted_rows(
        joined_df
    ) == collect_sorted_rows(expected_df)


def test_salted_join_spreads_duplicate_hot_key_rows_across_partitions(spark, configure):
    configure({"spark.sql.shuffle.partitions": "32"})
    fact_df = spark.range(0, 30_000, numPartitions=64).selectExpr(
        "if(id % 3 = 0, 0, id) AS k"
    )
    joined_df = SkewedKeys(fact_df, ["k"]).join(fact_df, spark.range(30_000).toDF("k"))
    max_partition_rows = (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_rows < 3 * 30_000 / 32


def test_dimension_is_broadcast_only_if_uncompressed_size_fits_threshold(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1mb"})
    small_df, large_df = (
        spark.range(100).withColumn("v", F.array(F.lit("x" * n))) for n in (100, 20_000)
    )
    assert Dimension(small_df).is_small
    assert not Dimension(large_df).is_small


def test_rows_are_enumerated_in_order(spark, pick):
    values = pick.sample(range(10_000), 500)
    df = spark.createDataFrame([(value,) for value in values], "v int")
    numbered_df, count = ordering.enumerate_rows(df, [F.desc("v")], "n")
    assert count == 500
    assert dict(numbered_df.collect()) == {
        v: n for n, v in enumerate(sorted(values, reverse=True))
    }


def test_quantiles_are_exact_order_statistics(spark, pick):
    sizes = {"hot": 700, "one": 1, "two": 2, "five": 5, "six": 6}
    groups = {
        key: sorted(pick.randrange(90) for _ in range(size))
        for key, size in sizes.items()
    }
    df = spark.createDataFrame(
        [(k, v) for k in groups for v in groups[k]], "k string, v int"
    )
    expected = [
        (key, quintile, values[-(-quintile * len(values) // 5) - 1])
        for key, values in groups.items()
        for quintile in range(1, 5)
    ]
    assert collect_sorted_rows(
        ordering.compute_exact_quantiles(df, "k", "v", parts=5)
    ) == sort_rows(expected)


@pytest.mark.parametrize("restart", [False, True])
def test_sequences_are_numbered_without_gaps(spark, pick, restart):
    key_positions = sorted(
        {(pick.choice("aaab"), pick.randrange(-10, 400_000)) for _ in range(300)}
    )
    df = spark.createDataFrame(
        pick.sample(key_positions, len(key_positions)), "k string, p bigint"
    )
    counters, expected = Counter(), []
    for key, position in key_positions:
        counters[restart and key] += 1
        expected.append((counters[restart and key], key, position))
    numbered_df = ordering.assign_sequence_numbers(df, "k", "p", "n", restart=restart)
    assert collect_sorted_rows(numbered_df) == sort_rows(expected)


def test_next_position_is_found_across_blocks(spark, pick):
    positions_by_key = {
        key: sorted(pick.sample(range(900_000), n))
        for key, n in (("hot", 90), ("b", 3))
    }
    expected = [
        (key, *pair)
        for key, positions in positions_by_key.items()
        for pair in zip(positions, [*positions[1:], None])
    ]
    df = spark.createDataFrame([row[:2] for row in expected], "k string, p bigint")
    assert collect_sorted_rows(
        ordering.with_next_position(df, "k", "p", "next")
    ) == sort_rows(expected)


@pytest.mark.parametrize("combine, brute_force", [(F.sum, sum), (F.max, max)])
def test_as_of_aggregation_accumulates_across_time_slices(
    spark, pick, combine, brute_force
):
    def make_timestamp():
        return datetime(2024, 3, 1) + timedelta(hours=6 * pick.randrange(80))

    def make_rows(count):
        timestamped_rows = [
            (pick.choice(["hot", "hot", "a", None]), make_timestamp(), n)
            for n in range(count)
        ]
        return [*timestamped_rows, ("hot", None, -1)]

    events, probes = make_rows(60), make_rows(80)
    expected = []
    for key, time, probe_id in probes:
        prior_values = [
            v for k, t, v in events if key and time and t and k == key and t <= time
        ]
        expected.append(
            (key, time, probe_id, brute_force(prior_values) if prior_values else None)
        )
    result_df = accumulate_as_of(
        spark.createDataFrame(probes, "k string, t timestamp_ntz, n int"),
        spark.createDataFrame(events, "k string, t timestamp_ntz, v int"),
        keys=["k"],
        time="t",
        value="v",
        combine=combine,
    )
    assert collect_sorted_rows(result_df) == sort_rows(expected)


@pytest.mark.parametrize("adaptive, held_links", [("true", 1 << 20), ("false", 100)])
def test_connected_components_on_long_chains_and_star_graph(
    spark, pick, configure, adaptive, held_links
):
    configure({"spark.sql.adaptive.enabled": adaptive})
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    shuffled = pick.sample(range(400), 400)
    ascending = range(400, 700)
    edges = [pair for chain in (shuffled, ascending) for pair in zip(chain, chain[1:])]
    edges += [(leaf, 999) for leaf in range(700, 999)] + [(5000, 5000), (401, 400)]
    edges_df = spark.createDataFrame(edges, "a bigint, b bigint")
    components_df = connected_components(edges_df, held_links=held_links)
    expected = [
        (node, root)
        for root, end in ((0, 400), (400, 700), (700, 1000))
        for node in range(root + 1, end)
    ]
    assert collect_sorted_rows(components_df) == expected


@pytest.mark.parametrize("item_count", [30, 70_000])
def test_cooccurrences_match_brute_force_with_small_chunk_sizes(
    spark, pick, monkeypatch, item_count
):
    chunk_sizes = {
        "_BLOCK_ITEMS": 8,
        "_STRIP_ITEMS": 3,
        "_SLAB_CELLS": 50,
        "_TILE_CELLS": 64,
    }
    for name, size in chunk_sizes.items():
        monkeypatch.setattr(cooccurrence, name, size)
    items = range(item_count - 30, item_count)
    baskets = [list(items)] + [
        pick.choices(items, k=pick.randint(1, 6)) for _ in range(120)
    ]
    lines_df = spark.createDataFrame(
        [
            (basket_id, item)
            for basket_id, basket in enumerate(baskets)
            for item in basket
        ],
        "basket int, item int",
    )
    counts = Counter(
        pair for basket in baskets for pair in product(set(basket), repeat=2)
    )
    count_rows = [(item, other, n) for (item, other), n in counts.items()]
    frequent_pairs_df = cooccurrence.cooccurrences(lines_df, item_count, at_least=4)
    assert collect_sorted_rows(frequent_pairs_df) == sort_rows(
        row for row in count_rows if row[2] >= 4
    )

    ranked = defaultdict(list)
    for row in sorted(count_rows, key=lambda row: (row[0] != row[1], -row[2], row[1])):
        ranked[row[0]].append((*row, len(ranked[row[0]])))
    top_pairs_df = cooccurrence.cooccurrences(lines_df, item_count, top=3)
    assert collect_sorted_rows(top_pairs_df) == sort_rows(
        row for rows in ranked.values() for row in rows[:4]
    )


def test_frequent_itemsets_of_every_size(spark, pick):
    baskets = [pick.sample(range(10), pick.randint(1, 5)) for _ in range(60)]
    baskets += [[9, 7, 5, 3, 1]] * 3 + [list(range(10))]
    counts = Counter(
        itemset
        for basket in baskets
        for size in range(2, 11)
        for itemset in combinations(sorted(basket), size)
    )
    baskets_df = spark.createDataFrame(
        enumerate(baskets), "basket int, items array<bigint>"
    )
    expected = [
        (list(itemset), count) for itemset, count in counts.items() if count >= 4
    ]
    assert collect_sorted_rows(frequent_itemsets(baskets_df, 10, 4)) == sort_rows(
        expected
    )
