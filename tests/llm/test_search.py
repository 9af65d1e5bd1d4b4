"""Test pivot-table vector search against brute-force pairwise scoring."""

import math
import random

import duckdb
import numpy as np
from pyspark.sql import functions as F

from tests.support import sort_rows, collect_sorted_rows, get_sample_data_dir
from tillhouse.equivalents import load_equivalent_sql
from tillhouse.llm.jobs import nearest_embeddings
from tillhouse.llm.search import PivotTable, quantize, top_k


def create_vectors_df(spark, rows):
    vectors_df = spark.createDataFrame(
        rows, "vec_id bigint, vector array<bigint>"
    ).coalesce(2)
    return vectors_df.withColumns(
        dict.fromkeys(("score", "row", "distances"), F.lit("clash"))
    )


def brute_force(queries, candidates, k):
    results = []
    for query_id, query in queries:
        scores = {
            n: min(math.sumprod(*zip(*zip([0, *query], [0, *v]))), 2**63 - 1)
            for n, v in candidates
        }
        top_ids = sorted(scores.keys() - {query_id}, key=lambda n: (-scores[n], n))[:k]
        results += [(query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, 1)]
    return sorted(results)


def test_top_k_handles_ties_and_skew_across_blocks(spark, as_if_large):
    rng = random.Random(0)
    vectors = [
        [rng.randint(-3, 3) * scale for _ in range(4)] for scale in [1, 1, 1, 9] * 150
    ]
    rows = list(enumerate(vectors + [[2, 2, 0, 1]] * 300))
    result_df = top_k(
        create_vectors_df(spark, rows[::30]),
        create_vectors_df(spark, rows),
        query_block=9,
        candidate_block=400,
    )
    assert collect_sorted_rows(result_df) == brute_force(rows[::30], rows, 10)


def test_top_k_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, []),
        (3, [0, 0, 5]),
        (4, [-7]),
        (5, [2**62, 1]),
        (6, [2**40, -1]),
    ]
    ignored_rows = [(None, [9, 9]), (7, None), (8, [1, None]), (1, [1, 2]), (1, [0, 9])]
    vectors_df = create_vectors_df(spark, valid_rows + ignored_rows)
    expected = [
        (*row[:3], max(row[3], -(2**63)))
        for row in brute_force(valid_rows, valid_rows, 10)
    ]
    assert collect_sorted_rows(top_k(vectors_df, vectors_df)) == expected


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    rows = [[0.5, -0.0001], [], None, [1.0, None], [math.nan], [-math.inf]]
    vectors_df = spark.createDataFrame([(row,) for row in rows], "v array<float>")
    actual = [row[0] for row in vectors_df.select(quantize(F.col("v"), 1024)).collect()]
    assert actual == [[512, -1], [], None, None, None, None]


def test_search_prunes_most_clustered_candidates():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-1000, 1000, (40, 32))
    vectors = centroids[np.arange(4000) % 40] + rng.integers(-20, 20, (4000, 32))
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    table = PivotTable(np.arange(4000), vectors, distances)
    for query_id in range(20):
        ids, _ = table.search(vectors[query_id], distances[query_id], 10)
        assert (
            ids.tolist()
            == np.argsort(-vectors @ vectors[query_id], kind="stable")[:10].tolist()
        )
    assert table.evaluated < 0.1 * 20 * 4000


def test_job_matches_equivalent_sql(spark):
    data_dir = get_sample_data_dir("sf0.1")
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/embeddings.parquet").to_view("embeddings")
        expected = conn.sql(load_equivalent_sql("nearest_embeddings")).fetchall()
    assert collect_sorted_rows(nearest_embeddings(spark, data_dir)) == sort_rows(
        expected
    )
