"""Exact top-k inner product search with pivot-based candidate pruning.

By the triangle inequality, the largest difference between two vectors' distances to the pivots is
a lower bound on the distance between them. Combined with their norms, this gives an upper bound on
their inner product. Each query scores candidates in descending order of that bound and stops once
none of the rest can enter its top k (based on Micó, Oncina and Vidal's LAESA, 1994).
Pruning is effective on clustered vectors and weak on uniformly distributed high-dimensional
vectors; results are exact in both cases.

Queries and candidates are partitioned into blocks, and each task processes one block of each.
Neither side is broadcast or collected.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillhouse import scratch
from tillhouse.llm import arrays
from tillhouse.operators.ordering import top_n_per_group
from tillhouse.operators.partitions import get_shuffle_partitions

_PIVOT_SAMPLE_SIZE = 1024
_INITIAL_BATCH_SIZE = 64
# Relative tolerance for the floating-point bounds, well above their rounding error.
_TOLERANCE = 1e-9
_INT64_INFO = np.iinfo(np.int64)


def quantize(vector: Column, scale: int) -> Column:
    """Return floor(scale * x) per component; null for a null vector or any null or non-finite x."""
    values = vector.cast("array<double>")
    is_finite = F.forall(values, lambda x: F.abs(x) < float("inf"))
    return F.when(is_finite, F.transform(values, lambda x: F.floor(x * scale)))


def top_k(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    *,
    k: int = 10,
    pivots: int = 32,
    exclude_own: bool = True,
    query_block: int = 4096,
    candidate_block: int = 8192,
) -> DataFrame:
    """Return up to `k` top candidates per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs have `vec_id` and an integer `vector`. Ties are broken by ascending id. Rows with a
    null id, vector or component are dropped, and rows are deduplicated by id, keeping the greatest
    vector. Shorter vectors are zero-padded, and scores are clamped to the int64 range. Pivots are
    selected from a sample of 1,024 candidates; pivots and block sizes affect only performance.
    """
    queries_df, candidates_df = _filter_valid_vectors(queries_df), scratch.stage(
        _filter_valid_vectors(candidates_df)
    )
    sample = (
        candidates_df.orderBy(F.xxhash64("vec_id")).limit(_PIVOT_SAMPLE_SIZE).toArrow()
    )
    pivot_vectors = _select_farthest_pivots(
        _to_padded_matrix(sample["vector"]).astype(np.float64), pivots
    )
    queries_df, candidates_df = (
        _with_pivot_distances(df, pivot_vectors) for df in (queries_df, candidates_df)
    )

    num_query_blocks, num_candidate_blocks = (
        max(-(-df.count() // block_size), 1)
        for df, block_size in (
            (queries_df, query_block),
            (candidates_df, candidate_block),
        )
    )

    def group_by_tile(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        replica_col: str,
        num_replicas: int,
    ) -> GroupedData:
        return (
            df.withColumn(
                block_col, F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")
            )
            .withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
            )
            .repartition(get_shuffle_partitions(df.sparkSession), "row", "column")
            .groupBy("row", "column")
        )

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return _search_tile(queries, candidates, k, exclude_own)

    tile_results_df = (
        group_by_tile(
            queries_df, "row", num_query_blocks, "column", num_candidate_blocks
        )
        .cogroup(
            group_by_tile(
                candidates_df, "column", num_candidate_blocks, "row", num_query_blocks
            )
        )
        .applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    )
    top_k_df = top_n_per_group(
        tile_results_df, "query_id", [F.desc("score"), "vec_id"], k
    )
    return top_k_df.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


class PivotTable:
    """A block of candidates and their pivot distances. `evaluated` counts the scores computed."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray):
        self._ids = ids
        self._vectors = vectors
        self._distances = distances.T.copy()
        self._squares = np.square(vectors, dtype=np.float64).sum(axis=1)
        self._reach = distances.max(axis=1, initial=0)
        self.evaluated = 0

    def search(
        self,
        query: np.ndarray,
        distances: np.ndarray,
        k: int,
        excluded_id: int | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` ids and scores for `query`, given its `distances` to the pivots."""
        squared_norm = np.square(query, dtype=np.float64).sum()
        bounds = self._upper_bounds(squared_norm, distances)
        order = np.argsort(-bounds)
        if excluded_id is not None:
            order = order[self._ids[order] != excluded_id]

        ids = scores = np.empty(0, np.int64)
        num_scored = 0
        while num_scored < len(order) and (
            len(ids) < k or bounds[order[num_scored]] >= scores[-1]
        ):
            batch_idx = order[num_scored : 2 * num_scored + _INITIAL_BATCH_SIZE]
            num_scored += len(batch_idx)
            batch_scores = self._scores(batch_idx, query, squared_norm)
            meets_cutoff = batch_scores >= (
                scores[-1] if len(ids) == k else _INT64_INFO.min
            )
            ids = np.append(ids, self._ids[batch_idx[meets_cutoff]])
            scores = np.append(scores, batch_scores[meets_cutoff])
            top_idx = np.lexsort((ids, ~scores))[:k]
            ids, scores = ids[top_idx], scores[top_idx]
        self.evaluated += num_scored
        return ids, scores

    def _upper_bounds(self, squared_norm: float, distances: np.ndarray) -> np.ndarray:
        min_dist = np.zeros(len(self._ids))
        for candidate_dists, query_dist in zip(self._distances, distances):
            np.maximum(min_dist, np.abs(candidate_dists - query_dist), out=min_dist)
        min_dist = np.maximum(
            min_dist - _TOLERANCE * (self._reach + distances.max()), 0
        )
        return np.maximum(
            ((squared_norm + self._squares) * (1 + _TOLERANCE) - min_dist**2) / 2,
            _INT64_INFO.min,
        )

    def _scores(
        self, row_idx: np.ndarray, query: np.ndarray, squared_norm: float
    ) -> np.ndarray:
        if squared_norm * self._squares[row_idx].max() < 2.0**124:
            return self._vectors[row_idx] @ query
        exact_scores = self._vectors[row_idx].astype(object) @ query.astype(object)
        return np.clip(exact_scores, _INT64_INFO.min, _INT64_INFO.max).astype(np.int64)


def _filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    return (
        vectors_df.select(
            F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
        )
        .filter(
            F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
        )
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )


def _to_padded_matrix(
    lists: pa.Array | pa.ChunkedArray, min_width: int = 0
) -> np.ndarray:
    """Return a matrix with one row per list, zero-padded to at least `min_width` columns."""
    sizes = pc.list_value_length(lists).to_numpy()
    values = pc.list_flatten(lists).to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix


def _select_farthest_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal, starting with the origin."""
    pivots = [np.zeros(sample.shape[1])]
    min_dist = np.full(len(sample), np.inf)
    while len(pivots) < min(num_pivots, len(sample)):
        min_dist = np.minimum(min_dist, np.linalg.norm(sample - pivots[-1], axis=1))
        pivots.append(sample[min_dist.argmax()])
    return np.array(pivots)


def _with_pivot_distances(vectors_df: DataFrame, pivots: np.ndarray) -> DataFrame:
    def add_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _to_padded_matrix(batch["vector"], pivots.shape[1]).astype(
                np.float64
            )
            padded = np.pad(pivots, ((0, 0), (0, points.shape[1] - pivots.shape[1])))
            distances = np.column_stack(
                [np.linalg.norm(points - pivot, axis=1) for pivot in padded]
            )
            yield batch.append_column(
                "distances", arrays.matrix_to_list_array(distances)
            )

    schema = "vec_id bigint, vector array<bigint>, distances array<double>"
    return scratch.stage(vectors_df.mapInArrow(add_distances, schema))


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int, exclude_own: bool
) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(queries) and len(candidates):
        vectors = _to_padded_matrix(
            candidates["vector"], _to_padded_matrix(queries["vector"]).shape[1]
        )
        pivot_table = PivotTable(
            candidates["vec_id"].to_numpy(),
            vectors,
            _to_padded_matrix(candidates["distances"]),
        )
        query_matrices = _to_padded_matrix(
            queries["vector"], vectors.shape[1]
        ), _to_padded_matrix(queries["distances"])
        for query_id, query, distances in zip(
            queries["vec_id"].to_numpy(), *query_matrices
        ):
            ids, scores = pivot_table.search(
                query, distances, k, query_id if exclude_own else None
            )
            results.append((np.full_like(ids, query_id), ids, scores))
    return pa.table(dict(zip(("query_id", "vec_id", "score"), np.hstack(results))))
