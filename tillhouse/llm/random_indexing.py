"""Word vectors by random indexing (Sahlgren, "An Introduction to Random Indexing", 2005).

Each term has a fixed, sparse index vector with a few random +1 and -1 entries. Its context vector
is the sum of the index vectors of all its neighbours in the corpus. Each word maps to two terms:
its hashed spelling and its word shape, which generalizes to out-of-vocabulary words. The table
therefore has a fixed size (10 MB) for any corpus and needs no vocabulary pruning.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.texts import Words, chunks, sanitize_text

_DIMENSIONS = 32
_INDEX_SIGNS = (1, -1, 1, -1)
_SPELLING_BUCKETS = 1 << 16

# A word's shape combines the classes of its first two and last two bytes with its length bucket.
_BYTE_CLASSES = (
    bytes(range(ord("a"), ord("z") + 1)) + bytes(range(0x80, 0x100)),
    bytes(range(ord("A"), ord("Z") + 1)),
    b"0123456789",
    b".",
    b",;:",
    b"!?",
    b"'\"()-",
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = np.array(
    [
        next((n for n, members in enumerate(_BYTE_CLASSES, 1) if byte in members), 0)
        for byte in range(256)
    ]
)
_LENGTH_CLASS = np.searchsorted((3, 6, 16), np.arange(18))
_NUM_TERMS = _SPELLING_BUCKETS + (_LENGTH_CLASS[-1] + 1) * _NUM_BYTE_CLASSES**4

POOLED_SIZE = 2 * (_DIMENSIONS + 2) + 1


def fit_context_vectors(documents_df: DataFrame) -> np.ndarray:
    """Compute context vectors over the full corpus, as a matrix with one column per term.

    Each task pre-aggregates its texts, so at most one row per term and task is shuffled. The
    component common to all terms is removed and the vectors are L2-normalized. Unseen terms get a
    zero vector.
    """
    dim_cols = [f"d{dim}" for dim in range(_DIMENSIONS)]
    schema = ", ".join(f"{name} bigint" for name in ("term", *dim_cols))
    partial_sums_df = documents_df.select(sanitize_text()).mapInArrow(
        _sum_contexts, schema
    )
    totals = (
        partial_sums_df.groupBy("term")
        .agg(*map(F.sum, dim_cols))
        .toArrow()
        .sort_by("term")
    )

    vectors = np.zeros((_DIMENSIONS, _NUM_TERMS), np.float32)
    term_ids, *sums = (column.to_numpy() for column in totals.columns)
    contexts = np.array(sums, np.float64)
    mean_direction = _l2_normalize(contexts.sum(axis=1, keepdims=True))
    vectors[:, term_ids] = _l2_normalize(
        contexts - mean_direction * (mean_direction * contexts).sum(axis=0)
    )
    return vectors


def pool_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return one row of `POOLED_SIZE` features per text, all zero for a text with no words.

    Spellings and shapes each contribute the mean vector, its norm (high for repetitive text), and
    the mean cosine similarity of adjacent words. The last feature is log(1 + word count).
    """
    words = Words(texts)
    counts = np.maximum(words.counts, 1)
    has_next = _has_next(words)
    features = []
    for term_ids in _get_term_ids(words):
        means = []
        similarity = np.zeros(len(words), np.float32)
        for dimension in vectors:
            values = dimension.take(term_ids)
            means.append(arrays.sums(values, words.offsets) / counts)
            similarity[:-1] += values[:-1] * values[1:]
        mean_similarity = arrays.sums(similarity * has_next, words.offsets) / counts
        features += [*means, np.linalg.norm(means, axis=0), mean_similarity]
    return np.column_stack((*features, np.log1p(words.counts))).astype(np.float32)


def _l2_normalize(columns: np.ndarray) -> np.ndarray:
    return columns / np.maximum(np.linalg.norm(columns, axis=0), 1e-6)


def _has_next(words: Words) -> np.ndarray:
    has_next = np.ones(len(words), bool)
    has_next[words.offsets[1:][words.counts > 0] - 1] = False
    return has_next


def _get_term_ids(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the spelling and shape term ids for each word."""
    first, last = words.starts, words.ends - 1
    shapes = _LENGTH_CLASS.take(words.sizes, mode="clip")
    for byte_idx in (
        first,
        np.minimum(first + 1, last),
        np.maximum(last - 1, first),
        last,
    ):
        shapes = shapes * _NUM_BYTE_CLASSES + _BYTE_TO_CLASS[words.data[byte_idx]]
    return (words.hashes() % _SPELLING_BUCKETS).astype(
        np.int64
    ), _SPELLING_BUCKETS + shapes


def _sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    index_entries = [
        (
            sign,
            (arrays.splitmix64(np.arange(_NUM_TERMS), seed) % _DIMENSIONS).astype(
                np.uint8
            ),
        )
        for seed, sign in enumerate(_INDEX_SIGNS)
    ]
    contexts = np.zeros((_NUM_TERMS, _DIMENSIONS), np.int64)
    for chunk in chunks(batches):
        words = Words(chunk["text"])
        bigram_starts = np.flatnonzero(_has_next(words))
        for term_ids in _get_term_ids(words):
            left = term_ids[bigram_starts]
            right = term_ids[bigram_starts + 1]
            for row_offset, neighbour in (
                (left * _DIMENSIONS, right),
                (right * _DIMENSIONS, left),
            ):
                for sign, dims in index_entries:
                    np.add.at(contexts.ravel(), row_offset + dims[neighbour], sign)
    nonzero_terms = np.flatnonzero(contexts.any(axis=1))
    columns = {f"d{dim}": contexts[nonzero_terms, dim] for dim in range(_DIMENSIONS)}
    yield pa.record_batch({"term": nonzero_terms, **columns})
