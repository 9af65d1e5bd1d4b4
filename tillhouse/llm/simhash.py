"""Near-duplicate detection with SimHash: link documents whose fingerprints are close in Hamming distance.

Identical fingerprints are deduplicated first. Each distinct fingerprint is then bucketed under several
keys, so that any two within the radius share at least one bucket (Manku et al., "Detecting
Near-Duplicates for Web Crawling", 2007). Each bucket is compared in bit-sliced form and emits a
spanning forest instead of all matching pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import scratch
from tillhouse.llm import arrays
from tillhouse.llm.bitslices import BITS, find_hamming_pairs
from tillhouse.llm.texts import Words, map_texts
from tillhouse.operators.components import connected_components, merge_roots
from tillhouse.operators.joins import join_dimension

_HASH_SEED = 42
_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_TILE_KEYS = ["mask", "key", "low", "high"]


def compute_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return `doc_id` and the 64-bit SimHash `fingerprint` for each row.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles, after ASCII
    lowercasing. A text shorter than a shingle counts as one shingle; a text with no words hashes to zero.
    """
    fingerprint = map_texts(
        partial(_simhash_texts, shingle_words=shingle_words), "bigint"
    )
    return documents.select("doc_id", fingerprint.alias("fingerprint"))


def find_near_duplicates(
    documents: DataFrame, *, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (its connected component's minimum id).

    Null and blank texts have a zero fingerprint and are clustered like any other text. Rows with the
    same id are all returned, in the same component. Rows with a null id are dropped.
    """
    docs_with_id = documents.filter(F.col("doc_id").isNotNull())
    return cluster_fingerprints(
        scratch.stage(compute_fingerprints(docs_with_id, shingle_words)), radius=radius
    )


def drop_near_duplicates(
    documents: DataFrame, *, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep the rows with the minimum id in each component, plus all rows with a null id."""
    clustered = find_near_duplicates(
        documents, shingle_words=shingle_words, radius=radius
    )
    duplicates = clustered.filter("doc_id <> component_id")
    return documents.join(
        duplicates, documents["doc_id"] == duplicates["doc_id"], "anti"
    )


def cluster_fingerprints(
    fingerprints: DataFrame,
    *,
    radius: int = 3,
    key_parts: int = 2,
    block_rows: int = 8192,
) -> DataFrame:
    """Add `component_id` to a DataFrame of `doc_id` and `fingerprint`.

    `key_parts` and `block_rows` affect only performance. The bits are split evenly into
    `radius + key_parts` parts, and each bucket key combines `key_parts` of them. The defaults give ten
    keys of 25 or 26 bits, or about 900 fingerprints per bucket at 30 billion documents. Buckets larger
    than `block_rows` are split across tasks.
    """
    distinct = scratch.stage(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    edges = (
        _assign_tiles(distinct, _key_masks(radius, key_parts), block_rows)
        .repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "block")
        .mapInArrow(partial(_link_tiles, radius=radius), "node bigint, root bigint")
    )
    components = distinct.join(connected_components(edges), "node", "left").select(
        "fingerprint", F.coalesce("root", "node").alias("component_id")
    )
    return join_dimension(fingerprints, components, ["fingerprint"]).select(
        *fingerprints.columns, "component_id"
    )


def _simhash_texts(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words(texts)
    joined, starts = words.joined()
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    text_idx = arrays.parent_indices(shingle_counts)
    first_word = arrays.concat_ranges(words.offsets[:-1], shingle_counts)
    slices = map(
        slice,
        memoryview(starts[first_word]),
        memoryview(starts[first_word + widths[text_idx]] - 1),
    )
    digests = map(
        xxhash.xxh64_intdigest, map(joined.__getitem__, slices), repeat(_HASH_SEED)
    )
    hashes = np.fromiter(digests, "<u8", len(first_word))

    majority = np.empty((len(texts), 8), np.uint8)
    for byte_idx, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        histogram = np.bincount(
            text_idx * 256 + values, minlength=len(texts) * 256
        ).reshape(-1, 256)
        is_set = 2 * (histogram @ _BYTE_BITS) > shingle_counts[:, None]
        majority[:, byte_idx] = np.packbits(is_set, bitorder="little")
    return pa.array(majority.view("<i8").ravel())


def _key_masks(radius: int, key_parts: int) -> list[int]:
    """Return signed bit masks such that, for any `radius` bits, at least one mask excludes them all."""
    num_parts = radius + key_parts
    if radius < 0 or key_parts < 1 or num_parts > BITS:
        raise ValueError(
            f"Cannot search {BITS} bits at radius {radius} with {key_parts} key parts"
        )
    parts = [
        sum(1 << bit for bit in range(part, BITS, num_parts))
        for part in range(num_parts)
    ]
    masks = [sum(subset) for subset in combinations(parts, key_parts)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_tiles(distinct: DataFrame, masks: list[int], block_rows: int) -> DataFrame:
    """Assign fingerprints to tiles: one per bucket, or one per block pair in an oversized bucket."""
    bucketed = distinct.withColumn(
        "mask", F.explode(F.lit(masks).cast("array<bigint>"))
    )
    bucketed = bucketed.withColumn(
        "key", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )
    num_blocks = F.ceil(F.count("*") / block_rows).alias("blocks")
    oversized_buckets = (
        bucketed.groupBy("mask", "key").agg(num_blocks).filter("blocks > 1")
    )
    return (
        join_dimension(bucketed, oversized_buckets, ["mask", "key"], "left")
        .fillna(1, "blocks")
        .withColumn("block", F.pmod(F.xxhash64("fingerprint"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .select(*_TILE_KEYS, "block", "fingerprint", F.col("node").cast("bigint"))
    )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges for a partition's sorted tiles, buffering only one incomplete tile between batches."""
    pending = np.empty((len(_TILE_KEYS) + 3, 0), np.int64)
    for batch in batches:
        rows = np.hstack((pending, [column.to_numpy() for column in batch.columns]))
        complete, pending = np.hsplit(
            rows, [_group_bounds(rows[: len(_TILE_KEYS)])[0][-1]]
        )
        yield _build_spanning_edges(complete, radius)
    yield _build_spanning_edges(pending, radius)


def _group_bounds(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of the run of equal keys containing each position."""
    boundaries = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
    offsets = np.concatenate(([0], boundaries, [keys.shape[1]]))
    return np.repeat(offsets[:-1], np.diff(offsets)), np.repeat(
        offsets[1:], np.diff(offsets)
    )


def _build_spanning_edges(rows: np.ndarray, radius: int) -> pa.RecordBatch:
    *_, low, high, _, fingerprints, nodes = rows
    indices = np.arange(len(nodes))
    tile_ends, block_ends = (
        _group_bounds(rows[:n])[1] for n in (len(_TILE_KEYS), len(_TILE_KEYS) + 1)
    )
    candidate_starts = np.where(low == high, indices + 1, block_ends)
    roots = indices.copy()
    for left, right in find_hamming_pairs(
        fingerprints.view(np.uint64), candidate_starts, tile_ends, radius
    ):
        roots = merge_roots(roots, left, right)
    is_child = roots != indices
    return pa.record_batch({"node": nodes[is_child], "root": nodes[roots[is_child]]})
