"""Exact co-occurrence counts as a distributed sparse matrix product.

A self-join of basket lines would shuffle a row for every pair in every basket, so baskets are kept
as arrays instead. Each task computes the outer products of its baskets in NumPy and emits only
partial sums of the item-by-item matrix, grouped into tiles. A second stage aggregates each tile and
filters its cells. No basket is skipped or truncated, and because the work is partitioned by basket,
an item that appears in most baskets causes no skew.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.ordering import top_n_per_group
from tillhouse.operators.partitions import get_shuffle_partitions

# Maximum items per basket array, and per `rows` array in one unit of work.
_BLOCK_ITEMS = 1 << 13
_STRIP_ITEMS = 1 << 7
# Matrix cells per processing chunk, per tile, and buffered by a task before flushing (64 MB).
_SLAB_CELLS = 1 << 21
_TILE_CELLS = 1 << 17
_MAX_BUFFERED_CELLS = 1 << 22


def cooccurrences(
    lines: DataFrame, item_count: int, *, at_least: int = 1, top: int | None = None
) -> DataFrame:
    """Count the baskets that contain each (`item`, `other`) pair, as `together`.

    `lines` has columns `basket` and `item`, with item IDs from 0 to item_count - 1. Duplicate lines
    count once, and an item co-occurs with itself in every basket that contains it.

    Counts below `at_least` are dropped. If `top` is set, each item keeps only its own count, at
    `place` 0, and its `top` most frequent other items, with ties broken by ascending `other`.
    """

    def multiply_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _compute_partial_tiles(batches, item_count)

    def reduce_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _select_cells(batches, item_count, at_least, top)

    totals = (
        _build_basket_blocks(lines)
        .mapInArrow(multiply_blocks, "tile bigint, cells binary, sums binary")
        .groupBy("tile")
        .applyInArrow(reduce_tile, "item bigint, other bigint, together bigint")
    )
    if top is None:
        return totals
    order = [F.col("item") != F.col("other"), F.desc("together"), "other"]
    return top_n_per_group(totals, "item", order, top + 1).withColumn(
        "place", F.col("place") - 1
    )


def _build_basket_blocks(lines: DataFrame) -> DataFrame:
    """Build `rows` and `columns` arrays whose outer products sum to the co-occurrence matrix.

    Baskets are collected per block of item IDs, which bounds array length for any basket size.
    Long `rows` are then split into strips to distribute a very large basket across tasks.
    """
    blocks = lines.groupBy(
        "basket", F.floor(F.col("item") / _BLOCK_ITEMS).alias("block")
    ).agg(F.sort_array(F.collect_set(F.col("item").cast("bigint"))).alias("rows"))
    block_pairs = blocks.join(
        blocks.selectExpr("basket", "rows AS columns").hint("merge"), "basket"
    )
    strip_starts = F.sequence(F.lit(1), F.size("rows"), F.lit(_STRIP_ITEMS))
    return (
        block_pairs.withColumn("strip", F.explode(strip_starts))
        .select(
            "basket", F.slice("rows", "strip", _STRIP_ITEMS).alias("rows"), "columns"
        )
        .repartition(
            get_shuffle_partitions(lines.sparkSession), "basket", "rows", "columns"
        )
        .drop("basket")
    )


def _compute_partial_tiles(
    batches: Iterator[pa.RecordBatch], item_count: int
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's partial counts as the non-zero `cells` and `sums` of each tile."""
    cells = sums = np.empty(0, np.int64)
    for batch in batches:
        for chunk in _iter_cell_indices(batch["rows"], batch["columns"], item_count):
            cells, sums = _add_cells(cells, sums, chunk)
            if len(cells) >= _MAX_BUFFERED_CELLS:
                yield _cells_to_tiles(cells, sums)
                cells = sums = np.empty(0, np.int64)
    if len(cells):
        yield _cells_to_tiles(cells, sums)


def _iter_cell_indices(
    rows: pa.ListArray, columns: pa.ListArray, item_count: int
) -> Iterator[np.ndarray]:
    """Yield the flat matrix indices of the outer products, in chunks of about `_SLAB_CELLS`."""
    row_items = rows.flatten().to_numpy()
    column_items = columns.flatten().to_numpy()
    heights = rows.value_lengths().to_numpy()
    lengths = columns.value_lengths().to_numpy()
    # For each row item, the start offset and count of its basket's column items.
    starts = np.repeat(np.cumsum(lengths) - lengths, heights)
    widths = np.repeat(lengths, heights)
    splits = np.flatnonzero(np.diff(np.cumsum(widths) // _SLAB_CELLS)) + 1
    for item, start, width in zip(
        *(np.split(arr, splits) for arr in (row_items, starts, widths))
    ):
        positions = np.repeat(start - (np.cumsum(width) - width), width)
        positions += np.arange(len(positions))
        yield np.repeat(item * item_count, width) + column_items[positions]


def _add_cells(
    cells: np.ndarray, sums: np.ndarray, chunk: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Add one for each cell index in `chunk`; return the sorted distinct cells and their sums."""
    chunk_cells, counts = np.unique(chunk, return_counts=True)
    merged = np.concatenate((cells, chunk_cells))
    order = np.argsort(merged, kind="stable")
    starts = np.flatnonzero(np.diff(merged[order], prepend=-1))
    return merged[order[starts]], np.add.reduceat(
        np.concatenate((sums, counts))[order], starts
    )


def _cells_to_tiles(cells: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
    tiles = cells // _TILE_CELLS
    offsets = (cells - tiles * _TILE_CELLS).astype(np.int32)
    starts = np.flatnonzero(np.diff(tiles, prepend=-1))

    def pack_by_tile(values: np.ndarray) -> pa.Array:
        return pa.array(
            [part.tobytes() for part in np.split(values, starts[1:])], pa.binary()
        )

    columns = {
        "tile": tiles[starts],
        "cells": pack_by_tile(offsets),
        "sums": pack_by_tile(sums),
    }
    return pa.record_batch(columns)


def _select_cells(
    batches: Iterator[pa.RecordBatch], item_count: int, at_least: int, top: int | None
) -> pa.RecordBatch:
    """Incrementally sum one tile's partial counts, then apply the `at_least` and `top` filters."""
    totals, tile = np.zeros(_TILE_CELLS, np.int64), 0
    for batch in batches:
        for row in batch.to_pylist():
            tile = row["tile"]
            totals[np.frombuffer(row["cells"], np.int32)] += np.frombuffer(
                row["sums"], np.int64
            )
    offsets = np.flatnonzero(totals >= at_least)
    item, other = np.divmod(tile * _TILE_CELLS + offsets, item_count)
    counts = totals[offsets]
    cells = pa.record_batch({"item": item, "other": other, "together": counts})
    if top is None:
        return cells
    order = np.lexsort((-counts, item != other, item))
    return cells.take(order[np.arange(len(item)) - np.searchsorted(item, item) <= top])
