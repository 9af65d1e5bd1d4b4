"""Pack document pieces into training sequences without splitting them further.

Pieces are hash-partitioned into shards of a fixed target size, so each shard reflects the length
distribution of the whole corpus regardless of source. Shards are packed independently. This wastes
at most about one sequence out of thousands per shard, and keeps per-task work independent of
corpus size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import scratch
from tillhouse.llm import arrays
from tillhouse.llm.bins import best_fit_decreasing, refine_bins
from tillhouse.operators.partitions import get_shuffle_partitions


def pack_sequences(
    pieces_df: DataFrame, *, capacity: int, shard_pieces: int = 16_384
) -> DataFrame:
    """Add `sequence_id` and `offset` columns to rows with `doc_id`, `piece` and `length`.

    Pieces in a sequence are contiguous from offset 0 and total at most `capacity` tokens. Every row
    is assigned, including duplicates and rows with a null id; ties are broken by id and piece.
    A null length is treated as 0, and a length above `capacity` raises an error.
    """
    input_df = pieces_df.drop("sequence_id", "offset")
    indexed_df = scratch.stage(
        input_df.select(
            F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")
        )
    )
    num_shards = max(-(-indexed_df.count() // shard_pieces), 1)
    shard = F.pmod(
        F.xxhash64(F.coalesce("row.doc_id", "number"), "row.piece"), F.lit(num_shards)
    )

    def pack_group(shard_table: pa.Table) -> pa.Table:
        return _pack_shard(shard_table, capacity)

    assignments_df = (
        indexed_df.select(
            "number", "row.doc_id", "row.piece", "row.length", shard.alias("shard")
        )
        .repartition(get_shuffle_partitions(pieces_df.sparkSession), "shard")
        .groupBy("shard")
        .applyInArrow(pack_group, "number bigint, sequence_id bigint, offset bigint")
    )
    return indexed_df.join(assignments_df, "number").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its concatenated binary `ids` and ordered `pieces`."""
    pieces = F.array_sort(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    return packed_df.groupBy("sequence_id").agg(
        F.array_join(pieces["ids"].cast("array<string>"), "")
        .cast("binary")
        .alias("ids"),
        F.transform(pieces, lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def _pack_shard(shard_table: pa.Table, capacity: int) -> pa.Table:
    shard_table = shard_table.sort_by(
        [(name, "ascending") for name in ("doc_id", "piece", "number")]
    )
    lengths = shard_table["length"].fill_null(0).to_numpy()
    if not 0 <= lengths.min() <= lengths.max() <= capacity:
        raise ValueError(f"Every piece must have between 0 and {capacity} tokens")
    bins = refine_bins(
        best_fit_decreasing(lengths.tolist(), capacity), lengths.tolist(), capacity
    )

    row_idx = np.concatenate(bins)
    counts = np.fromiter(map(len, bins), np.int64)
    offsets = arrays.sizes_to_offsets(lengths[row_idx])
    sequence_idx = arrays.parent_indices(counts)
    return pa.table(
        {
            "number": shard_table["number"].take(row_idx),
            "sequence_id": (shard_table["shard"][0].as_py() << 32) + sequence_idx,
            "offset": offsets[:-1]
            - offsets[arrays.sizes_to_offsets(counts)[sequence_idx]],
        }
    )
