"""Exact global ranks, sequence numbers and order statistics.

An unpartitioned window would sort the table in one task. Instead, rows are range-partitioned and
each partition is numbered independently. Only one total per partition is collected to compute the
partition offsets.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse import scratch
from tillhouse.functions.literals import literal_array
from tillhouse.operators.joins import join_dimension

SortOrder = Sequence[Column | str]

# Log2 of the positions per block, which bounds how many rows a task numbers at a time.
_BLOCK_BITS = 14
# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def with_range_slice(df: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition by `order` into roughly equal slices and add the partition ID as `_slice`.

    The boundaries come from a sample, so the result is checkpointed to keep them fixed.
    """
    partitioned = df.repartitionByRange(*order)
    return scratch.checkpoint(partitioned.withColumn("_slice", F.spark_partition_id()))


def _compute_slice_offsets(sliced: DataFrame, weight: Column) -> tuple[Column, int]:
    """Return an expression for the cumulative weight of preceding slices, and the total weight."""
    totals = dict(sliced.groupBy("_slice").agg(F.sum(weight)).collect())
    slice_ids = range(max(totals, default=0) + 1)
    offsets = list(
        accumulate((totals.get(slice_id, 0) for slice_id in slice_ids), initial=0)
    )
    return literal_array(offsets, "bigint")[F.col("_slice")], offsets[-1]


def enumerate_rows(
    df: DataFrame, order: SortOrder, output_col: str
) -> tuple[DataFrame, int]:
    """Return `df` with a 0-based row index, and the row count. `order` must have no ties."""
    sliced = scratch.checkpoint(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_slice", F.spark_partition_id())
        .withColumn(
            output_col, F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
        )
    )
    offset, row_count = _compute_slice_offsets(sliced, F.lit(1))
    return (
        sliced.withColumn(output_col, offset + F.col(output_col)).drop("_slice"),
        row_count,
    )


def build_histogram(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Return each distinct value of `order`, its `count` and the number of rows `before` it.

    Ties are aggregated before sorting, so even a heavily skewed value contributes only one row.
    """
    sliced = with_range_slice(df.groupBy(*order).count(), order)
    offset, _ = _compute_slice_offsets(sliced, F.col("count"))
    running_count = F.sum("count").over(Window.partitionBy("_slice").orderBy(*order))
    return sliced.withColumn("before", offset + running_count - F.col("count")).drop(
        "_slice"
    )


def with_mean_rank(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add the 1-based rank of a non-null `value_col`, assigning ties their average rank."""
    rank = F.col("before") + (F.col("count") + 1) / 2
    return join_dimension(
        df,
        build_histogram(df, [value_col]).select(value_col, rank.alias(output_col)),
        [value_col],
    )


def compute_exact_quantiles(
    df: DataFrame, key: str, value_col: str, parts: int
) -> DataFrame:
    """Compute exact quantiles per non-null key, without interpolation.

    Each `cut` from 1 to parts - 1 takes the value at position ceil(cut * n / parts), so `parts=2`
    gives the lower median.
    """
    histogram = build_histogram(df, [key, value_col])
    group_stats = histogram.groupBy(key).agg(
        F.min("before").alias("start"), F.sum("count").alias("n")
    )
    position = F.expr(f"start + (cut * n + {parts - 1}) div {parts} - before")
    return (
        join_dimension(histogram, group_stats, [key])
        .withColumn("cut", F.explode(F.sequence(F.lit(1), F.lit(parts - 1))))
        .filter(position.between(1, F.col("count")))
        .select(key, "cut", value_col)
    )


def assign_sequence_numbers(
    df: DataFrame,
    key: str,
    position_col: str,
    output_col: str,
    *,
    restart: bool = False,
) -> DataFrame:
    """Assign consecutive numbers from 1, ordered by `key` and `position_col` (unique per key).

    With `restart`, numbering restarts for each key. Long sequences are split into position blocks,
    and only the block counts are sorted across blocks. `df` is read twice: once for those counts
    and once to number the rows.
    """
    block_keys = [key, "_block"]
    blocked = df.withColumn("_block", F.shiftright(position_col, _BLOCK_BITS))
    if restart:
        running_count = F.sum("count").over(Window.partitionBy(key).orderBy("_block"))
        offsets = (
            blocked.groupBy(*block_keys)
            .count()
            .withColumn("before", running_count - F.col("count"))
        )
    else:
        offsets = build_histogram(blocked, block_keys)
    block_row_number = F.row_number().over(
        Window.partitionBy(*block_keys).orderBy(position_col)
    )
    return (
        blocked.withColumn(output_col, block_row_number)
        .join(offsets.select(*block_keys, F.col("before").alias("_before")), block_keys)
        .select((F.col("_before") + F.col(output_col)).alias(output_col), *df.columns)
    )


def top_n_per_group(df: DataFrame, key: str, order: SortOrder, n: int) -> DataFrame:
    """Return the top `n` rows of each group, with their 1-based rank in `place`.

    Spark applies the limit in each task before the shuffle, so skewed groups are reduced locally.
    """
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return df.withColumn("place", rank).filter(F.col("place") <= n)


def with_next_position(
    df: DataFrame,
    key: str,
    position_col: str,
    output_col: str,
    *,
    block_bits: int = _BLOCK_BITS,
) -> DataFrame:
    """Add the next greater `position_col` value for the same key, as a skew-tolerant `lead`.

    `lead` runs within each block; a block's last row takes the first position of the next block.
    """
    block_keys = [key, "_block"]
    blocked = df.withColumn("_block", F.shiftright(position_col, block_bits))
    next_block_start = F.lead(F.min(position_col)).over(
        Window.partitionBy(key).orderBy("_block")
    )
    next_in_block = F.lead(position_col).over(
        Window.partitionBy(*block_keys).orderBy(position_col)
    )
    return (
        blocked.withColumn(output_col, next_in_block)
        .join(
            blocked.groupBy(*block_keys).agg(next_block_start.alias("_next")),
            block_keys,
        )
        .select(*df.columns, F.coalesce(output_col, "_next").alias(output_col))
    )
