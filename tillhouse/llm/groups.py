"""Attach group-level aggregates to every row, using salting to handle skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.partitions import get_shuffle_partitions

AggregateSpec = tuple[Callable[[Column | str], Column], Column]


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], spread_by: str, **aggregates: AggregateSpec
) -> DataFrame:
    """Add aggregates over all rows with the same `keys`, which must not be null.

    Each aggregate is a (function, input column) pair. The function must be able to merge its own
    partial results, as `F.min` and `F.sum` can. Each group is salted by the `spread_by` column into
    at most as many buckets as there are shuffle partitions. Only the partial aggregates are merged
    in a single task, and the results are joined back to the rows on the salted key.
    """
    salted_keys = [*keys, "_cell"]
    salt = F.pmod(F.xxhash64(spread_by), F.lit(get_shuffle_partitions(df.sparkSession)))
    salted = df.withColumn("_cell", salt)
    partial_aggs = salted.groupBy(*salted_keys).agg(
        *(agg_func(value).alias(name) for name, (agg_func, value) in aggregates.items())
    )
    group_window = Window.partitionBy(*keys)
    final_aggs = {
        name: agg_func(name).over(group_window)
        for name, (agg_func, _) in aggregates.items()
    }
    return salted.join(
        partial_aggs.withColumns(final_aggs).hint("merge"), salted_keys
    ).drop("_cell")
