"""As-of joins and running aggregates that avoid joining each probe to every earlier event."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_dimension
from tillhouse.operators.ordering import with_range_slice


def accumulate_as_of(
    probes: DataFrame,
    events: DataFrame,
    *,
    keys: Sequence[str],
    time: str,
    value: str,
    combine: Callable[[str], Column],
) -> DataFrame:
    """Add to each probe row the `value` aggregated over its key's events at or before its `time`.

    `combine` must be an aggregate that can merge its own partial results. `F.max` of a struct
    whose first field is the time gives an as-of join, and `F.sum` a running total. The value is
    null if no event matches; null keys and times never match.

    To avoid skew, a hot key's history is split across tasks. Rows are pre-aggregated to one per key
    and timestamp, then range-partitioned into even slices. Each slice is scanned independently,
    seeded with the aggregate of the key's earlier slices.
    """
    probe_times = probes.select(*keys, time, F.lit(True).alias("_asked"))
    timeline = with_range_slice(
        events.select(*keys, time, value)
        .unionByName(probe_times, allowMissingColumns=True)
        .dropna(subset=[*keys, time])
        .groupBy(*keys, time)
        .agg(combine(value).alias(value), F.max("_asked").alias("_asked")),
        order=[*keys, time],
    )

    prior_slices_window = Window.partitionBy(*keys).orderBy("_slice")
    prior_slices_window = prior_slices_window.rowsBetween(Window.unboundedPreceding, -1)
    carryover = (
        timeline.groupBy(*keys, "_slice")
        .agg(combine(value).alias(value))
        .withColumn(value, combine(value).over(prior_slices_window))
        .filter(F.col(value).isNotNull())
    )

    running_window = Window.partitionBy(*keys, "_slice").orderBy(
        F.asc_nulls_first(time)
    )
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    as_of_values = (
        timeline.unionByName(carryover, allowMissingColumns=True)
        .withColumn(value, combine(value).over(running_window))
        .filter("_asked")
        .select(*keys, time, value)
    )
    return join_dimension(probes, as_of_values, [*keys, time], "left")
