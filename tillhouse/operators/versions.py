"""Deduplication of versioned records by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Return the latest record per key by `version_col`. Tied records must be exact duplicates.

    Uses an aggregate rather than a window: partial aggregation keeps one candidate per key in each
    task before the shuffle, however many versions exist, and the same plan works for streaming.
    """
    values = F.struct(*(name for name in df.columns if name not in keys))
    latest = df.groupBy(*keys).agg(F.max_by(values, version_col).alias("_row"))
    return latest.select(*keys, "_row.*")
