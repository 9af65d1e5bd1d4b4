"""Helpers for building small test corpora. All texts, pages and addresses are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Output and intermediate column names used by the operators, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "_key _salt _ways _cell row place rest digit keep_id kept fingerprint component_id node score "
    "spans source_id evidence pages words ids number shard piece length offset features a.b"
).split()


def generate_words(
    seed: int, num_words: int, syllables: str = "th er an in on re st ou ea ly"
) -> list[str]:
    """Generate seeded random words in which duplicate 5-grams are extremely unlikely."""
    rng = random.Random(seed)
    parts = syllables.split()
    return ["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)]


def documents(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    clashing: bool = False,
) -> DataFrame:
    rows = list(rows)
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
    }
    extra_columns = {
        name: pa.array([name] * len(rows), pa.string())
        for name in CONFLICTING_COLUMNS
        if clashing
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).coalesce(3)


def write_tables(folder: Path, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
