"""Exact deduplication by most-significant-digit (MSD) radix partitioning of the text bytes.

All documents start in one group. Each pass splits every unresolved group by the next radix digit,
a slice of the text bytes. A group is resolved once it has one member or its texts are exhausted, so
equality is checked byte by byte without relying on a hash. Most documents are resolved by the first
digit; only the others carry their remaining bytes into later passes. The digit width grows with
each pass so that long texts need few passes.
"""

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse import scratch
from tillhouse.llm.groups import with_group_aggregates
from tillhouse.llm.texts import WHITE_SPACE_BYTES, map_texts, sanitize_text

_DIGIT_GROWTH = 16
_MAX_DIGIT_BYTES = 1 << 20


def normalised_bytes() -> Column:
    """Return the deduplication key: the UTF-8 bytes of `text` with all whitespace removed."""
    # Make the column non-nullable so that joins don't add null checks that evaluate it again.
    return F.coalesce(map_texts(_remove_whitespace, "binary"), F.lit(b""))


def find_exact_duplicates(documents: DataFrame, *, first_digit: int = 256) -> DataFrame:
    """Group equal texts and return `doc_id`, `keep_id`, `group_size` and `kept` for each document.

    Texts are equal if they differ only in whitespace; null, empty and blank texts are all equal.
    `keep_id` is the group's document with the most characters, with ties broken by smallest id.
    Rows that share an id count as one document, using the longest text. Rows with a null id are
    excluded. `first_digit` is the digit width of the first pass, in bytes.
    """
    texts = documents.filter(F.col("doc_id").isNotNull()).select(
        "doc_id",
        F.length(sanitize_text()).alias("characters"),
        normalised_bytes().alias("rest"),
    )
    width, resolved = first_digit, []
    pending = _build_initial_group(texts)
    digits = scratch.stage(_build_initial_group(_digits(texts, width)))
    while not resolved or not pending.isEmpty():
        split = scratch.stage(_split_groups(pending, digits, width))
        resolved.append(split.filter(F.col("rest").isNull()))
        pending = split.filter(F.col("rest").isNotNull())
        width = min(width * _DIGIT_GROWTH, _MAX_DIGIT_BYTES)
        digits = _digits(pending, width)
    return reduce(DataFrame.unionByName, resolved).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return one row per document kept by `find_exact_duplicates`, plus all rows with a null id."""
    duplicates = find_exact_duplicates(documents).filter(~F.col("kept"))
    text = F.col("row.text")
    longest_first = Window.partitionBy("doc_id").orderBy(F.length(text).desc(), text)
    deduplicated = (
        documents.filter(F.col("doc_id").isNotNull())
        .select("doc_id", F.struct("*").alias("row"))
        .join(duplicates, "doc_id", "anti")
        .withColumn("place", F.row_number().over(longest_first))
        .filter("place = 1")
    )
    return deduplicated.select("row.*").union(
        documents.filter(F.col("doc_id").isNull())
    )


def _remove_whitespace(texts: pa.Array) -> pa.Array:
    text_bytes = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return pa.array(
        [text.translate(None, WHITE_SPACE_BYTES) for text in text_bytes], pa.binary()
    )


def _digits(members: DataFrame, width: int) -> DataFrame:
    return members.withColumn("rest", F.substring("rest", 1, width))


def _build_initial_group(texts: DataFrame) -> DataFrame:
    """Put each id's longest text in one group. Full texts and their prefixes select the same text."""
    longest = F.max(F.struct("characters", "rest")).alias("chosen")
    by_id = texts.repartition("doc_id").groupBy("doc_id").agg(longest)
    return by_id.select("doc_id", "chosen.*", F.lit(0).alias("keep_id"))


def _split_groups(members: DataFrame, digits: DataFrame, width: int) -> DataFrame:
    """Split each group, keyed by `keep_id`, on the first `width` bytes of `rest`.

    In the result, `rest` has those bytes removed, and is null for members of resolved groups.
    """
    grouped = with_group_aggregates(
        digits.select("doc_id", "characters", "keep_id", F.col("rest").alias("digit")),
        ["keep_id", "digit"],
        spread_by="doc_id",
        best=(F.min, F.struct(-F.col("characters"), "doc_id")),
        group_size=(F.sum, F.lit(1)),
    )
    is_unresolved = (F.col("group_size") > 1) & (F.length("digit") == width)
    assignments = grouped.select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        is_unresolved.alias("is_open"),
    )
    suffix = F.when(F.col("is_open"), F.substr("rest", F.lit(width + 1))).alias("rest")
    return (
        members.select("doc_id", "characters", "rest")
        .join(assignments, "doc_id")
        .select("doc_id", "characters", "keep_id", "group_size", suffix)
    )
