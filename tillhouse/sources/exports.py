"""Read exported CSV files as rows of `object_key`, `record_no` and `record_bytes`.

A source is either a Parquet table of these rows or a bucket (a folder of raw CSV files).
Records keep their original bytes so that rejected records can be inspected and repaired.
"""

import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.files import Location
from tillhouse.functions.text import matches_wildcard
from tillhouse.schemas import INPUT_SCHEMAS
from tillhouse.sources.lines import assemble_records, read_lines

# Spark's readers skip a file if any segment of its path starts with `_` or `.`.
_UNREADABLE_KEY_PATTERN = re.compile(r"(?:\A|/)(?:\.|_[^/=]*/|_[^/]*\Z)")
_CHECKSUM_KEY_PATTERN = re.compile(r"(?:\A|/)\.[^/]*\.crc\Z")


class NoInputError(FileNotFoundError):
    """No exported file was found at the expected path or with the expected name."""


class UnreadableInputError(OSError):
    """A requested file has a name that Spark treats as hidden and skips."""


def resolve_export_source(data_dir: str, source: str | None = None) -> str:
    return source or f"{data_dir}/purchase_csv.parquet"


def is_record_table(source: str) -> bool:
    return source.rstrip("/").endswith(".parquet")


def read_exports(
    spark: SparkSession, source: str, key_filter: Column | None = None
) -> DataFrame:
    """Read records from all files, or only those whose `object_key` satisfies `key_filter`.

    An empty file yields one empty header record, so that it is tracked like any other file.
    """
    location = Location(spark, source)
    if not location.exists():
        raise NoInputError(f"No exports at {source}")
    key_filter = F.lit(True) if key_filter is None else key_filter
    if is_record_table(source):
        return (
            spark.read.schema(INPUT_SCHEMAS["purchase_csv"])
            .parquet(source)
            .filter(key_filter)
        )
    file_sizes = require_readable(spark, location, key_filter)
    empty_files_df = _keys(
        spark, (key for key, size in file_sizes.items() if not size)
    ).filter(key_filter)
    records_df = assemble_records(read_lines(spark.read, location).filter(key_filter))
    return records_df.union(empty_files_df.select("object_key", F.lit(0), F.lit(b"")))


def require_readable(
    spark: SparkSession, bucket: Location, key_filter: Column
) -> dict[str, int]:
    """Raise an error listing requested files Spark would skip, or return all file sizes by key."""
    file_sizes = _list_objects(bucket)
    unreadable_rows = (
        _keys(spark, filter(_UNREADABLE_KEY_PATTERN.search, file_sizes))
        .filter(key_filter)
        .take(20)
    )
    if unreadable_rows:
        names = ", ".join(row.object_key for row in unreadable_rows)
        raise UnreadableInputError(
            f"Rename {names} in {bucket.uri}: no name may start with _ or ."
        )
    return file_sizes


def _list_objects(bucket: Location) -> dict[str, int]:
    """Return file sizes by key, excluding checksum files and empty markers such as `_SUCCESS`."""
    return {
        key: size
        for key, size in bucket.files()
        if not _CHECKSUM_KEY_PATTERN.search(key)
        and (size or not _UNREADABLE_KEY_PATTERN.search(key))
    }


def _keys(spark: SparkSession, keys: Iterable[str]) -> DataFrame:
    return spark.createDataFrame(
        pa.table({"object_key": pa.array(list(keys), pa.string())})
    )


def read_named_object(spark: SparkSession, source: str, key: str) -> DataFrame:
    """Read records from the file whose object key is exactly `key`."""
    records_df = read_exports(spark, source, F.col("object_key") == key)
    if records_df.isEmpty():
        raise NoInputError(f"No object with the key {key} in {source}")
    return records_df


def read_first_match(spark: SparkSession, source: str, pattern: str) -> DataFrame:
    """Read records from the first file, in key order, that matches a wildcard pattern."""
    key_filter = matches_wildcard(F.col("object_key"), pattern)
    bucket = Location(spark, source)
    can_list_objects = bucket.exists() and not is_record_table(source)
    keys_df = (
        _keys(spark, _list_objects(bucket).keys())
        if can_list_objects
        else read_exports(spark, source)
    )
    key = keys_df.filter(key_filter).agg(F.min("object_key")).first()[0]
    if key is None:
        raise NoInputError(f"No object matches {pattern} in {source}")
    return read_exports(spark, source, F.col("object_key") == key)
