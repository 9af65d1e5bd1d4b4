"""Scans that read a single exported file as string columns, without casting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.plans.ingest.records import with_fields
from tillhouse.registry import job
from tillhouse.schemas import LINE_COLUMNS
from tillhouse.sources.exports import (
    resolve_export_source,
    read_first_match,
    read_named_object,
)


def as_text_columns(records: DataFrame) -> DataFrame:
    """Return well-formed data records as eight string columns. Only empty fields become null."""
    string_cols = (
        F.nullif(F.col("fields")[index], F.lit("")).alias(name)
        for index, name in enumerate(LINE_COLUMNS)
    )
    well_formed = with_fields(records).filter(F.col("fields").isNotNull())
    return well_formed.select("object_key", "record_no", *string_cols)


@job
def named_object_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    key: str = "user_purchase.csv",
    source: str | None = None,
) -> DataFrame:
    """Read the file with this exact object key as string columns; fail if it does not exist."""
    records = read_named_object(spark, resolve_export_source(data_dir, source), key)
    return as_text_columns(records).drop("object_key")


@job
def wildcard_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    pattern: str = "file-to-watch-*.csv",
    source: str | None = None,
) -> DataFrame:
    """Read the first file, in key order, that matches a pattern; fail if there is none."""
    return as_text_columns(
        read_first_match(spark, resolve_export_source(data_dir, source), pattern)
    )
