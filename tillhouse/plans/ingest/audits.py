"""Read-only data quality audits of the exported files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import scratch
from tillhouse.functions.purchases import is_valid, line_amount, coalesce_zero
from tillhouse.functions.text import decode_utf8_ignore_errors, is_invalid_utf8
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.ordering import assign_sequence_numbers
from tillhouse.plans.ingest import records as parsing
from tillhouse.plans.ingest.arrivals import get_first_arrivals
from tillhouse.plans.ingest.layout import PURCHASES_LAYOUT, is_missing
from tillhouse.registry import job
from tillhouse.schemas import LINE_COLUMNS
from tillhouse.sources.exports import resolve_export_source, read_exports
from tillhouse.sources.tables import read_table

_DIFF_COLUMNS = ("invoiceno", "stockcode", "quantity", "unitprice", "customerid")


@job
def load_reconciliation(
    spark: SparkSession, data_dir: str, *, source: str | None = None
) -> DataFrame:
    """Report blank, rejected and loaded record counts for each file, with control totals."""
    parsed = parsing.validate_and_parse_records(
        read_exports(spark, resolve_export_source(data_dir, source))
    )
    status = F.col("status")
    is_valid_purchase = (status == parsing.CONFORMING) & is_valid()
    totals = parsed.groupBy("object_key").agg(
        F.count_if(status == parsing.BLANK).alias("blank_records"),
        F.count_if(status == parsing.REJECTED).alias("rejected_records"),
        F.count_if(status == parsing.CONFORMING).alias("loaded_records"),
        F.count_if(is_valid_purchase).alias("valid_records"),
        coalesce_zero(F.sum(F.when(is_valid_purchase, line_amount()))).alias(
            "valid_amount"
        ),
    )
    arrivals = get_first_arrivals(read_table(spark, data_dir, "object_arrivals"))
    return totals.join(arrivals, "object_key", "left").select(
        "object_key", "first_arrived_at", *totals.columns[1:]
    )


@job
def encoding_damage_audit(
    spark: SparkSession, data_dir: str, *, source: str | None = None
) -> DataFrame:
    """List the records, including headers, that silently lose bytes in lenient UTF-8 decoding."""
    raw_bytes = F.col("record_bytes")
    dropped_bytes = F.length(raw_bytes) - F.octet_length("clean_text")
    return (
        read_exports(spark, resolve_export_source(data_dir, source))
        .filter(is_invalid_utf8(raw_bytes))
        .withColumn("clean_text", decode_utf8_ignore_errors(raw_bytes))
        .select(
            "object_key",
            "record_no",
            dropped_bytes.alias("dropped_bytes"),
            "clean_text",
        )
    )


def profile_fields(records: DataFrame) -> DataFrame:
    """Return one profile row per field, using well-formed records from files with a valid header.

    Values are grouped first, so each distinct value is validated against its type only once.
    """
    index = F.col("index")
    text = F.col("text")
    frequency = F.col("count")
    value_counts = (
        parsing.with_fields(parsing.with_header_status(records).filter("header_ok"))
        .select(F.posexplode("fields").alias("index", "text"))
        .groupBy(index, text)
        .count()
    )
    # Zero-count rows keep all eight fields in the profile when there are no records to count.
    zero_counts = records.sparkSession.range(
        0, len(PURCHASES_LAYOUT), numPartitions=1
    ).select(F.col("id").cast("int"), F.lit(""), F.lit(0))
    type_checks = (
        f"WHEN {i} THEN {field.convert('text')} IS NULL"
        for i, field in enumerate(PURCHASES_LAYOUT)
    )
    is_invalid = F.expr(f"CASE index {' '.join(type_checks)} END")
    is_present = ~F.expr(is_missing("text"))
    return (
        value_counts.union(zero_counts)
        .groupBy(F.lit(list(LINE_COLUMNS))[index].alias("field_name"))
        .agg(
            F.sum(F.when(is_present, 0).otherwise(frequency)).alias("missing_values"),
            F.sum(F.when(is_present & is_invalid, frequency).otherwise(0)).alias(
                "unfit_values"
            ),
            F.count_if(is_present).alias("distinct_values"),
            F.max(F.when(is_present, F.length(text))).alias("max_length"),
        )
    )


@job
def csv_field_profile(
    spark: SparkSession, data_dir: str, *, source: str | None = None
) -> DataFrame:
    """Profile the eight fields against the table's types and limits before loading."""
    return profile_fields(read_exports(spark, resolve_export_source(data_dir, source)))


def fingerprint_files(records: DataFrame) -> DataFrame:
    """Compute a 256-bit `fingerprint` per file, equal for files with the same record sequence.

    Each record is hashed with its position in the file, and the SHA-256 hashes are combined by XOR.
    The result is order-sensitive without requiring any task to read a whole file.
    """
    numbered = assign_sequence_numbers(
        records, "object_key", "record_no", "place", restart=True
    )
    prefix = F.concat(F.col("place").cast("string"), F.lit(":")).cast("binary")
    hashed = numbered.select(
        "object_key", F.sha2(F.concat(prefix, "record_bytes"), 256).alias("hex")
    )
    chunk_hashes = (
        F.xxhash64(F.substring("hex", start, 16)) for start in (1, 17, 33, 49)
    )
    return hashed.groupBy("object_key").agg(
        F.array(*map(F.bit_xor, chunk_hashes)).alias("fingerprint")
    )


@job
def redelivered_files(
    spark: SparkSession, data_dir: str, *, source: str | None = None
) -> DataFrame:
    """Find duplicate files that were redelivered under another key and would be loaded twice.

    Every file is listed, with the smallest object key among its copies and the number of copies.
    """
    records = read_exports(spark, resolve_export_source(data_dir, source))
    fingerprints = scratch.checkpoint(fingerprint_files(records))
    duplicates = (
        fingerprints.groupBy("fingerprint")
        .agg(F.min("object_key").alias("original_key"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    return join_dimension(fingerprints, duplicates, ["fingerprint"], "left").select(
        "object_key",
        F.coalesce("original_key", "object_key").alias("original_key"),
        F.coalesce("copies", F.lit(1)).alias("copies"),
    )


def diff_invoices(stored: DataFrame, exported: DataFrame) -> DataFrame:
    """Return the distinct lines whose counts differ, for invoices present in both inputs."""

    def count_lines(lines: DataFrame, count_col: str) -> DataFrame:
        return (
            lines.fillna("", "customerid")
            .groupBy(*_DIFF_COLUMNS)
            .agg(F.count("*").alias(count_col))
        )

    exported_counts = scratch.checkpoint(
        count_lines(exported.dropna(subset="invoiceno"), "exported_lines")
    )
    # Few stored invoices appear in the exports, so filter out the rest before aggregating.
    matched_lines = join_dimension(
        stored.select("purchaseid", *_DIFF_COLUMNS),
        exported_counts.select("invoiceno").distinct(),
        ["invoiceno"],
        "semi",
    )
    stored_counts = scratch.checkpoint(count_lines(matched_lines, "stored_lines"))
    return (
        join_dimension(
            exported_counts,
            stored_counts.select("invoiceno").distinct(),
            ["invoiceno"],
            "semi",
        )
        .unionByName(stored_counts, allowMissingColumns=True)
        .fillna(0, ["stored_lines", "exported_lines"])
        .groupBy(*_DIFF_COLUMNS)
        .agg(*(F.sum(name).alias(name) for name in ("stored_lines", "exported_lines")))
        .filter("stored_lines <> exported_lines")
    )


@job
def export_table_diff(
    spark: SparkSession, data_dir: str, *, source: str | None = None
) -> DataFrame:
    """Compare exported invoices with their stored versions and list the lines that differ."""
    parsed = parsing.validate_and_parse_records(
        read_exports(spark, resolve_export_source(data_dir, source))
    )
    return diff_invoices(
        read_table(spark, data_dir, "user_purchases"), parsing.conforming(parsed)
    )
