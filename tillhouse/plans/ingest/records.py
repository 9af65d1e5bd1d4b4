"""Decoding, splitting, casting and validation of exported records.

All steps run per row in generated code. A record's only cross-row dependency is whether its file
has a valid header, so a very large file can be parallelized across tasks like any other data.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.fields import split_record, unquote
from tillhouse.functions.text import decode_utf8_ignore_errors
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.partitions import ensure_min_parallelism
from tillhouse.plans.ingest.layout import (
    PURCHASES_LAYOUT,
    Layout,
    is_missing,
    is_valid_header,
)
from tillhouse.schemas import LINE_COLUMNS

HEADER = "header"
BLANK = "blank"
CONFORMING = "conforming"
REJECTED = "rejected"
QUARANTINE_SCHEMA = "object_key string, record_no bigint, reason string, field_text string, record_bytes binary"


def validate_headers(records: DataFrame) -> DataFrame:
    """Return one row per file, with `header_ok` true if its header is present and valid."""
    header_ok = (F.col("record_no") == 0) & is_valid_header(
        decode_utf8_ignore_errors(F.col("record_bytes"))
    )
    return records.groupBy("object_key").agg(F.max(header_ok).alias("header_ok"))


def with_header_status(
    records: DataFrame, header_status: DataFrame | None = None
) -> DataFrame:
    """Add `header_ok`, joining against only the few files with an invalid or missing header.

    Header validation scans `record_bytes` for header records and only `object_key` for all other
    records.
    """
    if header_status is None:
        headers = records.filter("record_no = 0")
        keys = records.select("object_key")
        header_status = validate_headers(
            headers.union(keys.select("*", F.lit(-1), F.lit(b"")))
        )
    records = ensure_min_parallelism(records, "object_key", "record_no")
    joined = join_dimension(
        records, header_status.filter("NOT header_ok"), ["object_key"], "left"
    )
    return joined.withColumn("header_ok", F.col("header_ok").isNull())


def with_fields(records: DataFrame) -> DataFrame:
    """Add `is_blank` and `fields`, the unquoted values (null for headers and malformed records)."""
    num_fields = len(LINE_COLUMNS)
    fields_sql = ", ".join(
        unquote(f"get(parts, {index})") for index in range(num_fields)
    )
    return _add_optimizer_barrier(
        records.withColumn("text", decode_utf8_ignore_errors(F.col("record_bytes")))
        .selectExpr("*", f"{split_record('text')} AS parts")
        .selectExpr(
            *records.columns,
            "text = '' AS is_blank",
            f"CASE WHEN record_no <> 0 AND size(parts) = {num_fields} THEN array({fields_sql}) END AS fields",
        )
    )


def parse_records(records: DataFrame, layout: Layout = PURCHASES_LAYOUT) -> DataFrame:
    """Validate and cast records that already have a `header_ok` column.

    Every record is returned, with a `status` of header, blank, conforming or rejected. Rejected
    records keep their raw bytes, and `reason` gives the first error: `header`, `shape`, or the name
    of the leftmost invalid field, whose raw value is then in `field_text`.
    """
    text_exprs = []
    cast_exprs = []
    error_cases = []
    output_exprs = []
    for index, field in enumerate(layout):
        name, raw = field.name, f"get(fields, {index})"
        text_exprs.append(f"if({is_missing(raw)}, NULL, {raw}) AS {name}_text")
        cast_exprs.append(f"{field.convert(f'{name}_text')} AS {name}")
        expects_value = "true" if field.required else f"{name}_text IS NOT NULL"
        error_cases.append(f"WHEN {expects_value} AND {name} IS NULL THEN {index}")
        output_exprs.append(
            f"coalesce({name}, '') AS {name}" if field.empty_if_missing else name
        )

    field_names = tuple(field.name for field in layout)
    reason = f"""CASE
        WHEN NOT header_ok THEN 'header' WHEN fields IS NULL THEN 'shape'
        ELSE get(array{field_names}, fault)
    END"""
    status = f"""CASE
        WHEN record_no = 0 THEN '{HEADER}' WHEN is_blank THEN '{BLANK}'
        WHEN reason IS NULL THEN '{CONFORMING}' ELSE '{REJECTED}'
    END"""
    normalized = _add_optimizer_barrier(
        with_fields(records).selectExpr("*", *text_exprs)
    )
    typed = _add_optimizer_barrier(normalized.selectExpr("*", *cast_exprs))
    return _add_optimizer_barrier(
        typed.selectExpr("*", f"CASE {' '.join(error_cases)} END AS fault")
        .selectExpr("*", f"{reason} AS reason")
        .selectExpr(
            "object_key",
            "record_no",
            "header_ok",
            f"{status} AS status",
            "reason",
            "if(header_ok, get(fields, fault), NULL) AS field_text",
            "if(reason IS NULL, NULL, record_bytes) AS record_bytes",
            *output_exprs,
        )
    )


def validate_and_parse_records(
    records: DataFrame, layout: Layout = PURCHASES_LAYOUT
) -> DataFrame:
    """Validate headers, then apply `parse_records`. The input must contain complete files."""
    return parse_records(with_header_status(records), layout)


def conforming(parsed: DataFrame) -> DataFrame:
    """Return the typed lines that passed validation, with their source file and record number."""
    return parsed.filter(F.col("status") == CONFORMING).select(
        "object_key", "record_no", *LINE_COLUMNS
    )


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the rejected records in the quarantine table schema."""
    return parsed.filter(F.col("status") == REJECTED).select(
        "object_key", "record_no", "reason", "field_text", "record_bytes"
    )


def _add_optimizer_barrier(df: DataFrame) -> DataFrame:
    """Pass rows through a no-op generator to block predicate pushdown between parsing steps.

    Catalyst pushes a filter through a projection by inlining the projected expressions, which would
    parse each record dozens of times. It does not push filters through a generator. Each step also
    gets its own generated method, small enough for the JVM to compile.
    """
    return df.selectExpr("inline(array(struct(*)))")
