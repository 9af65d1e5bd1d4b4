"""Repair of rejected records with unambiguous formatting errors.

A repair only rewrites the record's text. The result must pass the same validation as any other
record, so a repair can never introduce an invalid value into a table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import scratch
from tillhouse.functions.fields import split_record, unquote
from tillhouse.functions.text import decode_utf8_ignore_errors
from tillhouse.operators.joins import join_dimension
from tillhouse.plans.ingest.records import (
    validate_and_parse_records,
    conforming,
    parse_records,
    rejected,
)
from tillhouse.registry import job
from tillhouse.schemas import LINE_COLUMNS
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.exports import resolve_export_source, read_exports

# Per-field (pattern, replacement) pairs that undo spreadsheet formatting.
_REPAIR_RULES = {
    "quantity": [(r'(\d)\.0+( *"?)\z', "$1$2")],
    "unitprice": [(r'\A("? *)\p{Sc}', "$1"), (r'(\d),(\d\d? *")\z', "$1.$2")],
}
# A period or comma before exactly three digits may be a thousands separator, so skip such fields.
_AMBIGUOUS_THOUSANDS_PATTERN = r"\d[.,]\d{3}(?!\d)"


def _with_raw_fields(records: DataFrame) -> DataFrame:
    """Split records into `parts`, preserving quotes, and keep those with exactly eight fields."""
    text = F.regexp_replace(
        decode_utf8_ignore_errors(F.col("record_bytes")), r"\A\x{FEFF}", ""
    )
    split = records.withColumn("text", text).withColumn(
        "parts", F.expr(split_record("text"))
    )
    return split.filter(F.size("parts") == len(LINE_COLUMNS))


def _get_field_positions(records: DataFrame) -> DataFrame:
    """Return field positions for files whose header has the expected names in any order or case."""
    header_names = f"transform(parts, part -> lower(trim({unquote('part')})))"
    positions_sql = (
        f"transform(array{LINE_COLUMNS}, name -> array_position({header_names}, name))"
    )
    headers = _with_raw_fields(records.filter("record_no = 0"))
    field_positions = headers.selectExpr(
        "object_key", f"CAST({positions_sql} AS array<int>) AS positions"
    )
    return field_positions.filter("array_min(positions) > 0")


def repair_records(records: DataFrame) -> DataFrame:
    """Repair rejected records and return the typed lines that now pass validation."""
    rejects = scratch.checkpoint(rejected(validate_and_parse_records(records)))
    repaired_fields = []
    for index, name in enumerate(LINE_COLUMNS):
        repaired = original = F.element_at("parts", F.col("positions")[index])
        for pattern, replacement in _REPAIR_RULES.get(name, ()):
            repaired = F.regexp_replace(repaired, pattern, replacement)
        repaired_fields.append(
            F.when(original.rlike(_AMBIGUOUS_THOUSANDS_PATTERN), original).otherwise(
                repaired
            )
        )
    repaired_records = _with_raw_fields(
        join_dimension(rejects, _get_field_positions(records), ["object_key"])
    ).select(
        "object_key",
        "record_no",
        F.concat_ws(",", *repaired_fields).cast("binary").alias("record_bytes"),
        F.lit(True).alias("header_ok"),
    )
    return conforming(parse_records(repaired_records))


@job
def repair_rejects(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Repair records rejected only for formatting errors and write them to a separate table.

    Handles headers in a different order or case, integer quantities written as `6.0`, and prices
    with a currency symbol or decimal comma. Values are never truncated or guessed. The lines are
    staged in `repaired_purchases` for manual approval rather than loaded.
    """
    records = read_exports(spark, resolve_export_source(data_dir, source))
    warehouse = warehouse or Warehouse.temporary(spark)
    return warehouse.replace("repaired_purchases", repair_records(records))
