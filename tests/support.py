"""Helpers for building small input tables and comparing results against DuckDB."""

import inspect
import math
import os
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime
from decimal import Decimal
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tillhouse.equivalents import load_equivalent_sql
from tillhouse.schemas import CLOSING_DATE, INPUT_SCHEMAS

HEADER = (
    b"InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
)

# Disable automatic broadcast joins and partition coalescing to exercise large-data query plans.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "decimal(18,6)": pa.decimal128(18, 6),
    "timestamp_ntz": pa.timestamp("us"),
}


def get_sample_data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def at(text: str | None) -> datetime | None:
    return None if text is None else datetime.fromisoformat(text)


def line(
    customer: str | None = "1",
    quantity: int | None = 1,
    price: str | None = "1",
    when: str | None = "2024-06-01 12:00",
    invoice: str | None = "I1",
    product: str | None = "P1",
    description: str | None = "MUG",
    country: str | None = "Veldoria",
) -> tuple:
    """Return the eight values of a purchase line in schema order."""
    unit_price = None if price is None else Decimal(price)
    return (
        invoice,
        product,
        description,
        quantity,
        at(when),
        unit_price,
        customer,
        country,
    )


def add_row_numbers(rows: Iterable[tuple], start: int = 1) -> list[tuple]:
    return [(row_number, *values) for row_number, values in enumerate(rows, start)]


def make_review(
    review_id: int, cid: str | None, text: str | None, saved_at: str = "2024-06-01"
) -> tuple:
    """Build a review version with identical review and save timestamps."""
    return review_id, cid, text, at(saved_at), at(saved_at)


def with_fixed_date(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Bind the job's `run_date` parameter, if any, to the date its SQL equivalent uses."""
    has_run_date = "run_date" in inspect.signature(job).parameters
    return partial(job, run_date=CLOSING_DATE) if has_run_date else job


def make_csv_record(**overrides: str) -> bytes:
    """Build a CSV record from valid defaults and the given field overrides."""
    defaults = {
        "invoiceno": "I1",
        "stockcode": "P1",
        "description": "MUG",
        "quantity": "2",
        "invoicedate": "6/1/2024 9:05",
        "unitprice": "1.50",
        "customerid": "1",
        "country": "Veldoria",
    }
    return ",".join({**defaults, **overrides}.values()).encode()


def make_csv_file_rows(object_key: str, *records: bytes) -> list[tuple]:
    return [(object_key, record_no, raw) for record_no, raw in enumerate(records)]


def add_rows(data_dir: Path | str, **tables: Sequence[tuple]) -> str:
    """Append one Parquet file to each given table and create any other missing tables empty."""
    for name, ddl in INPUT_SCHEMAS.items():
        table_dir = Path(data_dir, f"{name}.parquet")
        if name not in tables and table_dir.exists():
            continue
        table_dir.mkdir(parents=True, exist_ok=True)
        columns = (column.split() for column in ddl.split(", "))
        schema = pa.schema(
            (column, _ARROW_TYPES[data_type]) for column, data_type in columns
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        part_file = table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, schema), part_file)
    return str(data_dir)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return sort_rows(map(tuple, df.collect()))


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Run the query and count the rows in shuffles that include `column`. AQE must be disabled."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    row_count = 0
    assert nodes[0].nodeName() != "AdaptiveSparkPlan"
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange" and column in list(node.schema().fieldNames()):
            row_count += node.metrics().apply("shuffleRecordsWritten").value()
        children = node.children()
        nodes += [children.apply(index) for index in range(children.size())]
    return row_count


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, ignoring float columns as they may differ by rounding error."""
    rows = list(rows)
    float_cols = {
        i for row in rows for i, value in enumerate(row) if isinstance(value, float)
    }
    return sorted(
        rows,
        key=lambda row: [
            (x is not None, x) for i, x in enumerate(row) if i not in float_cols
        ],
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).to_view(name)
        return pa.table(conn.sql(sql))


def table_to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    result: DataFrame | pa.Table, job_name: str, data_dir: str
) -> None:
    """Assert that the result has the same columns, types and rows as the job's SQL equivalent."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    expected = run_sql(data_dir, load_equivalent_sql(job_name))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(table_to_tuples(actual), table_to_tuples(expected))


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
