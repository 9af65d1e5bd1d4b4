"""What the loads leave in the warehouse, on reruns and after failures."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import (
    HEADER,
    assert_matches_sql,
    at,
    make_csv_file_rows,
    line,
    add_row_numbers,
    make_csv_record,
    collect_sorted_rows,
)
from tillhouse.plans.ingest import repairs
from tillhouse.plans.upkeep import changes

# Synthetic record with a deliberately invalid quantity.
INVALID_RECORD = make_csv_record(quantity="six")


def with_task_failure(df):
    """Add a filter that fails any task that evaluates a row of `df`."""
    return df.filter(F.raise_error(F.concat(F.lit("lost "), df.columns[0])).isNull())


def test_repairs_only_formatting_errors(spark, data):
    reordered_header = HEADER.replace(
        b"InvoiceNo,StockCode", b'\xef\xbb\xbf"STOCKCODE", invoiceno'
    )
    repairable = [
        make_csv_record(quantity="2.00"),
        make_csv_record(unitprice='"€1,5"'),
        make_csv_record(unitprice="$1.50"),
    ]
    unrepairable = [
        make_csv_record(quantity="2.5"),
        make_csv_record(unitprice='"1,500"'),
        INVALID_RECORD,
        b"a,b",
        HEADER,
    ]
    unrepairable += [
        make_csv_record(quantity="1.000", unitprice='"2,50"'),
        make_csv_record(unitprice="€1.500"),
    ]
    csv_rows = [
        *make_csv_file_rows("a", HEADER, *repairable, *unrepairable, make_csv_record()),
        *make_csv_file_rows(
            "b", reordered_header, make_csv_record(invoiceno="P1", stockcode="I1")
        ),
        *make_csv_file_rows(
            "c", HEADER.replace(b"Country", b"Land"), make_csv_record()
        ),
    ]
    expected_keys = [("a", 1), ("a", 2), ("a", 3), ("b", 1)]
    expected_values = line(quantity=2, price="1.5", when="2024-06-01 09:05")
    repaired_df = repairs.repair_rejects(spark, data(purchase_csv=csv_rows))
    assert collect_sorted_rows(repaired_df) == [
        (*key, *expected_values) for key in expected_keys
    ]


@pytest.mark.parametrize(
    "job",
    [
        changes.merge_purchase_changes,
        changes.incremental_spend_refresh,
    ],
)
def test_job_is_idempotent(spark, odd_data, warehouse, job):
    job(spark, odd_data, warehouse=warehouse)
    assert_matches_sql(
        job(spark, odd_data, warehouse=warehouse), job.__name__, odd_data
    )


def test_failed_merge_leaves_table_unchanged(spark, odd_data, warehouse, monkeypatch):
    changes.merge_purchase_changes(spark, odd_data, warehouse=warehouse)
    monkeypatch.setattr(
        changes, "apply_changes", lambda target_df, _: with_task_failure(target_df)
    )
    with pytest.raises(PySparkException):
        changes.merge_purchase_changes(spark, odd_data, warehouse=warehouse)
    assert_matches_sql(
        warehouse.read("merged_purchases"), "merge_purchase_changes", odd_data
    )


def test_spend_refresh_applies_new_change_log_entries(spark, data, warehouse):
    def apply_change_and_get_spend(change_id, op, values):
        data_dir = data(
            purchase_changes=[(change_id, op, at("2025-01-01"), 1, *values)]
        )
        changes.incremental_spend_refresh(spark, data_dir, warehouse=warehouse)
        return dict(warehouse.read("customer_spend").collect())

    data(user_purchases=add_row_numbers([line("a", 5), line("b", 1)]))
    assert apply_change_and_get_spend(1, "U", line("b", 5)) == {"b": 6}
    assert apply_change_and_get_spend(2, "U", line("c", 2)) == {"b": 1, "c": 2}
    assert apply_change_and_get_spend(3, "D", (None,) * 8) == {"b": 1}


def test_spend_refresh_does_not_rewrite_unchanged_customers(spark, data, warehouse):
    data_dir = data(
        user_purchases=add_row_numbers(line(str(number)) for number in range(5000))
    )
    changes.incremental_spend_refresh(spark, data_dir, warehouse=warehouse)
    original_files = set(warehouse.read("customer_spend").inputFiles())
    data(purchase_changes=[(1, "U", at("2025-01-01"), 1, *line("0", 7))])
    changed_df = changes.incremental_spend_refresh(spark, data_dir, warehouse=warehouse)
    assert collect_sorted_rows(changed_df) == [("0", 1, 7)]
    assert original_files < set(warehouse.read("customer_spend").inputFiles())
