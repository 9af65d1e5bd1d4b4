"""Tests for file and arrival audits against hand-computed results. Corrupt data is synthetic."""

from datetime import date
from decimal import Decimal

from tests.support import (
    HEADER,
    at,
    make_csv_file_rows,
    line,
    add_row_numbers,
    make_csv_record,
    collect_sorted_rows,
)
from tillhouse.plans.ingest import arrivals, audits


def test_last_daily_arrival_check_is_at_6pm(spark, data):
    notifications = [
        ("file-to-watch-b", "2024-01-01 18:00:00"),
        ("file-to-watch-a", "2024-01-01 18:00:00"),
        ("file-to-watch-c", "2024-01-02 18:00:00.000001"),
        ("file-to-watch-a", "2024-01-03 09:00"),
        ("file-to-watch-d", "2024-01-04 00:00:01"),
        ("File-to-watch-e", "2024-01-06 09:00"),
    ]
    data_dir = data(object_arrivals=[(key, at(time)) for key, time in notifications])
    assert collect_sorted_rows(arrivals.arrival_deadline_report(spark, data_dir)) == [
        (date(2024, 1, 1), 2, "file-to-watch-a", at("2024-01-01 18:00")),
        (date(2024, 1, 2), 1, "file-to-watch-c", None),
        (date(2024, 1, 3), 0, None, None),
        (date(2024, 1, 4), 1, "file-to-watch-d", at("2024-01-04 00:02")),
        (date(2024, 1, 5), 0, None, None),
        (date(2024, 1, 6), 0, None, None),
    ]


def test_counts_dropped_bytes_and_preserves_literal_replacement_character(spark, data):
    records = [
        b"caf\xe9",
        "�ok".encode(),
        b"\xc0\xafa\xed\xa0\x80",
        "�".encode() + b"\xe2\x82",
    ]
    assert collect_sorted_rows(
        audits.encoding_damage_audit(
            spark, data(purchase_csv=make_csv_file_rows("a", *records))
        )
    ) == [
        ("a", 0, 1, "caf"),
        ("a", 2, 5, "a"),
        ("a", 3, 2, "�"),
    ]


def test_fields_are_profiled_as_untrimmed_text(spark, data):
    records = [
        make_csv_record(),
        make_csv_record(quantity=" 2", country="NA"),
        make_csv_record(quantity="two", description='"É,"'),
    ]
    csv_rows = make_csv_file_rows(
        "a", HEADER, *records, b"ragged"
    ) + make_csv_file_rows("b", b"wrong", make_csv_record(stockcode="X"))
    assert collect_sorted_rows(
        audits.csv_field_profile(spark, data(purchase_csv=csv_rows))
    ) == [
        ("country", 1, 0, 1, 8),
        ("customerid", 0, 0, 1, 1),
        ("description", 0, 0, 2, 3),
        ("invoicedate", 0, 0, 1, 13),
        ("invoiceno", 0, 0, 1, 2),
        ("quantity", 0, 1, 3, 3),
        ("stockcode", 0, 0, 1, 2),
        ("unitprice", 0, 0, 1, 4),
    ]


def test_redelivery_requires_same_records_in_same_order(spark, data):
    contents = {
        "b": (b"x", b"y"),
        "c": (b"y", b"x"),
        "d": (b"x", b"y", b""),
        "e": (b"xy",),
    }
    csv_rows = [
        row
        for key, records in contents.items()
        for row in make_csv_file_rows(key, *records)
    ]
    data_dir = data(purchase_csv=[*csv_rows, ("Z", 70_000, b"y"), ("Z", 3, b"x")])
    unique_files = [(key, key, 1) for key in "cde"]
    assert collect_sorted_rows(audits.redelivered_files(spark, data_dir)) == [
        ("Z", "Z", 2),
        ("b", "Z", 2),
        *unique_files,
    ]


def test_diff_compares_only_invoices_in_both_export_and_table(spark, data):
    table_rows = [
        line("1", 2, "1.5"),
        line(None, 2, "1.5"),
        line("1", None, "1.5"),
        line(invoice="I2"),
    ]
    csv_records = [
        make_csv_record(),
        make_csv_record(),
        make_csv_record(customerid="NA"),
        make_csv_record(invoiceno="I3"),
    ]
    data_dir = data(
        user_purchases=add_row_numbers(table_rows),
        purchase_csv=make_csv_file_rows("a", HEADER, *csv_records),
    )
    assert collect_sorted_rows(audits.export_table_diff(spark, data_dir)) == [
        ("I1", "P1", None, Decimal("1.5"), "1", 1, 0),
        ("I1", "P1", 2, Decimal("1.5"), "1", 1, 2),
    ]


def test_delivery_lag_counts_calendar_days_to_first_notification(spark, data):
    times = ["6/1/2024 23:59", "6/1/2024 0:00", "6/3/2024 9:00", ""]
    csv_rows = make_csv_file_rows(
        "a", HEADER, *(make_csv_record(invoicedate=time) for time in times)
    )
    notifications = [("a", at("2024-06-09")), ("a", at("2024-06-02 00:00"))]
    data_dir = data(
        purchase_csv=csv_rows + make_csv_file_rows("b", HEADER, make_csv_record()),
        object_arrivals=notifications,
    )
    assert collect_sorted_rows(arrivals.delivery_lag(spark, data_dir)) == [
        (None, 2, 2, None),
        (-1, 1, 1, 1 / 3),
        (1, 2, 1, 1.0),
    ]
