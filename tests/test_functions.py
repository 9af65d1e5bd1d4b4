"""Tests for decoding, field splitting and type conversion. All corrupt text is synthetic."""

import csv
import io
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import at
from tillhouse.functions import fields, text
from tillhouse.functions.purchases import normalize_customer_id

BYTE_PIECES = st.sampled_from(
    [
        bytes([byte])
        for byte in b"a\x00\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xed\xef\xf0\xf4\xf5\xff"
    ]
    + [char.encode() for char in "é�﻿😀"]
)


def evaluate(spark, expression, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    column = F.expr(expression) if isinstance(expression, str) else expression
    return [row[0] for row in df.select(column).collect()]


def assert_maps(spark, expression, cases: dict):
    assert dict(zip(cases, evaluate(spark, expression, cases))) == cases


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.lists(BYTE_PIECES, max_size=8).map(b"".join), min_size=100, max_size=200
    )
)
def test_lenient_utf8_decoding_matches_python(spark, values):
    decoded = evaluate(
        spark, text.decode_utf8_ignore_errors(F.col("x")), values, "binary"
    )
    assert decoded == [value.decode(errors="ignore") for value in values]


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a ,"\\\n\r😀'), min_size=2, max_size=9),
        min_size=30,
        max_size=60,
    )
)
def test_split_and_unquote_round_trip_csv_writer_output(spark, records):
    def serialize_record(values):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(values)
        return buffer.getvalue().removesuffix("\r\n")

    parse_expr = (
        f"transform({fields.split_record('x')}, part -> {fields.unquote('part')})"
    )
    assert evaluate(spark, parse_expr, map(serialize_record, records)) == records


def test_quoted_field_must_end_with_closing_quote(spark):
    cases = {
        '"a': None,
        '"a"b,c': None,
        'a,"b" ': None,
        '"a""': None,
        'a"b, "c"': ['a"b', ' "c"'],
    }
    assert_maps(spark, fields.split_record("x"), cases)


def test_long_field_does_not_cause_stack_overflow(spark):
    record = '"' + 'a""' * 200_000 + '",' + "," * 50_000
    assert evaluate(spark, f"size({fields.split_record('x')})", [record]) == [50_002]


@pytest.mark.parametrize(
    "expression, cases",
    [
        (
            fields.to_varchar("x", 3),
            {"😀😀😀": "😀😀😀", "a    ": "a  ", "abc\t": None, " abc": None},
        ),
        (
            fields.to_int("x"),
            {
                " +6 ": 6,
                "0" * 30 + "7": 7,
                "6.0": None,
                "6\n": None,
                "2147483648": None,
                "٣": None,
            },
        ),
        (
            fields.to_whole_number("x"),
            {
                "0123": 123,
                " 123.00 ": 123,
                "-1.": -1,
                ".0": None,
                "1.5": None,
                str(2**63): None,
            },
        ),
        (
            fields.to_price("x"),
            {
                ".85": Decimal("0.85"),
                "1.5e1": Decimal(15),
                "-0.0000005": Decimal("-0.000001"),
                "0." + "3" * 60: Decimal("0.333333"),
                "999999999999.9999994": Decimal("999999999999.999999"),
                "999999999999.9999995": None,
                "0e99": Decimal(0),
                "1e-99999999999": Decimal(0),
                "1e99999999999": None,
                "Infinity": None,
                "1,5": None,
            },
        ),
        (
            fields.to_timestamp("x"),
            {
                " 3/10/2024 2:30 ": at("2024-03-10 02:30"),
                "2024-02-29T23:59:59": at("2024-02-29 23:59:59"),
                "2/29/2023 0:00": None,
                "1/1/0000 0:00": None,
                "2024-01-01": None,
                "2024-01-01 00:00:00Z": None,
            },
        ),
    ],
    ids=["varchar", "int", "whole number", "price", "timestamp"],
)
def test_conversions_are_strict(spark, expression, cases):
    assert_maps(spark, expression, cases)


def test_word_matching_uses_whole_alphanumeric_tokens(spark):
    matching = [
        "GOOD!",
        "good-natured",
        "no_good",
        "goodbye good",
        "😀good",
        "<b>good</b>",
    ]
    non_matching = [
        "",
        "goodbye",
        "good2",
        "égood",
        "ｇｏｏｄ",
        "𠀀good",
        "good𠀀",
        "good²",
    ]
    cases = (
        dict.fromkeys(matching, True)
        | dict.fromkeys(non_matching, False)
        | {None: None}
    )
    assert_maps(spark, text.contains_word(F.col("x"), "good"), cases)
    assert_maps(spark, F.array_contains(text.words(F.col("x")), "good"), cases)


def test_only_asterisk_and_question_mark_are_wildcards(spark):
    cases = {
        "a_%/x/y.c1": True,
        "a_%.c1": True,
        "ab%.c1": False,
        "A_%.c1": False,
        "a_%.c": False,
    }
    assert_maps(spark, text.matches_wildcard(F.col("x"), "a_%*.c?"), cases)


def test_normalizes_customer_ids(spark):
    long_id = "9" * 40
    cases = {
        " 0123.0 ": "123",
        "000": "0",
        f"0{long_id}": long_id,
        "1.00": "1.00",
        " 0A": "0A",
        None: None,
    }
    assert_maps(spark, normalize_customer_id(F.col("x")), cases)
