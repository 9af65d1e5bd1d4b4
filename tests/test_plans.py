"""Test physical plan properties that affect performance at scale."""

import re

import pytest

from tests.support import get_sample_data_dir
from tillhouse.plans.analytics.customers import top_customers_by_country
from tillhouse.plans.ingest.audits import load_reconciliation
from tillhouse.plans.ingest.records import conforming, validate_and_parse_records
from tillhouse.plans.ingest.scans import named_object_scan
from tillhouse.plans.metric.totals import compute_behavior_metric
from tillhouse.sources.tables import read_table, read_tables

# The JVM interprets methods with more bytecode than this instead of JIT-compiling them.
MAX_JIT_METHOD_BYTES = 8000


@pytest.fixture
def data_dir():
    return get_sample_data_dir("sf0.001")


@pytest.fixture
def plan(capsys, configure):
    configure({"spark.sql.adaptive.enabled": "false"})

    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_metric_uses_column_pruning_predicate_pushdown_and_partial_aggregation(
    spark, data_dir, plan, as_if_large
):
    plan_text = plan(
        compute_behavior_metric(
            *read_tables(spark, data_dir, "user_purchases", "positive_reviews")
        )
    )
    assert "struct<quantity:int,unitprice:decimal(18,6),customerid:string>" in plan_text
    for pushed_filter in (
        "Not(EqualTo(customerid,))",
        "GreaterThan(quantity,0)",
        "GreaterThan(unitprice,0",
    ):
        assert pushed_filter in plan_text
    assert plan_text.count("hashpartitioning") == plan_text.count("partial_sum") == 2


def test_parser_splits_each_record_once_when_filtered(spark, data_dir, plan):
    valid_df = conforming(
        validate_and_parse_records(read_table(spark, data_dir, "purchase_csv"))
    )
    plan_text = plan(valid_df.filter("quantity > 0 AND unitprice > 0"))
    assert plan_text.count("regexp_extract_all") == 1
    assert "Python" not in plan_text


def test_parser_codegen_stays_below_jit_method_size_limit(spark, data_dir, plan):
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)",
        plan(load_reconciliation(spark, data_dir), "codegen"),
    )
    assert max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES


def test_object_key_filter_is_pushed_down_to_scan(spark, data_dir, plan):
    plan_text = plan(named_object_scan(spark, data_dir))
    assert (
        "EqualTo(object_key,user_purchase.csv)" in plan_text
        and "Exchange" not in plan_text
    )


def test_top_customers_limit_is_applied_before_shuffle(spark, data_dir, plan):
    assert "row_number(), 10, Partial" in plan(
        top_customers_by_country(spark, data_dir)
    )
