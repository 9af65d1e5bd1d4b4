"""Tests for JDBC reads and writes against a Derby database embedded in the test JVM."""

import pytest

from tests.support import collect_sorted_rows
from tillhouse.plans.metric.totals import (
    compute_customer_spend_in_database,
    compute_customer_spend,
)
from tillhouse.sources.database import Database

TABLE = "shop.user_purchases"


@pytest.fixture
def database(spark):
    return Database.configured(spark)


def table_names(database):
    tables_df = database.spark.sql(f"SHOW TABLES IN {database.name}.shop")
    return [row.tableName for row in tables_df.collect()]


def test_filter_and_aggregate_pushdown_preserves_exact_string_keys(
    database, configure, capsys
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    # Derby ignores trailing spaces when comparing or grouping VARCHAR columns.
    database.execute(
        'CREATE TABLE "shop"."padded" ("id" INT, "customerid" VARCHAR(9), "quantity" INT, '
        '"unitprice" DECIMAL(18, 6))',
        """INSERT INTO "shop"."padded"
           VALUES (1, 'a', 1, 1), (2, 'a ', 2, 1), (3, ' ', 3, 1), (90, '', 4, 1),
                  (4, 'A', 2, 1), (5, 'A', 2, 1), (NULL, 'A', 1, 1), (6, 'A', -9, 1)""",
    )
    spend_df = compute_customer_spend(database.read("shop.padded", key="id"))
    pushdown_df = compute_customer_spend_in_database(database, "shop.padded", key="id")
    assert (
        collect_sorted_rows(spend_df)
        == collect_sorted_rows(pushdown_df)
        == [(" ", 3), ("A", 5), ("a", 1), ("a ", 2)]
    )
    spend_df.explain("formatted")
    assert '"quantity" > 0' in capsys.readouterr().out
    pushdown_df.explain()
    plan = capsys.readouterr().out
    assert (
        plan.count('SUM(CAST("quantity" * "unitprice"') == plan.count("GROUP BY") >= 8
    )
