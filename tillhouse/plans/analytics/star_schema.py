"""Sales star schema: a purchases fact table with customer, product and day dimensions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.concurrency import side_by_side
from tillhouse.functions.purchases import truncate_to_day, has_customer_id, line_amount
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.ordering import enumerate_rows
from tillhouse.plans.metric.totals import compute_review_totals
from tillhouse.registry import job
from tillhouse.schemas import MONEY_TYPE
from tillhouse.sinks.warehouse import StagedVersion, Warehouse
from tillhouse.sources.tables import read_tables

FACT_TABLE = "fact_purchases"
UNKNOWN_KEY = 0
# Natural key of each dimension. The table is `dim_<name>` and its surrogate key is `<name>_key`.
_NATURAL_KEYS = {
    "customer": "customerid",
    "product": "stockcode",
    "day": "purchase_date",
}


@job
def sales_star_schema(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the fact table and its three dimensions together, and return them joined.

    Surrogate keys are stable across runs. Dimension members are retained after their purchases are
    deleted, so keys are never reused. Facts with no customer, product or date reference the unknown
    member (key 0).
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    purchases, flags = read_tables(
        spark, data_dir, "user_purchases", "positive_reviews"
    )
    purchases = purchases.withColumn("purchase_date", truncate_to_day())
    customers = _get_mode_per_key(
        purchases, "customerid", "country", "home_country"
    ).join(
        compute_review_totals(flags).withColumnRenamed("cid", "customerid"),
        "customerid",
        "left",
    )
    members = {
        "customer": customers.fillna(0, "review_count"),
        "product": _get_mode_per_key(
            purchases, "stockcode", "description", "product_name"
        ),
        "day": purchases.select("purchase_date").dropna().distinct(),
    }
    dimensions = side_by_side(
        spark,
        *(partial(_stage_dimension, warehouse, *entry) for entry in members.items()),
    )

    fact_cols = ["purchaseid", "invoiceno", "quantity", "amount"]
    facts = purchases.withColumn("amount", line_amount().cast(MONEY_TYPE))
    facts = facts.select(*fact_cols, *_NATURAL_KEYS.values())
    for (name, natural_key), dimension in zip(_NATURAL_KEYS.items(), dimensions):
        keyed_facts = join_dimension(
            facts,
            dimension.rows.select(natural_key, f"{name}_key"),
            [natural_key],
            "left",
        )
        facts = keyed_facts.drop(natural_key).fillna(UNKNOWN_KEY, f"{name}_key")
    warehouse.publish(*dimensions, warehouse.draft(FACT_TABLE, facts))

    joined = warehouse.read(FACT_TABLE)
    for name in members:
        joined = join_dimension(joined, warehouse.read(f"dim_{name}"), [f"{name}_key"])
    return joined.select(
        *fact_cols, *(column for staged in dimensions for column in staged.rows.columns)
    )


def _get_mode_per_key(
    purchases: DataFrame, key_col: str, value_col: str, name: str
) -> DataFrame:
    """Return the most frequent non-empty value per non-empty key, taking the smallest on ties."""
    sort_key = F.when(has_customer_id(value_col), F.struct(-F.col("count"), value_col))
    counts = (
        purchases.filter(has_customer_id(key_col)).groupBy(key_col, value_col).count()
    )
    return counts.groupBy(key_col).agg(F.min(sort_key)[value_col].alias(name))


def _stage_dimension(
    warehouse: Warehouse, name: str, members: DataFrame
) -> StagedVersion:
    """Stage an SCD Type 1 upsert, assigning the next available surrogate keys to new members."""
    table = f"dim_{name}"
    surrogate_key = f"{name}_key"
    natural_key = _NATURAL_KEYS[name]
    if warehouse.has(table):
        existing = warehouse.read(table)
    else:
        null_cols = (
            F.lit(None).cast(field.dataType).alias(field.name)
            for field in members.schema
        )
        existing = (
            warehouse.spark.range(UNKNOWN_KEY, UNKNOWN_KEY + 1)
            .toDF(surrogate_key)
            .select(surrogate_key, *null_cols)
        )
    max_key = existing.agg(F.max(surrogate_key)).first()[0]
    new_members, _ = enumerate_rows(
        members.join(existing, natural_key, "anti"), [natural_key], surrogate_key
    )
    merged = (
        existing.join(members, natural_key, "anti")
        .unionByName(
            members.join(existing.select(natural_key, surrogate_key), natural_key)
        )
        .unionByName(
            new_members.withColumn(surrogate_key, F.col(surrogate_key) + max_key + 1)
        )
    )
    return warehouse.draft(table, merged.select(surrogate_key, *members.columns))
