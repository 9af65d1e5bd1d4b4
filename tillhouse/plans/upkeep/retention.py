"""Enforce the retention period for customer data."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.concurrency import side_by_side
from tillhouse.files import Location
from tillhouse.functions.purchases import truncate_to_day, has_customer_id
from tillhouse.operators.joins import Dimension
from tillhouse.registry import job
from tillhouse.schemas import INPUT_SCHEMAS
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.tables import read_table, list_versions

# Table name -> (customer ID column, key column used to match rows for erasure).
_TABLES = {
    "user_purchases": ("customerid", "customerid"),
    "positive_reviews": ("cid", "cid"),
    "reviews_raw": ("cid", "review_id"),
    "review_labels": (None, "review_id"),
}


class ErasedDataRemainsError(RuntimeError):
    """Raised when existing table versions in the warehouse contain data subject to erasure."""


class _ErasureScope:
    """The keys to erase: inactive customers and reviews with any version written by them."""

    def __init__(self, purchases: DataFrame, reviews: DataFrame, cutoff: date):
        activities = reviews.select(
            "cid", truncate_to_day("updated_at").alias("day")
        ).union(purchases.select("customerid", truncate_to_day()))
        by_customer = activities.filter(has_customer_id("cid")).groupBy(
            F.col("cid").alias("_erased")
        )
        last_activity = by_customer.agg(F.max("day").alias("day"))
        self._customers = Dimension(
            last_activity.filter(F.col("day") < cutoff).select("_erased")
        )
        reviews_to_erase = self.select(reviews, "cid", "semi")
        self._reviews = Dimension(
            reviews_to_erase.selectExpr("review_id AS _erased").distinct()
        )

    def select(self, df: DataFrame, join_key: str, how: str) -> DataFrame:
        """Return the rows to erase for a `semi` join, or the rows to retain for an `anti` join."""
        keys_to_erase = self._reviews if join_key == "review_id" else self._customers
        keyed_df = df.withColumn("_erased", F.col(join_key))
        return keys_to_erase.attach(keyed_df, ["_erased"], how).select(*df.columns)


@job
def erase_inactive_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = date(2024, 1, 1),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Store copies of the customer tables, excluding customers last active before `cutoff`.

    Their purchases are anonymised as guest purchases, and their flags, reviews and review labels
    are dropped. The four copies are published together. Returns the remaining row count per table
    and customer.

    Jobs never delete the output of earlier runs. If any version in the warehouse contains data
    subject to erasure, the job fails with its path: use a new warehouse, then delete the old one.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    if warehouse.root.uri == Location(spark, data_dir).uri:
        raise ValueError("The copies need a warehouse apart from their input")
    tables = {name: read_table(spark, data_dir, name) for name in _TABLES}
    erasure = _ErasureScope(tables["user_purchases"], tables["reviews_raw"], cutoff)
    _require_no_erased_data(warehouse, erasure)

    retained = {
        name: erasure.select(tables[name], key, "anti")
        for name, (_, key) in _TABLES.items()
    }
    purchases_to_anonymise = erasure.select(
        tables["user_purchases"], "customerid", "semi"
    )
    retained["user_purchases"] = retained["user_purchases"].union(
        purchases_to_anonymise.withColumn("customerid", F.lit(""))
    )
    warehouse.publish(
        *side_by_side(spark, *(partial(warehouse.draft, *t) for t in retained.items()))
    )

    customer_id_dfs = (
        warehouse.read(name).selectExpr(
            f"'{name}' AS table_name", f"{customer_column or 'NULL'} AS cid"
        )
        for name, (customer_column, _) in _TABLES.items()
    )
    by_table_and_customer = reduce(DataFrame.union, customer_id_dfs).groupBy(
        "table_name", "cid"
    )
    return by_table_and_customer.agg(F.count("*").alias("row_count"))


def _require_no_erased_data(warehouse: Warehouse, erasure: _ErasureScope) -> None:
    for name, (_, key) in _TABLES.items():
        if folders := [
            warehouse.folder(f"{name}/{v}")
            for v in list_versions(warehouse.root / name)
        ]:
            stored_df = warehouse.spark.read.schema(INPUT_SCHEMAS[name]).parquet(
                *folders
            )
            keys_with_paths = stored_df.select(key, "_metadata.file_path")
            if violation := erasure.select(keys_with_paths, key, "semi").first():
                raise ErasedDataRemainsError(
                    f"{violation.file_path} holds data of inactive customers"
                )
