"""Apply the change data capture (CDC) log of inserts, updates and deletes without a full reload.

Each change contains the full row, so only the highest `change_id` per purchase is applied.
Timestamps, row order and duplicates in the log do not affect the result.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import scratch
from tillhouse.functions.purchases import is_valid, line_amount, coalesce_zero
from tillhouse.operators.joins import Dimension
from tillhouse.operators.ordering import with_next_position
from tillhouse.operators.versions import get_latest_records
from tillhouse.plans.metric.totals import compute_customer_spend
from tillhouse.registry import job
from tillhouse.sinks.upserts import DELETED_COLUMN, UpsertTable
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.tables import read_table, read_tables

SPEND_COLUMNS = ("purchaseid", "quantity", "unitprice", "customerid")


def is_delete() -> Column:
    return F.col("op") == "D"


def get_latest_changes(changes: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Return the latest change for each purchase, with its `op` and the given columns."""
    return get_latest_records(
        changes.select("change_id", "op", *columns), ["purchaseid"], "change_id"
    )


def _build_key_dimension(last: DataFrame) -> Dimension:
    return Dimension(last.select("purchaseid"))


def apply_changes(purchases: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the purchases with the change log applied."""
    latest_changes = scratch.checkpoint(
        get_latest_changes(changes, tuple(purchases.columns))
    )
    unchanged = _build_key_dimension(latest_changes).attach_to_few(
        purchases, ["purchaseid"], "anti"
    )
    return unchanged.unionByName(
        latest_changes.filter(~is_delete()).select(*purchases.columns)
    )


@job
def merge_purchase_changes(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Bring the warehouse's copy of the operational purchases up to date from the change log.

    The first merge starts from the operational table. Merging the same log again changes nothing.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    table = "merged_purchases"
    if warehouse.has(table):
        purchases = warehouse.read(table)
    else:
        purchases = read_table(spark, data_dir, "user_purchases")
    changes = read_table(spark, data_dir, "purchase_changes")
    return warehouse.replace(table, apply_changes(purchases, changes))


def compute_spend_deltas(purchases: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute the net spend delta for each customer affected by any change.

    Only changed lines are aggregated: old amounts are subtracted and new amounts added. A customer
    whose changes were all superseded is included with a delta of zero.
    """
    latest_changes = scratch.checkpoint(get_latest_changes(changes, SPEND_COLUMNS))
    old_lines = _build_key_dimension(latest_changes).attach_to_few(
        purchases.filter(is_valid()), ["purchaseid"], "semi"
    )
    adds_spend = ~is_delete() & is_valid()
    return (
        latest_changes.filter(adds_spend)
        .select("customerid", line_amount().alias("moved"))
        .union(old_lines.select("customerid", -line_amount()))
        .union(changes.filter(adds_spend).select("customerid", F.lit(0)))
        .groupBy("customerid")
        .agg(F.sum("moved").alias("moved"))
    )


@job
def incremental_spend_refresh(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Update stored customer spend from the change log and return customers whose spend changed.

    `opening_spend` is computed once, from the snapshot at the start of the log. `customer_spend`
    is always that baseline plus the log's deltas, so replaying the same or an extended log never
    double-counts. Only customers affected by the log are upserted. Valid lines have positive
    amounts, so a total of zero means the customer has no valid lines left.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    purchases, changes = read_tables(
        spark, data_dir, "user_purchases", "purchase_changes"
    )
    if not warehouse.has("opening_spend"):
        warehouse.replace("opening_spend", compute_customer_spend(purchases))
    baseline = warehouse.read("opening_spend")
    spend_table = UpsertTable(
        warehouse, "customer_spend", baseline.schema, ["customerid"], baseline
    )

    total = coalesce_zero("amount_spent") + F.col("moved")
    amount_after = F.col("amount_after")
    updates = scratch.checkpoint(
        compute_spend_deltas(purchases, changes)
        .join(baseline, "customerid", "left")
        .withColumn("amount_after", F.when(total > 0, total))
        .select(
            "customerid", F.col("amount_spent").alias("amount_before"), amount_after
        )
    )
    spend_table.upsert_next(
        updates.withColumns(
            {"amount_spent": amount_after, DELETED_COLUMN: amount_after.isNull()}
        )
    )
    return updates.filter(~amount_after.eqNullSafe(F.col("amount_before")))


@job
def purchase_history(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store every version of each purchase (SCD Type 2) so that past figures can be audited.

    A version is valid from `from_change` (inclusive) to `until_change` (exclusive). `from_change`
    is null for rows from the initial snapshot, and `until_change` is null for current rows.
    """
    purchases, changes = read_tables(
        spark, data_dir, "user_purchases", "purchase_changes"
    )
    first_changes = changes.groupBy("purchaseid").agg(
        F.min("change_id").alias("until_change")
    )
    initial_versions = Dimension(first_changes).attach_to_few(
        purchases, ["purchaseid"], "left"
    )
    changed_versions = (
        with_next_position(
            changes.distinct(), "purchaseid", "change_id", "until_change"
        )
        .filter(~is_delete())
        .select(
            *purchases.columns, F.col("change_id").alias("from_change"), "until_change"
        )
    )
    versions = changed_versions.unionByName(initial_versions, allowMissingColumns=True)
    return (warehouse or Warehouse.temporary(spark)).replace(
        "purchase_history", versions
    )
