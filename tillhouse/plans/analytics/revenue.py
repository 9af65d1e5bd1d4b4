"""Reports on revenue over time, cohort retention and returns."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.purchases import (
    truncate_to_day,
    has_customer_id,
    is_valid,
    is_valid_and_dated,
    line_amount,
    truncate_to_month,
    coalesce_zero,
)
from tillhouse.operators.asof import accumulate_as_of
from tillhouse.operators.joins import join_dimension
from tillhouse.plans.metric.totals import compute_customer_spend
from tillhouse.registry import job
from tillhouse.sources.tables import read_table


@job
def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report valid revenue, invoices and customers by country and month, with subtotals.

    `grain` distinguishes subtotals from groups with a null country or date. Distinct counts are
    exact at every grain. They expand the input rows, so lines are pre-aggregated per invoice.
    """
    invoices = (
        read_table(spark, data_dir, "user_purchases")
        .filter(is_valid())
        .groupBy(
            "country",
            truncate_to_month().alias("month_start"),
            "invoiceno",
            "customerid",
        )
        .agg(F.sum(line_amount()).alias("revenue"), F.count("*").alias("line_count"))
    )
    # A rollup of empty input has no grand total, so always add a placeholder row.
    placeholder = spark.range(0, 1, numPartitions=1)
    grain = (
        F.when(F.grouping("country") == 1, "total")
        .when(F.grouping("month_start") == 1, "country")
        .otherwise("country_month")
    )
    totals = (
        invoices.unionByName(placeholder.toDF("line_count"), allowMissingColumns=True)
        .rollup("country", "month_start")
        .agg(
            coalesce_zero(F.sum("revenue")).alias("revenue"),
            F.sum("line_count").alias("line_count"),
            F.count_distinct("invoiceno").alias("invoices"),
            F.count_distinct("customerid").alias("customers"),
            grain.alias("grain"),
        )
    )
    return totals.filter("line_count > 0 OR grain = 'total'").select(
        "grain", *totals.columns[:-1]
    )


@job
def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first purchase month.

    Both windows run over monthly totals, so each window partition has at most one row per month.
    """
    purchases = read_table(spark, data_dir, "user_purchases").filter(
        is_valid_and_dated()
    )
    cohort_month = F.min("month").over(Window.partitionBy("customerid"))
    cohort_age = F.months_between("month", "cohort_month").cast("int")
    cohort_size = F.max("customers").over(Window.partitionBy("cohort_month"))
    return (
        compute_customer_spend(purchases, truncate_to_month().alias("month"))
        .withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", cohort_age.alias("months_since"))
        .agg(F.count("*").alias("customers"), F.sum("amount_spent").alias("revenue"))
        .withColumn("retention", F.col("customers") / cohort_size)
    )


@job
def trailing_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily, trailing 30-day and cumulative spend per customer and purchase date.

    The windows run over daily totals, so even the largest customer has at most one row per day.
    """
    purchases = read_table(spark, data_dir, "user_purchases").filter(
        is_valid_and_dated()
    )
    window = Window.partitionBy("customerid").orderBy("day_number")
    total_spend = F.sum("amount_spent")
    return (
        compute_customer_spend(purchases, truncate_to_day().alias("purchase_date"))
        .withColumn("day_number", F.unix_date("purchase_date"))
        .select(
            "customerid",
            "purchase_date",
            F.col("amount_spent").alias("day_spent"),
            total_spend.over(window.rangeBetween(-29, 0)).alias("spent_30d"),
            total_spend.over(window).alias("spent_to_date"),
        )
    )


@job
def net_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's spend net of returns, which the behavior metric ignores."""
    quantity = F.col("quantity")
    spent = F.col("amount_spent")
    returned = F.col("amount_returned")
    return (
        read_table(spark, data_dir, "user_purchases")
        .filter(has_customer_id() & (F.col("unitprice") > 0) & (quantity != 0))
        .groupBy("customerid")
        .agg(
            coalesce_zero(F.sum(F.when(quantity > 0, line_amount()))).alias(
                "amount_spent"
            ),
            coalesce_zero(F.sum(F.when(quantity < 0, -line_amount()))).alias(
                "amount_returned"
            ),
        )
        .withColumn("net_amount", spent - returned)
        .withColumn(
            "return_rate", F.try_divide(returned.cast("double"), spent.cast("double"))
        )
    )


@job
def match_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each returned line to the customer's latest purchase of that product as of the return.

    Ties are broken by highest purchase ID, and several returns may match one purchase.
    """
    purchases = read_table(spark, data_dir, "user_purchases")
    join_keys = ["customerid", "stockcode"]
    columns = [*join_keys, "invoicedate", "purchaseid", "quantity"]
    returns = purchases.filter(F.col("quantity") < 0).select(*columns)
    # Few customer-product pairs have returns, so a semi join avoids shuffling most sales.
    sales = join_dimension(
        purchases.filter(is_valid_and_dated()).select(*columns),
        returns.select(*join_keys).distinct(),
        join_keys,
        "semi",
    )
    matched = accumulate_as_of(
        returns,
        sales.withColumn("sale", F.struct("invoicedate", "purchaseid", "quantity")),
        keys=join_keys,
        time="invoicedate",
        value="sale",
        combine=F.max,
    )
    return matched.select(
        F.col("purchaseid").alias("return_id"),
        F.col("sale.purchaseid").alias("matched_id"),
        F.datediff(truncate_to_day(), truncate_to_day("sale.invoicedate")).alias(
            "days_between"
        ),
        (F.col("quantity") < -F.col("sale.quantity")).alias("exceeds_purchase"),
    )
