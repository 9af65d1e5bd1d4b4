"""Repeat purchase prediction."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import scratch
from tillhouse.functions.purchases import truncate_to_day, is_valid_and_dated
from tillhouse.models.evaluation import report_metrics
from tillhouse.plans.metric.totals import compute_customer_spend
from tillhouse.registry import job
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.tables import read_table

_YEAR = timedelta(days=365)


def build_customer_features(
    purchases: DataFrame, cutoffs: Sequence[date], horizon_days: int
) -> DataFrame:
    """Build point-in-time `features` and the `bought_again` label per customer and cutoff.

    Only customers with a purchase before the cutoff are included.
    """
    daily_spend = compute_customer_spend(
        purchases.filter(is_valid_and_dated()), truncate_to_day().alias("day")
    )
    age = F.datediff("cutoff", "day")
    recency = F.min(F.when(age > 0, age))
    tenure = F.max(age)
    visits = F.count_if(age > 0)
    features = (
        recency,
        tenure,
        visits,
        F.count_if(age.between(1, horizon_days)),
        F.count_if(age.between(1, _YEAR.days)),
        F.sum(F.when(age > 0, F.col("amount_spent"))),
        # Recency relative to the customer's average interval between visits.
        F.try_divide(recency * visits, tenure),
    )
    return (
        daily_spend.withColumn("cutoff", F.explode(F.lit(list(cutoffs))))
        .groupBy("customerid", "cutoff")
        .agg(
            F.array(*map(F.log1p, features)).alias("features"),
            F.max(age.between(1 - horizon_days, 0)).alias("bought_again"),
            visits.alias("visits"),
        )
        .filter("visits > 0")
    )


def _fit_repeat_probability(examples: DataFrame) -> Column:
    """Fit a logistic regression on `bought_again` and return its probability expression.

    Falls back to the smoothed base rate if only one class is present.
    """
    num_pos, total = examples.agg(F.count_if("bought_again"), F.count("*")).first()
    if num_pos in (0, total):
        return F.lit((num_pos + 1) / (total + 2))
    model = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4).fit(
        examples.select(
            array_to_vector("features").alias("features"),
            F.col("bought_again").cast("double").alias("label"),
        )
    )
    # Round for reproducibility: the trailing digits depend on task completion order.
    weights = [round(float(weight), 4) for weight in model.coefficients]
    terms = (F.col("features")[index] * weight for index, weight in enumerate(weights))
    return 1 / (1 + F.exp(-sum(terms, F.lit(round(model.intercept, 4)))))


@job
def repeat_purchase_model(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = date(2024, 10, 1),
    horizon_days: int = 90,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Predict repeat purchases within `horizon_days` of the cutoff, alongside actual outcomes.

    The model is trained on two periods that end by the cutoff: the most recent one and the same
    season a year earlier. Its area under the ROC curve is written to `repeat_purchase_quality`.
    """
    horizon = timedelta(days=horizon_days)
    cutoffs = sorted({cutoff, cutoff - horizon, cutoff - max(horizon, _YEAR)})
    purchases = read_table(spark, data_dir, "user_purchases")
    examples = scratch.checkpoint(
        build_customer_features(purchases, cutoffs, horizon_days)
    )
    probability = _fit_repeat_probability(examples.filter(F.col("cutoff") < cutoff))
    predictions = examples.filter(F.col("cutoff") == cutoff).select(
        "customerid", probability.alias("probability"), "bought_again"
    )
    warehouse = warehouse or Warehouse.temporary(spark)
    report_metrics(predictions, "bought_again", warehouse, "repeat_purchase")
    return predictions
