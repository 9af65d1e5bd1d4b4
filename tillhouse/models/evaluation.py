"""Model evaluation on holdout data."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.ordering import with_mean_rank
from tillhouse.sinks.warehouse import Warehouse

_log = logging.getLogger(__name__)


def evaluate_classifier(predictions: DataFrame, label_col: str) -> DataFrame:
    """Return one row of `cases`, `accuracy` and `area_under_roc` for the predicted `probability`.

    The AUC is exact: the fraction of positive-negative pairs that are ranked correctly, with ties
    counting half. It is computed from the rank sum of the positive cases (Mann-Whitney U).
    """
    label = F.col(label_col)
    ranked = with_mean_rank(
        predictions.select(label_col, "probability").dropna(), "probability", "rank"
    )
    num_pos = F.count_if(label).cast("double")
    num_neg = F.count_if(~label)
    u_statistic = F.sum(F.when(label, F.col("rank"))) - num_pos * (num_pos + 1) / 2
    return ranked.agg(
        F.count("*").alias("cases"),
        F.avg((label == (F.col("probability") >= 0.5)).cast("int")).alias("accuracy"),
        F.try_divide(u_statistic, num_pos * num_neg).alias("area_under_roc"),
    )


def report_metrics(
    predictions: DataFrame, label_col: str, warehouse: Warehouse, model_name: str
) -> None:
    """Write the evaluation metrics to the `<model_name>_quality` table and log them."""
    metrics = warehouse.replace(
        f"{model_name}_quality", evaluate_classifier(predictions, label_col)
    )
    _log.info("Quality of %s: %s", model_name, metrics.first().asDict())
