"""Top-down daily revenue forecast, fitted on the full history.

Per-country daily revenue is too noisy to estimate weekly or yearly seasonality, so the forecast is
made for the whole shop and allocated to countries by their typical share. All days are used, with
recent ones weighted more. Only the shop's totals, one row per day, are collected to the driver.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import scratch
from tillhouse.functions.literals import literal_array
from tillhouse.functions.purchases import (
    truncate_to_day,
    is_valid_and_dated,
    line_amount,
    coalesce_zero,
)
from tillhouse.registry import job
from tillhouse.schemas import MONEY_TYPE
from tillhouse.sources.tables import read_table

# All periods are whole weeks, so that weekdays stay aligned.
_YEAR_DAYS = 364
_SMOOTHING_DAYS = 21
_HALF_LIFE_DAYS = 91
# Huber tuning constant (in median absolute residuals) and number of reweighting iterations.
_HUBER, _REFITS = 2.0, 12


def forecast_shop_revenue(history: np.ndarray, days_ahead: int) -> np.ndarray:
    """Return the shop's fitted daily revenue for `history`, followed by `days_ahead` forecasts.

    Each value is a smoothed level times a weekday factor. The future level is a weighted average of
    the same days in all prior years, adjusted for growth. Without a usable prior year, the latest
    level is carried forward.
    """
    level, factors = _fit_level_and_seasonality(history)
    decay = 0.5 ** (np.arange(len(level))[::-1] / _HALF_LIFE_DAYS)
    projections, weights = [], []
    for lag in range(_YEAR_DAYS, len(level) - _SMOOTHING_DAYS + 1, _YEAR_DAYS):
        current = decay[lag:] @ level[lag:]
        lagged = decay[lag:] @ level[:-lag]
        if lagged > 0:
            projections.append(
                np.resize(level[-lag:][:_YEAR_DAYS], days_ahead) * current / lagged
            )
            weights.append(lagged / lag)
    future_level = (
        np.average(projections, 0, weights)
        if projections
        else np.full(days_ahead, level[-1])
    )
    return np.concatenate([level, future_level]) * np.resize(
        factors, len(level) + days_ahead
    )


def _fit_level_and_seasonality(history: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fit the level and weekday factors by Huber M-estimation, downweighting outlier days."""

    def rolling_sum(values: np.ndarray) -> np.ndarray:
        return np.convolve(
            np.pad(values, _SMOOTHING_DAYS // 2), np.ones(_SMOOTHING_DAYS), "valid"
        )

    weekday = np.arange(len(history)) % 7
    weights = np.ones(len(history))
    factors = np.ones(7)
    median_revenue = np.median(history[history > 0])
    for _ in range(_REFITS):
        if len(history) >= _SMOOTHING_DAYS:
            factors = np.bincount(weekday, weights * history) / np.bincount(
                weekday, weights
            )
            factors /= factors.mean()
        level = rolling_sum(weights * history) / rolling_sum(weights * factors[weekday])
        fitted = level * factors[weekday]
        residuals = np.abs(history - fitted) / (fitted + median_revenue)
        threshold = max(_HUBER * np.median(residuals), 1e-3)
        weights = threshold / np.maximum(residuals, threshold)
    return level, factors


def _daily_revenue(purchases: DataFrame, start: date, days_ahead: int) -> DataFrame:
    """Aggregate `revenue` by country and `day`, the offset in days from `start`."""
    day = F.datediff(truncate_to_day(), F.lit(start))
    return (
        purchases.filter(
            is_valid_and_dated() & F.col("country").isNotNull() & (day < days_ahead)
        )
        .groupBy("country", day.alias("day"))
        .agg(F.sum(line_amount()).alias("revenue"))
    )


def _with_shop_forecast(daily: DataFrame, days_ahead: int) -> DataFrame:
    """Zero-fill missing days for each country with history and add the shop forecast as `shop`."""
    totals = dict(
        daily.filter("day < 0").groupBy("day").agg(F.sum("revenue")).collect()
    )
    history = np.array(
        [totals.get(day, 0) for day in range(min(totals, default=0), 0)], float
    )
    forecast = (
        forecast_shop_revenue(history, days_ahead) if totals else np.zeros(days_ahead)
    )
    return (
        daily.groupBy("country")
        .agg(F.min("day").alias("first_day"))
        .filter("first_day < 0")
        .withColumn("day", F.explode(F.sequence("first_day", F.lit(days_ahead - 1))))
        .withColumn(
            "shop",
            literal_array(forecast.tolist(), "double")[F.col("day") + len(history)],
        )
        .join(daily, ["country", "day"], "left")
        .withColumn("revenue", coalesce_zero("revenue"))
    )


@job
def revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = date(2024, 12, 4),
    days_ahead: int = 28
) -> DataFrame:
    """Forecast each country's daily valid revenue from `start` onward, alongside the actuals.

    Only purchases before `start` are used for fitting. A country's share is the recency-weighted
    median of its weekly shares, which makes it robust to a single very large order.
    """
    purchases = read_table(spark, data_dir, "user_purchases")
    daily = scratch.checkpoint(_daily_revenue(purchases, start, days_ahead))
    country_days = _with_shop_forecast(daily, days_ahead)
    # Sum as decimals so the result does not depend on row order.
    fitted_revenue = F.sum(F.col("shop").cast(MONEY_TYPE)).cast("double")
    recency_weight = F.ceil(1000 * F.pow(2, 7 * F.col("week") / _HALF_LIFE_DAYS))
    shares = (
        country_days.filter("day < 0")
        .groupBy("country", F.floor(F.col("day") / 7).alias("week"))
        .agg(F.try_divide(F.sum("revenue"), fitted_revenue).alias("share"))
        .groupBy("country")
        .agg(F.percentile("share", 0.5, recency_weight).alias("share"))
    )
    return (
        country_days.filter("day >= 0")
        .join(shares, "country", "left")
        .fillna(0, "share")
        .select(
            "country",
            F.date_add(F.lit(start), "day").alias("forecast_date"),
            (F.col("share") * F.col("shop")).alias("forecast"),
            F.col("revenue").alias("actual"),
        )
    )
