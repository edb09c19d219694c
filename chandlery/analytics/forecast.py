"""Forecast each pair's hourly spread from the previous hour, with one linear model for all pairs."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from chandlery.analytics.spreads import compute_log_spreads
from chandlery.functions.arithmetic import repeatable_mean
from chandlery.functions.time import add_periods, utc_literal
from chandlery.operators.candles import filter_hourly
from chandlery.storage.scratch import materialize


class LinearModel(NamedTuple):
    """A model that predicts the log spread as ``intercept + slope * previous_level``."""

    intercept: float
    slope: float


def forecast_spread_levels(spreads: DataFrame, train_before: datetime) -> DataFrame:
    """Train on examples before ``train_before`` and return the rest with a ``predicted_level``."""
    dataset = materialize(examples(spreads), "examples")
    is_training = col("candle_start") < utc_literal(train_before)
    model = fit_linear_model(dataset.filter(is_training))
    predicted = model.intercept + model.slope * col("previous_level")
    return dataset.filter(~is_training).withColumn("predicted_level", predicted)


def examples(spreads: DataFrame) -> DataFrame:
    """Join each hourly ``actual_level`` to its pair's ``previous_level`` exactly an hour earlier."""
    levels = compute_log_spreads(filter_hourly(spreads))
    join_key = ["asset_pair", "candle_start"]
    lagged = levels.withColumn("candle_start", add_periods("hour", 1, "candle_start"))
    return lagged.toDF(*join_key, "previous_level").join(
        levels.toDF(*join_key, "actual_level"), join_key
    )


def fit_linear_model(training: DataFrame) -> LinearModel:
    """Fit by least squares, or return the identity model if ``previous_level`` never varies."""
    previous = col("previous_level")
    actual = col("actual_level")
    level_range, mean_previous, mean_actual = training.agg(
        F.max(previous) - F.min(previous),
        repeatable_mean(previous),
        repeatable_mean(actual),
    ).first()
    if not level_range:
        return LinearModel(0.0, 1.0)
    # Centre and scale so that the products do not lose precision when levels are nearly equal.
    scaled = (previous - mean_previous) / level_range
    variance, covariance = training.agg(
        repeatable_mean(scaled * scaled),
        repeatable_mean(scaled * (actual - mean_actual)),
    ).first()
    slope = covariance / variance / level_range
    return LinearModel(mean_actual - slope * mean_previous, slope)
