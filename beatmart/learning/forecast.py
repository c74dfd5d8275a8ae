"""Forecast monthly search volumes per force.

Each forecast multiplies an annual seasonal factor shared by all forces by the force's own linear
trend. Outlier months, such as partial or duplicated loads, are excluded from both fits.
"""

import math
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    cos,
    covar_pop,
    element_at,
    exp,
    explode,
    greatest,
    lit,
    log,
    max_by,
    sequence,
    sin,
    sqrt,
    var_pop,
)

from beatmart.loads.searches import START_MONTH
from beatmart.sources.tables import UNIT_KEY
from beatmart.storage.scratch import materialize

# An outlier deviates from the median by more than this fraction of it, plus Poisson noise.
_OUTLIER_RATIO = 0.5
# Relative standard deviations of a force's monthly trend and of its residuals beyond Poisson noise.
_TREND_PRIOR_STD = 0.02
_RESIDUAL_STD = 0.05
# Standard deviations of the seasonal amplitude and of the residuals pooled across forces.
_SEASONAL_PRIOR_STD = 0.1
_POOLED_RESIDUAL_STD = 0.02
_RADIANS_PER_MONTH = 2 * math.pi / 12


def _month_labels(first_month: str, count: int) -> list[str]:
    start = date.fromisoformat(f"{first_month}-01")
    month_indices = (
        start.year * 12 + start.month - 1 + offset for offset in range(count)
    )
    return [f"{index // 12:04d}-{index % 12 + 1:02d}" for index in month_indices]


def unit_volumes(raw: DataFrame) -> DataFrame:
    """Return the row count of each unit's latest load as ``volume``."""
    loads = (
        raw.where(col("force_name").isNotNull()).groupBy(*UNIT_KEY, "loaded_at").count()
    )
    return loads.groupBy(UNIT_KEY).agg(max_by("count", "loaded_at").alias("volume"))


def _drop_outlier_months(history: DataFrame, value_col: str) -> DataFrame:
    """Drop months in which ``value_col`` is too far from the force's median."""
    median = col("median")
    force_window = Window.partitionBy("force_name")
    is_inlier = F.abs(col(value_col) - median) <= _OUTLIER_RATIO * median + 2 * sqrt(
        median
    )
    return history.withColumn("median", F.median(value_col).over(force_window)).where(
        is_inlier
    )


def _fit_seasonal_factor(history: DataFrame) -> Column:
    """Fit annual seasonality to pooled monthly volumes and return the factor for ``month``.

    Ridge regularization shrinks the seasonal amplitude towards zero, more so for short histories.
    """
    level = avg("volume").over(Window.partitionBy("force_name"))
    pooled = (
        _drop_outlier_months(history, "volume")
        .withColumn("level", level)
        .groupBy("month")
        .agg(log(F.sum("volume") / F.sum("level")))
        .collect()
    )
    months, log_index = np.array(sorted(pooled)).reshape(-1, 2).T
    angles = months * _RADIANS_PER_MONTH
    design = np.column_stack(
        [np.ones_like(months), months, np.sin(angles), np.cos(angles)]
    )
    penalty = np.diag(
        _POOLED_RESIDUAL_STD
        / np.array([np.inf, _TREND_PRIOR_STD, *[_SEASONAL_PRIOR_STD] * 2])
    )
    fit = np.linalg.lstsq(
        np.vstack([design, penalty]), np.pad(log_index, (0, len(penalty)))
    )
    _, _, sin_coef, cos_coef = fit[0].tolist()
    angle = col("month") * _RADIANS_PER_MONTH
    return exp(sin_coef * sin(angle) + cos_coef * cos(angle))


def _fit_linear_trends(deseasonalized: DataFrame) -> DataFrame:
    """Fit a linear trend per force, shrinking the slope towards zero more at lower volumes."""
    level = avg("adjusted")
    num_months = F.count("*")
    noise_variance = level + (_RESIDUAL_STD * level) ** 2
    penalty = noise_variance / (_TREND_PRIOR_STD * level) ** 2
    slope = (
        num_months
        * covar_pop("month", "adjusted")
        / (num_months * var_pop("month") + penalty)
    )
    by_force = _drop_outlier_months(deseasonalized, "adjusted").groupBy("force_name")
    return by_force.agg(
        level.alias("level"), avg("month").alias("middle"), slope.alias("slope")
    )


def force_volume_forecast(
    raw: DataFrame,
    first_month: str = START_MONTH,
    training_months: int = 19,
    horizon: int = 3,
) -> DataFrame:
    """Forecast the months after the training period, alongside ``actual`` and a mean baseline."""
    labels = lit(_month_labels(first_month, training_months + horizon))
    month = col("month")
    volumes = unit_volumes(raw).withColumn(
        "month", array_position(labels, col("batch_month"))
    )
    volumes = materialize(volumes)
    history = volumes.where(month.between(1, training_months))
    seasonal_factor = _fit_seasonal_factor(history)
    trends = _fit_linear_trends(
        history.withColumn("adjusted", col("volume") / seasonal_factor)
    )

    forecast_months = sequence(lit(training_months + 1), lit(training_months + horizon))
    prediction = seasonal_factor * (
        col("level") + col("slope") * (month - col("middle"))
    )
    return (
        history.groupBy("force_name")
        .agg(avg("volume").alias("baseline"))
        .join(trends, "force_name", "left")
        .withColumn("month", explode(forecast_months))
        .join(volumes.drop("batch_month"), ["force_name", "month"], "left")
        .select(
            "force_name",
            element_at(labels, month).alias("batch_month"),
            col("volume").alias("actual"),
            "baseline",
            greatest(coalesce(prediction, "baseline"), lit(0.0)).alias("forecast"),
        )
    )
