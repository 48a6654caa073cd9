"""Forecast error metrics and naive baselines for evaluating trained models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, sqrt, when

from poolflow.functions.numbers import zero_if_null
from poolflow.ml.examples import (
    HORIZONS,
    filter_complete_panel,
    with_growth,
    with_targets,
)
from poolflow.operators.features import pool_history_window

HUBER_THRESHOLD = 0.9


def huber_loss(error: Column) -> Column:
    """Compute Huber loss: quadratic up to the threshold, then linear so outliers don't dominate."""
    abs_error = F.abs(error)
    linear_loss = HUBER_THRESHOLD * (abs_error - HUBER_THRESHOLD / 2)
    return when(abs_error <= HUBER_THRESHOLD, error * error / 2).otherwise(linear_loss)


def error_metrics(error: Column) -> list[Column]:
    """Return aggregate expressions for `mae`, `rmse` and mean `huber` loss, ignoring nulls."""
    return [
        avg(F.abs(error)).alias("mae"),
        sqrt(avg(error * error)).alias("rmse"),
        avg(huber_loss(error)).alias("huber"),
    ]


def compute_baseline_errors(
    metrics_df: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Evaluate the zero-growth, last-growth and weekly mean-reversion baselines per horizon."""
    log_count = col("tx_transform")
    baselines = {
        "zero": lit(0.0),
        "last_growth": zero_if_null("growth_rate"),
        "weekly_level": avg(log_count).over(pool_history_window().rowsBetween(-6, 0))
        - log_count,
    }
    forecasts_df = with_growth(filter_complete_panel(metrics_df)).withColumns(baselines)
    return (
        with_targets(forecasts_df, horizons)
        .unpivot(["horizon", "target"], list(baselines), "forecast", "value")
        .groupBy("horizon", "forecast")
        .agg(count("*").alias("examples"), *error_metrics(col("value") - col("target")))
    )
