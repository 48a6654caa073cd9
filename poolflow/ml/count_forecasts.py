"""Multi-day swap count forecasts per pool, using the last 20% of dates as the test set.

Counts span several orders of magnitude, so both the target and the count features are transformed
with ln(count + 1). Predictions are clipped at zero because counts cannot be negative.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_sub, expm1, greatest, isnotnull, lit, log1p

from poolflow.functions import labels
from poolflow.ml import signals
from poolflow.ml.learners import Regressor
from poolflow.operators.features import (
    future_tx_count,
    build_feature_view,
    pool_history_window,
    with_pool_info,
)
from poolflow.operators.splits import last_training_date
from poolflow.sources.scratch import materialize

LEARNER = "least_squares"


def _forecast(
    daily_df: DataFrame,
    date_column: str,
    days_ahead: int,
    extra_features: dict[str, Column],
) -> DataFrame:
    row_date = col(date_column)
    log_count = log1p("tx_count")
    features = {
        "level": log_count,
        **signals.levels(log_count, pool_history_window(date_column)),
        **signals.one_hot_weekdays(date_column),
        **extra_features,
    }
    features_df = materialize(
        daily_df.select(
            "pool_address",
            row_date,
            "tx_count",
            future_tx_count(days_ahead, date_column).alias("later_count"),
            *(column.alias(name) for name, column in features.items()),
        )
    )

    # Exclude rows whose target falls after the training cutoff to avoid leaking test data.
    cutoff = last_training_date(features_df, date_column)
    train_df = features_df.filter(
        isnotnull("later_count") & (row_date <= date_sub(cutoff, days_ahead))
    )
    train_df = train_df.withColumns(
        {"target": log1p("later_count"), "split": lit("train")}
    )
    scored_df = Regressor.fit(train_df, list(features), LEARNER).predict(
        features_df.filter(row_date > cutoff)
    )
    return scored_df.select(
        "pool_address",
        row_date,
        "tx_count",
        col("later_count").alias("target"),
        greatest(expm1("prediction"), lit(0.0)).alias("prediction"),
    )


def forecast_week_ahead(metrics_df: DataFrame, pools_df: DataFrame) -> DataFrame:
    """Forecast each known pool's swap count seven calendar days ahead, regardless of date gaps."""
    features = {
        "users": log1p("unique_users"),
        "week_mean": log1p("tx_count_7d_avg"),
        "week_deviation": log1p("tx_count_7d_std"),
        "fee_size": log1p("fee_tier"),
        **{
            f"is_{pool_type}": col("pool_type") == pool_type
            for pool_type in labels.POOL_TYPES
        },
    }
    return _forecast(
        build_feature_view(metrics_df, pools_df), "metric_date", 7, features
    )


def forecast_stablecoin_activity(
    gap_free_days_df: DataFrame, pool_info_df: DataFrame
) -> DataFrame:
    """Forecast each stablecoin pool's swap count three days ahead."""
    pair_type = labels.pair_type_by_name(col("pool_name"), labels.EXTENDED_VOCABULARY)
    features = {"fee_size": log1p("fee"), "is_major_pair": pair_type == "major_usd"}
    return _forecast(
        with_pool_info(gap_free_days_df, pool_info_df), "swap_date", 3, features
    )
