"""Features and targets for the growth model.

The model uses `tx_transform`, ln(tx_count + 1), whose differences are growth rates. This module
covers only complete pools (those with a row on every date), so a one-row lag refers to the same
date for every pool. `poolflow.ml.gaps` extends the same features to all pools.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    first,
    format_string,
    inline,
    lead,
    least,
    lit,
    log1p,
    row_number,
    struct,
    try_divide,
    when,
)

from poolflow.functions.dates import to_ordinal
from poolflow.functions.prices import fee_fraction
from poolflow.operators.features import pool_history_window
from poolflow.operators.ordering import with_position
from poolflow.sources.scratch import materialize

HORIZONS = (1, 3, 7)
LAG_DEPTHS = (7, 14)
DEFAULT_HORIZON = 1
DEFAULT_MAX_LAG = 7
ROLLING_MEAN_WINDOWS = (3, 5, 7, 14)
UNSEEN_CONTRACT = -1
HOLDOUT_DIVISOR = 10


def _count_dates(metrics_df: DataFrame) -> Column:
    return metrics_df.select(count_distinct("metric_date")).scalar()


def filter_complete_panel(metrics_df: DataFrame) -> DataFrame:
    """Keep only the pools that have a row for every date in the dataset."""
    full_window = pool_history_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    counted_df = metrics_df.withColumn("_days", count("*").over(full_window))
    return counted_df.filter(col("_days") == _count_dates(metrics_df)).drop("_days")


def index_pools(pools_df: DataFrame) -> DataFrame:
    """Assign a zero-based `contract` index in address order. The pools must be distinct."""
    indexed_df = with_position(pools_df.select("pool_address"), ["pool_address"])
    return materialize(
        indexed_df.select("pool_address", (col("position") - 1).alias("contract"))
    )


def build_contract_dictionary(metrics_df: DataFrame) -> DataFrame:
    """Build the address-to-`contract` mapping for the complete pools using `index_pools`."""
    day_counts_df = metrics_df.groupBy("pool_address").count()
    return index_pools(day_counts_df.filter(col("count") == _count_dates(metrics_df)))


def encode(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add each pool's `contract` index, or -1 if the pool is not in the dictionary."""
    return df.join(dictionary, "pool_address", "left").fillna(
        {"contract": UNSEEN_CONTRACT}
    )


def decode(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add the `decoded_address` of each `contract`, or a placeholder if the index is unknown."""
    # Most pools may be unseen. They share one join key, so they bypass the join to avoid skew.
    is_unseen = col("contract") == UNSEEN_CONTRACT
    addresses_df = dictionary.withColumnRenamed("pool_address", "decoded_address")
    seen_df = df.filter(~is_unseen).join(addresses_df, "contract", "left")
    placeholder = format_string("Unknown (%d)", "contract")
    return seen_df.unionByName(df.filter(is_unseen), allowMissingColumns=True).select(
        *df.columns, coalesce("decoded_address", placeholder).alias("decoded_address")
    )


def with_fee(metrics_df: DataFrame, pools_df: DataFrame) -> DataFrame:
    """Join daily counts with each pool's `fee_percentage`, keeping only what the model needs."""
    fees_df = pools_df.select(
        "pool_address", fee_fraction(col("fee_tier")).alias("fee_percentage")
    )
    counts_df = metrics_df.select("pool_address", "metric_date", "tx_count")
    return counts_df.join(fees_df, "pool_address", "left")


def get_model_input_columns(max_lag: int) -> list[str]:
    """Return the feature column names for a model with the given lag depth."""
    return [
        "contract",
        "date_ordinal",
        "tx_count",
        "fee_percentage",
        "tx_count_cumulative",
        "day_number",
        "tx_transform",
        "growth_rate",
        *(f"lag_{lag}" for lag in range(1, max_lag + 1)),
        *(f"rolling_mean_{window_size}d" for window_size in ROLLING_MEAN_WINDOWS),
    ]


def with_growth(panel_df: DataFrame) -> DataFrame:
    """Add `day_number`, `tx_transform` and its first difference, `growth_rate`."""
    window = pool_history_window()
    log_count = log1p("tx_count")
    return panel_df.withColumns(
        {
            "day_number": row_number().over(window),
            "tx_transform": log_count,
            "growth_rate": log_count - F.lag(log_count).over(window),
        }
    )


def _lagged_mean_growth(window_size: int) -> Column:
    # Growth rates telescope, so subtracting the endpoints gives exactly 0 if there is no net change.
    window = pool_history_window()
    log_count = col("tx_transform")
    start_value = coalesce(
        F.lag(log_count, window_size + 1).over(window), first(log_count).over(window)
    )
    period_count = least(col("day_number") - 2, lit(window_size))
    return try_divide(F.lag(log_count).over(window) - start_value, period_count)


def feature_table(history: DataFrame, dictionary: DataFrame, max_lag: int) -> DataFrame:
    """Compute the model features for every row of the complete pools, without lookahead."""
    window = pool_history_window()
    growth_rate = col("growth_rate")
    derived_columns = {
        "date_ordinal": to_ordinal(col("metric_date")),
        "tx_count_cumulative": F.sum("tx_count").over(window),
        **{
            f"lag_{lag}": F.lag(growth_rate, lag).over(window)
            for lag in range(1, max_lag + 1)
        },
        **{f"rolling_mean_{n}d": _lagged_mean_growth(n) for n in ROLLING_MEAN_WINDOWS},
    }
    features_df = encode(
        with_growth(filter_complete_panel(history)).withColumns(derived_columns),
        dictionary,
    )
    return features_df.select(
        "pool_address", "metric_date", *get_model_input_columns(max_lag)
    )


def with_targets(df: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Create one example per row and `horizon`, with the growth over that horizon as `target`.

    Examples without a row `horizon` rows ahead are dropped. `days_after` counts the pool's later
    examples for the same horizon.
    """
    window = pool_history_window()
    log_count = col("tx_transform")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    target_structs = [
        struct(
            lit(horizon).alias("horizon"),
            lead("metric_date", horizon).over(window).alias("target_date"),
            (lead(log_count, horizon).over(window) - log_count).alias("target"),
            (count("*").over(full_window) - col("day_number") - horizon).alias(
                "days_after"
            ),
        )
        for horizon in horizons
    ]
    labelled_df = df.withColumn("_ahead", array(*target_structs)).select(
        *df.columns, inline("_ahead")
    )
    return labelled_df.dropna(subset="target")


def with_holdout_split(examples_df: DataFrame, pool_count: int) -> DataFrame:
    """Add `split`: 'holdout' for the last 10% of each horizon by date and pool, else 'train'.

    In a complete panel every date has the same pools, indexed by `contract`, so each example's
    position can be computed without a sort.
    """
    total_rows = (col("day_number") + col("days_after")) * pool_count
    rows_after = col("days_after") * pool_count + (pool_count - 1 - col("contract"))
    is_holdout = rows_after * HOLDOUT_DIVISOR < total_rows
    return examples_df.withColumn(
        "split", when(is_holdout, "holdout").otherwise("train")
    )
