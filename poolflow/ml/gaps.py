"""Growth model examples for all pools, including new pools and those with missing dates.

A *step* is the index of a distinct date in the history. Growth rates, lags and rolling means are
computed over steps rather than a pool's rows, and are null when a required row is missing. For
complete pools they match `poolflow.ml.examples`. Gaps are never filled with rows: each feature uses
a range frame over the pool's existing rows, and all frames share one shuffle and sort.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    inline,
    lit,
    log1p,
    row_number,
    struct,
    when,
)

from poolflow.functions.dates import to_ordinal
from poolflow.ml.examples import (
    HOLDOUT_DIVISOR,
    ROLLING_MEAN_WINDOWS,
    encode,
    get_model_input_columns,
)
from poolflow.operators.features import pool_history_window
from poolflow.operators.ordering import with_position


def get_growth_input_columns(max_lag: int) -> list[str]:
    """Return the names of the current and lagged growth rate columns, most recent first."""
    return ["growth_rate", *(f"lag_{lag}" for lag in range(1, max_lag + 1))]


def _value_at_step_offset(column: str, offset: int) -> Column:
    return F.max(column).over(pool_history_window("step").rangeBetween(offset, offset))


def feature_table(history: DataFrame, dictionary: DataFrame, max_lag: int) -> DataFrame:
    """Compute `step` and the model features for every row, without lookahead."""
    # There is only one row per date, so the unpartitioned window and the broadcast stay small.
    step_number = row_number().over(Window.orderBy("metric_date"))
    steps_df = broadcast(
        history.select("metric_date").distinct().withColumn("step", step_number)
    )
    window = pool_history_window("step")
    mean_growth = avg("growth_rate")
    derived_columns = {
        "date_ordinal": to_ordinal(col("metric_date")),
        "tx_count_cumulative": F.sum("tx_count").over(window),
        "day_number": row_number().over(window),
        **{
            f"lag_{lag}": _value_at_step_offset("growth_rate", -lag)
            for lag in range(1, max_lag + 1)
        },
        **{
            f"rolling_mean_{n}d": mean_growth.over(window.rangeBetween(-n, -1))
            for n in ROLLING_MEAN_WINDOWS
        },
    }
    features_df = (
        history.join(steps_df, "metric_date")
        .withColumn("tx_transform", log1p("tx_count"))
        .withColumn(
            "growth_rate",
            col("tx_transform") - _value_at_step_offset("tx_transform", -1),
        )
        .withColumns(derived_columns)
    )
    columns = "pool_address", "metric_date", "step", *get_model_input_columns(max_lag)
    return encode(features_df, dictionary).select(*columns)


def with_targets(features_df: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Create one example per row and `horizon` where the pool has a row `horizon` steps later."""
    target_structs = [
        struct(
            lit(horizon).alias("horizon"),
            (
                _value_at_step_offset("tx_transform", horizon) - col("tx_transform")
            ).alias("target"),
        )
        for horizon in horizons
    ]
    labelled_df = features_df.withColumn("_ahead", array(*target_structs))
    return labelled_df.select(*features_df.columns, inline("_ahead")).dropna(
        subset="target"
    )


def with_holdout(examples_df: DataFrame) -> DataFrame:
    """Add `split`: 'holdout' for the last 10% of each horizon by date and pool, else 'train'."""
    indexed_df = with_position(
        examples_df, ["metric_date", "pool_address"], ["horizon"]
    )
    is_holdout = (col("group_size") - col("position")) * HOLDOUT_DIVISOR < col(
        "group_size"
    )
    split = when(is_holdout, "holdout").otherwise("train")
    return indexed_df.select(*examples_df.columns, split.alias("split"))
