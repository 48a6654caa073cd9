"""Rolling features, targets and labels derived from daily swap counts.

Three outputs share the same features, with differences that downstream consumers depend on:

=================  ======================  ==========================  =========================
                   analysts' views         daily export                stablecoin datasets
=================  ======================  ==========================  =========================
rows               stored days             stored days                 every calendar day
7-day stddev       sample                  population, 0 under 7 rows  sample
growth from 0      0                       0                           Infinity
days_since_start   rows from 1             calendar days from 0        calendar days from 0
fee_percentage     percent                 fraction                    fraction
targets            7 calendar days ahead   3 and 7 rows ahead          same, forward-filled
=================  ======================  ==========================  =========================

All windows are partitioned by pool, with at most one row per day, and share one shuffle and sort.
Pool metadata is joined afterwards, so fewer columns are shuffled and the join reuses the
partitioning.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    date_sub,
    datediff,
    floor,
    last,
    lead,
    least,
    lit,
    log,
    row_number,
    sqrt,
    try_divide,
    unix_date,
    when,
)

from poolflow.functions import labels
from poolflow.functions.numbers import fraction_sort_key, zero_if_null
from poolflow.functions.prices import fee_fraction, fee_percent
from poolflow.functions.text import (
    PLACEHOLDER_SYMBOLS,
    UNKNOWN_POOL,
    default_if_empty,
    pool_name,
)
from poolflow.operators.metrics import COUNT_COLUMNS, METRIC_KEY
from poolflow.operators.ordering import with_mean_rank
from poolflow.sources.datasets import DATASET_LAYOUT

DAYS_PER_WEEK = 7
WEEK_OFFSET_COLUMNS = tuple(f"_offset{lag}" for lag in range(1, DAYS_PER_WEEK))
TARGET_HORIZONS = (3, 7)
TRAINING_VIEW_DAYS = 37
DEFAULT_STABLECOIN_FEE = 500

ROLLING_STAT_COLUMNS = (
    "tx_count_7d_avg",
    "tx_count_7d_std",
    "tx_count_3d_avg",
    "tx_count_cumulative",
)
ANALYST_FEATURE_COLUMNS = (
    "tx_count_7d_avg",
    "tx_count_3d_avg",
    "tx_count_7d_std",
    "tx_count_cumulative",
    "days_since_start",
    "tx_growth_rate",
)
POOL_METADATA_COLUMNS = ("token0_symbol", "token1_symbol", "fee_tier", "pool_type")


def pool_history_window(date_column: str = "metric_date") -> WindowSpec:
    """Return a window partitioned by pool and ordered by ascending date."""
    return Window.partitionBy("pool_address").orderBy(date_column)


def pool_date_range_window(
    start: int, end: int, date_column: str = "metric_date"
) -> WindowSpec:
    """Return a per-pool range window from `start` to `end` days after the current row's date."""
    date_window = Window.partitionBy("pool_address").orderBy(unix_date(date_column))
    return date_window.rangeBetween(start, end)


def latest_date(metrics: DataFrame) -> Column:
    """Return the latest `metric_date` across all pools as a scalar subquery."""
    return metrics.select(F.max("metric_date")).scalar()


def in_last_days(metrics: DataFrame, days: int, today: date | None) -> Column:
    """Match rows dated at most `days` before `today`, which defaults to the latest stored date."""
    return col("metric_date") >= date_sub(
        lit(today) if today else latest_date(metrics), days
    )


def _trailing_window(window: WindowSpec, num_rows: int) -> WindowSpec:
    return window.rowsBetween(1 - num_rows, 0)


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, 0)


def _week_row_count() -> Column:
    return least("day_number", lit(DAYS_PER_WEEK))


def _week_scaled_squared_deviations(data_type: str = "double") -> Column:
    """Return the trailing week's sum of squared deviations, multiplied by its row count.

    It is computed from integer differences to the current count. Unlike a rolling `stddev`, this
    keeps precision for large counts, so rounding can't move a week that is exactly on a label
    threshold into another bin.
    """
    offsets = [col(name).cast(data_type) for name in WEEK_OFFSET_COLUMNS]
    return _week_row_count() * sum(offset * offset for offset in offsets) - sum(
        offsets
    ) * sum(offsets)


def with_rolling_stats(
    daily_df: DataFrame, date_column: str = "metric_date"
) -> DataFrame:
    """Add the rolling statistics shared by all outputs. None of them uses future rows."""
    window = pool_history_window(date_column)
    tx_count = col("tx_count")
    row_count = _week_row_count()
    window_columns = {
        "tx_count_3d_avg": avg(tx_count).over(_trailing_window(window, 3)),
        "tx_count_7d_avg": avg(tx_count).over(_trailing_window(window, DAYS_PER_WEEK)),
        "tx_count_cumulative": F.sum(tx_count).over(_cumulative_window(window)),
        "day_number": row_number().over(window),
        "prev_tx_count": F.lag(tx_count).over(window),
    }
    for lag, name in enumerate(WEEK_OFFSET_COLUMNS, start=1):
        window_columns[name] = zero_if_null(
            F.lag(tx_count, lag).over(window) - tx_count
        )
    derived_columns = {
        "tx_count_7d_std": sqrt(
            try_divide(_week_scaled_squared_deviations(), row_count * (row_count - 1))
        ),
        "tx_growth_rate": zero_if_null(
            try_divide(tx_count - col("prev_tx_count"), "prev_tx_count")
        ),
    }
    return daily_df.withColumns(window_columns).withColumns(derived_columns)


def get_latest_rows(daily_df: DataFrame, num_rows: int = 1) -> DataFrame:
    """Return the latest `num_rows` rows per pool, without sorting its history a second time."""
    is_recent = lead("metric_date", num_rows).over(pool_history_window()).isNull()
    return daily_df.withColumn("_recent", is_recent).filter("_recent").drop("_recent")


def with_analyst_features(metrics: DataFrame) -> DataFrame:
    """Add the features as the analysts' views define them."""
    return with_rolling_stats(metrics).withColumns(
        {
            "tx_count_7d_std": zero_if_null("tx_count_7d_std"),
            "days_since_start": col("day_number"),
        }
    )


def build_feature_view(metrics: DataFrame, pools: DataFrame) -> DataFrame:
    """Return analyst features and pool metadata for every stored day of each known pool."""
    return (
        with_analyst_features(metrics)
        .join(pools, "pool_address")
        .select(
            *METRIC_KEY,
            *COUNT_COLUMNS,
            *ANALYST_FEATURE_COLUMNS,
            *POOL_METADATA_COLUMNS,
        )
        .withColumn("fee_percentage", fee_percent(col("fee_tier")))
    )


def future_tx_count(days: int, date_column: str = "metric_date") -> Column:
    """Return the pool's `tx_count` exactly `days` calendar days ahead, or null if there is no row."""
    return F.max("tx_count").over(pool_date_range_window(days, days, date_column))


def build_training_view(
    metrics: DataFrame, pools: DataFrame, today: date | None = None
) -> DataFrame:
    """Return recent rows of the feature view, with the count seven days ahead as the target.

    Both target columns hold that same count, for backward compatibility with the view's consumers.
    The daily export provides a true mean of the week ahead.
    """
    return (
        build_feature_view(metrics, pools)
        .filter(in_last_days(metrics, TRAINING_VIEW_DAYS, today))
        .select(
            *METRIC_KEY,
            *COUNT_COLUMNS,
            *ANALYST_FEATURE_COLUMNS,
            "fee_tier",
            "fee_percentage",
            "pool_type",
        )
        .withColumn("target_tx_7d_ahead", future_tx_count(DAYS_PER_WEEK))
        .withColumn("target_tx_7d_avg_ahead", col("target_tx_7d_ahead").cast("double"))
    )


def get_current_features(metrics: DataFrame, pools: DataFrame) -> DataFrame:
    """Return the latest feature vector for each known pool."""
    latest_df = get_latest_rows(build_feature_view(metrics, pools))
    return latest_df.select(
        *METRIC_KEY, *COUNT_COLUMNS, *ANALYST_FEATURE_COLUMNS, "fee_tier", "pool_type"
    )


def get_latest_stats(metrics: DataFrame, pools: DataFrame) -> DataFrame:
    """Return each known pool's latest row with raw statistics, leaving undefined values null."""
    latest_df = get_latest_rows(with_rolling_stats(metrics)).join(pools, "pool_address")
    return latest_df.select(
        *METRIC_KEY,
        *COUNT_COLUMNS,
        *ROLLING_STAT_COLUMNS,
        "prev_tx_count",
        *POOL_METADATA_COLUMNS,
        "tx_growth_rate",
    )


def get_recent_stats(
    metrics: DataFrame, num_rows: int = DAYS_PER_WEEK, address: str | None = None
) -> DataFrame:
    """Return the latest `num_rows` rows of every pool, or of one, with full-history statistics."""
    if address is not None:
        metrics = metrics.filter(col("pool_address") == address.lower())
    latest_df = get_latest_rows(with_rolling_stats(metrics), num_rows)
    return latest_df.select(*METRIC_KEY, *COUNT_COLUMNS, *ROLLING_STAT_COLUMNS)


def _with_common_dataset_features(daily_df: DataFrame, date_column: str) -> DataFrame:
    """Add the rolling statistics, pool age and targets shared by both 25-column datasets."""
    window = pool_history_window(date_column)
    first_day = F.min(date_column).over(_cumulative_window(window))
    derived_columns = {"days_since_start": datediff(date_column, first_day)}
    for horizon in TARGET_HORIZONS:
        derived_columns[f"target_tx_{horizon}d_ahead"] = lead("tx_count", horizon).over(
            window
        )
        derived_columns[f"target_tx_{horizon}d_avg_ahead"] = lead(
            f"tx_count_{horizon}d_avg", horizon
        ).over(window)
    return with_rolling_stats(daily_df, date_column).withColumns(derived_columns)


def _get_dataset_columns(date_column: str) -> list[str]:
    return [
        date_column if column == "date" else column for column in DATASET_LAYOUT.columns
    ]


def build_export_metadata(pools: DataFrame) -> DataFrame:
    """Return pool metadata in the format used by the daily export and the dashboard."""
    symbol0 = col("token0_symbol")
    symbol1 = col("token1_symbol")
    return pools.select(
        "pool_address",
        pool_name(symbol0, symbol1).alias("pool_name"),
        *(
            default_if_empty(col(c), default).alias(c)
            for c, default in PLACEHOLDER_SYMBOLS.items()
        ),
        col("fee_tier").alias("fee"),
        fee_fraction(col("fee_tier")).alias("fee_percentage"),
        "pool_type",
        labels.pair_type_by_symbols(symbol0, symbol1).alias("stablecoin_pair_type"),
    )


def build_export_dataset(
    metrics: DataFrame, pools: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Build the 25-column daily export, plus any `passthrough_columns` from the metrics."""
    # The volatility thresholds are relative, so even the largest counts need exact moments.
    week_sum = DAYS_PER_WEEK * col("tx_count") + sum(map(col, WEEK_OFFSET_COLUMNS))
    moments = {
        "_spread": _week_scaled_squared_deviations("decimal(13, 0)"),
        "_sum": week_sum.cast("decimal(14, 0)"),
    }
    scaled_variance = col("_spread")
    total = col("_sum")
    is_partial_week = _week_row_count() < DAYS_PER_WEEK
    volatility_level = (
        when(total == 0, "")
        .when(is_partial_week, "low_vol")
        .otherwise(
            labels.EXPORT_VOLATILITY_BINS.label_root(scaled_variance, total * total)
        )
    )
    derived_columns = {
        "tx_count_7d_std": when(is_partial_week, 0.0).otherwise(
            sqrt(scaled_variance) / DAYS_PER_WEEK
        ),
        "activity_level": labels.EXPORT_ACTIVITY_BINS.label(col("tx_count")),
        "pool_maturity": labels.EXPORT_MATURITY_BINS.label(col("days_since_start")),
        "volatility_level": volatility_level,
    }
    return (
        _with_common_dataset_features(metrics, "metric_date")
        .withColumns(moments)
        .withColumns(derived_columns)
        .join(build_export_metadata(pools), "pool_address")
        .select(*_get_dataset_columns("metric_date"), *passthrough_columns)
    )


def with_pool_info(daily_df: DataFrame, pool_info: DataFrame) -> DataFrame:
    """Add each pool's name, symbols and fee, filling missing values with defaults."""
    metadata = pool_info.select(
        "pool_address", "pool_name", "symbol0", "symbol1", "fee"
    )
    defaults = {
        "pool_name": UNKNOWN_POOL,
        **PLACEHOLDER_SYMBOLS,
        "fee": DEFAULT_STABLECOIN_FEE,
    }
    return daily_df.join(
        metadata.toDF("pool_address", *defaults), "pool_address", "left"
    ).fillna(defaults)


def stablecoin_features(gap_free_days: DataFrame, pool_info: DataFrame) -> DataFrame:
    """Build the 25-column stablecoin feature dataset."""
    cumulative_window = _cumulative_window(pool_history_window("swap_date"))
    row_count = _week_row_count()
    is_growth_from_zero = (col("prev_tx_count") == 0) & (col("tx_count") > 0)
    target_columns = [
        column for column in DATASET_LAYOUT.columns if column.startswith("target_")
    ]
    derived_columns = {
        **{
            target: last(target, ignorenulls=True).over(cumulative_window)
            for target in target_columns
        },
        "tx_count_7d_std": zero_if_null("tx_count_7d_std"),
        "tx_growth_rate": when(is_growth_from_zero, float("inf")).otherwise(
            col("tx_growth_rate")
        ),
        "activity_level": labels.STABLECOIN_ACTIVITY_BINS.label(col("tx_count")),
        "pool_maturity": labels.STABLECOIN_MATURITY_BINS.label(col("days_since_start")),
        "volatility_level": labels.STABLECOIN_VOLATILITY_BINS.label_root(
            col("_spread"), row_count * (row_count - 1)
        ),
    }
    metadata_columns = {
        "fee_percentage": fee_fraction(col("fee")),
        "pool_type": lit("stablecoin"),
        "stablecoin_pair_type": labels.pair_type_by_name(
            col("pool_name"), labels.BASIC_VOCABULARY
        ),
    }
    features_df = _with_common_dataset_features(gap_free_days, "swap_date").withColumn(
        "_spread", _week_scaled_squared_deviations()
    )
    enriched_df = with_pool_info(
        features_df.withColumns(derived_columns), pool_info
    ).withColumns(metadata_columns)
    return enriched_df.select(_get_dataset_columns("swap_date"))


def relabel_for_modelling(dataset: DataFrame) -> DataFrame:
    """Return stablecoin rows relabelled with the extended vocabulary and no maturity on day 0."""
    label_columns = {
        "stablecoin_pair_type": labels.pair_type_by_name(
            col("pool_name"), labels.EXTENDED_VOCABULARY
        ),
        "pool_maturity": labels.MODELLING_MATURITY_BINS.label(col("days_since_start")),
    }
    return dataset.filter(col("pool_type") == "stablecoin").withColumns(label_columns)


def rank_daily_growth(metrics: DataFrame) -> DataFrame:
    """Rank pools within each day by the growth of `tx_count + 1` since their previous row."""
    smoothed_count = col("tx_count") + 1
    growth_df = (
        metrics.withColumn("_before", F.lag(smoothed_count).over(pool_history_window()))
        .dropna(subset="_before")
        .select(
            *METRIC_KEY,
            (smoothed_count / col("_before")).alias("_ratio"),
            fraction_sort_key(smoothed_count, col("_before")).alias("_exact"),
        )
    )
    return with_mean_rank(growth_df, "growth_rank", "_exact", ["metric_date"]).select(
        *METRIC_KEY,
        log("_ratio").alias("growth_rate"),
        (100 * (col("_ratio") - 1)).alias("growth_percent"),
        "growth_rank",
        floor("growth_rank").alias("whole_rank"),
    )
