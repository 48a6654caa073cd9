"""Queries on the daily stablecoin swap files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from poolflow.functions.dates import month_of
from poolflow.functions.labels import LABEL_COLUMNS
from poolflow.jobs import datasets
from poolflow.operators import features, reports, splits
from poolflow.operators.metrics import FILE_DAY_KEY, build_gap_free_days
from poolflow.sources.scratch import materialize, new_run_folder
from poolflow.sources.tables import Tables

PERIOD_MONTHS = ("2025-03", "2025-04", "2025-05", "2025-06")


def _build_feature_dataset(tables: Tables) -> DataFrame:
    return features.stablecoin_features(
        build_gap_free_days(tables.swap_files), tables.pool_info
    )


def _materialize_daily_counts(tables: Tables) -> DataFrame:
    """Materialize the gap-filled daily counts, since splitting reads them more than once."""
    return materialize(build_gap_free_days(tables.swap_files).drop("unique_users"))


def stablecoin_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gap-filled features and targets for every stablecoin pool."""
    tables = Tables(spark, data_dir)
    output_dir = new_run_folder(spark, "stablecoins")
    result = datasets.build_stablecoin_features(
        tables.swap_files, tables.pool_info, output_dir
    )
    return result.rows.drop(*LABEL_COLUMNS)


def stablecoin_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four categorical labels for every stablecoin pool-day."""
    return _build_feature_dataset(Tables(spark, data_dir)).select(
        *FILE_DAY_KEY, *LABEL_COLUMNS
    )


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of each label's values across stablecoin pool-days."""
    return reports.compute_label_distribution(
        _build_feature_dataset(Tables(spark, data_dir))
    )


def stablecoin_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relabel the pool-days for modelling and split them by date into training and test sets."""
    dataset = _build_feature_dataset(Tables(spark, data_dir))
    result = datasets.build_modelling_datasets(
        dataset, new_run_folder(spark, "stablecoins")
    )
    return result.rows.select(
        *FILE_DAY_KEY, "tx_count", "stablecoin_pair_type", "pool_maturity", "split"
    )


def stablecoin_period_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the features and train/test split using only the files for March to June 2025."""
    tables = Tables(spark, data_dir)
    output_dir = new_run_folder(spark, "stablecoins")
    result = datasets.build_period_datasets(
        tables.swap_files, tables.pool_info, output_dir, PERIOD_MONTHS
    )
    return result.rows.select(
        *FILE_DAY_KEY,
        "pool_name",
        "tx_count",
        "tx_count_7d_avg",
        "tx_count_cumulative",
        "split"
    )


def monthly_dataset_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the pool-days chronologically within each month."""
    daily_counts = _materialize_daily_counts(Tables(spark, data_dir))
    return splits.split_within_periods(
        daily_counts, "swap_date", month_of(col("swap_date"))
    )


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, dates, and mean and median swap count of the full, train and test sets."""
    split_df = splits.split_by_dates(
        _materialize_daily_counts(Tables(spark, data_dir)), "swap_date"
    )
    return reports.summarize_dataset(split_df, "swap_date")


def training_pool_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five pool names by swap count in the training set."""
    tables = Tables(spark, data_dir)
    split_df = splits.split_by_dates(_materialize_daily_counts(tables), "swap_date")
    return reports.top_names_by_swap_count(
        split_df.filter(col("split") == "train"), tables.pool_info, 5
    )


def frequent_pool_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten pool names by number of pool-days."""
    tables = Tables(spark, data_dir)
    return reports.top_names_by_pool_days(
        build_gap_free_days(tables.swap_files), tables.pool_info, 10
    )


def distinct_token_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct unordered token pairs traded in the collected pools."""
    tables = Tables(spark, data_dir)
    return reports.get_distinct_token_pairs(tables.swap_files, tables.pool_info)


def collected_swap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the collected swaps by date and for the five most active pool names."""
    tables = Tables(spark, data_dir)
    return reports.summarize_swap_counts(tables.swap_files, tables.pool_info, names=5)
