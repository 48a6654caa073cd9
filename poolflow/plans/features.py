"""Queries on the stored daily metrics for the analyst views, the export and the dashboard."""

from pyspark.sql import DataFrame, SparkSession

from poolflow.functions.labels import LABEL_COLUMNS
from poolflow.jobs import datasets, views
from poolflow.operators import features, pools, reports, sketches
from poolflow.operators.metrics import METRIC_KEY
from poolflow.sources.scratch import new_run_folder
from poolflow.sources.tables import Tables


def _load_metrics_and_pools(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = Tables(spark, data_dir)
    return tables.daily_metrics, tables.pools


def pool_feature_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return `v_pool_features`: rolling activity statistics per pool and day."""
    return views.register_feature_view(*_load_metrics_and_pools(spark, data_dir))


def training_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return `v_training_data`: recent features with the swap count a week ahead."""
    output_dir = new_run_folder(spark, "training_view")
    return views.export_training_view(
        *_load_metrics_and_pools(spark, data_dir), output_dir
    ).rows


def pool_feature_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up current features for each pool list entry; use `get_pool_features` for one pool."""
    tables = Tables(spark, data_dir)
    current_features = views.register_lookup(tables.daily_metrics, tables.pools)
    return pools.lookup_requested_pools(tables.pool_list, current_features)


def latest_pool_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pool's latest row with its statistics, as input for batch predictions."""
    return features.get_latest_stats(*_load_metrics_and_pools(spark, data_dir))


def pool_rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pool's latest seven rows, with statistics computed over its full history."""
    return features.get_recent_stats(Tables(spark, data_dir).daily_metrics)


def top_pools_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 pools by swap count over the last week."""
    return reports.top_pools(Tables(spark, data_dir).daily_metrics, days=7, count=100)


def daily_growth_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's pools by realised growth, using the same ranking as for predictions."""
    return features.rank_daily_growth(Tables(spark, data_dir).daily_metrics)


def feature_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily export and return its features and targets."""
    output_dir = new_run_folder(spark, "export")
    result = datasets.export_features(
        *_load_metrics_and_pools(spark, data_dir), output_dir
    )
    return result.rows.drop(*LABEL_COLUMNS, "split")


def export_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four categorical labels of the daily export."""
    dataset = features.build_export_dataset(*_load_metrics_and_pools(spark, data_dir))
    return dataset.select(*METRIC_KEY, *LABEL_COLUMNS)


def export_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the daily export into exactly 80% training and 20% test rows."""
    return datasets.split_export(*_load_metrics_and_pools(spark, data_dir)).rows


def pool_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest day's pools for the dashboard's pool list."""
    return reports.build_pool_directory(
        features.build_export_dataset(*_load_metrics_and_pools(spark, data_dir))
    )


def pool_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price pool's daily history for the dashboard's chart."""
    tables = Tables(spark, data_dir)
    dataset = features.build_export_dataset(tables.daily_metrics, tables.pools)
    return reports.get_pool_history(dataset, tables.config.price_pool)


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of daily swap counts per pool type and month."""
    return sketches.estimate_activity_quantiles(
        *_load_metrics_and_pools(spark, data_dir)
    )
