"""Queries that run the backfill jobs over their default date ranges."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from poolflow.jobs import backfill, stablecoin_backfill
from poolflow.jobs.bootstrap import bootstrap_history
from poolflow.operators.metrics import COUNT_COLUMNS, METRIC_KEY
from poolflow.sources.scratch import new_run_folder
from poolflow.sources.tables import Tables


def _prepare_run(spark: SparkSession, data_dir: str) -> tuple[Tables, str]:
    return Tables(spark, data_dir), new_run_folder(spark, "backfill")


def swap_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill 30 days of decoded swaps, using the timestamp of each batch's middle block."""
    return backfill.backfill_swaps(*_prepare_run(spark, data_dir)).rows


def swap_backfill_sampled_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill 30 days of decoded swaps, timestamped from the nearest of three sampled blocks."""
    return backfill.backfill_swaps_with_sampled_times(
        *_prepare_run(spark, data_dir)
    ).rows


def history_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap the dataset from 30 days of logs and return its main features."""
    dataset = bootstrap_history(*_prepare_run(spark, data_dir)).rows
    feature_columns = "tx_count_7d_avg", "tx_count_cumulative", "target_tx_7d_ahead"
    return dataset.select(
        *METRIC_KEY, *COUNT_COLUMNS, "fee", "pool_type", *feature_columns
    )


def stablecoin_backfill_sampled_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill stablecoin swaps for the 1st and 15th of each month from January to March 2025."""
    tables, output_dir = _prepare_run(spark, data_dir)
    return stablecoin_backfill.backfill_sampled_days(
        tables, output_dir, 2025, 1, 3
    ).rows


def stablecoin_backfill_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill stablecoin swaps for days from 5 January to 1 March 2025 that have no file yet."""
    tables, output_dir = _prepare_run(spark, data_dir)
    start_date = date(2025, 1, 5)
    end_date = date(2025, 3, 1)
    return stablecoin_backfill.resume_backfill(
        tables, output_dir, start_date, end_date
    ).rows


def stablecoin_backfill_discovered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill swaps of watched and discovered stablecoin pools from 2 March to 1 June 2025."""
    tables, output_dir = _prepare_run(spark, data_dir)
    start_date = date(2025, 3, 2)
    end_date = date(2025, 6, 1)
    return stablecoin_backfill.backfill_discovered_pools(
        tables, output_dir, start_date, end_date
    ).rows


def stablecoin_backfill_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the watched pools' swaps for March 2025."""
    return stablecoin_backfill.backfill_month(
        *_prepare_run(spark, data_dir), "2025-03"
    ).rows


def watched_pool_quick_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the watched pools' swaps for the 15th of March, April and May 2025, with pool names."""
    dates = [date(2025, month, 15) for month in (3, 4, 5)]
    return stablecoin_backfill.fetch_watched_pools(
        *_prepare_run(spark, data_dir), dates
    ).rows


def swap_file_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which days have a swap file and which are missing from 1 January to 1 March 2025."""
    swap_files = Tables(spark, data_dir).swap_files
    return stablecoin_backfill.report_coverage(
        swap_files, date(2025, 1, 1), date(2025, 3, 1)
    ).rows
