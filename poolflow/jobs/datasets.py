"""Jobs that publish the 25-column feature datasets and their train/test splits."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial, reduce
from itertools import chain
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    struct,
)

from poolflow.days import parse_month, utc_now
from poolflow.jobs.result import JobResult, finish_job, stopped
from poolflow.operators import features, splits
from poolflow.operators.metrics import COUNT_COLUMNS, METRIC_KEY, build_gap_free_days
from poolflow.session import run_concurrently
from poolflow.sources.datasets import (
    FULL_EXPORT,
    LATEST_SUFFIX,
    TEST_EXPORT,
    TRAINING_EXPORT,
    validate_dataset,
    get_export_name,
    write_dataset,
    write_histories,
)
from poolflow.sources.pool_files import read_pool_info
from poolflow.sources.scratch import materialize_with_metrics
from poolflow.sources.storage import Storage
from poolflow.sources.swap_files import FILE_PREFIX, read_daily_files

STABLECOIN_FEATURES_FILE = "pool_full_dataset.csv"


def _is_in_split(side: str) -> Column:
    return col("split") == side


def _write_datasets(
    datasets: Mapping[str, DataFrame], date_column: str, output_dir: str
) -> list[str]:
    spark = next(iter(datasets.values())).sparkSession
    write_tasks = [
        partial(write_dataset, df, date_column, output_dir, name)
        for name, df in datasets.items()
    ]
    return run_concurrently(spark, write_tasks)


def _build_random_split(metrics: DataFrame, pools: DataFrame, seed: int) -> DataFrame:
    known_pool_metrics = metrics.join(pools, "pool_address", "left_semi").select(
        *METRIC_KEY, *COUNT_COLUMNS
    )
    return splits.split_randomly(known_pool_metrics, METRIC_KEY, seed)


def _split_size_aggregates() -> dict[str, Column]:
    return {
        "rows": count("*"),
        "training_rows": count_if(_is_in_split("train")),
        "test_rows": count_if(_is_in_split("test")),
    }


def split_export(
    metrics: DataFrame, pools: DataFrame, seed: int = splits.DEFAULT_SEED
) -> JobResult:
    """Preview the random train/test split that `export_features` produces for the same seed."""
    split_df = _build_random_split(metrics, pools, seed).drop("unique_users")
    result_df, report = materialize_with_metrics(split_df, **_split_size_aggregates())
    pool_count = result_df.select("pool_address").distinct().count()
    return finish_job("random split", result_df, pools=pool_count, **report)


def _write_dated_and_latest(
    rows: DataFrame, output_dir: str, dataset: str, day: date
) -> list[str]:
    """Overwrite the dated and latest copies sequentially, starting with any incomplete copy."""
    storage = Storage(rows.sparkSession)
    names = [get_export_name(dataset, suffix) for suffix in (day, LATEST_SUFFIX)]
    names.sort(key=lambda name: storage.is_complete(f"{output_dir}/{name}"))
    return [write_dataset(rows, "metric_date", output_dir, name) for name in names]


def export_features(
    metrics: DataFrame,
    pools: DataFrame,
    output_dir: str,
    run_date: date | None = None,
    seed: int = splits.DEFAULT_SEED,
) -> JobResult:
    """Publish the full, training and test datasets, each as a dated copy and a latest copy.

    After one successful export, every dataset retains a complete copy even if a later export fails
    partway. An additional copy, clustered by pool, serves dashboard lookups.
    """
    dataset, report = materialize_with_metrics(
        features.build_export_dataset(
            _build_random_split(metrics, pools, seed), pools, "split"
        ),
        pools=count_if(col("day_number") == 1),
        last_date=F.max("metric_date").cast("string"),
        **_split_size_aggregates(),
    )
    # Cache instead of materializing, because reading files back does not preserve sort order.
    sorted_df = dataset.orderBy(
        desc("metric_date"), desc("tx_count"), "pool_address"
    ).persist()
    outputs = {
        FULL_EXPORT: sorted_df,
        TRAINING_EXPORT: dataset.filter(_is_in_split("train")),
        TEST_EXPORT: dataset.filter(_is_in_split("test")),
    }
    export_date = run_date or utc_now().date()
    write_tasks = [
        partial(_write_dated_and_latest, df, output_dir, name, export_date)
        for name, df in outputs.items()
    ]
    try:
        histories_task = partial(
            write_histories, dataset, report["last_date"], output_dir
        )
        *export_paths, histories_path = run_concurrently(
            dataset.sparkSession, [*write_tasks, histories_task]
        )
    finally:
        sorted_df.unpersist()
    paths = sorted(chain(*export_paths))
    return finish_job(
        "feature export", dataset, paths=paths, histories_path=histories_path, **report
    )


def _date_range_aggregates() -> dict[str, Column]:
    return {
        "rows": count("*"),
        "first_date": F.min("swap_date").cast("string"),
        "last_date": F.max("swap_date").cast("string"),
    }


def build_stablecoin_features(
    swaps: DataFrame,
    pool_info: DataFrame,
    output_dir: str,
    name: str = STABLECOIN_FEATURES_FILE,
) -> JobResult:
    """Build and write a gap-filled daily feature dataset from `swap_files` rows."""
    dataset, report = materialize_with_metrics(
        features.stablecoin_features(build_gap_free_days(swaps), pool_info),
        pools=count_if(col("day_number") == 1),
        **_date_range_aggregates(),
    )
    if not report["rows"]:
        return stopped(
            "stablecoin features", "there are no swaps to build on", dataset, **report
        )
    path = write_dataset(dataset, "swap_date", output_dir, name)
    return finish_job("stablecoin features", dataset, path=path, **report)


def build_stablecoin_features_from_files(
    spark: SparkSession,
    swap_dir: str,
    output_dir: str,
    pool_info_path: str | None = None,
) -> JobResult:
    """Run `build_stablecoin_features` on a directory of daily files and optional pool info file."""
    files = read_daily_files(spark, swap_dir)
    pool_info = read_pool_info(spark, pool_info_path)
    result = build_stablecoin_features(files.rows, pool_info, output_dir)
    result.report.update(files=len(files.loaded), skipped_files=files.skipped)
    return result


def _publish_split(
    job_name: str, dataset: DataFrame, output_dir: str, prefix: str
) -> JobResult:
    """Write the full dataset, plus its training and test sets sorted by date and pool."""
    sort_columns = ("swap_date", "pool_address")
    outputs = {
        f"{prefix}_full.csv": dataset,
        f"{prefix}_training.csv": dataset.filter(_is_in_split("train")).orderBy(
            *sort_columns
        ),
        f"{prefix}_test.csv": dataset.filter(_is_in_split("test")).orderBy(
            *sort_columns
        ),
    }
    aggregates = {**_date_range_aggregates(), "pools": count_distinct("pool_address")}
    split_stats = dataset.groupBy("split").agg(
        struct(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    report = {split_name: stats.asDict() for split_name, stats in split_stats.collect()}
    return finish_job(
        job_name,
        dataset,
        paths=_write_datasets(outputs, "swap_date", output_dir),
        **report,
    )


def build_modelling_datasets(dataset: DataFrame, output_dir: str) -> JobResult:
    """Relabel the stablecoin rows, split them by date, and write full, training and test sets."""
    relabelled_df, stats = materialize_with_metrics(
        features.relabel_for_modelling(dataset), rows=count("*")
    )
    split_df = splits.split_by_dates(relabelled_df, "swap_date")
    if not stats["rows"]:
        return stopped(
            "modelling datasets", "the dataset has no stablecoin rows", split_df
        )
    return _publish_split("modelling datasets", split_df, output_dir, "pool_stablecoin")


def build_period_datasets(
    swaps: DataFrame, pool_info: DataFrame, output_dir: str, months: Sequence[str]
) -> JobResult:
    """Write feature, training and test datasets from the swap files for `months` (YYYY-MM)."""
    first_month = min(months, key=parse_month)
    last_month = max(months, key=parse_month)
    period = f"pool_{first_month}_to_{last_month}"
    in_period = reduce(
        or_, (col("file_name").startswith(f"{FILE_PREFIX}{m}-") for m in months)
    )
    features_result = build_stablecoin_features(
        swaps.filter(in_period), pool_info, output_dir, f"{period}_dataset.csv"
    )
    split_df = splits.split_within_periods(
        features_result.rows, "swap_date", lit(period)
    )
    if features_result.stopped:
        return stopped("period datasets", features_result.stopped, split_df)
    validate_dataset(swaps.sparkSession, features_result.report["path"])
    return _publish_split(
        "period datasets", split_df, output_dir, f"{period}_stablecoin"
    )


def build_period_datasets_from_files(
    spark: SparkSession,
    swap_dir: str,
    output_dir: str,
    months: Sequence[str],
    pool_info_path: str | None = None,
) -> JobResult:
    """Run `build_period_datasets` on the daily files available in `swap_dir` for `months`."""
    files = read_daily_files(spark, swap_dir, *(f"{month}-*" for month in months))
    pool_info = read_pool_info(spark, pool_info_path)
    result = build_period_datasets(files.rows, pool_info, output_dir, months)
    result.report.update(files=len(files.loaded), skipped_files=files.skipped)
    return result
