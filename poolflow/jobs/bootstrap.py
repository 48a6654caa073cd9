"""Bootstrap job that builds a feature dataset from raw logs without any warehouse tables."""

from datetime import date

from pyspark.sql.functions import col, count

from poolflow.functions.dates import utc_day
from poolflow.jobs.backfill import BACKFILL_DAYS, backfill_swaps
from poolflow.jobs.pools import POOL_LIST_FILE, classify_listed_pools
from poolflow.jobs.result import JobResult, finish_job
from poolflow.operators.features import build_export_dataset
from poolflow.operators.metrics import daily_metrics
from poolflow.sources.datasets import write_dataset
from poolflow.sources.pool_files import read_pool_list, write_pool_list
from poolflow.sources.scratch import materialize_with_metrics
from poolflow.sources.tables import Tables

DATASET_FILE = "pool_full_dataset.csv"


def bootstrap_history(
    tables: Tables,
    output_dir: str,
    days: int = BACKFILL_DAYS,
    run_date: date | None = None,
) -> JobResult:
    """Backfill recent swaps, list and classify their pools, and write the feature dataset.

    Each swap is assigned the date of its batch's middle block. Every stage overwrites its own
    output, so the whole job can safely be rerun after a failure.
    """
    backfill = backfill_swaps(tables, output_dir, days, run_date)
    active_pools = backfill.rows.select("pool_address").distinct()
    list_path = write_pool_list(active_pools, output_dir, POOL_LIST_FILE)
    classification = classify_listed_pools(
        tables, read_pool_list(tables.spark, list_path), output_dir
    )

    timestamped_swaps = backfill.rows.dropna(subset="batch_time")
    metrics = daily_metrics(
        timestamped_swaps.withColumn("metric_date", utc_day(col("batch_time")))
    )
    pools = classification.rows.withColumnRenamed("fee", "fee_tier")
    dataset, stats = materialize_with_metrics(
        build_export_dataset(metrics, pools), rows=count("*")
    )
    dataset_path = write_dataset(dataset, "metric_date", output_dir, DATASET_FILE)
    return finish_job(
        "history bootstrap",
        dataset,
        swaps=backfill.report["total_swaps"],
        active_pools=backfill.report["distinct_pools"],
        classified_pools=classification.report["successful"],
        failed_pools=classification.report["failed"],
        paths=[
            backfill.report["path"],
            list_path,
            classification.report["path"],
            dataset_path,
        ],
        **stats,
    )
