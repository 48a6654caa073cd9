"""End-to-end nightly pipeline from raw logs to ranked pools."""

from datetime import datetime
from functools import partial

from poolflow.chain import ALL_BLOCKS, BlockRange
from poolflow.days import utc_now
from poolflow.jobs import models
from poolflow.jobs.collection import collect_daily_metrics
from poolflow.jobs.datasets import export_features
from poolflow.jobs.result import JobResult, finish_job
from poolflow.ml.examples import with_fee
from poolflow.ml.registry import ModelRegistry
from poolflow.session import run_concurrently
from poolflow.sources.tables import Tables
from poolflow.sources.warehouse import Warehouse


def run_nightly(
    tables: Tables,
    output_dir: str,
    blocks: BlockRange = ALL_BLOCKS,
    run_time: datetime | None = None,
) -> JobResult:
    """Collect metrics, export features, retrain the model and rank pools.

    Outputs are written to the `warehouse`, `export` and `models` subdirectories of `output_dir`.
    Every stage is idempotent, so the whole pipeline can safely be rerun after a failure.
    """
    spark = tables.spark
    run_time = run_time or utc_now()
    warehouse = Warehouse(spark, f"{output_dir}/warehouse")
    registry = ModelRegistry(spark, f"{output_dir}/models")

    collection = collect_daily_metrics(tables, warehouse, blocks, run_time)
    metrics = warehouse.daily_metrics.read()
    pools = warehouse.pools.read()
    history = with_fee(metrics, pools)
    export, training = run_concurrently(
        spark,
        [
            partial(
                export_features, metrics, pools, f"{output_dir}/export", run_time.date()
            ),
            partial(models.train, history, registry),
        ],
    )
    ranking = models.predict(history, registry)
    return finish_job(
        "nightly chain",
        ranking.rows,
        collection=collection.report,
        export=export.report,
        training=training.report,
        ranking=ranking.report,
    )
