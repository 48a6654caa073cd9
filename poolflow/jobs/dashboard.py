"""Dashboard queries served from the latest exported dataset."""

from pyspark.sql import DataFrame, SparkSession

from poolflow.errors import NotFoundError
from poolflow.ml import growth
from poolflow.ml.examples import DEFAULT_HORIZON, DEFAULT_MAX_LAG
from poolflow.ml.registry import ModelRegistry
from poolflow.operators import reports
from poolflow.sources.datasets import (
    read_pool_history,
    read_latest_history,
    read_recent_days,
)
from poolflow.sources.scratch import materialize

TOP_POOLS = 10
POOL_DETAIL_COLUMNS = (
    "pool_name",
    "token0_symbol",
    "token1_symbol",
    "fee_percentage",
    "pool_type",
)


def list_pools(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the pools present on the dataset's latest date."""
    dataset = read_recent_days(spark, export_dir)
    pool_days = materialize(
        dataset.select("pool_address", "metric_date", "tx_count", *POOL_DETAIL_COLUMNS)
    )
    return reports.build_pool_directory(pool_days)


def pool_history(spark: SparkSession, export_dir: str, address: str) -> DataFrame:
    """Return a pool's daily history, oldest first. Raise `NotFoundError` for an unknown pool."""
    history = materialize(
        reports.get_pool_history(read_pool_history(spark, export_dir, address), address)
    )
    if history.isEmpty():
        raise NotFoundError(f"pool {address} was not found")
    return history.orderBy("metric_date")


def top_growth_pools(
    spark: SparkSession,
    export_dir: str,
    model_dir: str,
    horizon: int = DEFAULT_HORIZON,
    max_lag: int = DEFAULT_MAX_LAG,
    count: int = TOP_POOLS,
) -> DataFrame:
    """Return the pools with the highest predicted growth."""
    model = ModelRegistry(spark, model_dir).load(horizon, max_lag)
    ranked_pools = growth.rank_latest_day(read_latest_history(spark, export_dir), model)
    return growth.top_pools(ranked_pools, count)
