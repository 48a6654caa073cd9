"""Spark session configuration for the jobs, and a helper for running actions concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings improve performance and output readability; they do not affect results.
SPARK_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Chained jobs and streaming micro-batches exceed the default cache of 100 codegen stages.
    "spark.sql.codegen.cache.maxEntries": "3000",
    # Listing a few hundred daily partitions on the driver is faster than launching a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "400",
    # Addresses are ASCII, and loading the ICU case mappings takes seconds per JVM.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Capturing the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The default, INT96, has no statistics, which prevents file skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

MAX_CONCURRENT_ACTIONS = 8

T = TypeVar("T")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Leave `master` unset under spark-submit."""
    builder = SparkSession.builder.appName("poolflow").config(
        map={**SPARK_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def set_default_conf(spark: SparkSession, setting: str, value: str) -> None:
    """Set a Spark config value for the rest of the session, unless it is already set."""
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, value)


@contextmanager
def with_default(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Apply `set_default_conf` for the duration of a `with` block."""
    was_unset = spark.conf.get(setting, None) is None
    set_default_conf(spark, setting, value)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(setting)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as executor:
        futures = [
            executor.submit(inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
