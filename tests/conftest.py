"""Shared fixtures for the Spark session and input tables."""

import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from poolflow.session import build_session
from poolflow.sources.storage import Storage
from poolflow.sources.stored_table import StoredTable
from poolflow.sources.tables import Tables
from tests.learnable_tables import generate_learnable_rows
from tests.made_up import write_tables
from tests.odd_tables import generate_edge_case_rows

TEST_SETTINGS = {
    "spark.driver.memory": "4g",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    # Far from UTC, to verify that no result depends on the session time zone.
    "spark.sql.session.timeZone": "Pacific/Auckland",
    # Thousands of tiny queries produce a lot of generated code and short-lived objects.
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    dir_keys = "spark.checkpoint.dir", "spark.sql.warehouse.dir"
    dir_settings = {key: str(tmp_path_factory.mktemp("shared")) for key in dir_keys}
    session = build_session("local[*]", TEST_SETTINGS | dir_settings)
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic sample tables, large enough for model training."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_rows())


@pytest.fixture(scope="session")
def learnable_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("learnable"), **generate_learnable_rows()
    )


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables_of(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Tables]:
    """Return a factory that builds input tables from rows; unspecified tables are empty."""
    return lambda **rows: Tables(
        spark, write_tables(tmp_path_factory.mktemp("tables"), **rows)
    )


@pytest.fixture
def out(tmp_path: Path) -> str:
    """Return the path of an output directory that doesn't exist yet."""
    return str(tmp_path / "out")


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(set_conf: Callable[[dict], None]) -> None:
    """Disable AQE coalescing so small shuffles keep multiple partitions, as large ones would."""
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def stop_once_at(monkeypatch: pytest.MonkeyPatch) -> Callable[[str], None]:
    """Simulate a crash: fail the next commit whose path has a substring, after its data write."""
    original_create_text = Storage.create_text
    pending_failures = []

    def create_text_or_fail(storage: Storage, path: str, text: str) -> None:
        if pending_failures and pending_failures[0] in path:
            raise InterruptedError(f"stopped at {pending_failures.pop(0)}")
        original_create_text(storage, path, text)

    monkeypatch.setattr(Storage, "create_text", create_text_or_fail)
    return pending_failures.append


@pytest.fixture
def partitions_read(monkeypatch: pytest.MonkeyPatch) -> dict[str, set[str]]:
    """Record the partitions passed to any query plan, keyed by stored table name."""
    original_read = StoredTable._read
    partitions_by_table = defaultdict(set)

    def read_spy(table: StoredTable, paths, *args):
        paths = list(paths)
        matches = (re.match(r"data/\w+/part=([^/]*)", path) for path in paths)
        partitions_by_table[Path(table.root).name].update(
            match[1] for match in matches if match
        )
        return original_read(table, paths, *args)

    monkeypatch.setattr(StoredTable, "_read", read_spy)
    return partitions_by_table
