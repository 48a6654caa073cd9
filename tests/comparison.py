"""Helpers for comparing Spark results with DuckDB results and expected rows built in Python."""

import csv
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from poolflow.sources.schemas import INPUT_SCHEMAS

DUCKDB_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for table in INPUT_SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection


def _arrow_to_tuples(table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, with timestamps in UTC regardless of the local time zone."""
    return _arrow_to_tuples(df.toArrow())


def _sort_key(row: Sequence) -> list:
    return [str(value) for value in row if not isinstance(value, float)]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_rows_equal(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that a DataFrame has the expected rows, in any order and within float tolerance."""
    actual = sorted(collect_rows(df), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            _values_match(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_frames_equal(actual_df: DataFrame, expected_df: DataFrame) -> None:
    """Assert that two DataFrames have the same rows, comparing only `expected_df`'s columns."""
    assert_rows_equal(actual_df.select(expected_df.columns), collect_rows(expected_df))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same schema and rows as a DuckDB query result."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        spark_types = [DUCKDB_TYPES[str(duckdb_type)] for duckdb_type in expected.types]
        assert df.dtypes == list(zip(expected.columns, spark_types, strict=True))
        assert_rows_equal(df, _arrow_to_tuples(expected.to_arrow_table()))


def read_csv_output(path: str | Path) -> list[dict[str, str]]:
    """Read the rows of a CSV output directory in part-file order, without using Spark."""
    rows = []
    for part_file in sorted(Path(path).glob("part-*")):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def list_outputs(directory: str | Path) -> list[str]:
    """List the non-hidden entries of a directory, or nothing if it doesn't exist."""
    return sorted(path.name for path in Path(directory).glob("[!._]*"))
