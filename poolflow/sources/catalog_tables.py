"""Bucketed Parquet tables in the session catalog, replaced atomically as a group.

A load writes all tables to a new directory, then commits a single version file with their
locations, schemas and bucket specs. Any session can re-register the tables from that file without
a metastore. The tables are external, so registering or dropping one never modifies its files.
"""

import re
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from poolflow.errors import InvalidInputError, NotFoundError
from poolflow.session import run_concurrently
from poolflow.sources.storage import Storage
from poolflow.sources.table_versions import PARTITION_COLUMN, TableVersion, VersionLog

MANAGED_TABLE_MARKER = "Loaded by poolflow"
MIN_BUCKETS = 8
MAX_ROWS_PER_BUCKET = 2_000_000


class BucketedData(NamedTuple):
    """Rows to hash into `buckets` buckets by the first `order` column and sort by all of them."""

    rows: DataFrame
    order: Sequence[str]
    buckets: int


def compute_num_buckets(row_count: int) -> int:
    """Return a power-of-two bucket count such that each bucket fits in one task and one file."""
    return max(1 << (row_count // MAX_ROWS_PER_BUCKET).bit_length(), MIN_BUCKETS)


def _quote_sql_string(text: str) -> str:
    return "'" + re.sub(r"['\\]", r"\\\g<0>", text) + "'"


class CatalogTables:
    """A set of tables stored under `root` and registered by name in `database`."""

    def __init__(self, spark: SparkSession, root: str, database: str):
        if not re.fullmatch(r"[A-Za-z_]\w*", database, re.ASCII):
            raise InvalidInputError(f"{database!r} is not a plain name for a database")
        self.database = database
        self._spark = spark
        self._storage = Storage(spark)
        self._root = self._storage.qualified(root)
        self._versions = VersionLog(self._storage, self._root)

    def __getitem__(self, name: str) -> DataFrame:
        return self._spark.table(f"{self.database}.{name}")

    def replace(self, tables: Mapping[str, BucketedData]) -> list[str]:
        """Write the tables as a new version that replaces the previous one, then `attach` them."""
        self._claim(tables)
        current_version = self._versions.at().number
        target_dir = self._storage.new_folder(f"{self._root}/data")
        table_dirs = {
            name: [f"data/{target_dir.name}/{PARTITION_COLUMN}={name}"]
            for name in tables
        }

        def write_table(name: str) -> str:
            df, sort_columns, num_buckets = tables[name]
            # Spark only writes bucketed files to a named table, so use a temporary staging table.
            staging_table = f"{self.database}.{name}_{target_dir.name}"
            path = table_dirs[name][0]
            writer = df.repartition(num_buckets, sort_columns[0]).write.bucketBy(
                num_buckets, sort_columns[0]
            )
            writer.sortBy(*sort_columns).saveAsTable(
                staging_table, "parquet", path=f"{self._root}/{path}"
            )
            self._spark.sql(f"DROP TABLE {staging_table}")
            return (
                f"({df.schema.toNullable().toDDL()}) USING parquet "
                f"CLUSTERED BY ({sort_columns[0]}) SORTED BY ({', '.join(sort_columns)}) INTO {num_buckets} BUCKETS"
            )

        definitions = run_concurrently(
            self._spark, [partial(write_table, name) for name in tables]
        )
        ddl_by_table = dict(zip(tables, definitions, strict=True))
        self._versions.commit(
            TableVersion(current_version + 1, table_dirs, ddl_by_table)
        )
        return self.attach()

    def attach(self) -> list[str]:
        """Register the last committed version's tables in the session and return their names."""
        version = self._versions.at()
        if not version.number:
            raise NotFoundError(
                f"there are no SQL tables in {self._root}; load them first"
            )
        self._claim(version.folders)
        for name, (table_dir,) in version.folders.items():
            self._spark.sql(f"DROP TABLE IF EXISTS {self.database}.{name}")
            self._spark.sql(
                f"CREATE TABLE {self.database}.{name} {version.notes[name]} "
                f"LOCATION {_quote_sql_string(f'{self._root}/{table_dir}')} COMMENT {_quote_sql_string(MANAGED_TABLE_MARKER)}"
            )
        return [f"{self.database}.{name}" for name in version.folders]

    def _claim(self, table_names: Mapping[str, object]) -> None:
        """Create the database if needed, and raise if a name is taken by a non-poolflow table."""
        catalog = self._spark.catalog
        location = _quote_sql_string(f"{self._root}/database")
        self._spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {location}"
        )
        for name in filter(
            catalog.tableExists,
            (f"{self.database}.{table_name}" for table_name in table_names),
        ):
            table = catalog.getTable(name)
            if (table.tableType, table.description) != (
                "EXTERNAL",
                MANAGED_TABLE_MARKER,
            ):
                raise InvalidInputError(
                    f"the table {name} exists and is not poolflow's"
                )
