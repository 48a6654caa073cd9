"""Input table readers, and helpers for building small DataFrames from job parameters."""

import logging
from collections.abc import Iterable, Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from poolflow.chain import BlockRange, ChainConfig
from poolflow.errors import NotFoundError
from poolflow.sources.schemas import INPUT_SCHEMAS, OPTIONAL_TABLES
from poolflow.sources.storage import Storage

log = logging.getLogger(__name__)


def _input_table_property(name: str) -> cached_property:
    return cached_property(lambda tables: tables.read(name))


class Tables:
    """The input tables in `data_dir`, each stored as a `<name>.parquet` file or folder."""

    raw_logs = _input_table_property("raw_logs")
    block_headers = _input_table_property("block_headers")
    token_contracts = _input_table_property("token_contracts")
    pool_contracts = _input_table_property("pool_contracts")
    pool_list = _input_table_property("pool_list")
    pools = _input_table_property("pools")
    daily_metrics = _input_table_property("daily_metrics")
    stored_swaps = _input_table_property("stored_swaps")
    swap_files = _input_table_property("swap_files")
    pool_info = _input_table_property("pool_info")
    route_lines = _input_table_property("route_lines")

    def __init__(self, spark: SparkSession, data_dir: str, **overrides: DataFrame):
        self.spark = spark
        self.data_dir = data_dir
        self._replaced = overrides

    def replacing(self, **overrides: DataFrame) -> "Tables":
        """Return a copy with the named tables overridden by the given DataFrames."""
        return Tables(self.spark, self.data_dir, **self._replaced | overrides)

    @cached_property
    def config(self) -> ChainConfig:
        """The settings loaded from the `chain_config` table."""
        return ChainConfig.from_table(self.read("chain_config"))

    def read(self, name: str, *extra_columns: str) -> DataFrame:
        """Read a table's current contents. Tables populated only by earlier runs may be missing.

        `extra_columns` holds DDL definitions of columns in the files that most jobs don't need.
        """
        if name in self._replaced:
            return self._replaced[name]
        storage = Storage(self.spark)
        path = f"{self.data_dir}/{name}.parquet"
        schema = ", ".join([*extra_columns, INPUT_SCHEMAS[name]])
        if storage.exists(path):
            return self.spark.read.schema(schema).parquet(path)
        if name in OPTIONAL_TABLES and storage.exists(self.data_dir):
            log.warning("%s is absent and read as empty", path)
            return create_empty_df(self.spark, schema)
        raise NotFoundError(f"the input table {path} does not exist")

    def logs_and_headers(self, block_range: BlockRange) -> tuple[DataFrame, DataFrame]:
        """Return the raw logs and block headers within a block range."""
        return self.raw_logs.where(block_range.holds()), self.block_headers.where(
            block_range.holds()
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream of its existing and newly added files."""
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Use a glob: a plain path must be a folder, but a glob can also match a single file.
        return reader.parquet(f"{self.data_dir}/{{{name}.parquet}}")


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow to avoid Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return create_local_df(spark, [], schema)
