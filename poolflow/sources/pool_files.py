"""Readers and writers for pool address lists, both metadata formats, and state snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    monotonically_increasing_id,
    struct,
)

from poolflow.errors import InvalidInputError
from poolflow.sources.csv_layout import CsvLayout, Field, read_header
from poolflow.sources.storage import Storage

POOL_METADATA_LAYOUT = CsvLayout(
    Field("pool_address", heading="poolAddress"),
    Field("token0"),
    Field("token1"),
    Field("token0_symbol", heading="token0Symbol"),
    Field("token1_symbol", heading="token1Symbol"),
    Field("fee", "int"),
    Field("pool_type", heading="poolType"),
)
POOL_INFO_LAYOUT = CsvLayout(
    Field("pool_address", heading="poolAddress"),
    Field("token0"),
    Field("token1"),
    Field("token0_symbol", heading="symbol0"),
    Field("token1_symbol", heading="symbol1"),
    Field("fee", "int"),
    Field("pool_name", heading="poolName"),
)
POOL_STATES_LAYOUT = CsvLayout(
    Field("pool_address", heading="Pool Address"),
    Field("protocol", heading="Protocol"),
    Field("token0_symbol", heading="Token0 Symbol"),
    Field("token1_symbol", heading="Token1 Symbol"),
    Field("paired_symbol", heading="Paired Token"),
    Field("eth_reserve", "double", "ETH Reserve"),
    Field("paired_reserve", "double", "Paired Token Reserve"),
    Field("fee_tier", "int", "Fee Tier"),
    Field("fee_percentage", "double", "Fee %"),
    Field("current_price", heading="Current Price"),
    Field("tvl_eth", heading="TVL (ETH)"),
    Field("snapshot_time", "timestamp", "Timestamp"),
)


def read_pool_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file of pool addresses into the `pool_list` schema."""
    lines_df = spark.read.text(path, lineSep="\n")
    return lines_df.select(monotonically_increasing_id(), "value").toDF(
        "line_id", "line_text"
    )


def write_pool_list(pools_df: DataFrame, folder: str, name: str) -> str:
    """Write one `pool_address` per line and return the output path."""
    path = f"{folder}/{name}"
    pools_df.select("pool_address").write.mode("overwrite").text(path)
    return path


def read_pool_metadata(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read metadata files of either format into a unified schema, skipping missing files.

    `source` identifies the format: 'metadata' files provide `pool_type`, 'info' files `pool_name`.
    """
    storage = Storage(spark)
    paths_by_header = {POOL_METADATA_LAYOUT.header: [], POOL_INFO_LAYOUT.header: []}
    for path in paths:
        header = read_header(storage, path)
        if header in paths_by_header:
            paths_by_header[header].append(path)
        elif header:
            raise InvalidInputError(
                f"{path} has neither header of a pool metadata file"
            )

    def read_source(source: str, layout: CsvLayout) -> DataFrame:
        df = layout.read(spark, paths_by_header[layout.header], multiLine="true")
        return df.select(lit(source).alias("source"), "*")

    return read_source("metadata", POOL_METADATA_LAYOUT).unionByName(
        read_source("info", POOL_INFO_LAYOUT), allowMissingColumns=True
    )


def read_pool_info(spark: SparkSession, path: str | None) -> DataFrame:
    """Read an optional metadata file into the `pool_info` schema, with one row per pool."""
    metadata_df = read_pool_metadata(spark, [path] if path else []).select(
        POOL_INFO_LAYOUT.columns
    )
    renamed_df = metadata_df.withColumnsRenamed(
        {"token0_symbol": "symbol0", "token1_symbol": "symbol1"}
    )
    # Deduplicate so a pool listed twice does not double its pool-day rows; `max` is deterministic.
    max_record = F.max(struct(*renamed_df.columns[1:])).alias("line")
    return (
        renamed_df.groupBy("pool_address")
        .agg(max_record)
        .select("pool_address", "line.*")
    )


def write_pool_states(states_df: DataFrame, folder: str, name: str) -> str:
    """Write a human-readable snapshot, with N/A for null prices and TVL to 4 decimal places."""
    formatted_df = states_df.withColumns(
        {
            "current_price": coalesce(col("current_price").cast("string"), lit("N/A")),
            "tvl_eth": format_string("%.4f", "tvl_eth"),
        }
    )
    return POOL_STATES_LAYOUT.write(formatted_df, folder, name)
