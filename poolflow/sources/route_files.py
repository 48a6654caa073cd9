"""File formats for route logs (aggregator swaps with variable field counts) and token graphs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, monotonically_increasing_id, when

from poolflow.sources.csv_layout import CsvLayout, Field

SHORT_ROUTE_LOG_LAYOUT = CsvLayout(
    Field("tx_hash", heading="Transaction Hash"),
    Field("contract", heading="Contract Address"),
    Field("input_token", heading="Input Token"),
    Field("output_token", heading="Output Token"),
    Field("block_number", "bigint", "Block Number"),
)
ROUTE_LOG_LAYOUT = CsvLayout(
    *SHORT_ROUTE_LOG_LAYOUT.fields,
    Field("protocol", heading="Protocol"),
    Field("pool_id", heading="Pool ID"),
    Field("sender", heading="Sender"),
    Field("fee", heading="Fee"),
)
TOKEN_GRAPH_LAYOUT = CsvLayout(
    Field("node1"), Field("node2"), Field("contract"), Field("label")
)

# `monotonically_increasing_id` stores the row number within each partition in its lower 33 bits.
ROWS_PER_TASK = 2**33


def read_route_lines(
    spark: SparkSession, path: str, folder: str = "rolling"
) -> DataFrame:
    """Read route log text files into the `route_lines` schema.

    `folder` is 'rolling' for the accumulated log and 'fresh' for the latest hourly fetch.
    """
    return spark.read.text(path, lineSep="\n").select(
        monotonically_increasing_id().alias("line_id"),
        lit(folder).alias("folder"),
        col("value").alias("line_text"),
    )


def write_route_log(
    lines: DataFrame, folder: str, name: str, names_protocol: bool
) -> str:
    """Write each `line_text` verbatim, with the full header if `names_protocol`, else the short one.

    Route logs do not use CSV quoting, so they are written as plain text, with the header prepended
    to the first line of each part file.
    """
    header = (ROUTE_LOG_LAYOUT if names_protocol else SHORT_ROUTE_LOG_LAYOUT).header
    is_first_row = monotonically_increasing_id() % ROWS_PER_TASK == 0
    text = concat_ws("\n", when(is_first_row, header), "line_text")
    path = f"{folder}/{name}"
    lines.select(text).write.mode("overwrite").text(path)
    return path
