"""Jobs that backfill recent weeks of decoded swaps into a single wide CSV dataset."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, lower

from poolflow.chain import trailing_blocks
from poolflow.days import utc_now
from poolflow.jobs.result import JobResult, finish_job
from poolflow.operators.blocks import get_chain_head, with_batch_time, with_sample_time
from poolflow.operators.logs import (
    LOG_KEY,
    SWAP_FIELDS,
    get_v3_swaps,
    with_decimal_strings,
)
from poolflow.sources.scratch import materialize
from poolflow.sources.swap_files import WIDE_SWAPS_LAYOUT
from poolflow.sources.tables import Tables

BACKFILL_DAYS = 30
TIMESTAMP_BATCH_BLOCKS = 1000


def _publish_swaps(
    swaps: DataFrame, time_column: str, output_dir: str, file_name: str
) -> JobResult:
    path = WIDE_SWAPS_LAYOUT.write(
        swaps.withColumnRenamed(time_column, "timestamp"), output_dir, file_name
    )
    swap_count, pool_count = swaps.agg(
        count("*"), count_distinct(lower("pool_address"))
    ).collect()[0]
    return finish_job(
        "swap back-fill",
        swaps,
        path=path,
        total_swaps=swap_count,
        distinct_pools=pool_count,
        mean_swaps_per_pool=swap_count / pool_count if pool_count else None,
    )


def backfill_swaps(
    tables: Tables,
    output_dir: str,
    days: int = BACKFILL_DAYS,
    run_date: date | None = None,
) -> JobResult:
    """Write the last `days` days of swaps, timestamped with each block batch's midpoint time."""
    blocks = trailing_blocks(get_chain_head(tables.block_headers), days)
    swaps = get_v3_swaps(
        tables.raw_logs.filter(blocks.holds()), tables.config, *SWAP_FIELDS
    )
    timestamped_swaps = with_batch_time(
        swaps, tables.block_headers, blocks, TIMESTAMP_BATCH_BLOCKS
    ).select(*LOG_KEY, "block_number", "batch_time", "pool_address", *SWAP_FIELDS)
    file_name = f"pool_logs_{days}d_{run_date or utc_now().date()}.csv"
    return _publish_swaps(
        materialize(with_decimal_strings(timestamped_swaps)),
        "batch_time",
        output_dir,
        file_name,
    )


def backfill_swaps_with_sampled_times(
    tables: Tables,
    output_dir: str,
    days: int = BACKFILL_DAYS,
    run_date: date | None = None,
) -> JobResult:
    """Write the last `days` days of swaps, timestamped with the nearest of three sampled blocks.

    Pool addresses keep their original casing.
    """
    blocks = trailing_blocks(get_chain_head(tables.block_headers), days)
    swaps = get_v3_swaps(
        tables.raw_logs.filter(blocks.holds()), tables.config, "address", *SWAP_FIELDS
    )
    decoded_swaps = materialize(with_decimal_strings(swaps.drop("pool_address")))
    timestamped_swaps = with_sample_time(decoded_swaps, tables.block_headers).select(
        *LOG_KEY,
        "block_number",
        "sample_block",
        "sample_time",
        col("address").alias("pool_address"),
        *SWAP_FIELDS,
    )
    file_name = f"pool_logs_{days}d_sampled_{run_date or utc_now().date()}.csv"
    return _publish_swaps(timestamped_swaps, "sample_time", output_dir, file_name)
