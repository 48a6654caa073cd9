"""Jobs that load the warehouse's table of decoded swaps and enforce its retention period."""

from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    unix_micros,
    when,
)

from poolflow.chain import ALL_BLOCKS, BlockRange
from poolflow.days import utc_now
from poolflow.errors import InvalidInputError
from poolflow.functions.dates import month_of, utc_day
from poolflow.functions.numbers import zero_if_null
from poolflow.jobs.result import JobResult, finish_job
from poolflow.operators import logs
from poolflow.operators.blocks import from_micros, with_block_time
from poolflow.operators.joins import Dimension
from poolflow.sources.indexed_table import IndexedTable
from poolflow.sources.scratch import observe_metrics, staged
from poolflow.sources.tables import Tables, create_local_df
from poolflow.sources.warehouse import SWAP_KEY, Warehouse

RETENTION_DAYS = 90
SWAP_VALUE_COLUMNS = (*logs.SWAP_USER_COLUMNS, "amount0", "amount1")

MAINTENANCE_SCHEMA = """
    run_month string, run_time timestamp, inserted_rows bigint, ignored_rows bigint,
    deleted_rows bigint, live_rows bigint, oldest_time timestamp, rows_on_disk bigint,
    bytes_on_disk bigint"""


def _get_incoming_swaps(
    tables: Tables, warehouse: Warehouse, blocks: BlockRange
) -> DataFrame:
    """Return the timestamped swaps of known pools, deduplicated by transaction and pool."""
    raw_logs, headers = tables.logs_and_headers(blocks)
    swaps = with_block_time(
        logs.decode_v3(raw_logs, tables.config, *SWAP_VALUE_COLUMNS), headers, "inner"
    )
    known_pools = Dimension.measure(
        warehouse.laid_over(tables).pools.select("pool_address")
    )
    return logs.get_first_swap_per_transaction(known_pools.join(swaps, "pool_address"))


class InsertStats(NamedTuple):
    """Load statistics: swaps inserted, the maximum id before the load, and files opened."""

    inserted: int
    last_id: int
    files_opened: int


def _insert_new_swaps(table: IndexedTable, incoming_swaps: DataFrame) -> InsertStats:
    """Append the swaps whose key is not yet in the table. The input must be materialized.

    A key can reappear in a different block, so pruning by block range is unsafe. The key lookup
    opens only files that contain an incoming key, and each load records the last id it assigned.
    """
    last_id = table.notes.get("last_id")
    if last_id is None:
        last_id = table.read().agg(zero_if_null(F.max("swap_id"))).collect()[0][0]
    existing = table.find("key", incoming_swaps)
    new_swaps = logs.with_decimal_strings(
        incoming_swaps.join(existing.rows, SWAP_KEY, "left_anti")
    )
    swaps_with_ids = new_swaps.withColumn(
        "swap_id", monotonically_increasing_id() + (last_id + 1)
    )
    swaps_with_ids, observation = observe_metrics(
        swaps_with_ids, rows=count("*"), last_id=F.max("swap_id")
    )
    # Ids depend on row order, so stage them before a shuffle retry can reorder the rows.
    with staged(swaps_with_ids) as swaps_with_ids:
        if observation.get["rows"]:
            table.append(swaps_with_ids, last_id=observation.get["last_id"])
    return InsertStats(
        observation.get["rows"], last_id, len(existing.rows.inputFiles())
    )


def load_swaps(
    tables: Tables, warehouse: Warehouse, blocks: BlockRange = ALL_BLOCKS
) -> JobResult:
    """Insert the timestamped swaps of known pools, deduplicated by transaction and pool.

    Existing rows take precedence and are never rewritten. The result is the table after the load.
    """
    warehouse.swaps.create_if_absent(tables.stored_swaps)
    with staged(_get_incoming_swaps(tables, warehouse, blocks)) as incoming_swaps:
        stats = _insert_new_swaps(warehouse.swaps, incoming_swaps)
    action = (
        when(col("swap_id") > stats.last_id, "inserted")
        .otherwise("kept")
        .alias("action")
    )
    columns = *SWAP_KEY, "block_number", "block_time", *SWAP_VALUE_COLUMNS, action
    result_df = warehouse.swaps.read().select(*columns)
    return finish_job(
        "swap load", result_df, inserted=stats.inserted, files_opened=stats.files_opened
    )


def expire_swaps(
    warehouse: Warehouse, now: datetime | None = None, days: int = RETENTION_DAYS
) -> JobResult:
    """Delete the stored swaps that are more than `days` * 24 hours older than `now`.

    Disk space is reclaimed to the extent that `StoredTable.vacuum` allows.
    """
    if days < 0:
        raise InvalidInputError("the days to keep can't be negative")
    deleted_count = warehouse.swaps.delete_below(
        "block_time", (now or utc_now()) - timedelta(days=days)
    )
    warehouse.swaps.vacuum()
    return finish_job("swap retention", warehouse.swaps.read(), deleted=deleted_count)


def maintain_swap_table(
    tables: Tables,
    warehouse: Warehouse,
    blocks: BlockRange = ALL_BLOCKS,
    days: int = RETENTION_DAYS,
) -> JobResult:
    """Load swaps month by month, applying `days` of retention as of each month's latest swap.

    The result has one row per month with its change counts and the table's size afterwards.
    """
    table, monthly_stats = warehouse.swaps, []
    table.create_if_absent(tables.stored_swaps)
    month = month_of(utc_day(col("block_time")))
    block_micros = unix_micros("block_time")
    # Sort the staged files by month so that each load can skip most data from other months.
    incoming_swaps = _get_incoming_swaps(tables, warehouse, blocks).withColumn(
        "month", month
    )
    with staged(incoming_swaps.sortWithinPartitions("month")) as incoming_swaps:
        months = (
            incoming_swaps.groupBy("month")
            .agg(F.max(block_micros), count("*"))
            .collect()
        )
        for run_month, latest_micros, incoming_count in sorted(months):
            inserted_count = _insert_new_swaps(
                table, incoming_swaps.filter(col("month") == run_month)
            ).inserted
            retention_result = expire_swaps(warehouse, from_micros(latest_micros), days)
            live_count, oldest_micros = retention_result.rows.agg(
                count("*"), F.min(block_micros)
            ).collect()[0]
            change_counts = (
                inserted_count,
                incoming_count - inserted_count,
                retention_result.report["deleted"],
            )
            table_stats = live_count, from_micros(oldest_micros), *table.usage()
            monthly_stats.append(
                (run_month, from_micros(latest_micros), *change_counts, *table_stats)
            )
    return finish_job(
        "swap upkeep",
        create_local_df(tables.spark, monthly_stats, MAINTENANCE_SCHEMA),
        months=len(monthly_stats),
    )
