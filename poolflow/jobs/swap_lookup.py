"""Look up stored swaps by key, pool, block or time without a full table scan."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, lower

from poolflow.chain import BlockRange
from poolflow.errors import InvalidInputError, NotFoundError
from poolflow.jobs.result import JobResult, finish_job
from poolflow.session import run_concurrently
from poolflow.sources.indexed_table import IndexedTable
from poolflow.sources.tables import create_local_df


def look_up_swaps(
    table: IndexedTable,
    keys: DataFrame | None = None,
    pools: Sequence[str] | None = None,
    blocks: BlockRange | None = None,
    time_range: tuple[datetime, datetime] | None = None,
) -> JobResult:
    """Return one row per swap and matching `lookup`, with scan statistics for each lookup.

    `keys` holds any number of (`tx_hash`, `pool_address`) rows and is evaluated more than once.
    Hashes are case-sensitive and addresses are not. `time_range` is start-inclusive, end-exclusive.
    """
    if not table.version:
        raise NotFoundError(f"there are no swaps in {table.root}; load them first")
    spark, lookups = table.spark, {}
    lowercase_address = {"pool_address": lower("pool_address")}
    if keys is not None:
        lookups["key"] = partial(table.find, "key", keys.withColumns(lowercase_address))
    if pools is not None:
        pools_df = create_local_df(
            spark, [(pool,) for pool in pools], "pool_address string"
        )
        lookups["pool"] = partial(
            table.find, "pool", pools_df.withColumns(lowercase_address)
        )
    if blocks is not None:
        lookups["block"] = partial(
            table.find_between, "block_number", blocks.first, blocks.last
        )
    if time_range is not None:
        inclusive_end = time_range[1] - timedelta(microseconds=1)
        lookups["time"] = partial(
            table.find_between, "block_time", time_range[0], inclusive_end
        )
    if not lookups:
        raise InvalidInputError("give swap keys, pools, a block range or a time range")

    results = dict(zip(lookups, run_concurrently(spark, lookups.values()), strict=True))
    reports = run_concurrently(spark, [result.report for result in results.values()])
    result_dfs = (
        result.rows.select(lit(name).alias("lookup"), "*")
        for name, result in results.items()
    )
    scan_stats = dict(zip(results, reports, strict=True))
    return finish_job("swap lookup", reduce(DataFrame.union, result_dfs), **scan_stats)
