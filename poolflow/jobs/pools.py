"""Jobs that produce pool metadata and state snapshots."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from poolflow.chain import trailing_blocks
from poolflow.days import utc_now
from poolflow.functions.labels import POOL_TYPES
from poolflow.jobs.result import JobResult, finish_job
from poolflow.operators import pools, valuation
from poolflow.operators.blocks import get_chain_head
from poolflow.operators.logs import decode_v3
from poolflow.sources.pool_files import (
    POOL_METADATA_LAYOUT,
    write_pool_list,
    write_pool_states,
)
from poolflow.sources.scratch import materialize_with_metrics
from poolflow.sources.tables import Tables
from poolflow.sources.warehouse import Warehouse

POOL_LIST_FILE = "unique_pools.txt"
METADATA_FILE = "pool_metadata.csv"
STATES_FILE = "pool_states.csv"


def list_active_pools(tables: Tables, output_dir: str, days: int) -> JobResult:
    """Write the list of pools with swaps in the last `days` days, to classify or snapshot."""
    recent_blocks = trailing_blocks(get_chain_head(tables.block_headers), days)
    swaps = decode_v3(tables.raw_logs.filter(recent_blocks.holds()), tables.config)
    active_pools = swaps.groupBy("pool_address").agg(
        F.max("block_number").alias("last_block")
    )
    result_df, report = materialize_with_metrics(active_pools, pools=F.count("*"))
    path = write_pool_list(result_df, output_dir, POOL_LIST_FILE)
    return finish_job("active pool list", result_df, path=path, **report)


def classify_listed_pools(
    tables: Tables, pool_list: DataFrame, output_dir: str
) -> JobResult:
    """Resolve a list of addresses to tokens, symbols, fee and type, and write the metadata file."""
    contracts = pools.filter_listed_pools(tables.pool_contracts, pool_list)
    classified_pools = pools.classify_pools(
        contracts, tables.token_contracts, tables.config
    )
    result_df, type_counts = materialize_with_metrics(
        classified_pools.withColumnRenamed("fee_tier", "fee"),
        **{
            pool_type: count_if(col("pool_type") == pool_type)
            for pool_type in POOL_TYPES
        },
    )
    processed_count = (
        pools.parse_requested_addresses(pool_list)
        .select("pool_address")
        .distinct()
        .count()
    )
    success_count = sum(type_counts.values())
    return finish_job(
        "pool classification",
        result_df,
        path=POOL_METADATA_LAYOUT.write(result_df, output_dir, METADATA_FILE),
        processed=processed_count,
        successful=success_count,
        failed=processed_count - success_count,
        pool_types={
            pool_type: {"count": count, "percent": 100 * count / max(success_count, 1)}
            for pool_type, count in type_counts.items()
        },
    )


def upsert_pools(
    tables: Tables, warehouse: Warehouse, run_time: datetime | None = None
) -> JobResult:
    """Classify every resolvable pool and upsert it into the pools table."""
    stored_pools = warehouse.laid_over(tables).pools
    classified_pools = pools.classify_pools(
        tables.pool_contracts, tables.token_contracts, tables.config
    )
    merged_pools, report = materialize_with_metrics(
        pools.merge_pools(stored_pools, classified_pools, run_time or utc_now()),
        **{
            action: count_if(col("action") == action)
            for action in ("inserted", "updated", "kept")
        },
    )
    warehouse.pools.replace(merged_pools)
    return finish_job(
        "pool upsert", merged_pools.select(*pools.POOL_COLUMNS, "action"), **report
    )


def snapshot_pool_states(
    tables: Tables,
    pool_list: DataFrame,
    output_dir: str,
    run_time: datetime | None = None,
) -> JobResult:
    """Write the reserves, fee, price and total value locked (TVL) of the listed ETH pools."""
    contracts = pools.filter_listed_pools(tables.pool_contracts, pool_list)
    states = valuation.pool_states(
        contracts, tables.token_contracts, tables.config, run_time or utc_now()
    )
    result_df, report = materialize_with_metrics(states, pools=F.count("*"))
    path = write_pool_states(result_df, output_dir, STATES_FILE)
    return finish_job("pool state snapshot", result_df, path=path, **report)
