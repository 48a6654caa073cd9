"""Streaming jobs over raw logs: swap ingestion, daily metrics, new pools and pool state."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from poolflow.chain import BLOCKS_PER_DAY
from poolflow.days import utc_now
from poolflow.functions import prices, words
from poolflow.operators import logs, metrics, pools
from poolflow.operators.blocks import with_block_time
from poolflow.operators.joins import Dimension
from poolflow.operators.merging import merge
from poolflow.operators.metrics import METRIC_KEY
from poolflow.session import run_concurrently
from poolflow.sources.schemas import INPUT_SCHEMAS
from poolflow.sources.scratch import observe_metrics, staged
from poolflow.sources.stored_table import StoredTable
from poolflow.sources.tables import Tables
from poolflow.sources.warehouse import month_partition_expr
from poolflow.streaming.runner import CATCH_UP_TRIGGER, Pace, TableStream, start
from poolflow.streaming.watermarks import (
    Watermark,
    union_stateful_and_passthrough,
    is_on_time,
)

SWAPS_SCHEMA = """
    tx_hash string, log_index int, block_number bigint, block_time timestamp, pool_address string,
    sender string, recipient string"""
DATED_SWAPS_SCHEMA = """
    tx_hash string, log_index int, block_number bigint, metric_date date, pool_address string,
    sender string, recipient string"""
METRICS_SCHEMA = (
    "pool_address string, metric_date date, tx_count bigint, unique_users bigint"
)
NEW_POOLS_SCHEMA = f"{INPUT_SCHEMAS['pools']}, first_block bigint"
POOL_STATE_SCHEMA = """
    pool_address string, block_number bigint, log_index int, sqrt_price_x96 string,
    liquidity string, tick int, raw_price double"""

# Duplicates are exact copies with the same block number, so it leads the key to narrow lookups.
LANDING_DEDUP_KEY = ("block_number", *logs.LOG_KEY)


def _stream_raw_logs(tables: Tables, pace: Pace) -> DataFrame:
    return tables.stream("raw_logs", pace.files_per_batch)


def _read_batch_headers(batch_df: DataFrame, tables: Tables) -> DataFrame:
    """Read the block headers fetched so far within the batch's block range."""
    min_block, max_block = batch_df.agg(
        F.min("block_number"), F.max("block_number")
    ).collect()[0]
    return tables.read("block_headers").filter(
        col("block_number").between(min_block, max_block)
    )


def land_swaps(
    tables: Tables,
    folder: str,
    pace: Pace = CATCH_UP_TRIGGER,
    watermark: Watermark = Watermark(),
) -> TableStream:
    """Append each V3 swap to a table exactly once, even with duplicate or late deliveries.

    On-time swaps are deduplicated in the state store, so they are appended without reading the
    table. Only late swaps are checked against the stored swaps in their daily partitions.
    """
    partition_expr = f"block_number div {BLOCKS_PER_DAY}"
    table = StoredTable(
        tables.spark, f"{folder}/swaps", SWAPS_SCHEMA, partition_expr, "block_number"
    )
    decoded_df = logs.decode_v3(
        _stream_raw_logs(tables, pace), tables.config, *logs.SWAP_USER_COLUMNS
    )

    def append_swaps(batch_df: DataFrame, batch_id: int) -> None:
        horizon = table.notes.get("horizon", 0)
        on_time = is_on_time(horizon)
        selected_df = batch_df.filter(col("from_state") == on_time).select(
            decoded_df.columns
        )
        selected_df, observation = observe_metrics(
            selected_df, rows=count("*"), horizon=watermark.horizon(horizon)
        )
        # Consume the batch even if it was written before a restart, so its state gets committed.
        with staged(selected_df) as swaps_df:
            if observation.get["rows"] and table.notes.get("batch_id") != batch_id:
                late_df = table.missing(
                    swaps_df.filter(~on_time), LANDING_DEDUP_KEY
                ).distinct()
                new_df = swaps_df.filter(on_time).union(late_df)
                timestamped_df = with_block_time(
                    new_df, _read_batch_headers(swaps_df, tables)
                )
                table.append(
                    timestamped_df,
                    batch_id=batch_id,
                    horizon=observation.get["horizon"],
                )

    stream_df = union_stateful_and_passthrough(
        watermark.first_arrivals(decoded_df, LANDING_DEDUP_KEY).select(
            decoded_df.columns
        ),
        decoded_df,
    )
    return start(stream_df, folder, append_swaps, pace, table)


def keep_daily_metrics(
    tables: Tables, folder: str, pace: Pace = CATCH_UP_TRIGGER
) -> TableStream:
    """Maintain exact swap and user counts per pool and day.

    Distinct user counts are not additive, so every pool-day affected by a batch is recomputed
    from the stored swaps for that day.
    """
    spark, config = tables.spark, tables.config
    swaps_table = StoredTable(
        spark,
        f"{folder}/swaps",
        DATED_SWAPS_SCHEMA,
        "metric_date",
        sort_by="block_number",
    )
    metrics_table = StoredTable(
        spark,
        f"{folder}/daily_metrics",
        METRICS_SCHEMA,
        month_partition_expr("metric_date"),
    )

    def update_metrics(batch_df: DataFrame, _batch_id: int) -> None:
        dated_df = logs.get_dated_v3_swaps(
            batch_df,
            _read_batch_headers(batch_df, tables),
            config,
            *logs.SWAP_USER_COLUMNS,
        )
        with staged(dated_df) as swaps_df:
            # Take keys from the whole batch: after a restart, its swaps may already be stored.
            existing_df = swaps_table.read_matching(swaps_df, "metric_date")
            join_key = struct(*METRIC_KEY).alias("pool_day")
            affected_keys = Dimension.measure(swaps_df.select(join_key).distinct())
            existing_df = affected_keys.join(
                existing_df.select("*", join_key), "pool_day", "left_semi"
            )
            metrics_df = metrics.daily_metrics(
                existing_df.drop("pool_day").unionByName(swaps_df).distinct()
            )
            insert_swaps = partial(
                swaps_table.insert_missing, swaps_df, LANDING_DEDUP_KEY
            )
            run_concurrently(
                batch_df.sparkSession,
                [insert_swaps, partial(metrics_table.upsert, metrics_df, METRIC_KEY)],
            )

    return start(
        _stream_raw_logs(tables, pace),
        folder,
        update_metrics,
        pace,
        swaps_table,
        metrics_table,
    )


def detect_new_pools(
    tables: Tables, folder: str, pace: Pace = CATCH_UP_TRIGGER
) -> TableStream:
    """Classify and store each unregistered pool on its first swap.

    A late-arriving swap can lower the pool's `first_block` but leaves other columns unchanged.
    """
    config = tables.config
    table = StoredTable(tables.spark, f"{folder}/new_pools", NEW_POOLS_SCHEMA)
    by_pool = logs.decode_v3(_stream_raw_logs(tables, pace), config).groupBy(
        "pool_address"
    )
    first_blocks_df = by_pool.agg(F.min("block_number").alias("first_block"))

    def register_pools(batch_df: DataFrame, _batch_id: int) -> None:
        with staged(
            batch_df.join(tables.read("pools"), "pool_address", "left_anti")
        ) as unregistered_df:
            contracts_df = tables.read("pool_contracts").join(
                unregistered_df, "pool_address", "left_semi"
            )
            classified_df = pools.classify_pools(
                contracts_df, tables.read("token_contracts"), config
            )
            incoming_df = pools.to_stored_pool_rows(
                classified_df.join(unregistered_df, "pool_address"), utc_now()
            )
            table.replace(
                merge(table.read(), incoming_df, ["pool_address"], ["first_block"])
            )

    return start(first_blocks_df, folder, register_pools, pace, table)


def keep_pool_state(
    tables: Tables, folder: str, pace: Pace = CATCH_UP_TRIGGER
) -> TableStream:
    """Maintain each pool's price, liquidity and tick as of its latest swap in chain order."""
    table = StoredTable(tables.spark, f"{folder}/pool_state", POOL_STATE_SCHEMA)
    state_columns = ("sqrt_price_x96", "liquidity", "tick")
    latest_state = F.max(struct(*logs.CHAIN_ORDER, *state_columns))
    swaps_df = logs.decode_v3(
        _stream_raw_logs(tables, pace), tables.config, *state_columns
    )
    states_df = (
        swaps_df.groupBy("pool_address")
        .agg(latest_state.alias("s"))
        .select("pool_address", "s.*")
    )

    def upsert_state(batch_df: DataFrame, _batch_id: int) -> None:
        price = prices.raw_price(words.to_double(col("sqrt_price_x96")))
        table.upsert(
            logs.with_decimal_strings(batch_df.withColumn("raw_price", price)),
            ["pool_address"],
        )

    return start(states_df, folder, upsert_state, pace, table)
