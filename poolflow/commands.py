"""Job entry points that take only a SparkSession, paths and simple values as arguments.

Each command is exposed as a subcommand of `python -m poolflow`, with its parameters as options.
`data_dir` always refers to the directory containing the input tables.
"""

import logging
from collections.abc import Callable
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from poolflow.chain import ALL_BLOCKS, BlockRange, trailing_blocks
from poolflow.errors import InvalidInputError, NotFoundError
from poolflow.jobs import (
    backfill,
    change_feed,
    collection,
    dashboard,
    datasets,
    models,
    pools,
    rolling_graphs,
    routes,
    sql_warehouse,
    stablecoin_backfill,
    storage_upkeep,
    swap_lookup,
    swap_table,
    views,
)
from poolflow.jobs.bootstrap import bootstrap_history
from poolflow.jobs.nightly import run_nightly
from poolflow.jobs.result import JobResult
from poolflow.ml.examples import DEFAULT_HORIZON, DEFAULT_MAX_LAG
from poolflow.ml.growth import Recipe
from poolflow.ml.learners import BOOSTED_TREES, DEFAULT_LEARNER, StopRule
from poolflow.ml.registry import ModelRegistry
from poolflow.operators import features, logs
from poolflow.operators.blocks import get_chain_head
from poolflow.operators.constraints import constraint_report
from poolflow.operators.route_log import parse_valid_lines
from poolflow.operators.splits import DEFAULT_SEED
from poolflow.operators.token_graph import DEFAULT_MIN_TXNS
from poolflow.plans.catalog import get_named_queries
from poolflow.sources.csv_layout import CsvLayout, Field
from poolflow.sources.datasets import read_dataset, read_latest_history
from poolflow.sources.pool_files import read_pool_list, read_pool_metadata
from poolflow.sources.route_files import read_route_lines
from poolflow.sources.schemas import INPUT_SCHEMAS
from poolflow.sources.storage import Storage
from poolflow.sources.swap_files import read_daily_files
from poolflow.sources.tables import Tables, create_empty_df, create_local_df
from poolflow.sources.warehouse import SWAP_KEY, Warehouse
from poolflow.streaming import route_lines, swap_files, swap_logs
from poolflow.streaming.runner import Pace

log = logging.getLogger(__name__)

COMMANDS: dict[str, Callable[..., JobResult | DataFrame]] = {}

STREAMS = {
    "swaps": swap_logs.land_swaps,
    "daily-metrics": swap_logs.keep_daily_metrics,
    "new-pools": swap_logs.detect_new_pools,
    "pool-state": swap_logs.keep_pool_state,
    "file-metrics": swap_files.keep_file_metrics,
    "sliding-activity": route_lines.keep_sliding_activity,
    "token-graph": route_lines.keep_token_graph,
}


def command(function: Callable) -> Callable:
    """Register a function as a CLI subcommand."""
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


def _resolve_choice(name: str, choices: dict[str, Callable]) -> Callable:
    if name not in choices:
        raise InvalidInputError(f"{name!r} is not one of {', '.join(sorted(choices))}")
    return choices[name]


def _read_metrics_and_pools(
    spark: SparkSession, warehouse_dir: str
) -> tuple[DataFrame, DataFrame]:
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.daily_metrics.version:
        raise NotFoundError(
            f"there are no daily metrics in {warehouse_dir}; collect them first"
        )
    return warehouse.daily_metrics.read(), warehouse.pools.read()


def _load_tables_with_pool_metadata(
    spark: SparkSession, data_dir: str, pool_metadata: str | None
) -> Tables:
    """Load the input tables, overriding `pools` with the classifier's metadata file if given."""
    overrides = (
        {"pools": read_pool_metadata(spark, [pool_metadata])} if pool_metadata else {}
    )
    return Tables(spark, data_dir, **overrides)


def _read_route_logs(
    spark: SparkSession, fresh_log: str, rolling_log: str | None
) -> DataFrame:
    """Read and union the fresh log and the optional rolling log.

    An hour with no swaps produces no fresh log, so a missing one is treated as empty.
    """
    if Storage(spark).exists(fresh_log):
        fresh_df = read_route_lines(spark, fresh_log, "fresh")
    else:
        log.warning("%s is absent and read as an hour without swaps", fresh_log)
        fresh_df = create_empty_df(spark, INPUT_SCHEMAS["route_lines"])
    return (
        fresh_df.union(read_route_lines(spark, rolling_log))
        if rolling_log
        else fresh_df
    )


def _validate_publish_options(publish_dir: str | None, no_publish: bool) -> None:
    if no_publish == bool(publish_dir):
        raise InvalidInputError("give either a publish folder or the no-publish flag")


def _load_swap_keys(
    spark: SparkSession, keys: list[str] | None, key_file: str | None
) -> DataFrame | None:
    layout = CsvLayout(*map(Field, SWAP_KEY))
    key_pairs = [key.split(":") for key in keys or ()]
    if any(len(pair) != len(SWAP_KEY) for pair in key_pairs):
        raise InvalidInputError("a swap key is written as HASH:POOL")
    if not (keys or key_file):
        return None
    keys_df = create_local_df(spark, key_pairs, layout.schema)
    return keys_df.union(layout.read(spark, [key_file])) if key_file else keys_df


def _resolve_block_range(
    tables: Tables, blocks: BlockRange, last_days: int | None
) -> BlockRange:
    if last_days is None:
        return blocks
    if blocks != ALL_BLOCKS:
        raise InvalidInputError("give either a block range or a number of last days")
    return trailing_blocks(get_chain_head(tables.block_headers), last_days)


@command
def nightly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    blocks: BlockRange = ALL_BLOCKS,
    last_days: int | None = None,
) -> JobResult:
    """Ingest logs, export features, retrain the growth model and rank the pools."""
    tables = Tables(spark, data_dir)
    return run_nightly(
        tables, output_dir, _resolve_block_range(tables, blocks, last_days)
    )


@command
def collect(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str,
    blocks: BlockRange = ALL_BLOCKS,
    last_days: int | None = None,
) -> JobResult:
    """Merge daily metrics and new pools from the raw logs into the warehouse."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    blocks = _resolve_block_range(tables, blocks, last_days)
    return collection.collect_daily_metrics(tables, warehouse, blocks)


@command
def record_runs(spark: SparkSession, data_dir: str, warehouse_dir: str) -> JobResult:
    """Write the audit log of daily collection runs."""
    return collection.record_runs(
        Tables(spark, data_dir), Warehouse(spark, warehouse_dir)
    )


@command
def quarantine(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str,
    blocks: BlockRange = ALL_BLOCKS,
) -> JobResult:
    """Quarantine the swap logs skipped during collection, with their rejection reasons."""
    warehouse = Warehouse(spark, warehouse_dir)
    return collection.quarantine_logs(Tables(spark, data_dir), warehouse, blocks)


@command
def refresh_features(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str,
    blocks: BlockRange = ALL_BLOCKS,
) -> JobResult:
    """Recompute the stored feature rows affected by new or late-arriving logs."""
    warehouse = Warehouse(spark, warehouse_dir)
    return collection.refresh_features(Tables(spark, data_dir), warehouse, blocks)


@command
def run_nights(
    spark: SparkSession, data_dir: str, warehouse_dir: str, nights: list[date]
) -> JobResult:
    """Run nightly batches in sequence and publish the feature rows each inserted or updated."""
    return change_feed.run_nightly_batches(
        Tables(spark, data_dir), Warehouse(spark, warehouse_dir), nights
    )


@command
def feature_changes(
    spark: SparkSession,
    warehouse_dir: str,
    from_version: int,
    to_version: int | None = None,
) -> DataFrame:
    """List net changes between two feature table versions, by default up to the current one."""
    return change_feed.feature_changes(
        Warehouse(spark, warehouse_dir), from_version, to_version
    )


@command
def look_up_swaps(
    spark: SparkSession,
    warehouse_dir: str,
    keys: list[str] | None = None,
    key_file: str | None = None,
    pools: list[str] | None = None,
    blocks: BlockRange | None = None,
    since: datetime | None = None,
    before: datetime | None = None,
) -> JobResult:
    """Look up stored swaps by key (HASH:POOL or a CSV of keys), pool, block range or time range."""
    if (since is None) != (before is None):
        raise InvalidInputError("a time range needs both its ends")
    table = Warehouse(spark, warehouse_dir).swaps
    time_range = since and (since, before)
    return swap_lookup.look_up_swaps(
        table, _load_swap_keys(spark, keys, key_file), pools, blocks, time_range
    )


@command
def load_swaps(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str,
    blocks: BlockRange = ALL_BLOCKS,
) -> JobResult:
    """Load decoded swaps into the warehouse swap table."""
    return swap_table.load_swaps(
        Tables(spark, data_dir), Warehouse(spark, warehouse_dir), blocks
    )


@command
def expire_swaps(
    spark: SparkSession,
    warehouse_dir: str,
    now: datetime | None = None,
    days: int = swap_table.RETENTION_DAYS,
) -> JobResult:
    """Delete swaps older than the retention period from the warehouse swap table."""
    return swap_table.expire_swaps(Warehouse(spark, warehouse_dir), now, days)


@command
def keep_up_swaps(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str,
    blocks: BlockRange = ALL_BLOCKS,
    days: int = swap_table.RETENTION_DAYS,
) -> JobResult:
    """Load swaps in monthly batches, expiring old rows and reclaiming storage after each batch."""
    warehouse = Warehouse(spark, warehouse_dir)
    return swap_table.maintain_swap_table(
        Tables(spark, data_dir), warehouse, blocks, days
    )


@command
def reconcile(spark: SparkSession, data_dir: str, warehouse_dir: str) -> DataFrame:
    """Reconcile the warehouse's daily counts against counts recomputed from the raw logs."""
    tables = Warehouse(spark, warehouse_dir).laid_over(Tables(spark, data_dir))
    return collection.reconcile_metrics(tables)


@command
def check_constraints(
    spark: SparkSession, data_dir: str, warehouse_dir: str
) -> DataFrame:
    """Count the stored and incoming rows that violate the warehouse constraints."""
    return constraint_report(
        Warehouse(spark, warehouse_dir).laid_over(Tables(spark, data_dir))
    )


@command
def compact(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Compact the warehouse tables and list the superseded directories that can be deleted."""
    for table in Warehouse(spark, warehouse_dir).tables().values():
        table.compact()
    return list_superseded(spark, warehouse_dir)


@command
def list_superseded(
    spark: SparkSession, folder: str, grace_hours: int = 0
) -> DataFrame:
    """List the superseded table directories of a warehouse, route state or stream."""
    return storage_upkeep.superseded_folders(
        spark, folder, timedelta(hours=grace_hours)
    )


@command
def storage_report(spark: SparkSession, folder: str, grace_hours: int = 0) -> DataFrame:
    """Report each table's row and byte counts for live, retained and obsolete data."""
    report_df = storage_upkeep.storage_report(
        spark, folder, timedelta(hours=grace_hours)
    )
    return report_df.orderBy("table_name", "partition_name", "state")


@command
def list_active_pools(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    days: int = backfill.BACKFILL_DAYS,
) -> JobResult:
    """Write the addresses of pools with swaps in the last N days to a text file."""
    return pools.list_active_pools(Tables(spark, data_dir), output_dir, days)


@command
def upsert_pools(spark: SparkSession, data_dir: str, warehouse_dir: str) -> JobResult:
    """Upsert all resolvable pools into the warehouse pool table."""
    return pools.upsert_pools(Tables(spark, data_dir), Warehouse(spark, warehouse_dir))


@command
def classify_pools(
    spark: SparkSession, data_dir: str, pool_list: str, output_dir: str
) -> JobResult:
    """Classify the pools listed in an address file and write their metadata."""
    lines_df = read_pool_list(spark, pool_list)
    return pools.classify_listed_pools(Tables(spark, data_dir), lines_df, output_dir)


@command
def snapshot_pools(
    spark: SparkSession, data_dir: str, pool_list: str, output_dir: str
) -> JobResult:
    """Write a state snapshot of the ETH pools listed in an address file."""
    lines_df = read_pool_list(spark, pool_list)
    return pools.snapshot_pool_states(Tables(spark, data_dir), lines_df, output_dir)


@command
def swap_events(
    spark: SparkSession, data_dir: str, pool: str, blocks: BlockRange = ALL_BLOCKS
) -> DataFrame:
    """List the swap events for a single pool."""
    tables = Tables(spark, data_dir)
    return logs.get_pool_swap_events(tables.raw_logs, tables.config, pool, blocks)


@command
def bootstrap(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    days: int = backfill.BACKFILL_DAYS,
    run_date: date | None = None,
) -> JobResult:
    """Run the initial load: backfill swaps, classify their pools and write features."""
    return bootstrap_history(Tables(spark, data_dir), output_dir, days, run_date)


@command
def backfill_swaps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    days: int = backfill.BACKFILL_DAYS,
    run_date: date | None = None,
    sampled_times: bool = False,
) -> JobResult:
    """Backfill the last N days of decoded swaps into a single wide CSV dataset."""
    job = (
        backfill.backfill_swaps_with_sampled_times
        if sampled_times
        else backfill.backfill_swaps
    )
    return job(Tables(spark, data_dir), output_dir, days, run_date)


@command
def backfill_sampled_days(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    year: int,
    first_month: int = 1,
    last_month: int = 12,
    pool_metadata: str | None = None,
) -> JobResult:
    """Backfill daily stablecoin swap files for the 1st and 15th of each month in a range."""
    return stablecoin_backfill.backfill_sampled_days(
        _load_tables_with_pool_metadata(spark, data_dir, pool_metadata),
        output_dir,
        year,
        first_month,
        last_month,
    )


@command
def resume_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    first_day: date,
    last_day: date,
    pool_metadata: str | None = None,
) -> JobResult:
    """Backfill the daily stablecoin swap files missing from a date range."""
    tables = _load_tables_with_pool_metadata(spark, data_dir, pool_metadata)
    return stablecoin_backfill.resume_backfill(tables, output_dir, first_day, last_day)


@command
def backfill_discovered(
    spark: SparkSession, data_dir: str, output_dir: str, first_day: date, last_day: date
) -> JobResult:
    """Discover stablecoin pools from creation events and write their swaps as daily files."""
    tables = Tables(spark, data_dir)
    return stablecoin_backfill.backfill_discovered_pools(
        tables, output_dir, first_day, last_day
    )


@command
def backfill_month(
    spark: SparkSession, data_dir: str, output_dir: str, month: str
) -> JobResult:
    """Backfill one month (YYYY-MM) of daily swap files for the watched pools."""
    return stablecoin_backfill.backfill_month(
        Tables(spark, data_dir), output_dir, month
    )


@command
def fetch_watched(
    spark: SparkSession, data_dir: str, output_dir: str, days: list[date]
) -> JobResult:
    """Write the watched pools' swaps for the given dates, along with their pool metadata file."""
    return stablecoin_backfill.fetch_watched_pools(
        Tables(spark, data_dir), output_dir, days
    )


@command
def parse_swap_files(spark: SparkSession, swap_dir: str) -> DataFrame:
    """Parse a directory of daily swap files into a typed table, skipping unreadable files."""
    return read_daily_files(spark, swap_dir).rows


@command
def parse_pool_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Parse pool metadata files in either supported format into a single typed table."""
    return read_pool_metadata(spark, paths)


@command
def coverage(
    spark: SparkSession, swap_dir: str, first_day: date, last_day: date
) -> JobResult:
    """Report which expected dates are covered by a directory of daily swap files."""
    return stablecoin_backfill.report_folder_coverage(
        spark, swap_dir, first_day, last_day
    )


@command
def export_features(
    spark: SparkSession,
    warehouse_dir: str,
    output_dir: str,
    run_date: date | None = None,
    seed: int = DEFAULT_SEED,
) -> JobResult:
    """Export the full, training and test feature datasets built from the stored metrics."""
    metrics_df, pools_df = _read_metrics_and_pools(spark, warehouse_dir)
    return datasets.export_features(metrics_df, pools_df, output_dir, run_date, seed)


@command
def export_training_view(
    spark: SparkSession, warehouse_dir: str, output_dir: str, today: date | None = None
) -> JobResult:
    """Export the analyst-facing training view as CSV."""
    return views.export_training_view(
        *_read_metrics_and_pools(spark, warehouse_dir), output_dir, today
    )


@command
def sql(
    spark: SparkSession, warehouse_dir: str, statement: str, today: date | None = None
) -> DataFrame:
    """Run SQL against the stored tables, v_pool_features, v_training_data and get_pool_features."""
    Warehouse(spark, warehouse_dir).register_views()
    views.register_all(*_read_metrics_and_pools(spark, warehouse_dir), today)
    return spark.sql(statement)


@command
def load_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str,
    database: str = sql_warehouse.DEFAULT_DATABASE,
) -> JobResult:
    """Load stored pools, metrics and swaps into bucketed SQL tables, quarantining invalid rows."""
    tables = Warehouse(spark, warehouse_dir).laid_over(Tables(spark, data_dir))
    catalog = sql_warehouse.get_sql_tables(spark, warehouse_dir, database)
    return sql_warehouse.load_warehouse(tables, catalog)


@command
def attach_warehouse(
    spark: SparkSession,
    warehouse_dir: str,
    database: str = sql_warehouse.DEFAULT_DATABASE,
    statement: str | None = None,
    today: date | None = None,
) -> DataFrame:
    """Register the loaded SQL tables and their views, then list them or run a SQL statement."""
    catalog = sql_warehouse.get_sql_tables(spark, warehouse_dir, database)
    names = [(name,) for name in sql_warehouse.register_warehouse(catalog, today)]
    return (
        spark.sql(statement)
        if statement
        else create_local_df(spark, names, "name string")
    )


@command
def rolling_stats(
    spark: SparkSession,
    warehouse_dir: str,
    rows: int = features.DAYS_PER_WEEK,
    pool: str | None = None,
) -> DataFrame:
    """Show the latest rows with rolling statistics for each pool, or for a single pool."""
    metrics_df, _ = _read_metrics_and_pools(spark, warehouse_dir)
    return features.get_recent_stats(metrics_df, rows, pool)


@command
def stablecoin_features(
    spark: SparkSession, swap_dir: str, output_dir: str, pool_info: str | None = None
) -> JobResult:
    """Write a gap-filled feature dataset from a directory of daily swap files."""
    return datasets.build_stablecoin_features_from_files(
        spark, swap_dir, output_dir, pool_info
    )


@command
def modelling_datasets(spark: SparkSession, dataset: str, output_dir: str) -> JobResult:
    """Relabel the stablecoin rows of an existing feature dataset and split them by date."""
    return datasets.build_modelling_datasets(
        read_dataset(spark, dataset, "swap_date"), output_dir
    )


@command
def period_datasets(
    spark: SparkSession,
    swap_dir: str,
    output_dir: str,
    months: list[str],
    pool_info: str | None = None,
) -> JobResult:
    """Write features and train/test sets from daily swap files for the given months (YYYY-MM)."""
    return datasets.build_period_datasets_from_files(
        spark, swap_dir, output_dir, months, pool_info
    )


@command
def extract_routes(
    spark: SparkSession, data_dir: str, output_dir: str, blocks: BlockRange = ALL_BLOCKS
) -> JobResult:
    """Extract the swaps routed through an aggregator into a route log."""
    return routes.extract_routed_swaps(Tables(spark, data_dir), output_dir, blocks)


@command
def parse_route_log(spark: SparkSession, route_log: str) -> DataFrame:
    """Parse the valid lines of a route log's text files into a typed table."""
    return parse_valid_lines(read_route_lines(spark, route_log)).drop("line_text")


@command
def token_graph(
    spark: SparkSession,
    route_log: str,
    output_dir: str,
    min_txns: int = DEFAULT_MIN_TXNS,
) -> JobResult:
    """Build and write the token graph for a route log."""
    return routes.build_token_graph(
        read_route_lines(spark, route_log), output_dir, min_txns
    )


@command
def archive_graphs(spark: SparkSession, route_log: str, output_dir: str) -> JobResult:
    """Write one token graph for each day of a route log."""
    return routes.archive_daily_graphs(read_route_lines(spark, route_log), output_dir)


@command
def slide_log(
    spark: SparkSession, rolling_log: str, fresh_log: str, output_dir: str
) -> JobResult:
    """Advance the longest rolling log by the latest hour and write it to a separate directory."""
    return routes.slide_rolling_log(
        _read_route_logs(spark, fresh_log, rolling_log), output_dir
    )


@command
def refresh_graphs(
    spark: SparkSession,
    fresh_log: str,
    state_dir: str,
    rolling_log: str | None = None,
    publish_dir: str | None = None,
    no_publish: bool = False,
    run_date: date | None = None,
    in_segments: bool = False,
) -> JobResult:
    """Merge the latest hour into the five rolling logs, then rebuild and publish their graphs."""
    _validate_publish_options(publish_dir, no_publish)
    lines_df = _read_route_logs(spark, fresh_log, rolling_log)
    state = rolling_graphs.RouteState(spark, state_dir)
    return rolling_graphs.refresh_token_graphs(
        lines_df, state, publish_dir, run_date, in_segments
    )


@command
def update_routes(
    spark: SparkSession,
    data_dir: str,
    state_dir: str,
    current_block: list[int],
    publish_dir: str | None = None,
    no_publish: bool = False,
    run_date: date | None = None,
    in_segments: bool = False,
) -> JobResult:
    """Advance the route logs to each given block in sequence and publish their graphs."""
    _validate_publish_options(publish_dir, no_publish)
    tables = Tables(spark, data_dir)
    state = rolling_graphs.RouteState(spark, state_dir)
    for block in current_block:
        result = rolling_graphs.update_routes(
            tables, state, block, publish_dir, run_date, in_segments
        )
    return result


@command
def train(
    spark: SparkSession,
    export_dir: str,
    model_dir: str,
    horizon: int = DEFAULT_HORIZON,
    max_lag: int = DEFAULT_MAX_LAG,
    learner: str = DEFAULT_LEARNER,
    with_signals: bool = False,
    marks_missing: bool = False,
    with_gaps: bool = False,
) -> JobResult:
    """Train and save a growth model on the latest export, optionally including pools with gaps."""
    history_df = read_latest_history(spark, export_dir)
    registry = ModelRegistry(spark, model_dir)
    training_config = Recipe(learner, None, with_signals, marks_missing, with_gaps)
    return models.train(history_df, registry, horizon, max_lag, training_config)


@command
def train_boosted(
    spark: SparkSession,
    export_dir: str,
    model_dir: str,
    horizon: int = DEFAULT_HORIZON,
    max_lag: int = DEFAULT_MAX_LAG,
    patience: int = StopRule.patience,
    max_rounds: int = StopRule.max_rounds,
) -> JobResult:
    """Train and save a gradient-boosted growth model with early stopping on the holdout set."""
    history_df = read_latest_history(spark, export_dir)
    registry = ModelRegistry(spark, model_dir)
    training_config = Recipe(BOOSTED_TREES, StopRule(patience, max_rounds))
    return models.train(history_df, registry, horizon, max_lag, training_config)


@command
def train_all(
    spark: SparkSession, export_dir: str, model_dir: str, learner: str = DEFAULT_LEARNER
) -> JobResult:
    """Train and save a growth model for every supported horizon and maximum lag."""
    history_df = read_latest_history(spark, export_dir)
    registry = ModelRegistry(spark, model_dir)
    return models.train_all(history_df, registry, recipe=Recipe(learner))


@command
def predict(
    spark: SparkSession,
    export_dir: str,
    model_dir: str,
    horizon: int = DEFAULT_HORIZON,
    max_lag: int = DEFAULT_MAX_LAG,
    with_gaps: bool = False,
) -> JobResult:
    """Rank the latest export's pools with a saved model.

    Only pools with complete history are ranked, unless --with-gaps selects a model trained with gaps.
    """
    history_df = read_latest_history(spark, export_dir)
    registry = ModelRegistry(spark, model_dir)
    return models.predict(history_df, registry, horizon, max_lag, with_gaps)


@command
def list_models(spark: SparkSession, model_dir: str) -> DataFrame:
    """List the saved models with their holdout errors."""
    return ModelRegistry(spark, model_dir).catalog()


command(dashboard.top_growth_pools)
command(dashboard.list_pools)
command(dashboard.pool_history)
command(rolling_graphs.published_log)
command(rolling_graphs.published_graph)


@command
def stream(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output_dir: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Run a stream until caught up, or indefinitely at a trigger interval such as '1 hour'."""
    start_stream = _resolve_choice(name, STREAMS)
    return start_stream(
        Tables(spark, data_dir), output_dir, Pace(every, files_per_batch)
    ).result()


@command
def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a predefined query by name."""
    return _resolve_choice(name, get_named_queries())(spark, data_dir)
