"""Jobs that backfill stablecoin swaps into daily CSV files.

The jobs differ in which days they cover, how they map days to block ranges, and how they identify
stablecoin pools. Each job processes all its days in a single pass over the logs.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc

from poolflow.chain import BLOCKS_PER_DAY, NO_BLOCKS, BlockRange
from poolflow.days import days_between, days_of_month
from poolflow.jobs.result import JobResult, finish_job, stopped
from poolflow.operators import blocks, pools, reports
from poolflow.operators.joins import Dimension
from poolflow.operators.logs import get_v3_swaps
from poolflow.sources import swap_files
from poolflow.sources.csv_layout import CsvLayout
from poolflow.sources.pool_files import POOL_INFO_LAYOUT
from poolflow.sources.scratch import materialize, materialize_with_metrics
from poolflow.sources.swap_files import DAILY_SWAPS_LAYOUT, INDEXED_DAILY_SWAPS_LAYOUT
from poolflow.sources.tables import Tables

SAMPLED_DAYS_OF_MONTH = (1, 15)
DISCOVERY_LOOKBACK_BLOCKS = 1_000_000
COMBINED_FILE = "stablecoin_transactions_{first}_to_{last}.csv"
POOL_INFO_FILE = "stablecoin_pools_info.csv"
TOP_POOL_NAMES = 5
MAX_MISSING_DAYS_SHOWN = 10

DayRanges = Mapping[date, BlockRange]


def _get_swaps_for_days(tables: Tables, day_ranges: DayRanges) -> DataFrame:
    logs = tables.raw_logs.filter(
        blocks.build_range_scan_filter(list(day_ranges.values()))
    )
    return blocks.join_day_ranges(get_v3_swaps(logs, tables.config), day_ranges)


def _get_swaps_for_pools(
    tables: Tables, day_ranges: DayRanges, addresses: DataFrame
) -> DataFrame:
    swaps = _get_swaps_for_days(tables, day_ranges)
    matched_swaps = Dimension.measure(addresses).join(
        swaps, "pool_address", "left_semi"
    )
    return matched_swaps.select(swaps.columns)


def _get_watched_pool_swaps(tables: Tables, day_ranges: DayRanges) -> DataFrame:
    is_watched = col("pool_address").isin(tables.config.watched_pools)
    return _get_swaps_for_days(tables, day_ranges).filter(is_watched)


def _write_daily_files(
    swaps: DataFrame, output_dir: str, layout: CsvLayout = DAILY_SWAPS_LAYOUT
) -> tuple[DataFrame, dict]:
    """Write a file for each day that has swaps, and return the swaps and their counts."""
    swaps = materialize(swaps)
    daily_counts = dict(sorted(swaps.groupBy("swap_date").count().collect()))
    swaps_with_file_name = swaps.withColumn(
        "file_name", swap_files.daily_file_name_column(col("swap_date"))
    )
    file_names = [swap_files.daily_file_name(day) for day in daily_counts]
    swap_files.write_daily_files(swaps_with_file_name, output_dir, layout, file_names)
    swaps_per_day = {str(day): count for day, count in daily_counts.items()}
    return swaps, {
        "swaps_per_day": swaps_per_day,
        "total_swaps": sum(daily_counts.values()),
    }


def _write_combined(
    swaps: DataFrame, output_dir: str, days: Sequence[date], layout: CsvLayout
) -> str:
    return layout.write(
        swaps, output_dir, COMBINED_FILE.format(first=min(days), last=max(days))
    )


def backfill_sampled_days(
    tables: Tables, output_dir: str, year: int, first_month: int, last_month: int
) -> JobResult:
    """Backfill the 1st and 15th of each month, identifying stablecoin pools by stored type or tokens."""
    first_month_days, last_month_days = (
        days_of_month(f"{year:04d}-{month:02d}") for month in (first_month, last_month)
    )
    days = [
        day
        for day in days_between(first_month_days[0], last_month_days[-1])
        if day.day in SAMPLED_DAYS_OF_MONTH
    ]
    addresses = pools.get_stablecoin_pools_by_type(tables.pools).union(
        pools.get_stablecoin_pools_by_tokens(tables.pool_contracts, tables.config)
    )
    day_ranges = blocks.get_observed_day_ranges(tables.block_headers, days)
    swaps, report = _write_daily_files(
        _get_swaps_for_pools(tables, day_ranges, addresses.distinct()), output_dir
    )
    combined_path = _write_combined(swaps, output_dir, days, DAILY_SWAPS_LAYOUT)
    return finish_job("sampled back-fill", swaps, combined_path=combined_path, **report)


def resume_backfill(
    tables: Tables, output_dir: str, start_date: date, end_date: date
) -> JobResult:
    """Backfill the days in a date range that have no file yet, using the stored stablecoin pools.

    A day is skipped if `swap_files` has rows from its file or `output_dir` has the complete file.
    """
    days_by_file_name = {
        swap_files.daily_file_name(day): day
        for day in days_between(start_date, end_date)
    }
    loaded_files = tables.swap_files.select("file_name").filter(
        col("file_name").isin(*days_by_file_name)
    )
    completed_files = {row.file_name for row in loaded_files.distinct().collect()}
    completed_files |= swap_files.list_complete_file_names(tables.spark, output_dir)
    pending_days = [
        day for name, day in days_by_file_name.items() if name not in completed_files
    ]

    addresses = pools.get_stablecoin_pools_by_type(tables.pools)
    day_ranges = blocks.get_observed_day_ranges(tables.block_headers, pending_days)
    swaps = _get_swaps_for_pools(tables, day_ranges, addresses)
    if addresses.isEmpty():
        return stopped(
            "resumed back-fill", "no stablecoin pool is known; classify pools", swaps
        )
    swaps, report = _write_daily_files(swaps, output_dir)
    return finish_job(
        "resumed back-fill",
        swaps,
        days_done=len(days_by_file_name) - len(pending_days),
        **report,
    )


def backfill_discovered_pools(
    tables: Tables, output_dir: str, start_date: date, end_date: date
) -> JobResult:
    """Backfill a date range for watched pools and stablecoin pools created in or shortly before it."""
    days = days_between(start_date, end_date)
    day_ranges = blocks.estimate_day_ranges(
        blocks.get_chain_head(tables.block_headers), days
    )
    search_range = NO_BLOCKS
    if day_ranges:
        search_range = BlockRange(
            day_ranges[start_date].first - DISCOVERY_LOOKBACK_BLOCKS,
            day_ranges[end_date].last,
        )
    discovered_pools = pools.discover_stablecoin_pools(
        tables.raw_logs.filter(search_range.holds()), tables.config
    )
    addresses, pool_metrics = materialize_with_metrics(
        discovered_pools.select("pool_address"), pools=F.count("*")
    )
    swaps, report = _write_daily_files(
        _get_swaps_for_pools(tables, day_ranges, addresses), output_dir
    )
    return finish_job("discovering back-fill", swaps, **pool_metrics, **report)


def backfill_month(tables: Tables, output_dir: str, month: str) -> JobResult:
    """Backfill one month (YYYY-MM) for the watched pools.

    Day boundaries are estimated from the chain head, so a rerun may move a swap to the next day.
    If that leaves a day empty, its existing file is tombstoned so the result matches a first run.
    """
    days = days_of_month(month)
    day_ranges = blocks.estimate_day_ranges(
        blocks.get_chain_head(tables.block_headers), days
    )
    swaps, report = _write_daily_files(
        _get_watched_pool_swaps(tables, day_ranges), output_dir
    )
    empty_day_files = {
        swap_files.daily_file_name(d)
        for d in days
        if str(d) not in report["swaps_per_day"]
    }
    for name in empty_day_files & swap_files.list_complete_file_names(
        tables.spark, output_dir
    ):
        swap_files.tombstone_daily_file(tables.spark, output_dir, name)
    return finish_job("monthly back-fill", swaps, **report)


def fetch_watched_pools(
    tables: Tables, output_dir: str, days: Sequence[date]
) -> JobResult:
    """Write the watched pools' swaps for the given days, along with a pool info file.

    Each day runs through its first block + 7200 inclusive, so adjacent days may share swaps.
    """
    watched_pools = tables.pool_contracts.filter(
        col("pool_address").isin(tables.config.watched_pools)
    )
    pool_info = materialize(
        pools.build_named_pools(watched_pools, tables.token_contracts)
    )
    day_ranges = blocks.get_observed_day_ranges(
        tables.block_headers, days, BLOCKS_PER_DAY + 1
    )
    # Safe to broadcast: the watched pools come from the config, which limits their number.
    swaps_with_pool_name = reports.with_pool_display_name(
        _get_watched_pool_swaps(tables, day_ranges), broadcast(pool_info)
    )
    swaps, report = _write_daily_files(
        swaps_with_pool_name, output_dir, INDEXED_DAILY_SWAPS_LAYOUT
    )
    counts_by_pool_name = (
        swaps.groupBy("pool_name").count().orderBy(desc("count"), "pool_name")
    )
    return finish_job(
        "watched pool fetch",
        swaps,
        combined_path=_write_combined(
            swaps, output_dir, days, INDEXED_DAILY_SWAPS_LAYOUT
        ),
        pool_info_path=POOL_INFO_LAYOUT.write(pool_info, output_dir, POOL_INFO_FILE),
        busiest_pools=dict(counts_by_pool_name.take(TOP_POOL_NAMES)),
        **report,
    )


def report_coverage(
    swaps: DataFrame, start_date: date, end_date: date, file_names: Sequence[str] = ()
) -> JobResult:
    """Report which days in the expected date range are covered by the given `swap_files` rows."""
    coverage = materialize(
        reports.compute_file_coverage(swaps, start_date, end_date, file_names)
    )
    days = sorted(coverage.collect())  # one row per calendar day
    missing_days = [str(day.file_date) for day in days if day.status == "missing"]
    report = {
        "total_swaps": sum(day.tx_count for day in days),
        "days_covered": len(days) - len(missing_days),
        "days_missing": len(missing_days),
        "first_missing_days": missing_days[:MAX_MISSING_DAYS_SHOWN],
    }
    if not report["days_covered"]:
        report["note"] = "there are no daily swap files"
    return finish_job("coverage", coverage, **report)


def report_folder_coverage(
    spark: SparkSession, folder: str, start_date: date, end_date: date
) -> JobResult:
    """Run `report_coverage` on a folder of daily files."""
    files = swap_files.read_daily_files(spark, folder)
    return report_coverage(files.rows, start_date, end_date, files.loaded)
