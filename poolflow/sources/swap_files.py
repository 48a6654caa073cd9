"""Swap CSV files: the wide backfill datasets and the daily stablecoin files.

A daily file is either a plain `stablecoin_txs_YYYY-MM-DD.csv`, or the partition folder
`file_name=stablecoin_txs_YYYY-MM-DD.csv` that poolflow uses so tasks can write a day in parallel.
"""

import logging
from collections.abc import Sequence
from datetime import date
from fnmatch import fnmatchcase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, regexp_extract

from poolflow.sources.csv_layout import CsvLayout, Field, read_header
from poolflow.sources.storage import DirectoryEntry, Storage

log = logging.getLogger(__name__)

WIDE_SWAPS_LAYOUT = CsvLayout(
    Field("block_number", "bigint", "blockNumber"),
    Field("timestamp", "timestamp"),
    Field("tx_hash", heading="txHash"),
    Field("pool_address", heading="poolAddress"),
    Field("sender"),
    Field("recipient"),
    Field("amount0"),
    Field("amount1"),
    Field("sqrt_price_x96", heading="sqrtPriceX96"),
    Field("liquidity"),
    Field("tick", "int"),
)
DAILY_SWAPS_LAYOUT = CsvLayout(
    Field("block_number", "bigint", "blockNumber"),
    Field("tx_hash", heading="transactionHash"),
    Field("pool_address", heading="poolAddress"),
    Field("swap_date", "date", "date"),
)
INDEXED_DAILY_SWAPS_LAYOUT = CsvLayout(
    *DAILY_SWAPS_LAYOUT.fields, Field("log_index", "int", "logIndex")
)

FILE_PREFIX = "stablecoin_txs_"
FILE_SUFFIX = ".csv"
FOLDER_PREFIX = "file_name="
TOMBSTONE_MARKER = "_RETIRED"


class DailyFiles(NamedTuple):
    """The loaded rows (`swap_files` columns plus `file_date`) and the loaded and skipped names."""

    rows: DataFrame
    loaded: list[str]
    skipped: list[str]


def daily_file_name(day: date | str) -> str:
    """Return the file name for a day, or a file name glob if `day` is a glob pattern."""
    return f"{FILE_PREFIX}{day}{FILE_SUFFIX}"


def daily_file_name_column(day: Column) -> Column:
    """Build the column expression equivalent of `daily_file_name`."""
    return concat(lit(FILE_PREFIX), day.cast("string"), lit(FILE_SUFFIX))


def parse_file_date(file_name: Column) -> Column:
    """Extract the date from a file name, or null if it contains no valid date."""
    return regexp_extract(file_name, "[0-9]{4}-[0-9]{2}-[0-9]{2}", 0).try_cast("date")


def _list_daily_entries(
    storage: Storage, folder: str, day_patterns: tuple[str, ...]
) -> list[DirectoryEntry]:
    entries = storage.entries(folder)
    normalized = (
        DirectoryEntry(name.removeprefix(FOLDER_PREFIX), path) for name, path in entries
    )
    matched = [
        e
        for e in normalized
        if any(fnmatchcase(e.name, daily_file_name(day)) for day in day_patterns)
    ]
    tombstoned = {
        name for name, _ in matched if storage.exists(_tombstone_path(folder, name))
    }
    return [entry for entry in matched if entry.name not in tombstoned]


def _tombstone_path(folder: str, file_name: str) -> str:
    return f"{folder}/{FOLDER_PREFIX}{file_name}/{TOMBSTONE_MARKER}"


def tombstone_daily_file(spark: SparkSession, folder: str, file_name: str) -> None:
    """Truncate a daily file and add a tombstone so it is treated as missing until rewritten."""
    DAILY_SWAPS_LAYOUT.write_without_rows(spark, folder, FOLDER_PREFIX + file_name)
    Storage(spark).create_text(_tombstone_path(folder, file_name), "")


def list_complete_file_names(spark: SparkSession, folder: str) -> set[str]:
    """Return the names of the daily files in a folder, excluding partially written ones."""
    storage = Storage(spark)
    entries = _list_daily_entries(storage, folder, ("*",))
    return {entry.name for entry in entries if storage.is_complete(entry.path)}


def read_daily_files(
    spark: SparkSession, folder: str, *day_patterns: str
) -> DailyFiles:
    """Load all daily files in a folder, or those whose day matches a glob such as `2025-03-*`.

    Skips files that don't start with one of the two supported headers, and plain files whose day
    was later re-collected into a partition folder. There is one file per day, and only its header
    line is read eagerly.
    """
    storage = Storage(spark)
    paths_by_header = {
        DAILY_SWAPS_LAYOUT.header: [],
        INDEXED_DAILY_SWAPS_LAYOUT.header: [],
    }
    loaded, skipped = [], []
    for name, path in _list_daily_entries(storage, folder, day_patterns or ("*",)):
        if (
            name not in loaded
            and (header := read_header(storage, path)) in paths_by_header
        ):
            paths_by_header[header].append(path)
            loaded.append(name)
        else:
            skipped.append(name)

    def read_layout(layout: CsvLayout) -> DataFrame:
        file_name = regexp_extract(
            "_metadata.file_path", f".*[/=]({FILE_PREFIX}[^/]*)", 1
        )
        if not paths_by_header[layout.header]:
            file_name = lit(None).cast("string")
        return layout.read(spark, paths_by_header[layout.header]).select(
            file_name.alias("file_name"), "*"
        )

    swaps_df = read_layout(INDEXED_DAILY_SWAPS_LAYOUT).unionByName(
        read_layout(DAILY_SWAPS_LAYOUT), allowMissingColumns=True
    )
    if skipped:
        log.warning(
            "skipped the unreadable swap files %s in %s", ", ".join(skipped), folder
        )
    dated_df = swaps_df.select(
        parse_file_date(col("file_name")).alias("file_date"), "*"
    )
    return DailyFiles(dated_df, sorted(loaded), sorted(skipped))


def write_daily_files(
    df: DataFrame, folder: str, layout: CsvLayout, file_names: Sequence[str]
) -> None:
    """Write daily files partitioned by `file_name`, whose values `file_names` must list.

    Only those days are overwritten. Each is marked complete once all its rows are written.
    """
    if not file_names:
        return
    # Rebalancing coalesces a small day into one part file and splits a large day across tasks.
    writer = layout.writer(
        df.hint("rebalance", "file_name"), partition_by=["file_name"]
    )
    writer.option("partitionOverwriteMode", "dynamic").save(folder)
    storage = Storage(df.sparkSession)
    for name in file_names:
        storage.mark_complete(f"{folder}/{FOLDER_PREFIX}{name}")
