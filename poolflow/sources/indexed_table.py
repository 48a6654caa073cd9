"""Stored tables with a file-level index for data skipping.

Each write is followed by a small Parquet index stored alongside the data. It maps 64-bit key hashes
and the min/max values of selected columns to data files. The version file is committed after both
are written, so no version contains rows missing from its index, and an index is deleted with its
folder. A lookup filters or joins the index to prune files, and Spark reads the remaining ones.

The index uses hashes rather than Bloom filters because a daily load looks up so many keys that any
false positive rate would cause every file to match.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    lit,
    regexp_extract,
    struct,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType, TimestampType

from poolflow.functions.numbers import zero_if_null
from poolflow.operators.joins import Dimension
from poolflow.sources.storage import OwnFolder
from poolflow.sources.stored_table import StoredTable
from poolflow.sources.table_versions import (
    INDEX_FOLDER,
    PARTITION_COLUMN,
    folder_of,
    index_of,
)
from poolflow.sources.tables import create_local_df

# `low` holds the key hash for key lookups, and the file's row count for `FILE_LIST_LOOKUP`.
INDEX_SCHEMA = "lookup string, low bigint, high bigint, file string"
FILE_LIST_LOOKUP = ""
INDEX_PARTITION_COLUMN = "shelf"
# Up to this many keys are pushed down to the scans as a predicate, which also skips row groups.
MAX_PUSHDOWN_KEYS = 32


class IndexSpec(NamedTuple):
    """Index definition for a table.

    `keys` maps each lookup name to its key columns. `ranges` lists the integer or timestamp columns
    that support range lookups. `clustering` lists SQL expressions that co-locate the rows of a
    lookup: the first must have low cardinality and defines a subpartition, and the rest define the
    sort order of its files.
    """

    keys: Mapping[str, Sequence[str]]
    ranges: Sequence[str] = ()
    clustering: Sequence[str] = ()


class LookupResult(NamedTuple):
    """A lookup's matching `rows`, plus the indexed `files` and `unindexed` folders it scans."""

    rows: DataFrame
    files: list[str]
    unindexed: list[str]
    index: DataFrame

    @property
    def folders(self) -> set[str]:
        """The folders that may contain matching rows."""
        return {*map(folder_of, self.files), *self.unindexed}

    def report(self) -> dict[str, int]:
        """Return scan statistics for the lookup, computed from the index only."""
        scanned_files = [(file, True) for file in self.files]
        scanned_df = create_local_df(
            self.rows.sparkSession, scanned_files, "file string, opened boolean"
        )
        files_df = self.index.filter(col("lookup") == FILE_LIST_LOOKUP).join(
            scanned_df, "file", "left"
        )
        stats_df = files_df.agg(
            count("opened").alias("files_read"),
            count("*").alias("files"),
            zero_if_null(F.sum(when(col("opened"), col("low")))).alias("rows_read"),
            zero_if_null(F.sum("low")).alias("rows"),
        )
        return stats_df.collect()[0].asDict() | {
            "unindexed_folders_read": len(self.unindexed)
        }


class IndexedTable(StoredTable):
    """A stored table with `indexes`. Folders written without an index are always scanned."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        partition_by: str,
        indexes: IndexSpec,
        sort_by: str | None = None,
    ):
        super().__init__(spark, root, schema, partition_by, sort_by)
        self._indexes = indexes

    def find(self, lookup: str, keys_df: DataFrame) -> LookupResult:
        """Return each row whose key is in `keys_df`, once. `keys_df` is evaluated repeatedly."""
        key_columns = list(self._indexes.keys[lookup])
        key_hash = xxhash64(*key_columns).alias("low")
        index_df, unindexed = self._index()
        entries_df = index_df.filter(col("lookup") == lookup)

        key_rows = keys_df.select(*key_columns, key_hash).take(MAX_PUSHDOWN_KEYS + 1)
        if len(key_rows) <= MAX_PUSHDOWN_KEYS:
            result = self._open(
                entries_df.filter(_matches_any_key(key_rows, ["low"])),
                index_df,
                unindexed,
            )
            return result._replace(
                rows=result.rows.filter(_matches_any_key(key_rows, key_columns))
            )

        hashes = Dimension.measure(keys_df.select(key_hash).distinct())
        result = self._open(
            hashes.join(entries_df, "low", "left_semi"), index_df, unindexed
        )
        df = result.rows
        if hashes.is_small:
            df = hashes.join(df.select("*", key_hash), "low", "left_semi")
        df = df.join(keys_df.select(key_columns).distinct(), key_columns, "left_semi")
        return result._replace(rows=df.select(result.rows.columns))

    def find_between(self, column: str, start: object, end: object) -> LookupResult:
        """Return the rows whose `column` is between `start` and `end`, inclusive."""
        low, high = (self._ordinal(column, lit(bound)) for bound in (start, end))
        index_df, unindexed = self._index()
        overlaps = (
            (col("lookup") == column) & (col("low") <= high) & (col("high") >= low)
        )
        result = self._open(index_df.filter(overlaps), index_df, unindexed)
        return result._replace(rows=result.rows.filter(col(column).between(start, end)))

    def compact(self) -> None:
        """Rewrite partitions with unindexed folders to backfill their index, then compact."""
        unindexed = set(self._index()[1])
        if partitions := [
            name
            for name, folders in self.folders().items()
            if unindexed.intersection(folders)
        ]:
            self.replace(self.read(partitions), partitions)
        super().compact()

    def _folders_below(self, column: str, limit: object) -> set[str]:
        if column not in self._indexes.ranges:
            return super()._folders_below(column, limit)
        index_df, unindexed = self._index()
        below_limit = (col("lookup") == column) & (
            col("low") < self._ordinal(column, lit(limit))
        )
        return self._open(index_df.filter(below_limit), index_df, unindexed).folders

    def _index(self) -> tuple[DataFrame, list[str]]:
        folders = self._versions.at().folders_of()
        indexed = {
            folder
            for folder in folders
            if self._storage.exists(f"{self.root}/{index_of(folder)}")
        }
        return self._read(map(index_of, indexed), INDEX_SCHEMA), sorted(
            folders - indexed
        )

    def _open(
        self, entries_df: DataFrame, index_df: DataFrame, unindexed: list[str]
    ) -> LookupResult:
        # Only file names are collected to the driver, no more than Spark lists for any table scan.
        files = sorted(
            entry.file for entry in entries_df.select("file").distinct().collect()
        )
        return LookupResult(self._read(files + unindexed), files, unindexed, index_df)

    def _ordinal(self, column: str, value: Column) -> Column:
        is_timestamp = (
            StructType.fromDDL(self._schema)[column].dataType == TimestampType()
        )
        return unix_micros(value) if is_timestamp else value.cast("bigint")

    def _write(self, df: DataFrame, target: OwnFolder) -> None:
        if self._indexes.clustering:
            subpartition_expr, *sort_exprs = map(expr, self._indexes.clustering)
            sort_keys = [PARTITION_COLUMN, INDEX_PARTITION_COLUMN, *sort_exprs]
            clustered_df = df.withColumn(
                INDEX_PARTITION_COLUMN, subpartition_expr
            ).repartitionByRange(*sort_keys)
            writer = clustered_df.sortWithinPartitions(*sort_keys).write.partitionBy(
                PARTITION_COLUMN, INDEX_PARTITION_COLUMN
            )
            writer.mode("append").parquet(target.path)
        else:
            super()._write(df, target)
        if self._storage.entries(target.path):
            entries_df = self._entries(f"data/{target.name}").hint(
                "rebalance", PARTITION_COLUMN
            )
            writer = entries_df.sortWithinPartitions(
                PARTITION_COLUMN, "lookup", "low"
            ).write
            writer.partitionBy(PARTITION_COLUMN).parquet(
                f"{target.path}/{INDEX_FOLDER}"
            )

    def _entries(self, data_dir: str) -> DataFrame:
        """Build the index entries for the files that a single write produced in `data_dir`."""

        def build_entry(lookup: str, low: Column, high: Column | None = None) -> Column:
            fields = {
                "lookup": lit(lookup),
                "low": low,
                "high": lit(high).cast("bigint"),
            }
            return struct(*(value.alias(name) for name, value in fields.items()))

        key_entries = [
            build_entry(name, xxhash64(*columns))
            for name, columns in self._indexes.keys.items()
        ]
        range_entries = [
            build_entry(
                column,
                *(self._ordinal(column, agg_fn(column)) for agg_fn in (F.min, F.max)),
            )
            for column in self._indexes.ranges
        ]
        relative_path = regexp_extract("_metadata.file_path", f"{data_dir}/.*", 0)
        df = self._read([data_dir]).withColumn("file", relative_path)
        file_stats_df = df.groupBy("file").agg(
            inline(array(build_entry(FILE_LIST_LOOKUP, count("*")), *range_entries))
        )
        entries_df = file_stats_df.union(
            df.select("file", inline(array(*key_entries))).distinct()
        )
        return entries_df.withColumn(
            PARTITION_COLUMN, regexp_extract("file", f"/{PARTITION_COLUMN}=([^/]*)", 1)
        )


def _matches_any_key(key_rows: Sequence, columns: Sequence[str]) -> Column:
    predicates = (
        reduce(and_, (col(name) == row[name] for name in columns)) for row in key_rows
    )
    return reduce(or_, predicates, lit(False))
