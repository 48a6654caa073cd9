"""Versioned Parquet tables with atomic commits and snapshot reads.

Overwriting a Parquet folder loses data if the job fails midway. Each change is therefore written
to a new folder, then committed by a small version file that lists the table's folders. A failure
at any point leaves either the old or the new version, and only folders that lose rows are
rewritten. Two versions can thus differ only in the folders they don't share, so `changes` reads
only those. A table supports one writer at a time.

Superseded folders remain until `vacuum`, which deletes only those written by the same run.
`superseded_folders` lists the ones left by earlier runs so they can be cleaned up separately.
"""

from collections import Counter
from collections.abc import Callable, Collection, Iterable, Sequence
from datetime import timedelta
from functools import partial, reduce
from itertools import count
from operator import and_
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, expr, lit
from pyspark.sql.types import DateType, IntegralType, StructType

from poolflow.errors import NotFoundError
from poolflow.operators.joins import get_unused_column_name
from poolflow.operators.merging import diff_rows
from poolflow.session import run_concurrently
from poolflow.sources.scratch import observe_metrics, staged
from poolflow.sources.storage import OwnFolder, Storage
from poolflow.sources.table_versions import (
    INDEX_FOLDER,
    PARTITION_COLUMN,
    TableVersion,
    VersionLog,
    folder_of,
)
from poolflow.sources.tables import create_empty_df, create_local_df

# Filters a DataFrame's rows without changing its columns.
RowSelector = Callable[[DataFrame], DataFrame]

FOLDER_REPORT_SCHEMA = """
    folder string, partition_name string, state string, bytes bigint, row_count bigint"""


class _WriteGroup(NamedTuple):
    """The remaining partition folders of one write, and their compaction tier (merge count)."""

    entries: set[str]
    tier: int


class StoredTable:
    """A versioned table at `root`. `partition_by` is a low-cardinality SQL expression, e.g. month.

    With `sort_by`, a write rebalances each partition into as few files as its size allows and sorts
    them by that column, so that filters on it can skip most of a file.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        partition_by: str = "'all'",
        sort_by: str | None = None,
    ):
        self.root = root
        self.spark = spark
        self._storage = Storage(spark)
        self._versions = VersionLog(self._storage, root)
        self._schema = schema
        self._partition = expr(partition_by).cast("string").alias(PARTITION_COLUMN)
        self._sort_by = sort_by
        self._written: dict[OwnFolder, _WriteGroup] = {}

    @property
    def version(self) -> int:
        """The number of commits so far; 0 if the table has never been written."""
        return self._versions.at().number

    @property
    def notes(self) -> dict:
        """The commit metadata accumulated since the last full overwrite."""
        return self._versions.at().notes

    def folders(self) -> dict[str, list[str]]:
        """Return the current version's folders by partition, relative to the table root."""
        return self._versions.at().folders

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later commits."""
        return self._read(self._versions.at().folders_of(partitions))

    def read_noted(
        self, select_partitions: Callable[[dict], Collection[str]]
    ) -> DataFrame:
        """Read the partitions selected from the commit metadata, using one version for both."""
        current = self._versions.at()
        return self._read(current.folders_of(select_partitions(current.notes)))

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values of the given rows."""
        return rows.agg(collect_set(self._partition)).collect()[0][0]

    def read_matching(self, rows: DataFrame, column: str) -> DataFrame:
        """Read the stored rows whose `column` value (a day or an hour) appears in `rows`."""
        partition_values = rows.select(self._partition, column).distinct().collect()
        stored_df = self.read({partition for partition, _ in partition_values})
        return stored_df.filter(
            col(column).isin([value for _, value in partition_values])
        )

    def changed_partitions(self, since: int) -> list[str]:
        """Return the partitions added, rewritten or dropped after version `since`."""
        old = self._versions.at(since).folders
        new = self.folders()
        return sorted(name for name in old | new if old.get(name) != new.get(name))

    def changes(
        self,
        keys: Sequence[str],
        value_columns: Sequence[str],
        since: int,
        until: int | None = None,
    ) -> DataFrame:
        """Compare two versions with `diff_rows`. `until` defaults to the current version."""
        old, new = (self._versions.at(number).folders_of() for number in (since, until))
        if not all(
            self._storage.exists(f"{self.root}/{folder}") for folder in old ^ new
        ):
            raise NotFoundError(
                f"some rows of these versions of {self.root} have been freed"
            )
        return diff_rows(
            self._read(old - new), self._read(new - old), keys, value_columns
        )

    def create_if_absent(self, rows: DataFrame) -> None:
        """Initialize the table with the given rows if it has never been written."""
        if not self.version:
            self.replace(rows)

    def replace(
        self, rows: DataFrame, partitions: Collection[str] | None = None, **notes
    ) -> None:
        """Overwrite the whole table, or only the given partitions, with `rows`."""
        current = self._versions.at()
        base = self._versions.at(0) if partitions is None else current
        folders = {
            name: paths
            for name, paths in base.folders.items()
            if name not in partitions
        }
        self._commit(
            [rows], TableVersion(current.number + 1, folders, base.notes | notes)
        )

    def append(self, rows: DataFrame, **notes) -> None:
        """Append rows without rewriting existing data."""
        self.replace(rows, (), **notes)

    def note(self, **notes) -> None:
        """Make a metadata-only commit, unless the metadata is unchanged."""
        current = self._versions.at()
        if current.notes | notes != current.notes:
            new_version = TableVersion(
                current.number + 1, current.folders, current.notes | notes
            )
            self._versions.commit(new_version)

    def missing(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose key is not in the table yet.

        `rows` must be materialized, and the key must determine the partition. Stored files are
        pruned by the range of the first key column, so put a time-correlated column first.
        """
        stats_df = rows.agg(
            collect_set(self._partition), F.min(keys[0]), F.max(keys[0])
        )
        affected_partitions, min_key, max_key = stats_df.collect()[0]
        if not affected_partitions:
            return rows
        candidates_df = self.read(affected_partitions).filter(
            col(keys[0]).between(min_key, max_key)
        )
        return _join_on_keys(rows, candidates_df, keys, "left_anti")

    def insert_missing(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Insert the rows returned by `missing`. Keys must be unique within `rows`."""
        if not self.folders():
            self.append(rows)
            return
        with staged(rows) as incoming_df:
            if not incoming_df.isEmpty():
                self.append(self.missing(incoming_df, keys))

    def locate(
        self, selector: RowSelector, partitions: Collection[str] | None = None
    ) -> Counter[str]:
        """Count the matching rows in each folder that has any, optionally limited to partitions."""
        return self._count_by_folder(
            self._versions.at().folders_of(partitions), selector
        )

    def rewrite(
        self,
        folders: Collection[str],
        selector: RowSelector,
        new_rows: DataFrame | None = None,
        **notes,
    ) -> None:
        """Rewrite folders to retain only the selected rows, and append `new_rows`, in one commit.

        Retained and new rows go to separate folders. Rows that are replaced on every run therefore
        don't force repeated rewrites of stable rows, and add only their own size to superseded
        storage.
        """
        current = self._versions.at()
        dfs = [selector(self._read(folders))] if folders else []
        dfs += [] if new_rows is None else [new_rows]
        unchanged_folders = current.without(folders)
        self._commit(
            dfs,
            TableVersion(current.number + 1, unchanged_folders, current.notes | notes),
        )

    def replace_where(
        self, condition: Column, rows: DataFrame, partitions: Collection[str], **notes
    ) -> None:
        """Replace the stored rows that match `condition` in the given partitions with `rows`."""
        matched_folders = self.locate(lambda df: df.filter(condition), partitions)
        is_retained = ~condition.eqNullSafe(True)
        self.rewrite(matched_folders, lambda df: df.filter(is_retained), rows, **notes)

    def upsert(self, rows: DataFrame, keys: Sequence[str], **notes) -> None:
        """Insert rows, replacing stored rows with the same key, which must determine the partition.

        Stored files are pruned by the ranges of the date and integer key columns. Rows with new
        keys cause no rewrites.
        """
        if not self.folders():
            self.append(rows, **notes)
            return
        key_types = {
            key: StructType.fromDDL(self._schema)[key].dataType for key in keys
        }
        range_keys = [
            key for key in keys if isinstance(key_types[key], DateType | IntegralType)
        ]
        key_bounds = [
            array(F.min(key), F.max(key)).cast("array<string>") for key in range_keys
        ]
        rows, observation = observe_metrics(
            rows.select(self._typed()),
            touched=collect_set(self._partition),
            ends=array(*key_bounds),
        )
        with staged(rows) as incoming_df:
            if not (affected_partitions := list(observation.get["touched"])):
                self.note(**notes)
                return
            in_range = lit(True)
            for key, bounds in zip(range_keys, observation.get["ends"], strict=True):
                lower, upper = (lit(bound).cast(key_types[key]) for bound in bounds)
                in_range &= col(key).between(lower, upper) | col(key).isNull()
            join_incoming = partial(_join_on_keys, others=incoming_df, keys=keys)
            matched_folders = self.locate(
                lambda df: join_incoming(df.filter(in_range), how="left_semi"),
                affected_partitions,
            )
            self.rewrite(
                matched_folders,
                partial(join_incoming, how="left_anti"),
                incoming_df,
                **notes,
            )

    def delete_below(self, column: str, threshold: object) -> int:
        """Delete the rows where `column` is less than `threshold`, and return the deleted count."""
        is_expired = col(column) < lit(threshold)
        folders = self._folders_below(column, threshold)
        if counts := self._count_by_folder(folders, lambda df: df.filter(is_expired)):
            self.rewrite(
                counts, lambda df: df.filter(~is_expired | col(column).isNull())
            )
        return counts.total()

    def compact(self) -> None:
        """Compact each partition that spans multiple folders into a single folder."""
        if fragmented := [
            name for name, folders in self.folders().items() if len(folders) > 1
        ]:
            self.replace(self.read(fragmented), fragmented)

    def merge_appends(self, fan_in: int) -> None:
        """Run tiered compaction on the folders this instance wrote, to limit small files.

        Once a partition has `fan_in` folders in one tier, they are merged into one folder of the
        next tier. Folder count and write amplification thus grow logarithmically with the appends.
        Folders from earlier runs are left to `compact`, because `vacuum` could not delete them.
        """
        for tier in count():
            write_ids = {
                target.name
                for target, group in self._written.items()
                if group.tier == tier
            }
            if len(write_ids) < max(fan_in, 2):
                return
            current, to_merge = self._versions.at(), set()
            for folders in current.folders.values():
                tier_folders = [
                    folder for folder in folders if folder.split("/")[1] in write_ids
                ]
                to_merge.update(tier_folders if len(tier_folders) >= fan_in else ())
            if not to_merge:
                return
            rows = (
                self._read(to_merge)
                if self._sort_by
                else self._read(to_merge).hint("rebalance")
            )
            version = TableVersion(
                current.number + 1, current.without(to_merge), current.notes
            )
            self._commit([rows], version, tier + 1)

    def vacuum(self, grace_versions: int = 0) -> None:
        """Delete the folders this instance wrote that the table no longer references.

        The `grace_versions` versions before the current one are retained for in-flight readers.
        Folders of retained versions are never touched, so an interrupted vacuum loses no data.
        """
        version = self.version
        retained_versions = range(max(version - grace_versions, 1), version + 1)
        referenced = {
            folder
            for number in retained_versions
            for folder in self._versions.at(number).folders_of()
        }
        for target, (entries, _) in list(self._written.items()):
            unreferenced = {
                name
                for name in entries
                if f"data/{target.name}/{name}" not in referenced
            }
            if unreferenced == entries:
                target.close()
                del self._written[target]
            else:
                for name in unreferenced:
                    target.remove_entry(name)
                    target.remove_entry(f"{INDEX_FOLDER}/{name}")
                entries -= unreferenced

    def superseded_folders(
        self, grace_period: timedelta = timedelta(0), awaited_version: int = 0
    ) -> list[str]:
        """List folders used only by aborted writes or versions superseded over `grace_period` ago.

        They are safe to delete at any time, provided no job or reader runs longer than that.
        Folders of `awaited_version` are never included.
        """
        return self._versions.dead_folders(grace_period, awaited_version)

    def folder_report(
        self, grace_period: timedelta = timedelta(0), awaited_version: int = 0
    ) -> DataFrame:
        """Report each `folder` on disk with its `partition_name`, `state`, `bytes`, `row_count`."""
        states = self._versions.folder_states(grace_period, awaited_version)
        counts = self._count_by_folder(states, lambda df: df)
        size_of = self._storage.size_of
        report_rows = [
            (
                folder,
                folder.partition("=")[2],
                state,
                size_of(f"{self.root}/{folder}"),
                counts[folder],
            )
            for folder, state in states.items()
        ]
        return create_local_df(self.spark, report_rows, FOLDER_REPORT_SCHEMA)

    def usage(self) -> tuple[int, int]:
        """Return the row count and size in bytes of all data files, including superseded ones."""
        folders = self._versions.folders_on_disk()
        sizes = (self._storage.size_of(f"{self.root}/{folder}") for folder in folders)
        return self._read(folders).count(), sum(sizes)

    def _folders_below(self, column: str, threshold: object) -> set[str]:
        """Return the folders that may contain a `column` value below `threshold`."""
        return self._versions.at().folders_of()

    def _count_by_folder(
        self, folders: Collection[str], selector: RowSelector
    ) -> Counter[str]:
        counts, rows = Counter(), self._read(folders)
        if folders:
            path_column = get_unused_column_name(rows)
            selected_df = selector(
                rows.withColumn(path_column, col("_metadata.file_path"))
            )
            # Collects one row per file, no more than Spark lists for any scan of the table.
            for uri, row_count in selected_df.groupBy(path_column).count().collect():
                counts[folder_of(unquote(uri))] += row_count
        return counts

    def _typed(self) -> list[Column]:
        return [
            col(field.name).cast(field.dataType)
            for field in StructType.fromDDL(self._schema)
        ]

    def _commit(
        self, dfs: Sequence[DataFrame], version: TableVersion, tier: int = 0
    ) -> None:
        """Write each DataFrame to new folders, add those folders to `version` and commit it."""
        targets = [self._storage.new_folder(f"{self.root}/data") for _ in dfs]
        self._written |= {target: _WriteGroup(set(), tier) for target in targets}
        typed_dfs = (df.select(*self._typed(), self._partition) for df in dfs)
        write_tasks = [
            partial(self._write, *args) for args in zip(typed_dfs, targets, strict=True)
        ]
        run_concurrently(self.spark, write_tasks)
        for target in targets:
            for name, _ in self._storage.entries(target.path):
                self._written[target].entries.add(name)
                partition = name.removeprefix(f"{PARTITION_COLUMN}=")
                version.folders.setdefault(partition, []).append(
                    f"data/{target.name}/{name}"
                )
        self._versions.commit(version)

    def _write(self, rows: DataFrame, target: OwnFolder) -> None:
        if self._sort_by:
            rows = rows.hint("rebalance", PARTITION_COLUMN).sortWithinPartitions(
                PARTITION_COLUMN, self._sort_by
            )
        rows.write.partitionBy(PARTITION_COLUMN).mode("append").parquet(target.path)

    def _read(self, paths: Iterable[str], schema: str | None = None) -> DataFrame:
        """Read files or folders whose paths are relative to the table root."""
        if not (paths := [f"{self.root}/{path}" for path in sorted(paths)]):
            return create_empty_df(self.spark, schema or self._schema)
        return self._scan(paths, schema or self._schema)

    def _scan(self, paths: list[str], schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


class TextTable(StoredTable):
    """A single-column (`line_text`) table stored as plain text files for non-Spark consumers."""

    def __init__(self, spark: SparkSession, root: str, partition_by: str = "'all'"):
        super().__init__(spark, root, "line_text string", partition_by)

    def _commit(
        self, dfs: Sequence[DataFrame], version: TableVersion, tier: int = 0
    ) -> None:
        super()._commit(
            dfs, version._replace(notes=version.notes | {"format": "text"}), tier
        )

    def _write(self, rows: DataFrame, target: OwnFolder) -> None:
        rows.write.partitionBy(PARTITION_COLUMN).mode("append").text(target.path)

    def _scan(self, paths: list[str], schema: str) -> DataFrame:
        return self.spark.read.text(paths, lineSep="\n", recursiveFileLookup=True).toDF(
            "line_text"
        )


def discover_tables(spark: SparkSession, folder: str) -> dict[str, StoredTable]:
    """Return the tables in a warehouse, route state or stream folder by name (maintenance only)."""

    def open_table(path: str) -> StoredTable:
        table = StoredTable(spark, path, f"{PARTITION_COLUMN} string")
        return TextTable(spark, path) if table.notes.get("format") == "text" else table

    storage = Storage(spark)
    entries = storage.entries(folder)
    return {
        name: open_table(path)
        for name, path in entries
        if storage.exists(f"{path}/versions")
    }


def _join_on_keys(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    join_condition = reduce(and_, (rows[key].eqNullSafe(others[key]) for key in keys))
    return rows.join(others, join_condition, how)
