"""The version log of a stored table, and detection of its unreferenced data folders."""

import json
import re
from collections.abc import Collection
from datetime import datetime, timedelta
from typing import NamedTuple

from poolflow.days import utc_now
from poolflow.errors import InvalidInputError, NotFoundError
from poolflow.sources.storage import Storage

PARTITION_COLUMN = "part"
INDEX_FOLDER = "_index"
DATA_FOLDER_PATTERN = re.compile(f"data/[0-9a-f]{{32}}/{PARTITION_COLUMN}=[^/]*")

# Retention states of a data folder, from highest to lowest precedence.
LIVE = "live"
AWAITED = "awaited"
RECENT = "recent"
DEAD = "dead"


class TableVersion(NamedTuple):
    """A table snapshot: root-relative `folders` by partition, and commit metadata in `notes`.

    Jobs record their progress in `notes` so that it is committed atomically with their data.
    """

    number: int
    folders: dict[str, list[str]]
    notes: dict

    def folders_of(self, partitions: Collection[str] | None = None) -> set[str]:
        """Return the folders of the given partitions, or of all partitions by default."""
        selected = self.folders if partitions is None else partitions
        return {
            folder
            for partition in selected
            for folder in self.folders.get(partition, ())
        }

    def without(self, excluded_folders: Collection[str]) -> dict[str, list[str]]:
        """Return the remaining folders by partition, dropping partitions that become empty."""
        remaining = {
            partition: [folder for folder in folders if folder not in excluded_folders]
            for partition, folders in self.folders.items()
        }
        return {
            partition: folders for partition, folders in remaining.items() if folders
        }


def folder_of(path: str) -> str:
    """Return the data folder containing a file, relative to the table root."""
    return DATA_FOLDER_PATTERN.findall(path)[-1]


def index_of(folder: str) -> str:
    """Return the index path for a data folder. The index may not exist."""
    write_dir, _, name = folder.rpartition("/")
    return f"{write_dir}/{INDEX_FOLDER}/{name}"


class VersionLog:
    """The commit log of the table at `root`. Version 0 is the empty table before any commit."""

    def __init__(self, storage: Storage, root: str):
        self._storage = storage
        self._root = root
        self._newest_seen = 1

    def at(self, number: int | None = None) -> TableVersion:
        """Load the given version, or the current one by default."""
        number = self._newest() if number is None else number
        if not number:
            return TableVersion(0, {}, {})
        if not self._storage.exists(self._file(number)):
            raise NotFoundError(f"the table {self._root} has no version {number}")
        content = json.loads(self._storage.read_text(self._file(number)))
        if not isinstance(content.get("folders"), dict):
            content = {"folders": content, "notes": {}}  # Legacy poolflow 0.2 format
        return TableVersion(number, content["folders"], content["notes"])

    def commit(self, version: TableVersion) -> None:
        """Commit a new current version, unless another writer has already committed its number."""
        content = json.dumps({"folders": version.folders, "notes": version.notes})
        self._storage.create_text(self._file(version.number), content)

    def folders_on_disk(self) -> list[str]:
        """List the data folders of all versions and aborted writes, ignoring unrelated paths."""
        candidates = (
            f"data/{write_dir.name}/{entry.name}"
            for write_dir in self._storage.entries(f"{self._root}/data")
            for entry in self._storage.entries(write_dir.path)
        )
        return list(filter(DATA_FOLDER_PATTERN.fullmatch, candidates))

    def folder_states(
        self, grace_period: timedelta, awaited_version: int = 0
    ) -> dict[str, str]:
        """Return the retention state of each data folder.

        Folders of the current version are `LIVE`. Those of `awaited_version`, which a derived table
        still has to catch up from, are `AWAITED`. A folder is `RECENT` if it belongs to a version
        that was current within `grace_period`, or was written in that period and may be about to be
        committed. The rest are `DEAD`: no job started within `grace_period` can need them.
        """
        if grace_period < timedelta(0):
            raise InvalidInputError("the grace period can't be negative")
        cutoff = utc_now() - grace_period
        version = self.at()
        states = dict.fromkeys(self.at(awaited_version).folders_of(), AWAITED)
        states |= dict.fromkeys(version.folders_of(), LIVE)
        while (
            version.number
            and self._storage.modified(self._file(version.number)) > cutoff
        ):
            version = self.at(version.number - 1)
            states = dict.fromkeys(version.folders_of(), RECENT) | states

        def classify_by_age(folder: str) -> str:
            return (
                RECENT
                if self._storage.modified(f"{self._root}/{folder}") > cutoff
                else DEAD
            )

        return {
            folder: states.get(folder) or classify_by_age(folder)
            for folder in self.folders_on_disk()
        }

    def dead_folders(
        self, grace_period: timedelta, awaited_version: int = 0
    ) -> list[str]:
        """Return the paths of the folders that `folder_states` marks `DEAD`, and their indexes."""
        states = self.folder_states(grace_period, awaited_version)
        dead_paths = [
            f"{self._root}/{folder}"
            for folder, state in states.items()
            if state == DEAD
        ]
        return dead_paths + list(
            filter(self._storage.exists, map(index_of, dead_paths))
        )

    def _newest(self) -> int:
        """Find the latest version by exponential search, which relies on contiguous numbers."""
        number, step = self._newest_seen, 1
        if not self._storage.exists(self._file(number)):
            version_files = self._storage.entries(f"{self._root}/versions")
            if not version_files:
                return 0
            number = int(version_files[-1].name.removesuffix(".json"))
        while step:
            if self._storage.exists(self._file(number + step)):
                number, step = number + step, 2 * step
            else:
                step //= 2
        self._newest_seen = number
        return number

    def _file(self, number: int) -> str:
        return f"{self._root}/versions/{number:010d}.json"
