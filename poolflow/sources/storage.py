"""Directory listing and small-file I/O on any Spark file system: HDFS, object stores or disk."""

import uuid
from contextlib import closing
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def _is_visible(name: str) -> bool:
    return not name.startswith(("_", "."))


class DirectoryEntry(NamedTuple):
    """A file or subfolder in a directory listing."""

    name: str
    path: str


class Storage:
    """Wraps the session's Hadoop FileSystem API for metadata only. Spark handles all data I/O."""

    def __init__(self, spark: SparkSession):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsc.hadoopConfiguration()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at the path."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def modified(self, path: str) -> datetime:
        """Return the modification time of a file, or of the newest file under a folder."""
        fs, hadoop_path = self._locate(path)
        # Object stores do not track modification times for folders.
        status = fs.getFileStatus(hadoop_path)
        modified_at = datetime.fromtimestamp(status.getModificationTime() / 1000, UTC)
        children = [] if status.isFile() else self.entries(path)
        return max(
            (self.modified(entry.path) for entry in children), default=modified_at
        )

    def is_complete(self, path: str) -> bool:
        """Return whether the path is a regular file or a folder with a `_SUCCESS` marker."""
        fs, hadoop_path = self._locate(path)
        return fs.isFile(hadoop_path) or self.exists(f"{path}/{SUCCESS_MARKER}")

    def entries(self, folder: str) -> list[DirectoryEntry]:
        """List a folder's entries sorted by name, skipping hidden files as Spark's readers do."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        names = sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )
        return [
            DirectoryEntry(name, f"{folder}/{name}")
            for name in names
            if _is_visible(name)
        ]

    def any_file(self, path: str) -> str | None:
        """Return the path if it is a file, else its first visible entry, without a full listing."""
        fs, hadoop_path = self._locate(path)
        if fs.isFile(hadoop_path):
            return path
        listing = fs.listStatusIterator(hadoop_path)
        while listing.hasNext():
            if _is_visible(name := listing.next().getPath().getName()):
                return f"{path}/{name}"
        return None

    def size_of(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def read_start(self, path: str, size: int) -> bytes:
        """Read up to `size` bytes from the start of a file."""
        fs, hadoop_path = self._locate(path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readNBytes(size))

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file written by `create_text`."""
        fs, hadoop_path = self._locate(path)
        return self.read_start(path, fs.getFileStatus(hadoop_path).getLen()).decode()

    def create_text(self, path: str, text: str) -> None:
        """Create a UTF-8 text file using `create_file`."""
        self.create_file(path, text.encode())

    def create_file(self, path: str, content: bytes) -> None:
        """Atomically create a small file. Raises `FileExistsError` if it already exists."""
        fs, hadoop_path = self._locate(path)
        temp_path = self._path(hadoop_path.getParent(), f"_draft-{uuid.uuid4().hex}")
        with closing(fs.create(temp_path)) as stream:
            stream.write(content)
        if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            raise FileExistsError(f"another writer has created {path}")

    def mark_complete(self, folder: str) -> None:
        """Mark the folder as fully written by creating a `_SUCCESS` marker."""
        fs, marker_path = self._locate(f"{folder}/{SUCCESS_MARKER}")
        fs.createNewFile(marker_path)

    def new_folder(self, parent: str) -> "OwnFolder":
        """Create a uniquely named folder under `parent`."""
        name = uuid.uuid4().hex
        fs, hadoop_path = self._locate(f"{parent}/{name}")
        fs.mkdirs(hadoop_path)
        return OwnFolder(name, f"{parent}/{name}", fs, hadoop_path)


class OwnFolder:
    """A folder created by the current run. These are the only folders poolflow deletes."""

    def __init__(self, name: str, path: str, system, hadoop_path):
        self.name = name
        self.path = path
        self._system = system
        self._location = hadoop_path

    def close_at_exit(self) -> None:
        """Delete the folder on application exit, unless it is closed first."""
        self._system.deleteOnExit(self._location)

    def remove_entry(self, name: str) -> None:
        """Delete a file or subfolder that the current run wrote to this folder."""
        self._system.delete(self._location.suffix(f"/{name}"), True)

    def close(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
