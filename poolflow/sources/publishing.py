"""Overwrite published outputs while keeping a complete copy available to readers."""

from collections.abc import Callable

from poolflow.errors import NotFoundError
from poolflow.sources.storage import Storage

STANDBY_FOLDER = "standby"


def publish(
    storage: Storage, write: Callable[[str, str], str], folder: str, name: str
) -> str:
    """Publish output `name` to `folder` using `write`, keeping a complete copy if interrupted.

    Before a complete output is overwritten, the new version is written to the standby folder. An
    incomplete output is overwritten directly, leaving its standby copy intact as the fallback.
    """
    if storage.is_complete(f"{folder}/{name}"):
        write(f"{folder}/{STANDBY_FOLDER}", name)
    return write(folder, name)


def resolve_published_path(storage: Storage, folder: str, name: str) -> str:
    """Return the path of a published output, or of its standby copy if the output is incomplete."""
    for path in (f"{folder}/{name}", f"{folder}/{STANDBY_FOLDER}/{name}"):
        if storage.is_complete(path):
            return path
    raise NotFoundError(f"{name} has not been published in {folder}")
