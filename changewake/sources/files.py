"""Helpers for small control files on any file system that Spark can write to."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

_GLOB_CHARACTERS = frozenset("*?[]{}\\")
_RENAME_LOCK = threading.Lock()


class Folder:
    """A directory on shared storage, accessed through the Hadoop FileSystem API.

    An instance only deletes subdirectories that it allocated with `new_folder`.
    """

    def __init__(self, spark: SparkSession, location: str):
        if _GLOB_CHARACTERS.intersection(location):
            raise ValueError(
                f"Spark would read {location} as a pattern, not as one folder"
            )
        self.location = location.rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path("").getFileSystem(spark._jsc.hadoopConfiguration())
        self._made: set[str] = set()

    def exists(self, name: str = "") -> bool:
        """Return whether a file or directory with this name exists."""
        return self._system.exists(self._path(name))

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._system.mkdirs(self._path(""))

    def new_folder(self, prefix: str) -> str:
        """Allocate a unique subdirectory name starting with ``prefix`` and track it for cleanup."""
        name = f"{prefix}{uuid.uuid4().hex[:16]}"
        self._made.add(name)
        return name

    def discard(self, should_delete: Callable[[str], bool]) -> None:
        """Delete `new_folder` directories or their partitions where ``should_delete(path)``."""
        for subdir in sorted(self._made):
            for name in (
                subdir,
                *(f"{subdir}/{child}" for child in self.names(f"{subdir}/*=*")),
            ):
                if should_delete(f"{self.location}/{name}"):
                    self._system.delete(self._path(name), True)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted base names of all paths matching a glob pattern."""
        return [status.getPath().getName() for status in self._glob(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of `names`, if any, without fetching the others."""
        matches = self._glob(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Write a text file atomically. Return False if ``name`` already exists."""
        staging_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._path(staging_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return self.publish(staging_name, name)

    def publish(self, staging_name: str, name: str) -> bool:
        """Rename a staged file or directory to ``name``. Return False if ``name`` already exists.

        Mutual exclusion across processes relies on the file system's rename guarantees, as on HDFS.
        """
        with _RENAME_LOCK:
            if self.exists(name):
                return False
            if self._system.rename(self._path(staging_name), self._path(name)):
                return True
        if self.exists(name):
            return False
        raise OSError(f"Could not publish {self.location}/{name}")

    def _path(self, name: str):
        return self._path_class(f"{self.location}/{name}")

    def _glob(self, pattern: str):
        return self._system.globStatus(self._path(pattern)) or []
