"""File utilities built on the Hadoop FileSystem API, so they work on any path Spark can read."""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import SparkSession

# By default, a file stream skips any file that is a week older than the newest one.
NO_FILE_AGE_LIMIT = {"maxFileAge": "36500d"}


class StorageUsage(NamedTuple):
    files: int
    bytes: int


class FileSystemClient:
    """A client for the Hadoop file system that contains `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the path as Spark reports it: absolute, with a scheme and no trailing slash."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names_in(self, directory: str, pattern: str = "*") -> list[str]:
        """List the sorted names directly in `directory` that match a glob; empty if it is missing."""
        if not self.exists(directory):
            return []
        glob_filter = getattr(self._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
        entries = self._system.listStatus(self._path(directory), glob_filter)
        return sorted(entry.getPath().getName() for entry in entries)

    def footprint(self, paths: Iterable[str]) -> StorageUsage:
        """Return the count and total size of the data files at or under these paths."""
        file_count = size = 0
        for path in paths:
            summary = self._system.getContentSummary(self._path(path))
            has_success_marker = summary.getDirectoryCount() and self.exists(
                f"{path}/_SUCCESS"
            )
            file_count = file_count + summary.getFileCount() - has_success_marker
            size = size + summary.getLength()
        return StorageUsage(file_count, size)

    def read_text(self, path: str) -> str:
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def rename(self, path: str, new_path: str) -> None:
        if not self._system.rename(self._path(path), self._path(new_path)):
            raise OSError(f"{path} could not be renamed to {new_path}.")

    def create(self, path: str, content: str | bytes = "") -> None:
        """Write a new file, failing if it already exists."""
        with closing(self._system.create(self._path(path), False)) as stream:
            stream.write(content.encode() if isinstance(content, str) else content)

    def create_temporary_folder(self, path: str) -> None:
        """If the directory does not exist, create it and mark it for deletion on application exit."""
        if not self.exists(path):
            self._system.mkdirs(self._path(path))
            self._system.deleteOnExit(self._path(path))

    def remove_folder(self, path: str) -> None:
        """Delete a directory recursively. Only for this run's intermediate results, never stored data."""
        self._system.delete(self._path(path), True)
