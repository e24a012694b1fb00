"""Directory operations on any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

_HIDDEN_NAME_PATTERN = re.compile(r"\.|_[^=]*$")


class File(NamedTuple):
    """File metadata, with the modification time in epoch milliseconds."""

    path: str
    size: int
    modified: int


class Folder:
    """A directory accessed using the session's Hadoop configuration. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._store = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries."""
        if not self._store.exists(self._path):
            return []
        paths = self._paths_of(self._store.listStatus(self._path))
        return sorted(path.rpartition("/")[2] for path in paths)

    def find(self, *patterns: str) -> list[list[str]]:
        """Glob with one pattern per level and return each match's relative path components."""
        escaped_path = re.sub(r"[][{}*?\\]", r"\\\g<0>", self.path)
        statuses = self._store.globStatus(
            self._new_path("/".join([escaped_path, *patterns]))
        )
        return [path.split("/")[-len(patterns) :] for path in self._paths_of(statuses)]

    def files(self) -> list[File]:
        """List files recursively, sorted by path, skipping hidden entries that Spark ignores."""
        files = []
        pending = list(self._store.globStatus(self._path) or [])
        while pending:
            status = pending.pop()
            path = status.getPath()
            if status.isDirectory():
                children = self._store.listStatus(path)
                pending += [
                    c
                    for c in children
                    if not _HIDDEN_NAME_PATTERN.match(c.getPath().getName())
                ]
            else:
                files.append(
                    File(path.toString(), status.getLen(), status.getModificationTime())
                )
        return sorted(files)

    def create_empty(self, name: str) -> None:
        """Create an empty file, failing if it already exists."""
        self._store.create(self._new_path(self._path, name), False).close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory."""
        old_path, new_path = (
            self._new_path(self._path, entry) for entry in (name, new_name)
        )
        if not self._store.rename(old_path, new_path):
            raise OSError(f"Could not rename {old_path} to {new_path}")

    @contextmanager
    def scratch(self, prefix: str) -> Iterator[str]:
        """Create a unique temporary subdirectory, yield its name and delete it recursively on exit."""
        name = f"{prefix}{uuid.uuid4().hex}"
        temp_path = self._new_path(self._path, name)
        self._store.mkdirs(temp_path)
        try:
            yield name
        finally:
            self._store.delete(temp_path, True)

    def _paths_of(self, statuses: Sequence | None) -> list[str]:
        """Return a listing's paths, fetched as one string to avoid a JVM round trip per entry."""
        if not statuses:
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        path_seq = getattr(self._jvm, "scala.Predef").genericWrapArray(paths)
        return path_seq.mkString("\0").split("\0")
