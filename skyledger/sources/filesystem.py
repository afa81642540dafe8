"""Directory listings and small marker files on the session's configured file system."""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class SharedPath:
    """A Hadoop path that provides a common interface to ``file:``, ``hdfs:`` and object stores."""

    def __init__(self, spark: SparkSession, location: "str | SharedPath"):
        self._spark = spark
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self.uri}/{name}")

    def __str__(self) -> str:
        return self.uri

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self, pattern: str = "*") -> list[str]:
        """List the names of direct children matching a glob pattern. The list is empty if the directory is missing."""
        return [status.getPath().getName() for status in self._entries(pattern)]

    def any_child(self, pattern: str) -> "SharedPath | None":
        return next(
            (self / status.getPath().getName() for status in self._entries(pattern)),
            None,
        )

    def _entries(self, pattern: str) -> Iterable:
        glob_filter = getattr(self._spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            pattern
        )
        return self._files.listStatus(self._path, glob_filter) if self.exists() else ()

    def read_text(self) -> str:
        """Return the file's contents, or an empty string if it does not exist."""
        if not self.exists():
            return ""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._files.create(self._path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def move_to(self, target: "SharedPath") -> None:
        if not self._files.rename(self._path, target._path):
            raise OSError(f"Cannot move {self} to {target}.")

    def unused_child(self, prefix: str) -> "SharedPath":
        return self / f"{prefix}-{uuid.uuid4().hex}"

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator["SharedPath"]:
        """Create a temporary subdirectory and delete it when the context exits."""
        temp_dir = self.unused_child(prefix)
        self._files.mkdirs(temp_dir._path)
        try:
            yield temp_dir
        finally:
            self._files.delete(temp_dir._path, True)
