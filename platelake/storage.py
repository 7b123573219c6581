"""File utilities for any Hadoop-compatible file system: HDFS, object stores or local disk."""

import copy
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

_PARALLEL_MOVES = 16


class Location:
    """A path resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop_path = self._new_path(path)
        self._fs = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: object) -> "Location":
        return self._at(f"{self.path}/{name}")

    def _at(self, path: str) -> "Location":
        """Return a `Location` for another path on the same file system."""
        other = copy.copy(self)
        other.path, other._hadoop_path = path, self._new_path(path)
        return other

    @property
    def scheme(self) -> str:
        return self._fs.getUri().getScheme()

    @property
    def uri(self) -> str:
        """The fully qualified URI, in the format that Spark uses to report file paths."""
        return self._fs.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def count_matches(self) -> int:
        """Count the files and directories that match this path as a glob pattern."""
        return len(self._fs.globStatus(self._hadoop_path) or ())

    def make_folder(self) -> None:
        self._fs.mkdirs(self._hadoop_path)

    def rename(self, target: "Location") -> None:
        if target.exists() or not self._fs.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"cannot rename {self.path} to {target.path}")

    def names(self) -> list[str]:
        """List the names in this directory, excluding hidden entries that Spark readers ignore."""
        children = self._fs.listStatus(self._hadoop_path) if self.exists() else ()
        names = [child.getPath().getName() for child in children]
        return [name for name in names if not name.startswith(("_", "."))]

    def move_into(self, target: "Location") -> None:
        """Move this directory's data, if any, into `target` without overwriting existing files.

        A subdirectory missing from `target` is moved in a single rename. Moves run concurrently
        because they are I/O-bound.
        """

        def move(entry: str) -> list[str]:
            source, destination = self / entry, target / entry
            if self._fs.isDirectory(destination._hadoop_path):
                return [f"{entry}/{name}" for name in source.names()]
            source.rename(destination)
            return []

        entries = self.names()
        with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
            while entries:
                entries = [
                    entry for children in pool.map(move, entries) for entry in children
                ]

    def read_text(self) -> str:
        stream = self._fs.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        temp_file = self._at(f"{self.path}.draft")
        stream = self._fs.create(temp_file._hadoop_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.rename(self)


class TemporaryFolder:
    """A new directory that is deleted by `remove` or when the application exits."""

    def __init__(self, spark: SparkSession, path: str):
        self.location = Location(spark, path)
        if self.location.exists():
            raise FileExistsError(path)
        self.location.make_folder()
        self._fs, self._hadoop_path = self.location._fs, self.location._hadoop_path
        self._fs.deleteOnExit(self._hadoop_path)

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._hadoop_path)
        self._fs.delete(self._hadoop_path, True)
