"""Minimal Hadoop FileSystem wrapper for stored tables and exports, usable on any storage that Spark can read."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


class StorageDirectory:
    """A directory on local disk, HDFS or an object store. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._file_system = self._hadoop.Path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, relative_path: str) -> bool:
        """Return whether the file or subdirectory exists."""
        return self._file_system.exists(self._at(relative_path))

    def list(self, relative_path: str) -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it does not exist."""
        directory = self._at(relative_path)
        if not self._file_system.exists(directory):
            return []
        # Fetch all paths from the JVM as one string to avoid a Py4J call per path.
        paths = self._hadoop.FileUtil.stat2Paths(
            self._file_system.listStatus(directory)
        )
        listing = self._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            paths
        ).mkString("\n")
        return sorted(path.rpartition("/")[2] for path in listing.splitlines())

    def read(self, relative_path: str) -> str:
        """Read a small file as text."""
        with closing(self._file_system.open(self._at(relative_path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create(self, relative_path: str, text: str = "") -> None:
        """Write a small file, failing if it already exists."""
        with closing(
            self._file_system.create(self._at(relative_path), False)
        ) as stream:
            stream.write(text.encode())

    def rename(self, source: str, target: str) -> None:
        """Rename a file or subdirectory, failing if the target already exists."""
        target_path = self._at(target)
        self._file_system.mkdirs(target_path.getParent())
        if self._file_system.exists(target_path) or not self._file_system.rename(
            self._at(source), target_path
        ):
            raise FileExistsError(
                f"cannot rename {source} to {target} in {self.path}; is another job writing there?"
            )

    def remove(self, relative_path: str) -> None:
        """Delete a subdirectory recursively."""
        self._file_system.delete(self._at(relative_path), True)

    def _at(self, relative_path: str):
        return self._hadoop.Path(f"{self.path}/{relative_path}")
