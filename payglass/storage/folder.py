"""Basic file operations built on the Hadoop FileSystem API, so they work wherever Spark can read and write."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system that Spark can access."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        root = self._path_of(str(path))
        self._files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.path = self._files.makeQualified(root).toString()

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob, relative to the folder."""
        statuses = self._files.globStatus(self._inside(pattern)) or []
        return sorted(
            status.getPath().toString()[len(self.path) + 1 :] for status in statuses
        )

    def size(self, name: str = "") -> int:
        """Return the total size in bytes of all files in the folder, or under a relative path."""
        return self._files.getContentSummary(self._inside(name)).getLength()

    def read(self, name: str) -> bytes:
        """Read a small file into memory."""
        stream = self._files.open(self._inside(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> bool:
        """Create a small file atomically. Return False if it already exists."""
        temp_path = self._inside(f"{name}.{uuid.uuid4().hex}.draft")
        target_path = self._inside(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        return not self._files.exists(target_path) and self._files.rename(
            temp_path, target_path
        )

    def _inside(self, name: str):
        return self._path_of(f"{self.path}/{name}")
