"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API, using the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._folder = self._hadoop_path(self.path)
        self._files = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._folder)

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._folder)
        )

    def holds(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        return self.publish(name, text.encode("utf-8"))

    def publish(self, name: str, content: bytes) -> bool:
        """Write a file atomically. Return False if it already exists."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        return not self.holds(name) and self._files.rename(temp_path, self._child(name))

    def _child(self, name: str):
        return self._hadoop_path(self._folder, name)


class TemporaryFolder(Folder):
    """A new, uniquely named folder. This is the only folder type that supports deletion."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/{uuid.uuid4().hex}")
        self._files.mkdirs(self._folder)
        self._files.deleteOnExit(self._folder)

    def remove(self) -> None:
        self._files.cancelDeleteOnExit(self._folder)
        self._files.delete(self._folder, True)
