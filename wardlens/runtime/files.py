"""Lightweight metadata operations on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def children(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the path is missing."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def file_count(self) -> int:
        """Count the files under this directory recursively."""
        return self._fs.getContentSummary(self._path).getFileCount()

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._fs.create(self._path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create this file atomically by renaming a temp file. The target must not exist yet."""
        temp_file = Location(self._spark, f"{self}.{uuid.uuid4().hex}.draft")
        temp_file.write_text(text)
        if self.exists() or not self._fs.rename(temp_file._path, self._path):
            raise FileExistsError(str(self))


class ManagedFolder(Location):
    """A new, uniquely named directory. Only directories created this way are ever deleted."""

    def __init__(
        self, spark: SparkSession, parent: str, prefix: str = "wardlens-scratch"
    ):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
