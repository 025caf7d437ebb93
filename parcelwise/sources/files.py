"""Small-file operations on any file system Spark is configured for (HDFS, object stores, local)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory that may not exist yet. Entry names are relative to its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, name: str = "") -> bool:
        """Return whether the entry exists. Checks the directory itself by default."""
        return self._files.exists(self._locate(name))

    def is_file(self) -> bool:
        """Return whether the path is a regular file rather than a directory."""
        return self._files.isFile(self._locate(""))

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._locate(""))
        )

    def stored_bytes(self, name: str) -> int:
        """Return the total size in bytes of everything under the entry."""
        return self._files.getContentSummary(self._locate(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small file by writing to a temporary path and renaming it."""
        if self.exists(name):
            raise FileExistsError(f"{self.path}/{name} already exists")
        temp_path = self._locate(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._locate(name)):
            raise OSError(f"could not finish writing {self.path}/{name}")

    def move(self, name: str, target: Folder) -> None:
        """Move an entry to another directory on the same file system."""
        self._files.mkdirs(target._locate(""))
        if not self._files.rename(self._locate(name), target._locate(name)):
            raise OSError(f"could not move {self.path}/{name} to {target.path}")

    def remove(self, name: str) -> None:
        """Recursively delete an entry. Callers must only pass names that they generated and wrote themselves."""
        self._files.delete(self._locate(name), True)

    def _locate(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
