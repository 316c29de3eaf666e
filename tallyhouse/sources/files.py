"""File utilities backed by the Hadoop FileSystem that Spark resolves for a path."""

from __future__ import annotations

import json
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on shared storage. Entry names are relative to its root."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._root = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._file_system = self._hadoop_path(self._root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        """Return the full path of an entry, for Spark's readers and writers."""
        return f"{self._root}/{name}"

    def uri(self, name: str) -> str:
        """Return the fully qualified URI of an entry, for libraries that lack Spark's file system defaults."""
        return (
            self._file_system.makeQualified(self._entry(name)).toUri().toASCIIString()
        )

    def exists(self, name: str) -> bool:
        """Return whether the file or folder exists."""
        return self._file_system.exists(self._entry(name))

    def children(self, name: str) -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._entry(name))
        )

    def make_folder(self, name: str) -> None:
        """Create a subfolder if it does not exist."""
        self._file_system.mkdirs(self._entry(name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, raising `FileExistsError` if the target already exists."""
        target = self._entry(new_name)
        if self._file_system.exists(target):
            raise FileExistsError(self.path(new_name))
        self._file_system.mkdirs(target.getParent())
        if not self._file_system.rename(self._entry(name), target):
            raise OSError(
                f"could not rename {self.path(name)} to {self.path(new_name)}"
            )

    def read_json(self, name: str) -> Any:
        """Read and parse a small JSON file."""
        stream = self._file_system.open(self._entry(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, content: Any) -> None:
        """Create a small JSON file atomically."""
        self.write_bytes(name, json.dumps(content, indent=1).encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid4().hex}"
        stream = self._file_system.create(self._entry(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def _entry(self, name: str) -> Any:
        return self._hadoop_path(self.path(name))


class TemporaryFolder(Folder):
    """A new, uniquely named folder under `parent`, deleted on application exit unless removed earlier.

    These are the only paths that the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/scratch-{uuid4().hex}")
        self._itself = self._hadoop_path(self._root)
        self._file_system.mkdirs(self._itself)
        self._file_system.deleteOnExit(self._itself)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._file_system.cancelDeleteOnExit(self._itself)
        self._file_system.delete(self._itself, True)
