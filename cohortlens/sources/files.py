"""File system operations that the DataFrame API lacks. None of them delete or overwrite data."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A path on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name in the folder that matches the glob, or None if nothing matches."""
        matches = self._fs.globStatus(self._new_path(self._path, pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def depth(self) -> int:
        """Return the number of path components below the file system root."""
        return self._fs.makeQualified(self._path).depth()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_path = self._new_path(self._path, f".draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._new_path(self._path, name)):
            raise OSError(f"Could not create {name} in {self.path}")
