"""File operations that DataFrame readers and writers don't provide, for any Hadoop file system."""

from __future__ import annotations

import posixpath
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


class FileSystemClient:
    """Hadoop FileSystem wrapper that resolves each path using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def names(self, directory: str) -> list[str]:
        """List the non-hidden names in a directory, sorted. Return an empty list if it doesn't exist."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def modified_at(self, path: str) -> datetime:
        """Return a file's modification time according to the file system's clock."""
        fs, hadoop_path = self._locate(path)
        return datetime.fromtimestamp(
            fs.getFileStatus(hadoop_path).getModificationTime() / 1000, timezone.utc
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified URI, which is independent of the default file system and working directory."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def make_folder(self, directory: str) -> None:
        fs, hadoop_path = self._locate(directory)
        fs.mkdirs(hadoop_path)

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        self.publish_bytes(path, text.encode())

    def publish_bytes(self, path: str, content: bytes) -> None:
        """Create a new file atomically, so readers never see a partial write."""
        temp_path = f"{posixpath.dirname(path)}/_draft-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, path)

    def remove(self, path: str) -> None:
        """Delete a file or directory recursively. Use only on paths written by this process."""
        fs, hadoop_path = self._locate(path)
        fs.delete(hadoop_path, True)

    def move(self, source: str, destination: str) -> None:
        """Rename a file or directory, raising `FileExistsError` if the destination exists."""
        fs, target = self._locate(destination)
        if fs.exists(target):
            raise FileExistsError(destination)
        fs.mkdirs(target.getParent())
        if not fs.rename(self._path(source), target):
            raise OSError(f"could not move {source} to {destination}")
