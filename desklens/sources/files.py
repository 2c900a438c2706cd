"""File system operations not provided by Spark's readers and writers."""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory on any file system accessible with the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        fs, path = self._resolve()
        return fs.exists(path)

    def is_folder(self) -> bool:
        """Return whether this path is a directory."""
        fs, path = self._resolve()
        return fs.isDirectory(path)

    def names(self) -> list[str]:
        """Return the directory's entry names, or an empty list if it does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return [status.getPath().getName() for status in fs.listStatus(path)]

    def size(self) -> int:
        """Return the total size of this file or directory in bytes, or 0 if it does not exist."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength() if fs.exists(path) else 0

    def fingerprint(self) -> list[int]:
        """Return the file count, size in bytes and modification time, used to detect new data."""
        fs, path = self._resolve()
        summary = fs.getContentSummary(path)
        modified_at = fs.getFileStatus(path).getModificationTime()
        return [summary.getFileCount(), summary.getLength(), modified_at]

    def read_json(self) -> Any:
        """Read and parse a small JSON file."""
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, value: Any) -> None:
        """Write ``value`` to a small JSON file with the same guarantees as ``create``."""
        self.create(json.dumps(value, indent=1).encode())

    def create(self, content: bytes) -> None:
        """Create a small file atomically, without overwriting an existing one."""
        fs, path = self._resolve()
        temp_path = path.suffix(".draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(temp_path, path):
            raise FileExistsError(f"{self.path} was created by another writer")

    def move_to(self, target: Location) -> None:
        """Move this file or directory within the same file system. ``target`` must not exist."""
        fs, path = self._resolve()
        _, target_path = target._resolve()
        fs.mkdirs(target_path.getParent())
        if fs.exists(target_path) or not fs.rename(path, target_path):
            raise OSError(f"{self.path} could not be moved to {target.path}")

    def temporary_child(self, prefix: str) -> Location:
        """Create an empty subdirectory that is deleted when the application exits."""
        child = self / f"{prefix}-{uuid.uuid4().hex}"
        fs, path = child._resolve()
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        return child

    def _resolve(self) -> tuple[Any, Any]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
