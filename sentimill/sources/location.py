"""Path utilities for tables, reports and marker files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Location:
    """A file or folder, accessed through the session's Hadoop configuration."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self.uri

    def exists(self) -> bool:
        """Return whether the path exists."""
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        file_system, path = self._resolve()
        return file_system.isFile(path)

    def children(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list for a missing path."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        names = (status.getPath().getName() for status in file_system.listStatus(path))
        return sorted(name for name in names if not name.startswith((".", "_")))

    def n_bytes(self) -> int:
        """Return the total size of the file or folder in bytes."""
        file_system, path = self._resolve()
        return file_system.getContentSummary(path).getLength()

    def qualified(self) -> Location:
        """Return this location with a fully qualified URI, for readers other than Spark."""
        file_system, path = self._resolve()
        return Location(self.spark, file_system.makeQualified(path).toString())

    def make_folder(self) -> None:
        """Create this folder if it does not exist."""
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    def read_parquet(self, schema: StructType | str) -> DataFrame:
        """Read Parquet data with an explicit schema."""
        return self.spark.read.schema(schema).parquet(self.uri)

    def read_json(self) -> Any:
        """Read and parse a small JSON file."""
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write a small file, creating parent folders as needed."""
        file_system, path = self._resolve()
        stream = file_system.create(path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small text file."""
        self.write_bytes(text.encode("utf-8"))

    def write_json(self, content: Any) -> None:
        """Write a small JSON file."""
        self.write_text(json.dumps(content, indent=2, default=str) + "\n")

    def add_record(self, name: str, content: Any) -> None:
        """Atomically add a new JSON file to this folder by renaming a temporary file."""
        temp_file = self / f"_draft-{uuid.uuid4().hex}"
        temp_file.write_json(content)
        file_system, temp_path = temp_file._resolve()
        if not file_system.rename(temp_path, (self / name)._resolve()[1]):
            raise OSError(f"Could not publish {self / name}")

    def _resolve(self) -> tuple[Any, Any]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class RunOwnedFolder(Location):
    """A new folder owned by the current run, which can therefore safely delete it."""

    @classmethod
    def claim(cls, parent: Location, prefix: str) -> RunOwnedFolder:
        """Generate a unique folder path under ``parent``."""
        return cls(parent.spark, (parent / f"{prefix}-{uuid.uuid4().hex}").uri)

    def remove(self) -> None:
        """Delete the folder recursively."""
        file_system, path = self._resolve()
        file_system.delete(path, True)
