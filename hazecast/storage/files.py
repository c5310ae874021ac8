"""Directory and marker file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import time
import uuid
from typing import Any

from pyspark.sql import SparkSession

# Staged files are read once and deleted, so dictionary encoding costs more than it saves.
STAGING_OPTIONS = {"parquet.enable.dictionary": "false"}

_RECOVERED_MARKER = "_recovered.json"


class HadoopPath:
    """A path resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._resolve()
        return fs.isFile(path)

    def children(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of entries matching a glob, or an empty list if the directory does not exist."""
        fs, path = (self / pattern)._resolve()
        statuses = fs.globStatus(path)
        apache = self.spark._jvm.org.apache
        if not statuses:
            return []
        # Fetch all paths as one "{dir/a,dir/b}" string; a table has too many partitions for a Py4J call each.
        listing = apache.commons.lang3.ArrayUtils.toString(
            apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        )
        parent_dir = statuses[0].getPath().getParent().toString().rstrip("/")
        return sorted(f",{listing[1:-1]}".split(f",{parent_dir}/")[1:])

    def partition_values(self, column: str) -> list[str]:
        """Return the partition values parsed from ``column=value`` directory names."""
        return [
            name.removeprefix(f"{column}=") for name in self.children(f"{column}=*")
        ]

    def read_json(self) -> Any:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, content: Any) -> None:
        """Create a JSON file atomically, so that it can serve as a completion marker."""
        fs, path = self._resolve()
        temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = fs.create(temp_path)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if not fs.rename(temp_path, path):
            raise OSError(f"Could not create {self}.")

    def new_staging_folder(self) -> StagingFolder:
        """Create a uniquely named staging directory under this path."""
        return StagingFolder(self)

    def staged(self, marker: str) -> list[HadoopPath]:
        """List staging directories that contain the completion ``marker`` and are not yet recovered, oldest first."""
        staging_dirs = (self / name for name in self.children())
        return [
            path
            for path in staging_dirs
            if (path / marker).exists() and not (path / _RECOVERED_MARKER).exists()
        ]

    def settle(self) -> None:
        """Mark an interrupted run's staging directory as recovered and no longer needed."""
        (self / _RECOVERED_MARKER).create_json(True)


class StagingFolder(HadoopPath):
    """A staging directory created by the current run. The library never deletes any other kind of directory."""

    def __init__(self, parent: HadoopPath) -> None:
        super().__init__(parent.spark, f"{parent}/{time.time_ns()}-{uuid.uuid4().hex}")
        fs, path = self._resolve()
        fs.mkdirs(path)

    def discard(self, marker: str) -> None:
        """Delete the directory, removing ``marker`` first so that a partially deleted one never looks complete."""
        for target in (self / marker, self):
            fs, path = target._resolve()
            fs.delete(path, True)
