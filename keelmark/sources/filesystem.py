"""Folder listings and I/O for small metadata files, on any file system that Spark supports."""

from __future__ import annotations

import re
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFolder:
    """A folder on local disk, HDFS or an object store, accessed through Spark's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._new_path = self._hadoop.Path
        self._path = self._new_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def arrow_uri(self) -> str:
        """Return the folder's URI in the format that ``pyarrow.fs`` expects."""
        return re.sub(
            "^s3[an]:",
            "s3:",
            self._fs.makeQualified(self._path).toUri().toASCIIString(),
        )

    def rename(self, path: str) -> None:
        """Move the folder to ``path``, which must not already exist."""
        target = self._new_path(path)
        if self._fs.exists(target) or not self._fs.rename(self._path, target):
            raise FileExistsError(f"{path} was written by someone else meanwhile")

    def file_names(self, pattern: str) -> list[str]:
        """Return the sorted names of the files directly in this folder that match the glob ``pattern``."""
        statuses = (
            self._fs.listStatus(self._path, self._hadoop.GlobFilter(pattern))
            if self.exists()
            else []
        )
        return sorted(
            status.getPath().getName() for status in statuses if status.isFile()
        )

    def folder_names(self, pattern: str) -> list[str]:
        """Return the sorted relative paths of the subfolders that match the glob ``pattern``."""
        statuses = self._fs.globStatus(self._new_path(self._path, pattern)) or []
        paths = (
            status.getPath().toString() for status in statuses if status.isDirectory()
        )
        return sorted(
            "/".join(path.split("/")[-len(pattern.split("/")) :]) for path in paths
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode(errors="replace")
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path, target = (
            self._new_path(self._path, child)
            for child in (f".pending-{uuid4().hex}", name)
        )
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._fs.exists(target) or not self._fs.rename(temp_path, target):
            raise FileExistsError(
                f"{target.toString()} was written by someone else meanwhile"
            )
