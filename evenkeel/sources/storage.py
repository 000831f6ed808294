"""Small-file I/O and directory statistics for any file system that Spark can write to."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

from evenkeel.jvm import array_as_strings, hadoop_configuration, java_class


def join_path(directory: str, *parts: str) -> str:
    """Join path segments onto ``directory``, which may be a URI."""
    return "/".join([str(directory).rstrip("/"), *parts])


def unique_name() -> str:
    return uuid.uuid4().hex[:16]


class Storage:
    """A wrapper around the Hadoop file system for ``root``. All method paths are relative to ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root
        self._path_class = java_class(spark, "org.apache.hadoop.fs.Path")
        self._glob_class = java_class(spark, "org.apache.hadoop.fs.GlobFilter")
        self._fs = self._path_class(root).getFileSystem(hadoop_configuration(spark))

    def _path(self, name: str):
        return self._path_class(join_path(self._root, name))

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._path(name))

    def count_files(self, directory: str, pattern: str) -> int:
        """Count the entries in ``directory`` that match a glob pattern, or return 0 if it does not exist."""
        path = self._path(directory)
        return (
            len(self._fs.listStatus(path, self._glob_class(pattern)))
            if self._fs.exists(path)
            else 0
        )

    def part_names(self, directory: str) -> Iterator[str]:
        """Return the names of the part files that Spark wrote to ``directory``."""
        statuses = self._fs.listStatus(
            self._path(directory), self._glob_class("part-*")
        )
        paths = java_class(self._spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        return map(posixpath.basename, array_as_strings(self._spark, paths))

    def total_bytes(self, directory: str) -> int:
        return self._fs.getContentSummary(self._path(directory)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        target_path = self._path(name)
        temp_path = self._path_class(target_path.getParent(), f"_{unique_name()}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(join_path(self._root, name))
