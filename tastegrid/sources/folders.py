"""Directory listing and commit markers on any file system Spark is configured for."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

_COMMIT_MARKER = "_COMMITTED"
_VERSION_NAME = re.compile(r"(\d{8})-(.+)")


@dataclass(frozen=True)
class Version:
    """A numbered subdirectory that holds one committed write."""

    number: int
    label: str
    path: str


class VersionedFolder:
    """A directory that is updated by adding numbered versions, never by overwriting.

    A version is committed once its marker file exists, so partial writes are never read and
    readers of the previous version are unaffected. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._finished: set[str] = set()
        self._own_versions: dict[int, str] = {}

    def children(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        directory = self._hadoop_path(self.path)
        if not self._files.exists(directory):
            return []
        # Concatenate the paths in the JVM, since a Py4J call per entry costs more than the listing itself.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(directory)
        )
        listing = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        )
        return sorted(line.rpartition("/")[2] for line in listing.split("\n") if line)

    def touch(self, name: str) -> None:
        """Create an empty file."""
        self._files.create(self._hadoop_path(f"{self.path}/{name}")).close()

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        all_versions = self._started_versions()
        for version in all_versions:
            if version.path not in self._finished and self._files.exists(
                self._marker(version.path)
            ):
                self._finished.add(version.path)
        return [version for version in all_versions if version.path in self._finished]

    @contextmanager
    def new_version(self, label: str) -> Iterator[str]:
        """Yield a new path to write to, and commit it as the latest version if the block succeeds."""
        number = (
            max((version.number for version in self._started_versions()), default=0) + 1
        )
        path = f"{self.path}/{number:08d}-{label}"
        yield path
        self._files.create(self._marker(path)).close()
        self._own_versions[number] = path

    def discard_own_versions(self, before: int) -> None:
        """Delete versions numbered below ``before`` that this instance wrote. Versions from other runs are kept."""
        for number in [number for number in self._own_versions if number < before]:
            self._files.delete(self._hadoop_path(self._own_versions.pop(number)), True)

    def child_until_exit(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        path = self._new_child(prefix)
        self._files.deleteOnExit(self._hadoop_path(path))
        return path

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subdirectory that is deleted when the block exits."""
        path = self._new_child(prefix)
        try:
            yield path
        finally:
            self._files.delete(self._hadoop_path(path), True)

    def _new_child(self, prefix: str) -> str:
        path = f"{self.path}/{prefix}-{uuid.uuid4().hex}"
        self._files.mkdirs(self._hadoop_path(path))
        return path

    def _started_versions(self) -> list[Version]:
        matches = filter(None, map(_VERSION_NAME.fullmatch, self.children()))
        return [
            Version(int(match[1]), match[2], f"{self.path}/{match[0]}")
            for match in matches
        ]

    def _marker(self, version_path: str):
        return self._hadoop_path(f"{version_path}/{_COMMIT_MARKER}")
