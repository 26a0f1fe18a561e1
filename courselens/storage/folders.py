"""Folder operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit

from pyspark.sql import SparkSession


class Folder:
    """A path, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, for readers that do not know the session's default file system."""
        return self._files.makeQualified(self._location).toUri().toString()

    @property
    def full_path(self) -> str:
        """Like :attr:`uri`, but without percent-encoding, as Spark expects."""
        return self._files.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        )

    def glob(self, pattern: str) -> list[str]:
        """Return the paths under the folder that match a glob pattern."""
        return [
            status.getPath().toString()
            for status in self._files.globStatus((self / pattern)._location)
        ]

    def holds_any(self, uris: Iterable[str]) -> bool:
        """Return whether any of the URIs is this path or a descendant of it."""
        base = urlsplit(f"{self.uri}/")
        return any(
            uri[:2] == base[:2] and f"{uri.path}/".startswith(base.path)
            for uri in map(urlsplit, uris)
        )

    def add_file(self, name: str, content: bytes) -> None:
        """Create a small file in the folder. The file must not already exist."""
        stream = self._files.create((self / name)._location, False)
        try:
            stream.write(content, 0, len(content))
        finally:
            stream.close()

    def move_to(self, target: Folder) -> None:
        """Rename the folder to ``target``, which must not exist."""
        self._files.mkdirs(target._location.getParent())
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(f"cannot move {self.path} to {target.path}")


class TemporaryFolder(Folder):
    """A new, uniquely named folder under ``parent``. The library never deletes any other kind of folder."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")
        self.create()

    def remove(self) -> None:
        self._files.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._files.deleteOnExit(self._location)


@contextmanager
def temporary_folder(parent: Folder, prefix: str) -> Iterator[Folder]:
    """Yield a :class:`TemporaryFolder` and delete it on exit, even if the block raises."""
    folder = TemporaryFolder(parent, prefix)
    try:
        yield folder
    finally:
        folder.remove()
