"""File and directory operations on any Hadoop-compatible file system available to the session."""

from __future__ import annotations

import uuid
from contextlib import closing
from copy import copy

from pyspark.sql import SparkSession

_created_paths: set[str] = set()


class Location:
    """A path, resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._streams = getattr(spark._jvm, "org.apache.commons.io.IOUtils")
        self._path = self._to_path(path)
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> Location:
        child = copy(self)
        child._path = self._to_path(self._path, name)
        return child

    def absolute(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def modified(self) -> int:
        """Return the last modification time in epoch milliseconds."""
        return self._fs.getFileStatus(self._path).getModificationTime()

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return self._streams.toString(stream, "UTF-8")

    def write_text(self, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = self._to_path(
            self._path.getParent(), f"_attempt-{uuid.uuid4().hex}"
        )
        with closing(self._fs.create(temp_path)) as stream:
            stream.write(text.encode())
        if not self._fs.rename(temp_path, self._path):
            raise OSError(f"could not create {self._path}")

    def names(self) -> list[str]:
        """List directory entries, skipping hidden ones that Spark ignores. Empty if the directory is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return [name for name in names if not name.startswith(("_", "."))]

    def make_folder(self) -> None:
        if not self._fs.mkdirs(self._path):
            raise OSError(f"could not create {self._path}")

    def rename(self, path: str) -> None:
        if not self._fs.rename(self._path, self._to_path(path)):
            raise OSError(f"could not rename {self._path} to {path}")

    def claim(self) -> None:
        """Mark the path as owned by this run. Use only for a new path it has just created or is about to create."""
        _created_paths.add(self.absolute())

    def remove_if_own(self) -> None:
        """Delete the path if this run owns it (see ``claim``). The library never deletes any other path."""
        if (path := self.absolute()) in _created_paths:
            self._fs.delete(self._path, True)
            _created_paths.discard(path)
