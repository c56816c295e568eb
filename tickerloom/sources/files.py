"""File operations that the DataFrame API lacks, for any file system that Spark can read."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class Files:
    """A wrapper around the Hadoop FileSystem for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def absolute(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def children(self, path: str) -> Iterator[str]:
        """Yield a directory's entry names, if it exists, skipping `_*` and `.*`. A file yields its own name."""
        for status in (
            self._system.listStatus(self._path(path)) if self.exists(path) else ()
        ):
            if not (name := status.getPath().getName()).startswith(("_", ".")):
                yield name

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files at or under `path`."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new_text(self, path: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path.rpartition('/')[0]}/_{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. `target` must not already exist."""
        self._system.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(
                f"Cannot move to {target}; is another job writing to the same folder?"
            )
