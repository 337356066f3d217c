"""Directory and small-file operations on any file system available to the Spark session."""

from __future__ import annotations

import uuid
from urllib.parse import quote

import pyarrow.fs
from pyspark.sql import SparkSession

# Hadoop URI schemes that have a different name in Arrow.
ARROW_SCHEMES = {"s3a": "s3"}


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``. Used for metadata, never table data."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._store = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified ``path``, including its scheme."""
        return self._store.makeQualified(self._path(path)).toString()

    def depth(self, path: str) -> int:
        """Return the number of components in the fully qualified ``path``."""
        return self._store.makeQualified(self._path(path)).depth()

    def for_tasks(self, path: str) -> tuple[pyarrow.fs.FileSystem, str]:
        """Return an Arrow file system and path for Python tasks, which cannot call Hadoop."""
        scheme, _, location = self.qualified(path).partition(":")
        if scheme == "file":
            return pyarrow.fs.LocalFileSystem(), location
        uri = f"{ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, safe='/:@')}"
        return pyarrow.fs.FileSystem.from_uri(uri)

    def exists(self, path: str) -> bool:
        return self._store.exists(self._path(path))

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        entries = self._store.listStatus(self._path(directory))
        return sorted(entry.getPath().getName() for entry in entries)

    def last_name(self, directory: str, prefix: str) -> str | None:
        """Return the lexicographically last name with ``prefix`` in ``directory``, or None.

        Only that name is fetched from the JVM.
        """
        sorted_entries = self._store.globStatus(self._path(f"{directory}/{prefix}*"))
        return sorted_entries[-1].getPath().getName() if sorted_entries else None

    def count_data_files(self, directory: str) -> int:
        return len(self._store.globStatus(self._path(f"{directory}/part-*")))

    def size(self, directory: str) -> int:
        """Return the total size in bytes of all files under ``directory``."""
        return self._store.getContentSummary(self._path(directory)).getLength()

    def remove(self, path: str) -> None:
        self._store.delete(self._path(path), True)

    def make_folder(self, directory: str) -> None:
        self._store.mkdirs(self._path(directory))

    def read_text(self, path: str) -> str:
        stream = self._store.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Write ``text`` to a new file. Fails if the file already exists."""
        stream = self._store.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> None:
        if not self._store.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not rename {source} to {target}.")

    def make_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory in ``parent`` that is deleted on application exit."""
        temp_dir = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self.make_folder(temp_dir)
        self._store.deleteOnExit(self._path(temp_dir))
        return temp_dir
