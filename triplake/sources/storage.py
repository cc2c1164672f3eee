"""File and directory operations for any Hadoop-compatible file system."""

from __future__ import annotations

import copy
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class StoragePath:
    """A Hadoop path that supports listing, moving and small-file I/O. Not used to read or write table rows."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._file_system = self._hadoop_path().getFileSystem(hadoop_conf)

    def _hadoop_path(self):
        return self._path_class(self.path)

    def __truediv__(self, name: str) -> StoragePath:
        child = copy.copy(self)
        child.path = f"{self.path}/{name}"
        return child

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def is_hidden(self) -> bool:
        """Whether Spark's readers skip this entry when listing a directory."""
        return self.name.startswith(("_", "."))

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._file_system.makeQualified(self._hadoop_path()).toString()

    def uri(self) -> str:
        """Return the fully qualified path as a URI, with special characters percent-encoded."""
        return self._file_system.makeQualified(self._hadoop_path()).toUri().toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path())

    def is_folder(self) -> bool:
        return self._file_system.isDirectory(self._hadoop_path())

    def children(self) -> list[StoragePath]:
        """Return the entries of this directory, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        # Fetch all paths as a single string to avoid five JVM calls per entry.
        statuses = self._file_system.listStatus(self._hadoop_path())
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return [self / path.rpartition("/")[2] for path in listing.split("\0") if path]

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path())

    def move_to(self, target: StoragePath) -> None:
        """Rename this path to ``target``. The target must not exist, but its parent directory must."""
        if target.exists() or not self._file_system.rename(
            self._hadoop_path(), target._hadoop_path()
        ):
            raise OSError(f"Could not move {self.path} to {target.path}.")

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def read_bytes(self, limit: int | None = None) -> bytes:
        stream = self._file_system.open(self._hadoop_path())
        try:
            return bytes(
                stream.readAllBytes() if limit is None else stream.readNBytes(limit)
            )
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to a new file. Fails if the file already exists."""
        stream = self._file_system.create(self._hadoop_path(), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    @contextmanager
    def work_folder(self) -> Iterator[StoragePath]:
        """Yield a temporary subdirectory that is deleted on success and kept on failure."""
        work_dir = self / f"work-{uuid.uuid4().hex}"
        work_dir.make_folder()
        yield work_dir
        self._file_system.delete(work_dir._hadoop_path(), True)
