"""Directory listing and small text file I/O on any file system accessible to the Spark session."""

from __future__ import annotations

import re
import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """A file or folder, with its fully qualified path."""

    path: str
    is_folder: bool
    size: int
    modified_ms: int

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]


def literal_pattern(path: str) -> str:
    """Escape glob characters in `path`, since Spark treats every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem API, using a session's credentials and configuration."""

    def __init__(self, spark: SparkSession) -> None:
        self._jvm = spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._made_here: set[str] = set()

    def _resolve(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def matching(self, pattern: str) -> list[FileEntry]:
        """List entries matching a glob, sorted by path, excluding those Spark treats as hidden."""
        fs, hadoop_path = self._resolve(pattern)
        entries = (
            FileEntry(
                s.getPath().toString(),
                s.isDirectory(),
                s.getLen(),
                s.getModificationTime(),
            )
            for s in fs.globStatus(hadoop_path) or ()
        )
        return sorted(
            entry for entry in entries if not entry.name.startswith(("_", "."))
        )

    def children(self, folder: str) -> list[FileEntry]:
        """Return a folder's non-hidden entries, or an empty list if it does not exist."""
        return self.matching(f"{literal_pattern(folder)}/*")

    def names(self, folder: str, prefix: str = "") -> list[str]:
        """Return the sorted names of a folder's non-hidden entries that start with `prefix`."""
        statuses = self._beginning_with(folder, prefix)
        if not statuses:
            return []
        # Fetch all paths from the JVM as one string to avoid a costly Py4J call per path.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        joined_paths = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        names = (path.rsplit("/", 1)[-1] for path in joined_paths.split("\0"))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def count(self, folder: str, prefix: str) -> int:
        return len(self._beginning_with(folder, prefix))

    def _beginning_with(self, folder: str, prefix: str):
        fs, hadoop_path = self._resolve(literal_pattern(f"{folder}/{prefix}") + "*")
        return fs.globStatus(hadoop_path) or ()

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        temp_path = f"{path.rsplit('/', 1)[0]}/_draft-{uuid.uuid4().hex}"
        fs, hadoop_path = self._resolve(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.rename(temp_path, path)

    def rename(self, source: str, target: str) -> None:
        """Move `source` to `target`, which must not exist yet."""
        fs, hadoop_path = self._resolve(target)
        if fs.exists(hadoop_path):
            raise FileExistsError(target)
        fs.mkdirs(hadoop_path.getParent())
        if not fs.rename(self._path(source), hadoop_path):
            raise OSError(f"could not rename {source} to {target}")

    def make_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named folder and return its path."""
        folder = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        fs, hadoop_path = self._resolve(folder)
        fs.mkdirs(hadoop_path)
        self._made_here.add(folder)
        return folder

    def discard_folder(self, folder: str) -> None:
        """Delete a folder, raising `PermissionError` unless this instance's `make_folder` made it."""
        if folder not in self._made_here:
            raise PermissionError(f"{folder} was not made by this run")
        fs, hadoop_path = self._resolve(folder)
        fs.delete(hadoop_path, True)
        self._made_here.remove(folder)
