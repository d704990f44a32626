"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

from __future__ import annotations

import re
import uuid
from fnmatch import fnmatchcase

from pyspark.sql import SparkSession


def escape_pattern(path: str) -> str:
    """Escape glob metacharacters so that Spark and Hadoop treat the path literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


class SharedPath:
    """A path on the file system shared by the session's executors."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        unqualified = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = unqualified.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(unqualified)
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self}/{name}")

    def uri(self) -> str:
        return self._path.toUri().toASCIIString()

    def is_mounted(self) -> bool:
        """Return whether the path is on a mounted disk, rather than in HDFS or an object store."""
        return self._text.startswith("file:")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def make_temporary_folder(self, prefix: str) -> SharedPath:
        """Create a temporary subfolder that is deleted when the application exits."""
        folder = self / f"{prefix}-{uuid.uuid4().hex}"
        folder.make_folder()
        self._fs.deleteOnExit(folder._path)
        return folder

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of entries matching a glob pattern. Names are fetched in a single JVM call."""
        if not self.exists():
            return []
        jvm = self._spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._fs.listStatus(self._path)
        )
        path_iterator = getattr(
            jvm, "org.apache.commons.collections4.iterators.ArrayIterator"
        )(paths)
        joined_paths = getattr(jvm, "org.apache.commons.lang3.StringUtils").join(
            path_iterator, "\0"
        )
        names = (path.rpartition("/")[2] for path in joined_paths.split("\0") if path)
        return sorted(name for name in names if fnmatchcase(name, pattern))

    def file_size(self) -> int | None:
        """Return the file size in bytes, or None if the path is a folder or doesn't exist."""
        return (
            self._fs.getFileStatus(self._path).getLen()
            if self._fs.isFile(self._path)
            else None
        )

    def move_to(self, target: SharedPath) -> None:
        """Rename this path to `target`, raising if `target` already exists."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_file(self, name: str, text: str) -> None:
        """Atomically create a new file in this folder."""
        temp_path = self / f".draft-{uuid.uuid4().hex}"
        stream = self._fs.create(temp_path._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        temp_path.move_to(self / name)
