"""Path operations on a cluster's shared storage, using the Hadoop FileSystem API."""

import re
import uuid
from dataclasses import dataclass, field
from functools import cache, cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class SharedPath:
    """A path on any file system Spark can access: HDFS, an object store or a local disk."""

    spark: SparkSession = field(repr=False, compare=False)
    uri: str

    def __str__(self) -> str:
        return self.uri

    def __truediv__(self, name: str | int) -> "SharedPath":
        return SharedPath(self.spark, f"{self.uri.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.uri.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> "SharedPath":
        return SharedPath(
            self.spark, self._fs.makeQualified(self._path).getParent().toString()
        )

    @property
    def absolute(self) -> "SharedPath":
        return self.parent / self.name

    @property
    def as_pattern(self) -> str:
        """This path with glob metacharacters escaped, so it matches only itself."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", self.uri.rstrip("/"))

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def glob(self, suffix: str) -> list["SharedPath"]:
        """Return the sorted paths that match this path followed by the glob pattern ``suffix``."""
        return [
            SharedPath(self.spark, status.getPath().toString())
            for status in self._matches(suffix)
        ]

    def first(self, suffix: str) -> "SharedPath | None":
        """Return the first ``glob`` match, or None, without fetching the rest from the JVM."""
        matches = self._matches(suffix)
        return (
            SharedPath(self.spark, matches[0].getPath().toString()) if matches else None
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def read_text(self) -> str | None:
        """Return the contents of a small file, or None if it does not exist."""
        if not self.exists():
            return None
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = self.parent / f".{self.name}.{uuid.uuid4().hex}"
        stream = self._fs.create(temp_path._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        temp_path.move_to(self)

    def move_to(self, target: "SharedPath") -> None:
        """Rename this path to ``target``, failing if the target already exists."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    def discard(self) -> None:
        """Delete this path recursively. Use only on paths the caller created in the current run."""
        self._fs.delete(self._path, True)

    def _matches(self, suffix: str):
        return (
            self._fs.globStatus(
                _hadoop_path_class(self.spark._jvm)(self.as_pattern + suffix)
            )
            or []
        )

    @cached_property
    def _path(self):
        return _hadoop_path_class(self.spark._jvm)(self.uri)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())


@cache
def _hadoop_path_class(jvm):
    return jvm.org.apache.hadoop.fs.Path
