"""Directory operations on any Hadoop-compatible file system that Spark is configured for."""

import copy
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A path on HDFS, an object store or the local disk.

    Only paths that this run created through :meth:`staging` can be moved or removed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._parse = spark._jvm.org.apache.hadoop.fs.Path
        self._handle = self._parse(self.path)
        self._files = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())
        self._is_own = False

    def __truediv__(self, name: str) -> "Folder":
        child = copy.copy(self)
        child.path = f"{self.path}/{name}"
        child._handle = self._parse(child.path)
        return child

    def parent(self) -> "Folder":
        """Return the parent directory."""
        parent = copy.copy(self)
        parent.path, parent._is_own = self.path.rpartition("/")[0], False
        parent._handle = self._parse(parent.path)
        return parent

    def uri(self) -> str:
        """Return the fully qualified URI, for use by other applications."""
        return self._files.makeQualified(self._handle).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._handle)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._files.isFile(self._handle)

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return (
            self._files.getContentSummary(self._handle).getLength()
            if self.exists()
            else 0
        )

    def partition_values(self, column: str) -> list[str]:
        """Return the sorted partition values of the immediate ``column=value`` subdirectories."""
        return sorted(name.partition("=")[2] for name in self._names(f"{column}=*"))

    def partition_count(self, column: str) -> int:
        """Count the ``column=value`` partition directories without fetching their names."""
        return len(self._matching(f"{column}=*"))

    def require_only(self, column: str) -> None:
        """Raise ``ValueError`` if any non-hidden entry is not a ``column=value`` partition."""
        if not all(name.startswith(f"{column}=") for name in self._names("[^_.]*")):
            raise ValueError(f"{self.path} holds data in another layout")

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        if not self._files.mkdirs(self._handle):
            raise OSError(f"could not create {self.path}")

    @contextmanager
    def staging(self) -> Iterator["Folder"]:
        """Yield a new staging subdirectory that readers ignore, and delete it on exit."""
        staging_dir = self / f"_staging-{uuid.uuid4().hex}"
        staging_dir.create()
        staging_dir._is_own = True
        try:
            yield staging_dir
        finally:
            staging_dir.remove()

    def move_to(self, target: "Folder") -> "Folder":
        """Move a staged directory to ``target``, which must not exist, and return its new location."""
        self._require_own()
        if target.exists() or not self._files.rename(self._handle, target._handle):
            raise OSError(f"could not move {self.path} to {target.path}")
        moved_dir = copy.copy(target)
        moved_dir._is_own = True
        return moved_dir

    def remove(self) -> None:
        """Recursively delete a directory that this run staged."""
        self._require_own()
        self._files.delete(self._handle, True)

    def _names(self, pattern: str) -> list[str]:
        return [entry.getPath().getName() for entry in self._matching(pattern)]

    def _matching(self, pattern: str):
        return self._files.globStatus(self._parse(f"{self.path}/{pattern}"))

    def _require_own(self) -> None:
        if not self._is_own:
            raise PermissionError(f"{self.path} was not made by this run")
