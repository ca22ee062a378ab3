"""Folder operations on any Hadoop file system configured for the session."""

from __future__ import annotations

from collections.abc import Iterable
from os import PathLike
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# Workspaces created by this process, and the paths their contents were moved to.
_owned_paths: set[str] = set()


class Folder:
    """A path on a Hadoop file system, with the few operations that Spark's writers lack."""

    def __init__(self, spark: SparkSession, path: str | PathLike[str]) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> Folder:
        filesystem, path = self._resolve()
        return Folder(self.spark, filesystem.makeQualified(path).getParent().toString())

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI, which resolves identically on every node."""
        filesystem, path = self._resolve()
        return filesystem.makeQualified(path).toUri().toASCIIString()

    def unique(self, prefix: str) -> Folder:
        """Return a child path with a unique name."""
        return self / f"{prefix}-{uuid4().hex}"

    def any_of(self, names: Iterable[str]) -> Folder:
        """Return a glob that Spark's readers expand to the given children."""
        return self / f"{{{','.join(names)}}}"

    def exists(self) -> bool:
        filesystem, path = self._resolve()
        return filesystem.exists(path)

    def create(self) -> Folder:
        filesystem, path = self._resolve()
        filesystem.mkdirs(path)
        return self

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths matching a glob such as ``month=*`` or ``a=*/b=*``."""
        filesystem, path = (self / pattern)._resolve()
        depth = pattern.count("/") + 1
        jvm = self.spark._jvm
        statuses = filesystem.globStatus(path)
        if not statuses:
            return []
        # Fetch all matches as one string to avoid a Py4J round trip per path.
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        matches = (
            getattr(jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
            .split("\0")
        )
        return sorted("/".join(match.split("/")[-depth:]) for match in matches)

    def n_bytes(self) -> int:
        """Return the total size of the folder's contents in bytes."""
        filesystem, path = self._resolve()
        return filesystem.getContentSummary(path).getLength()

    def store(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Write ``df`` as Parquet to this folder, which must not exist yet, and read it back."""
        df.write.partitionBy(*partition_by).parquet(self.path)
        return self.spark.read.schema(df.schema).parquet(self.path)

    def move_to(self, target: Folder) -> None:
        """Rename the folder to publish its files atomically. Fails if the target exists."""
        filesystem, path = self._resolve()
        _, target_path = target._resolve()
        filesystem.mkdirs(target_path.getParent())
        if filesystem.exists(target_path) or not filesystem.rename(path, target_path):
            raise OSError(f"could not move {self.path} to {target.path}")
        if self._is_own():
            _owned_paths.add(target.path)

    def remove_if_own(self) -> bool:
        """Delete the folder if this process wrote it, and return whether it was deleted.

        Other folders are never deleted, whatever their name, so a wrong path cannot lose data.
        """
        if not self._is_own():
            return False
        filesystem, path = self._resolve()
        filesystem.delete(path, True)
        _owned_paths.discard(self.path)
        return True

    def _is_own(self) -> bool:
        parts = self.path.split("/")
        ancestors = (
            "/".join(parts[:n]) for n in range(len(parts) + 1) if ".." not in parts[n:]
        )
        return any(path in _owned_paths for path in ancestors)

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class Workspace(Folder):
    """A new staging folder. Only data written in a workspace is ever deleted.

    Its default name starts with an underscore, which hides it from readers of its parent.
    """

    def __init__(self, parent: Folder, prefix: str = "_work") -> None:
        super().__init__(parent.spark, parent.unique(prefix).create().path)
        _owned_paths.add(self.path)

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove_if_own()
