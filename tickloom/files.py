"""File operations on any Hadoop-compatible file system: HDFS, object stores or local disk."""

from collections.abc import Iterator

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, folder: str) -> Iterator[str]:
        """List entry names, skipping hidden ones (`_` or `.` prefix). A missing folder is treated as empty."""
        statuses = (
            self._system.listStatus(self._path(folder)) if self.exists(folder) else []
        )
        names = (status.getPath().getName() for status in statuses)
        return (name for name in names if not name.startswith(("_", ".")))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, for libraries that don't use Spark's default file system."""
        return self._system.makeQualified(self._path(path)).toString()

    def depth(self, path: str) -> int:
        """Return the number of components in the absolute path."""
        return self._system.makeQualified(self._path(path)).depth()

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def touch(self, path: str) -> None:
        self._system.createNewFile(self._path(path))

    def move(self, source: str, target: str) -> None:
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def remove(self, path: str) -> None:
        """Recursively delete a path. Intended for scratch files and folders the caller has just created."""
        self._system.delete(self._path(path), True)
