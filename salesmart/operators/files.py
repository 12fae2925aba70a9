"""File and directory operations on any file system Spark can read: local, HDFS or object storage."""

from pyspark.sql import SparkSession


class HadoopFiles:
    """Wrapper around the Hadoop `FileSystem` for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified URI of `path`, so that it resolves the same way on every node."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at `path`."""
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether `path` is a regular file."""
        return self._system.isFile(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match `pattern`."""
        matches = self._system.globStatus(self._path(pattern)) or []
        return sorted(
            matches[index].getPath().toString() for index in range(len(matches))
        )

    def move(self, path: str, target: str) -> None:
        """Move a file or directory to `target`, which must not already exist."""
        destination = self._path(target)
        self._system.mkdirs(destination.getParent())
        if self.exists(target) or not self._system.rename(
            self._path(path), destination
        ):
            raise OSError(f"could not move {path} to {target}")

    def remove_at_exit(self, path: str) -> None:
        """Mark a scratch directory created by this application for deletion on exit."""
        self._system.deleteOnExit(self._path(path))

    def remove(self, path: str) -> None:
        """Recursively delete a scratch directory created by this application."""
        self._system.delete(self._path(path), True)
        self._system.cancelDeleteOnExit(self._path(path))
