"""Directory operations on any Spark-supported file system, using the Hadoop FileSystem API."""

from pyspark.sql import SparkSession


class Folder:
    """A handle to a directory that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._root = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def has(self, relative_path: str) -> bool:
        """Return whether a file or directory exists at the given relative path."""
        return self._files.exists(self._root.suffix(f"/{relative_path}"))

    def names(self) -> list[str]:
        """Return the names of the directory's entries, or an empty list if it does not exist."""
        entries = (
            self._files.listStatus(self._root) if self._files.exists(self._root) else []
        )
        return [entry.getPath().getName() for entry in entries]


class OwnFolder(Folder):
    """A directory owned by this process, which generated its name and wrote its contents."""

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._files.delete(self._root, True)
