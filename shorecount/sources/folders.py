"""Directory listing and marker file helpers for any file system that Spark can read."""

from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """Hadoop FileSystem wrapper for a local, HDFS or object store path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def location(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def is_file(self) -> bool:
        """Return whether the path is a single file rather than a folder."""
        return self._files.isFile(self._path)

    def names(self, pattern: str) -> list[str]:
        """Return the entry names matching a glob, or an empty list if the folder doesn't exist."""
        if not self._files.isDirectory(self._path):
            return []
        entries = self._files.listStatus(self._path, self._hadoop.GlobFilter(pattern))
        return [entry.getPath().getName() for entry in entries]

    def has(self, name: str) -> bool:
        """Return whether an entry exists at the given relative path."""
        return self._files.exists(self._hadoop.Path(self._path, name))

    def touch(self, name: str) -> None:
        """Create an empty file at the given relative path."""
        self._files.createNewFile(self._hadoop.Path(self._path, name))

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file at the given relative path. Fails if the file already exists."""
        with closing(
            self._files.create(self._hadoop.Path(self._path, name), False)
        ) as stream:
            stream.write(bytearray(text.encode()))

    def read_text(self, name: str) -> str:
        """Read a small text file at the given relative path."""
        with closing(self._files.open(self._hadoop.Path(self._path, name))) as stream:
            return bytes(stream.readAllBytes()).decode()
