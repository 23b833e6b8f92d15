"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

from contextlib import closing

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def is_file(self, path: str) -> bool:
        """Return whether the path exists and is not a directory."""
        return self._files.isFile(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files in a directory."""
        return self._files.getContentSummary(self._path(path)).getLength()

    def read_bytes(self, path: str) -> bytes:
        """Read a small file into memory."""
        with closing(self._files.open(self._path(path))) as stream:
            return stream.readAllBytes()

    def create(self, path: str, content: bytes) -> None:
        """Write a new file, creating any missing parent directories."""
        with closing(self._files.create(self._path(path), False)) as stream:
            stream.write(content)

    def rename(self, path: str, new_path: str) -> bool:
        """Rename a file unless the destination file exists. Return whether it was renamed."""
        return not self.is_file(new_path) and self._files.rename(
            self._path(path), self._path(new_path)
        )

    def discard(self, path: str) -> None:
        """Recursively delete a file or directory. Only use this on paths that the caller has just created."""
        self._files.delete(self._path(path), True)
