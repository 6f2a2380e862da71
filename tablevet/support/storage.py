"""File system operations that Spark's readers and writers do not provide.

They use the session's Hadoop FileSystem API, so they work on any storage Spark can write to.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def get_file_size(spark: SparkSession, uri: str) -> int:
    """Return the size in bytes of a DataFrame input file."""
    location = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(uri))
    return (
        location.getFileSystem(spark._jsc.hadoopConfiguration())
        .getFileStatus(location)
        .getLen()
    )


class Folder:
    """A directory on cluster storage, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._location = self._hadoop_path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted names of all non-hidden entries."""
        if not self._files.exists(self._location):
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith("."))

    def address(self) -> str:
        """Return a path that tasks can open: a qualified URI, or a plain path on a mounted disk."""
        uri = self._files.makeQualified(self._location).toUri()
        return uri.getPath() if uri.getScheme() == "file" else uri.toString()

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._location)

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._hadoop_path(self._location, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> OwnedPath:
        """Atomically create a small text file by writing a temporary file and renaming it."""
        temp_path = self._hadoop_path(self._location, f".{uuid.uuid4().hex}")
        target_path = self._hadoop_path(self._location, name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name}")
        return OwnedPath(f"{self.path}/{name}", self._files, target_path)

    def claim(self, prefix: str) -> OwnedPath:
        """Return a unique subdirectory path for this run to write to and later delete."""
        path = f"{self.path}/{prefix}-{uuid.uuid4().hex}"
        return OwnedPath(path, self._files, self._hadoop_path(path))


class OwnedPath:
    """A path created by this run. These are the only paths the library can delete."""

    def __init__(self, path: str, files, location) -> None:
        self.path = path
        self._files = files
        self._location = location

    def remove(self) -> None:
        """Recursively delete the path."""
        self._files.delete(self._location, True)
